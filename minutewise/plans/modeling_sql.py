"""Reference SQL (DuckDB dialect) for the dataset jobs."""

from __future__ import annotations

from minutewise.config import SEQUENCE_FEATURES, TABULAR_FEATURES
from minutewise.plans.ingest_sql import feature_table_cte


def _stats_rows(set_name: str, cols) -> str:
    parts = []
    for i, c in enumerate(cols):
        parts.append(
            f"SELECT '{set_name}' AS feature_set, {i} AS position, '{c}' AS feature, avg({c}) AS mean, "
            f"CASE WHEN stddev_pop({c}) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale FROM train")
    return "\nUNION ALL ".join(parts)


TRAIN_CTE = "train AS (SELECT * FROM features WHERE day BETWEEN 0 AND 18)"

SCALER_STATS_SQL = (f"WITH {feature_table_cte()}, {TRAIN_CTE}\n"
                    + _stats_rows("tabular", TABULAR_FEATURES) + "\nUNION ALL "
                    + _stats_rows("sequence", SEQUENCE_FEATURES))

CLASS_WEIGHTS_SQL = f"""WITH {feature_table_cte()}, {TRAIN_CTE},
c AS (SELECT CAST(target_5min AS INTEGER) AS label, count(*) AS rows FROM train GROUP BY 1)
SELECT label, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight FROM c"""

_VEC = "[" + ", ".join(f"CAST({c} AS FLOAT)" for c in SEQUENCE_FEATURES) + "]"

SEQUENCE_WINDOWS_SQL = f"""WITH {feature_table_cte(("funcName",))},
w AS (
  SELECT funcName, day, minute,
    row_number() OVER (PARTITION BY funcName, day ORDER BY minute) - 1 AS pos,
    list({_VEC}) OVER (PARTITION BY funcName, day ORDER BY minute ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS seq,
    CAST(target_5min AS INTEGER) AS label
  FROM features
)
SELECT funcName, day, minute, seq, label FROM w WHERE pos >= 30"""

_SCALED_TAB = "[" + ", ".join(
    f"({c} - (SELECT mean FROM stats WHERE feature_set = 'tabular' AND feature = '{c}'))"
    f" / (SELECT scale FROM stats WHERE feature_set = 'tabular' AND feature = '{c}')" for c in TABULAR_FEATURES) + "]"
_SCALED_SEQ = "[" + ", ".join(
    f"CAST(({c} - (SELECT mean FROM stats WHERE feature_set = 'sequence' AND feature = '{c}'))"
    f" / (SELECT scale FROM stats WHERE feature_set = 'sequence' AND feature = '{c}') AS FLOAT)"
    for c in SEQUENCE_FEATURES) + "]"

PREPARE_MODEL_INPUTS_SQL = f"""WITH {feature_table_cte()}, {TRAIN_CTE},
stats AS ({_stats_rows("tabular", TABULAR_FEATURES)} UNION ALL {_stats_rows("sequence", SEQUENCE_FEATURES)}),
tagged AS (
  SELECT *, CASE WHEN day BETWEEN 0 AND 18 THEN 'train' WHEN day BETWEEN 19 AND 24 THEN 'val'
                 WHEN day BETWEEN 25 AND 30 THEN 'test' END AS split
  FROM features
),
w AS (
  SELECT split, day, minute, {_SCALED_TAB} AS tab,
    list({_SCALED_SEQ}) OVER (PARTITION BY split, day ORDER BY minute ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS seq,
    row_number() OVER (PARTITION BY split, day ORDER BY minute) - 1 AS pos,
    CAST(target_5min AS INTEGER) AS label
  FROM tagged WHERE split IS NOT NULL
)
SELECT split, day, minute, tab, seq, label FROM w WHERE pos >= 30"""

_WATCHED = (*TABULAR_FEATURES, "total_norm", "cold_rate")

FEATURE_DRIFT_SQL = f"""WITH {feature_table_cte(("funcName",))},
long AS (
  SELECT day, unnest([{", ".join(f"'{c}'" for c in _WATCHED)}]) AS feature,
    unnest([{", ".join(f"round(CAST({c} AS DOUBLE), 6)" for c in _WATCHED)}]) AS value
  FROM features WHERE day BETWEEN 0 AND 30
),
days AS (SELECT DISTINCT day AS watched FROM long WHERE day >= 19),
counts AS (
  SELECT watched, feature, value, count(*) FILTER (WHERE day <= 18) AS t, count(*) FILTER (WHERE day = watched) AS d
  FROM long JOIN days ON day <= 18 OR day = watched GROUP BY ALL
),
shares AS (
  SELECT *, sum(t) OVER w / nullif(sum(t) OVER g, 0) AS t_share, sum(d) OVER w / sum(d) OVER g AS d_share
  FROM counts WINDOW w AS (PARTITION BY watched, feature ORDER BY value), g AS (PARTITION BY watched, feature)
)
SELECT watched AS day, feature, CAST(sum(d) AS BIGINT) AS rows, sum(t * value) / nullif(sum(t), 0) AS train_mean,
  sum(d * value) / sum(d) AS day_mean, max(abs(d_share - t_share)) AS distance
FROM shares GROUP BY watched, feature"""
