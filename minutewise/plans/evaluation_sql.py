"""Reference SQL (DuckDB dialect) for the evaluation jobs.

AUC is stated here by brute force, over every (positive, negative) pair, which is independent of
the bucketed running sums the jobs use. The adaptive controller has no SQL form here; it is
tested against a row-by-row replay instead.
"""

from __future__ import annotations

from minutewise.plans.ingest_sql import feature_table_cte

ALIGNED_CTE = feature_table_cte(("funcName",)) + """,
lab AS (
  SELECT *, row_number() OVER (PARTITION BY funcName, day ORDER BY minute) - 1 AS epos
  FROM features WHERE day BETWEEN 19 AND 30
),
pr AS (
  SELECT funcName, day, minute, model, prob,
    row_number() OVER (PARTITION BY funcName, day, minute, model ORDER BY issued_at DESC, prediction_id DESC) AS rn
  FROM predictions WHERE prob IS NOT NULL
),
pv AS (
  SELECT funcName, day, minute,
    max(prob) FILTER (WHERE model = 'seq') AS prob_seq, max(prob) FILTER (WHERE model = 'tab') AS prob_tab
  FROM pr WHERE rn = 1 GROUP BY ALL
),
aligned AS (
  SELECT l.funcName, l.day, l.minute, CASE WHEN l.day <= 24 THEN 'val' ELSE 'test' END AS split,
    p.prob_seq, p.prob_tab, l.target_5min AS actual, l.target_1min, l.target_15min
  FROM lab l JOIN pv p USING (funcName, day, minute)
  WHERE l.epos >= 30 AND p.prob_seq IS NOT NULL AND p.prob_tab IS NOT NULL
),
long AS (
  SELECT funcName, day, minute, split, 'seq' AS model, prob_seq AS prob, actual FROM aligned
  UNION ALL SELECT funcName, day, minute, split, 'tab', prob_tab, actual FROM aligned
)"""


def auc_cte(name: str, source: str, by: str) -> str:
    """Brute-force tie-aware AUC of ``source`` (prob, y) per ``by``: rows, positives, auc."""
    on = " AND ".join(f"p.{c} = n.{c}" for c in by.split(", "))
    return f"""
{name}_cnt AS (SELECT {by}, count(*) AS rows, CAST(sum(y) AS BIGINT) AS positives FROM {source} GROUP BY ALL),
{name}_pairs AS (
  SELECT {", ".join("p." + c for c in by.split(", "))},
    sum(CASE WHEN p.prob > n.prob THEN 1.0 WHEN p.prob = n.prob THEN 0.5 ELSE 0.0 END) AS u
  FROM {source} p JOIN {source} n ON {on} AND p.y = 1 AND n.y = 0
  GROUP BY ALL
),
{name} AS (
  SELECT c.*, CASE WHEN c.positives = 0 OR c.positives = c.rows THEN NULL
                   ELSE coalesce(p.u, 0) / (c.positives * (c.rows - c.positives)) END AS auc
  FROM {name}_cnt c LEFT JOIN {name}_pairs p USING ({by})
)"""


LONG_Y = "long_y AS (SELECT *, actual AS y FROM long)"

WEIGHTS_CTE = f"""{LONG_Y},
{auc_cte("val_auc", "(SELECT * FROM long_y WHERE split = 'val')", "model")},
weights AS (
  SELECT model, auc AS val_auc,
    CASE WHEN (SELECT count(auc) FROM val_auc) = 2 THEN auc / (SELECT sum(auc) FROM val_auc) END AS weight
  FROM val_auc
),
blend AS (
  SELECT a.funcName, a.day, a.minute, a.prob_seq, a.prob_tab,
    (SELECT weight FROM weights WHERE model = 'seq') * a.prob_seq
      + (SELECT weight FROM weights WHERE model = 'tab') * a.prob_tab AS prob_blend, a.actual
  FROM aligned a WHERE a.split = 'test'
)"""

ALIGN_PREDICTIONS_SQL = f"WITH {ALIGNED_CTE} SELECT * FROM aligned"

ROC_AUC_BY_MODEL_SQL = f"""WITH {ALIGNED_CTE}, {LONG_Y}, {auc_cte("a", "long_y", "split, model")}
SELECT split, model, rows, positives, auc FROM a"""

CLASSIFICATION_METRICS_SQL = f"""WITH {ALIGNED_CTE},
c AS (
  SELECT split, model,
    count(*) FILTER (WHERE prob >= 0.5 AND actual = 1) AS tp, count(*) FILTER (WHERE prob >= 0.5 AND actual = 0) AS fp,
    count(*) FILTER (WHERE prob < 0.5 AND actual = 1) AS fn, count(*) FILTER (WHERE prob < 0.5 AND actual = 0) AS tn
  FROM long GROUP BY ALL
)
SELECT split, model, tp, fp, fn, tn,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c"""

ENSEMBLE_WEIGHTS_SQL = f"WITH {ALIGNED_CTE}, {WEIGHTS_CTE} SELECT model, val_auc, weight FROM weights"

BLEND_SCORES_SQL = f"WITH {ALIGNED_CTE}, {WEIGHTS_CTE} SELECT * FROM blend"

ROC_CURVE_POINTS_SQL = f"""WITH {ALIGNED_CTE}, {WEIGHTS_CTE},
bl AS (
  SELECT 'seq' AS model, prob_seq AS prob, actual FROM blend UNION ALL
  SELECT 'tab', prob_tab, actual FROM blend UNION ALL SELECT 'blend', prob_blend, actual FROM blend
),
per AS (SELECT model, prob, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual = 0) AS neg
        FROM bl GROUP BY ALL),
tot AS (SELECT model, sum(pos) AS P, sum(neg) AS N FROM per GROUP BY model),
cum AS (
  SELECT per.model, prob,
    sum(neg) OVER (PARTITION BY per.model ORDER BY prob DESC) AS fps,
    sum(pos) OVER (PARTITION BY per.model ORDER BY prob DESC) AS tps,
    row_number() OVER (PARTITION BY per.model ORDER BY prob DESC) AS i,
    count(*) OVER (PARTITION BY per.model) AS n
  FROM per
),
d AS (
  SELECT *, lag(fps) OVER w AS f0, lead(fps) OVER w AS f2, lag(tps) OVER w AS t0, lead(tps) OVER w AS t2
  FROM cum WINDOW w AS (PARTITION BY model ORDER BY prob DESC)
)
SELECT d.model, CAST(d.prob AS DOUBLE) AS threshold,
  CASE WHEN t.N = 0 THEN NULL ELSE d.fps / t.N END AS fpr, CASE WHEN t.P = 0 THEN NULL ELSE d.tps / t.P END AS tpr
FROM d JOIN tot t USING (model)
WHERE d.i = 1 OR d.i = d.n OR (d.f2 - 2 * d.fps + d.f0) <> 0 OR (d.t2 - 2 * d.tps + d.t0) <> 0
UNION ALL
SELECT model, NULL, CASE WHEN N = 0 THEN NULL ELSE 0.0 END, CASE WHEN P = 0 THEN NULL ELSE 0.0 END FROM tot"""

PREDICTION_QUALITY_BY_FUNCTION_SQL = f"""WITH {ALIGNED_CTE}, {LONG_Y},
{auc_cte("a", "(SELECT * FROM long_y WHERE split = 'test')", "funcName, model")},
c AS (
  SELECT funcName, model, count(*) FILTER (WHERE prob >= 0.5 AND actual = 1) AS tp,
    count(*) FILTER (WHERE prob >= 0.5 AND actual = 0) AS fp, count(*) FILTER (WHERE prob < 0.5 AND actual = 1) AS fn
  FROM long WHERE split = 'test' GROUP BY ALL
)
SELECT a.funcName, a.model, a.rows, a.positives, a.auc,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM a JOIN c USING (funcName, model)"""

MULTI_HORIZON_AUC_SQL = f"""WITH {ALIGNED_CTE},
t AS (SELECT *, 0.5 * prob_seq + 0.5 * prob_tab AS prob_even FROM aligned WHERE split = 'test'),
m AS (
  SELECT 'seq' AS model, prob_seq AS prob, target_1min AS y1, actual AS y5, target_15min AS y15 FROM t UNION ALL
  SELECT 'tab', prob_tab, target_1min, actual, target_15min FROM t UNION ALL
  SELECT 'blend', prob_even, target_1min, actual, target_15min FROM t
),
h AS (
  SELECT model, 1 AS horizon, prob, y1 AS y FROM m UNION ALL SELECT model, 5, prob, y5 FROM m
  UNION ALL SELECT model, 15, prob, y15 FROM m
),
{auc_cte("a", "h", "model, horizon")}
SELECT model, CAST(horizon AS INTEGER) AS horizon, rows, auc FROM a"""

BLEND_AND_EVALUATE_SQL = f"""WITH {ALIGNED_CTE}, {WEIGHTS_CTE},
bl AS (
  SELECT 'seq' AS model, prob_seq AS prob, actual AS y FROM blend UNION ALL
  SELECT 'tab', prob_tab, actual FROM blend UNION ALL SELECT 'blend', prob_blend, actual FROM blend
),
{auc_cte("ta", "bl", "model")},
c AS (
  SELECT model, count(*) FILTER (WHERE prob >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE prob >= 0.5 AND y = 0) AS fp,
    count(*) FILTER (WHERE prob < 0.5 AND y = 1) AS fn
  FROM bl GROUP BY model
)
SELECT ta.model, w.weight, w.val_auc, ta.auc AS test_auc,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM ta JOIN c USING (model) LEFT JOIN weights w USING (model)"""

STATIC_POLICIES_SQL = f"""WITH {ALIGNED_CTE}, {WEIGHTS_CTE}
SELECT funcName, day, minute, 'No Warming (Baseline)' AS strategy, 0 AS warmed,
  CASE WHEN actual = 1 THEN 1 ELSE 0 END AS cold_start FROM blend
UNION ALL
SELECT funcName, day, minute, 'Fixed Threshold (0.5)', CASE WHEN prob_blend >= 0.5 THEN 1 ELSE 0 END,
  CASE WHEN actual = 1 AND NOT coalesce(prob_blend >= 0.5, false) THEN 1 ELSE 0 END FROM blend"""

FIXED_THRESHOLD_SWEEP_SQL = f"""WITH {ALIGNED_CTE}, {WEIGHTS_CTE},
t AS (SELECT k / 20.0 AS threshold FROM range(1, 20) r(k)),
s AS (
  SELECT t.threshold, count(*) AS n, count(*) FILTER (WHERE b.actual = 1) AS p,
    count(*) FILTER (WHERE b.prob_blend >= t.threshold) AS warmings,
    count(*) FILTER (WHERE b.prob_blend >= t.threshold AND b.actual = 0) AS wasted,
    count(*) FILTER (WHERE b.actual = 1 AND NOT coalesce(b.prob_blend >= t.threshold, false)) AS cold
  FROM t, blend b GROUP BY t.threshold
)
SELECT threshold, cold / n AS cold_start_rate, warmings, wasted AS wasted_warmings,
  CASE WHEN p = 0 THEN NULL ELSE 1 - (cold / n) / (p / n) END AS reduction
FROM s"""

SELECT_CHECKPOINT_SQL = """WITH h AS (SELECT DISTINCT run_id, epoch, val_auc FROM train_epochs),
s AS (
  SELECT *, avg(val_auc) OVER (PARTITION BY run_id ORDER BY epoch RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS smoothed,
    row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS rn
  FROM h
),
b AS (
  SELECT *, coalesce(smoothed > greatest(0, coalesce(max(smoothed) OVER (PARTITION BY run_id ORDER BY epoch
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)), false) AS improves
  FROM s
),
k AS (
  SELECT *, rn - coalesce(max(CASE WHEN improves THEN rn END) OVER (PARTITION BY run_id ORDER BY epoch
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS streak
  FROM b
),
st AS (
  SELECT run_id, count(*) AS epochs,
    coalesce(min(CASE WHEN streak >= 20 THEN epoch END), max(epoch)) AS stop_epoch
  FROM k GROUP BY run_id
)
SELECT st.run_id, st.epochs,
  CAST((SELECT max(epoch) FROM k WHERE k.run_id = st.run_id AND improves AND epoch <= st.stop_epoch) AS INTEGER) AS best_epoch,
  (SELECT arg_max(smoothed, epoch) FROM k WHERE k.run_id = st.run_id AND improves AND epoch <= st.stop_epoch) AS best_auc,
  CAST(st.stop_epoch AS INTEGER) AS stop_epoch
FROM st"""

# Every minute asked for once; islands of neighbouring minutes are the windows.
WARMING_SCHEDULE_SQL = f"""WITH {ALIGNED_CTE}, {WEIGHTS_CTE},
asks AS (SELECT funcName, day * 1440 + minute AS clock FROM blend WHERE prob_blend >= 0.5),
wanted AS (SELECT DISTINCT funcName, clock + k AS clock FROM asks, (SELECT unnest([1, 2, 3, 4, 5]) AS k)),
islands AS (SELECT *, clock - row_number() OVER (PARTITION BY funcName ORDER BY clock) AS island FROM wanted),
windows AS (SELECT funcName, min(clock) AS first, max(clock) AS last FROM islands GROUP BY funcName, island)
SELECT w.funcName, CAST(w.first // 1440 AS INTEGER) AS day, CAST(w.first % 1440 AS INTEGER) AS minute, last - first + 1 AS minutes,
  (SELECT count(*) FROM asks a WHERE a.funcName = w.funcName AND a.clock + 1 BETWEEN w.first AND w.last) AS triggers,
  coalesce((SELECT sum(total) FROM minutes m WHERE m.funcName = w.funcName AND m.day * 1440 + m.minute BETWEEN w.first AND w.last), 0) AS requests,
  coalesce((SELECT sum(cold) FROM minutes m WHERE m.funcName = w.funcName AND m.day * 1440 + m.minute BETWEEN w.first AND w.last), 0) AS cold,
  (last - first + 1) * 60 * c.memoryMB / 1024 AS gb_seconds
FROM windows w LEFT JOIN func_catalog c ON w.funcName = c.funcName"""
