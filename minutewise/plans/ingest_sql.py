"""Reference SQL (DuckDB dialect) stating what each ingest job returns.

Each constant is one query over the input tables registered as views under their own names
(``requests``, ``func_catalog``). The test suite runs them and compares with the Spark jobs.
"""

from __future__ import annotations

# Kept, typed lines: the per-file rules, day from the file name, minute of day and cold flag.
KEPT_LINES_CTE = """
flagged AS (
  SELECT *,
    TRY_CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^[^_]*_([^_.]*)', 1) AS INTEGER) AS fday,
    CASE WHEN "time" IS NULL OR "time" IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE "time" END AS time_t,
    CASE WHEN deployDependencyCost IS NULL OR deployDependencyCost IN ('', 'NA', 'NaN', 'null')
         THEN NULL ELSE deployDependencyCost END AS cost_t
  FROM requests
),
verdict AS (
  SELECT source_file, any_value(fday) AS day, count(*) AS rows,
    bool_or(NOT (list_contains(string_split(file_header, ','), 'time')
             AND list_contains(string_split(file_header, ','), 'requestID')
             AND list_contains(string_split(file_header, ','), 'deployDependencyCost'))) AS missing_col,
    bool_or(TRY_CAST(time_t AS DOUBLE) IS NULL OR NOT isfinite(TRY_CAST(time_t AS DOUBLE))) AS bad_time,
    bool_or(cost_t IS NOT NULL AND TRY_CAST(cost_t AS DOUBLE) IS NULL) AS bad_cost
  FROM flagged GROUP BY source_file
),
report AS (
  SELECT source_file, day, rows,
    CASE WHEN day IS NULL THEN 'bad_name' WHEN missing_col THEN 'missing_column'
         WHEN bad_time THEN 'bad_time' WHEN bad_cost THEN 'bad_cost' END AS reason
  FROM verdict
),
typed AS (
  SELECT f.*, r.day, TRY_CAST(f.time_t AS DOUBLE) AS t, TRY_CAST(f.cost_t AS DOUBLE) AS cost,
    CAST(floor((CASE WHEN TRY_CAST(f.time_t AS DOUBLE) % 86400 < 0
                     THEN (TRY_CAST(f.time_t AS DOUBLE) % 86400 + 86400) % 86400
                     ELSE TRY_CAST(f.time_t AS DOUBLE) % 86400 END) / 60) AS INTEGER) AS minute,
    CASE WHEN TRY_CAST(f.cost_t AS DOUBLE) > 0 THEN 1 ELSE 0 END AS is_cold
  FROM flagged f JOIN report r USING (source_file)
  WHERE r.reason IS NULL
)"""


def minutes_cte(keys: tuple[str, ...] = (), source: str = "typed", name: str = "minutes") -> str:
    """A CTE rolling typed lines up to minute rows per keys."""
    k = "".join(f"{c}, " for c in keys)
    return f"""
{name} AS (
  SELECT {k}CAST(day AS INTEGER) AS day, minute, count(requestID) AS total,
    CAST(sum(is_cold) AS BIGINT) AS cold,
    CASE WHEN count(requestID) = 0 THEN NULL ELSE sum(is_cold) / count(requestID) END AS cold_rate
  FROM {source} GROUP BY ALL
)"""


def features_cte(keys: tuple[str, ...] = (), source: str = "minutes", name: str = "feat_all") -> str:
    """A CTE adding every feature and label column to all minute rows of ``source``."""
    part = ", ".join([*keys, "day"])
    w = f"(PARTITION BY {part} ORDER BY minute)"

    def frame(lo, hi):
        return f"(PARTITION BY {part} ORDER BY minute ROWS BETWEEN {lo} AND {hi})"

    cols = [
        "CAST(minute // 60 AS INTEGER) AS hour",
        "CASE WHEN minute // 60 BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS is_business",
        "CAST(((day - 1) % 7 + 7) % 7 AS INTEGER) AS day_of_week",
    ]
    for width in (5, 15, 60):
        f = frame(f"{width - 1} PRECEDING", "CURRENT ROW")
        cols += [
            f"avg(total) OVER {f} AS roll_mean_{width}",
            f"coalesce(stddev_samp(total) OVER {f}, 0) AS roll_std_{width}",
            f"avg(cold) OVER {f} AS roll_cold_{width}",
        ]
    for k in (1, 5, 15, 30):
        cols += [
            f"CAST(lag(total, {k}, 0) OVER {w} AS DOUBLE) AS lag_total_{k}",
            f"CAST(lag(cold, {k}, 0) OVER {w} AS DOUBLE) AS lag_cold_{k}",
        ]
    for k in (5, 15):
        cols.append(f"total - CAST(lag(total, {k}, 0) OVER {w} AS DOUBLE) AS trend_{k}")
    cols += [
        f"total / (avg(total) OVER (PARTITION BY {part}) + 0.000001) AS total_norm",
        f"total / (avg(total) OVER {frame('59 PRECEDING', 'CURRENT ROW')} + 0.000001) AS burst_ratio",
        f"cold_rate - coalesce(lag(cold_rate, 15) OVER {w}, 0) AS cold_acceleration",
    ]
    for h in (1, 5, 15):
        m = f"avg(CASE WHEN pos >= {h} THEN cold_rate END) OVER {frame('1 FOLLOWING', f'{h} FOLLOWING')}"
        cols.append(f"CASE WHEN round({m}, 9) > 0.25 THEN 1 ELSE 0 END AS target_{h}min")
    body = ",\n    ".join(cols)
    return f"""
{name}_pos AS (
  SELECT *, row_number() OVER {w} - 1 AS pos FROM {source}
),
{name} AS (
  SELECT *,
    {body}
  FROM {name}_pos
)"""


FEATURE_NAMES = (
    "hour, is_business, day_of_week, roll_mean_5, roll_std_5, roll_cold_5, roll_mean_15, roll_std_15, "
    "roll_cold_15, roll_mean_60, roll_std_60, roll_cold_60, lag_total_1, lag_cold_1, lag_total_5, "
    "lag_cold_5, lag_total_15, lag_cold_15, lag_total_30, lag_cold_30, trend_5, trend_15, total_norm, "
    "burst_ratio, cold_acceleration, target_1min, target_5min, target_15min"
)


def feature_table_cte(keys: tuple[str, ...] = (), name: str = "features") -> str:
    """CTEs from kept lines to the feature table (rows with NULL cold_rate dropped last)."""
    k = "".join(f"{c}, " for c in keys)
    return (KEPT_LINES_CTE + "," + minutes_cte(keys) + "," + features_cte(keys) + f""",
{name} AS (
  SELECT {k}day, minute, total, cold, cold_rate, {FEATURE_NAMES}
  FROM feat_all WHERE cold_rate IS NOT NULL
)""")


TRACE_FILE_REPORT_SQL = f"""WITH {KEPT_LINES_CTE}
SELECT source_file, day, rows, reason IS NULL AS kept, reason FROM report"""

TYPED_TRACE_SQL = f"""WITH {KEPT_LINES_CTE}
SELECT source_file, day, t AS "time", minute, requestID, funcName, cost, is_cold FROM typed"""

INGEST_TRACE_MINUTES_SQL = f"WITH {KEPT_LINES_CTE}, {minutes_cte()} SELECT * FROM minutes"

MINUTE_ROLLUP_BY_FUNCTION_SQL = f"WITH {KEPT_LINES_CTE}, {minutes_cte(('funcName',))} SELECT * FROM minutes"

MINUTE_ROLLUP_BY_CLUSTER_SQL = (
    f"WITH {KEPT_LINES_CTE}, typed_c AS (SELECT *, regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS cluster "
    f"FROM typed), {minutes_cte(('cluster',), source='typed_c')} SELECT * FROM minutes"
)

TRACE_OVERVIEW_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte()}
SELECT count(DISTINCT day) AS days, count(*) AS minute_rows, sum(total) AS total_requests,
  sum(cold) AS cold_starts, CASE WHEN sum(total) = 0 THEN NULL ELSE sum(cold) / sum(total) END AS pooled_cold_rate,
  avg(cold_rate) AS mean_cold_rate
FROM minutes"""

DAILY_COLD_RATE_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte()}
SELECT day, sum(total) AS total, sum(cold) AS cold,
  CASE WHEN sum(total) = 0 THEN NULL ELSE sum(cold) / sum(total) END AS cold_rate
FROM minutes GROUP BY day"""

HOURLY_COLD_PROFILE_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte()}
SELECT CAST(minute // 60 AS INTEGER) AS hour, count(*) AS minute_rows, avg(cold_rate) AS mean_cold_rate
FROM minutes GROUP BY 1"""

COLD_RATE_TIMELINE_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte()}
SELECT day, minute, minute / 60.0 + (day - 1) * 24.0 AS hours, total, cold_rate FROM minutes"""

TENANT_DAILY_COLD_RATE_SQL = f"""WITH {KEPT_LINES_CTE}
SELECT userID, CAST(day AS INTEGER) AS day, count(requestID) AS total, CAST(sum(is_cold) AS BIGINT) AS cold,
  CASE WHEN count(requestID) = 0 THEN NULL ELSE sum(is_cold) / count(requestID) END AS cold_rate
FROM typed GROUP BY ALL"""

FUNCTION_OVERVIEW_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte(('funcName',))}
SELECT funcName, count(DISTINCT day) AS days, count(*) AS minute_rows, sum(total) AS requests,
  sum(cold) AS cold, CASE WHEN sum(total) = 0 THEN NULL ELSE sum(cold) / sum(total) END AS pooled_cold_rate,
  avg(cold_rate) AS mean_cold_rate, max(total) AS peak_total
FROM minutes GROUP BY funcName"""

DAILY_COLD_RATE_BY_FUNCTION_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte(('funcName',))}
SELECT funcName, day, sum(total) AS total, sum(cold) AS cold,
  CASE WHEN sum(total) = 0 THEN NULL ELSE sum(cold) / sum(total) END AS cold_rate
FROM minutes GROUP BY funcName, day"""

HOURLY_PROFILE_BY_FUNCTION_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte(('funcName',))}
SELECT funcName, CAST(minute // 60 AS INTEGER) AS hour, count(*) AS minute_rows, avg(cold_rate) AS mean_cold_rate
FROM minutes GROUP BY 1, 2"""

TOP_COLD_FUNCTIONS_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte(('funcName',))},
per AS (SELECT funcName, sum(total) AS requests, sum(cold) AS cold, sum(cold) / sum(total) AS cold_rate
        FROM minutes GROUP BY funcName HAVING sum(total) >= 1000)
SELECT CAST(row_number() OVER (ORDER BY cold_rate DESC, requests DESC, funcName ASC) AS INTEGER) AS rank,
  funcName, requests, cold, cold_rate
FROM per ORDER BY rank LIMIT 20"""

COLD_RATE_BY_RUNTIME_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte(('funcName',))},
rt AS (
  SELECT m.funcName, m.total, m.cold,
    CASE WHEN c.runtime IS NULL OR trim(c.runtime) = '' THEN 'unknown' ELSE lower(trim(c.runtime)) END AS runtime
  FROM minutes m LEFT JOIN func_catalog c ON m.funcName = c.funcName
)
SELECT runtime, count(DISTINCT funcName) AS functions, sum(total) AS requests, sum(cold) AS cold,
  CASE WHEN sum(total) = 0 THEN NULL ELSE sum(cold) / sum(total) END AS cold_rate
FROM rt GROUP BY runtime"""

ORPHAN_FUNCTIONS_SQL = f"""WITH {KEPT_LINES_CTE}
SELECT funcName, count(*) AS lines, CAST(min(day) AS INTEGER) AS first_day, CAST(max(day) AS INTEGER) AS last_day
FROM typed WHERE funcName NOT IN (SELECT funcName FROM func_catalog)
GROUP BY funcName"""

ROLLING_FEATURES_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte()}, {features_cte()}
SELECT day, minute, roll_mean_5, roll_std_5, roll_cold_5, roll_mean_15, roll_std_15, roll_cold_15,
  roll_mean_60, roll_std_60, roll_cold_60 FROM feat_all"""

LAG_TREND_FEATURES_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte()}, {features_cte()}
SELECT day, minute, lag_total_1, lag_cold_1, lag_total_5, lag_cold_5, lag_total_15, lag_cold_15,
  lag_total_30, lag_cold_30, trend_5, trend_15 FROM feat_all"""

DAY_NORMALIZED_VOLUME_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte()}, {features_cte()}
SELECT day, minute, total_norm FROM feat_all"""

BURST_AND_ACCELERATION_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte()}, {features_cte()}
SELECT day, minute, burst_ratio, cold_acceleration FROM feat_all"""

HORIZON_LABELS_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte()}, {features_cte()}
SELECT day, minute, target_1min, target_5min, target_15min FROM feat_all"""

BUILD_FEATURE_TABLE_SQL = f"WITH {feature_table_cte()} SELECT * FROM features"

FEATURE_TABLE_BY_FUNCTION_SQL = f"""WITH {feature_table_cte(('funcName',))}
SELECT funcName, day, minute, total, cold, cold_rate, hour, is_business, day_of_week, roll_mean_5, roll_std_5,
  roll_cold_5, roll_mean_15, roll_std_15, roll_cold_15, roll_mean_60, roll_std_60, roll_cold_60, lag_total_1,
  lag_cold_1, lag_total_5, lag_cold_5, lag_total_15, lag_cold_15, lag_total_30, lag_cold_30, trend_5, trend_15,
  burst_ratio, cold_acceleration, total_norm, target_1min, target_5min, target_15min
FROM features"""

HOURLY_HIGH_COLD_RISK_SQL = f"""WITH {feature_table_cte()}
SELECT hour, count(*) AS minutes, sum(target_5min) AS high_risk, sum(target_5min) / count(*) AS share
FROM features GROUP BY hour"""

MISSING_DAYS_REPORT_SQL = f"""WITH {feature_table_cte()},
configured AS (
  SELECT 'train' AS split, CAST(d AS INTEGER) AS day FROM range(0, 19) t(d)
  UNION ALL SELECT 'val', CAST(d AS INTEGER) FROM range(19, 25) t(d)
  UNION ALL SELECT 'test', CAST(d AS INTEGER) FROM range(25, 31) t(d)
)
SELECT split, day FROM configured WHERE day NOT IN (SELECT DISTINCT day FROM features)"""

SPLIT_BY_DAY_SQL = f"""WITH {feature_table_cte()},
configured AS (
  SELECT 'train' AS split, CAST(d AS INTEGER) AS day FROM range(0, 19) t(d)
  UNION ALL SELECT 'val', CAST(d AS INTEGER) FROM range(19, 25) t(d)
  UNION ALL SELECT 'test', CAST(d AS INTEGER) FROM range(25, 31) t(d)
),
per_day AS (SELECT day, count(*) AS n FROM features GROUP BY day)
SELECT c.split, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS rows,
  CAST(coalesce(sum(p.n), 0) // 1440 AS BIGINT) AS whole_days,
  coalesce(list(c.day ORDER BY c.day) FILTER (WHERE p.n IS NULL), []) AS missing_days
FROM configured c LEFT JOIN per_day p ON c.day = p.day
GROUP BY c.split"""

COLD_START_COST_BY_MEMORY_SQL = f"""WITH {KEPT_LINES_CTE},
per_fn AS (
  SELECT funcName, count(requestID) AS total, CAST(sum(is_cold) AS BIGINT) AS cold,
    coalesce(sum(CASE WHEN is_cold = 1 THEN cost END), 0.0) AS deploy_seconds
  FROM typed GROUP BY funcName
),
j AS (
  SELECT p.*, c.memoryMB,
    CASE WHEN c.runtime IS NULL OR trim(c.runtime) = '' THEN 'unknown' ELSE lower(trim(c.runtime)) END AS runtime
  FROM per_fn p LEFT JOIN func_catalog c ON p.funcName = c.funcName
)
SELECT runtime, CAST(memoryMB AS INTEGER) AS memoryMB, count(DISTINCT funcName) AS functions,
  sum(total) AS requests, sum(cold) AS cold,
  CASE WHEN sum(total) = 0 THEN NULL ELSE sum(cold) / sum(total) END AS cold_rate,
  sum(deploy_seconds) AS deploy_seconds,
  CASE WHEN sum(cold) = 0 THEN NULL ELSE sum(deploy_seconds) / sum(cold) END AS mean_deploy_seconds
FROM j GROUP BY runtime, memoryMB"""

# Gaps between a function's distinct arrival instants (day plus time within the day), one plain
# window over each whole function.
KEEPALIVE_GAP_ANALYSIS_SQL = f"""WITH {KEPT_LINES_CTE},
inst AS (
  SELECT funcName,
    CAST(day AS DOUBLE) * 86400 + (CASE WHEN t % 86400 < 0 THEN (t % 86400 + 86400) % 86400 ELSE t % 86400 END) AS instant,
    count(requestID) AS requests, CAST(sum(is_cold) AS BIGINT) AS cold
  FROM typed GROUP BY ALL
),
gaps AS (
  SELECT *, instant - lag(instant) OVER (PARTITION BY funcName ORDER BY instant) AS gap_sec FROM inst
),
j AS (SELECT g.*, c.keepAliveSec AS ka FROM gaps g LEFT JOIN func_catalog c ON g.funcName = c.funcName),
per_fn AS (
  SELECT funcName, any_value(ka) AS ka, sum(requests) AS requests, sum(cold) AS cold, count(*) AS instants,
    max(gap_sec) AS max_gap_sec,
    count(*) FILTER (WHERE gap_sec > ka) AS idle_gaps,
    coalesce(sum(cold) FILTER (WHERE gap_sec IS NULL), 0) AS cold_first,
    coalesce(sum(cold) FILTER (WHERE gap_sec > ka), 0) AS cold_after_idle,
    coalesce(sum(cold) FILTER (WHERE gap_sec <= ka), 0) AS cold_within_keepalive
  FROM j GROUP BY funcName
)
SELECT funcName, CAST(ka AS INTEGER) AS keepAliveSec, requests, cold, instants, max_gap_sec,
  CASE WHEN ka IS NULL THEN NULL ELSE idle_gaps END AS idle_gaps,
  cold_first,
  CASE WHEN ka IS NULL THEN NULL ELSE cold_after_idle END AS cold_after_idle,
  CASE WHEN ka IS NULL THEN NULL ELSE cold_within_keepalive END AS cold_within_keepalive,
  CASE WHEN ka IS NULL OR cold = 0 THEN NULL ELSE cold_after_idle / cold END AS avoidable_share
FROM per_fn"""

ERROR_RATE_BY_COLD_START_SQL = f"""WITH {KEPT_LINES_CTE},
f AS (
  SELECT funcName, day, requestID IS NOT NULL AS has_id, is_cold = 1 AS cold,
    NOT (errorMessage IS NULL OR errorMessage IN ('', 'NA', 'NaN', 'null')) AS failed
  FROM typed
),
g AS (
  SELECT funcName, CAST(day AS INTEGER) AS day,
    count(*) FILTER (WHERE has_id AND cold) AS cold_requests,
    count(*) FILTER (WHERE has_id AND cold AND failed) AS cold_errors,
    count(*) FILTER (WHERE has_id AND NOT cold) AS warm_requests,
    count(*) FILTER (WHERE has_id AND NOT cold AND failed) AS warm_errors
  FROM f GROUP BY funcName, day
)
SELECT funcName, day,
  cold_requests, cold_errors, CASE WHEN cold_requests = 0 THEN NULL ELSE cold_errors / cold_requests END AS cold_error_rate,
  warm_requests, warm_errors, CASE WHEN warm_requests = 0 THEN NULL ELSE warm_errors / warm_requests END AS warm_error_rate
FROM g"""

# A container is a (landing folder, podID) pair.
CONTAINER_LOAD_BY_FUNCTION_SQL = f"""WITH {KEPT_LINES_CTE},
pods AS (
  SELECT funcName, CAST(day AS INTEGER) AS day, regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS cluster,
    CASE WHEN podID IS NULL OR podID IN ('', 'NA', 'NaN', 'null') THEN NULL ELSE podID END AS pod,
    count(requestID) AS requests, CAST(sum(is_cold) AS BIGINT) AS cold, count(*) AS lines
  FROM typed GROUP BY ALL
)
SELECT funcName, day, count(pod) AS containers, sum(requests) AS requests, sum(cold) AS cold,
  CASE WHEN count(pod) = 0 THEN NULL ELSE (sum(requests) FILTER (WHERE pod IS NOT NULL)) / count(pod) END
    AS requests_per_container,
  max(requests) FILTER (WHERE pod IS NOT NULL) AS max_container_requests,
  CASE WHEN count(pod) = 0 THEN NULL ELSE (sum(cold) FILTER (WHERE pod IS NOT NULL)) / count(pod) END
    AS cold_per_container,
  coalesce(sum(lines) FILTER (WHERE pod IS NULL), 0) AS unplaced_lines
FROM pods GROUP BY funcName, day"""

COLD_RUNTIME_PENALTY_SQL = f"""WITH {KEPT_LINES_CTE},
g AS (
  SELECT funcName,
    count(*) FILTER (WHERE requestID IS NOT NULL AND is_cold = 1) AS cold_requests,
    count(*) FILTER (WHERE requestID IS NOT NULL AND is_cold = 0) AS warm_requests,
    avg(runtimeMs) FILTER (WHERE requestID IS NOT NULL AND is_cold = 1) AS mean_cold_runtime_ms,
    avg(runtimeMs) FILTER (WHERE requestID IS NOT NULL AND is_cold = 0) AS mean_warm_runtime_ms
  FROM typed GROUP BY funcName
)
SELECT *, mean_cold_runtime_ms - mean_warm_runtime_ms AS penalty_ms FROM g"""

# Runs of consecutive minutes with a cold rate above 0.25, per function and day.
HIGH_COLD_STREAKS_SQL = f"""WITH {KEPT_LINES_CTE}, {minutes_cte(('funcName',))},
high AS (
  SELECT funcName, day, minute, minute - row_number() OVER (PARTITION BY funcName, day ORDER BY minute) AS run
  FROM minutes WHERE cold_rate > 0.25
),
runs AS (SELECT funcName, day, run, min(minute) AS start, count(*) AS length FROM high GROUP BY ALL),
ranked AS (SELECT *, max(length) OVER (PARTITION BY funcName, day) AS longest FROM runs)
SELECT funcName, CAST(day AS INTEGER) AS day, count(*) AS streaks, sum(length) AS high_minutes,
  max(length) AS longest_streak, CAST(min(start) FILTER (WHERE length = longest) AS INTEGER) AS longest_start
FROM ranked GROUP BY funcName, day"""

# Arrivals starting a container under 1, 2, 5 and 10 times the configured keep-alive.
KEEPALIVE_WHAT_IF_SQL = f"""WITH {KEPT_LINES_CTE},
inst AS (
  SELECT funcName,
    CAST(day AS DOUBLE) * 86400 + (CASE WHEN t % 86400 < 0 THEN (t % 86400 + 86400) % 86400 ELSE t % 86400 END) AS instant,
    CAST(sum(is_cold) AS BIGINT) AS cold
  FROM typed GROUP BY ALL
),
gaps AS (
  SELECT *, instant - lag(instant) OVER (PARTITION BY funcName ORDER BY instant) AS gap_sec FROM inst
),
j AS (
  SELECT g.*, c.keepAliveSec AS ka, m.multiple
  FROM gaps g JOIN func_catalog c ON g.funcName = c.funcName
  CROSS JOIN (VALUES (1), (2), (5), (10)) AS m(multiple)
  WHERE c.keepAliveSec IS NOT NULL
)
SELECT funcName, CAST(any_value(ka) AS INTEGER) AS keepAliveSec, CAST(multiple AS INTEGER) AS multiple,
  CAST(any_value(ka) * multiple AS BIGINT) AS keepalive_sec, count(*) AS instants,
  count(*) FILTER (WHERE gap_sec IS NULL OR gap_sec > ka * multiple) AS idle_arrivals,
  coalesce(sum(cold) FILTER (WHERE gap_sec IS NULL OR gap_sec > ka * multiple), 0) AS cold_lines,
  (count(*) FILTER (WHERE gap_sec IS NULL OR gap_sec > ka * multiple)) / count(*) AS idle_share
FROM j GROUP BY funcName, multiple"""


# Islands of overlapping stretches per container; the peak counts the islands that hold each island's start.
IDLE_CONTAINER_COST_SQL = f"""WITH {KEPT_LINES_CTE},
stretches AS (
  SELECT t.funcName, regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS cluster, podID, s, s + r AS busy_e,
    s + r + c.keepAliveSec * 1000000 AS up_e
  FROM (SELECT *, day * 86400000000 + ((CAST(round(t * 1e6) AS BIGINT) % 86400000000) + 86400000000) % 86400000000 AS s,
          CASE WHEN runtimeMs IS NULL OR isnan(runtimeMs) OR runtimeMs < 0 THEN 0 ELSE CAST(round(runtimeMs * 1000) AS BIGINT) END AS r
        FROM typed WHERE podID IS NOT NULL) t
  JOIN func_catalog c ON t.funcName = c.funcName WHERE c.keepAliveSec IS NOT NULL
),
ends AS (
  SELECT funcName, cluster, podID, s, busy_e AS e, 'busy' AS kind FROM stretches
  UNION ALL SELECT funcName, cluster, podID, s, up_e, 'up' FROM stretches
),
marked AS (
  SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY kind, funcName, cluster, podID ORDER BY s, e
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
  FROM ends
),
islands AS (
  SELECT kind, funcName, cluster, podID, min(s) AS s, max(e) AS e
  FROM (SELECT *, sum(opens) OVER (PARTITION BY kind, funcName, cluster, podID ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS island
        FROM marked)
  GROUP BY kind, funcName, cluster, podID, island
),
peaks AS (
  SELECT funcName, max(n) AS peak_up FROM (
    SELECT a.funcName, a.s, count(DISTINCT (b.cluster, b.podID)) AS n
    FROM islands a JOIN islands b ON a.funcName = b.funcName AND b.s <= a.s AND a.s < b.e
    WHERE a.kind = 'up' AND b.kind = 'up' GROUP BY ALL)
  GROUP BY funcName
),
sums AS (
  SELECT funcName, count(DISTINCT (cluster, podID)) AS containers,
    sum(e - s) FILTER (WHERE kind = 'up') / 1e6 AS up_seconds, sum(e - s) FILTER (WHERE kind = 'busy') / 1e6 AS busy_seconds
  FROM islands GROUP BY funcName
)
SELECT s.*, (up_seconds - busy_seconds) * c.memoryMB / 1024 AS idle_gb_seconds, coalesce(peak_up, 0) AS peak_up
FROM sums s LEFT JOIN peaks USING (funcName) LEFT JOIN func_catalog c USING (funcName)"""
