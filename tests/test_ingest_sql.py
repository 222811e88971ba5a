"""The ingest, rollup and feature jobs against their reference SQL, on regular and odd tables."""

import pytest

from minutewise.plans import ingest as q
from minutewise.plans import ingest_sql as sql
from minutewise.plans.modeling_sql import FEATURE_DRIFT_SQL
from minutewise.sources.trace import NoTraceFileKept
from oracle import assert_same

CASES = {
    "trace_file_report": (q.trace_file_report, sql.TRACE_FILE_REPORT_SQL),
    "typed_trace": (q.typed_trace, sql.TYPED_TRACE_SQL),
    "ingest_trace_minutes": (q.ingest_trace_minutes, sql.INGEST_TRACE_MINUTES_SQL),
    "minute_rollup_by_function": (q.minute_rollup_by_function, sql.MINUTE_ROLLUP_BY_FUNCTION_SQL),
    "minute_rollup_by_cluster": (q.minute_rollup_by_cluster, sql.MINUTE_ROLLUP_BY_CLUSTER_SQL),
    "trace_overview": (q.trace_overview, sql.TRACE_OVERVIEW_SQL),
    "daily_cold_rate": (q.daily_cold_rate, sql.DAILY_COLD_RATE_SQL),
    "hourly_cold_profile": (q.hourly_cold_profile, sql.HOURLY_COLD_PROFILE_SQL),
    "cold_rate_timeline": (q.cold_rate_timeline, sql.COLD_RATE_TIMELINE_SQL),
    "tenant_daily_cold_rate": (q.tenant_daily_cold_rate, sql.TENANT_DAILY_COLD_RATE_SQL),
    "function_overview": (q.function_overview, sql.FUNCTION_OVERVIEW_SQL),
    "daily_cold_rate_by_function": (q.daily_cold_rate_by_function, sql.DAILY_COLD_RATE_BY_FUNCTION_SQL),
    "hourly_profile_by_function": (q.hourly_profile_by_function, sql.HOURLY_PROFILE_BY_FUNCTION_SQL),
    "top_cold_functions": (q.top_cold_functions, sql.TOP_COLD_FUNCTIONS_SQL),
    "cold_rate_by_runtime": (q.cold_rate_by_runtime, sql.COLD_RATE_BY_RUNTIME_SQL),
    "orphan_functions": (q.orphan_functions, sql.ORPHAN_FUNCTIONS_SQL),
    "cold_start_cost_by_memory": (q.cold_start_cost_by_memory, sql.COLD_START_COST_BY_MEMORY_SQL),
    "keepalive_gap_analysis": (q.keepalive_gap_analysis, sql.KEEPALIVE_GAP_ANALYSIS_SQL),
    "error_rate_by_cold_start": (q.error_rate_by_cold_start, sql.ERROR_RATE_BY_COLD_START_SQL),
    "container_load_by_function": (q.container_load_by_function, sql.CONTAINER_LOAD_BY_FUNCTION_SQL),
    "cold_runtime_penalty": (q.cold_runtime_penalty, sql.COLD_RUNTIME_PENALTY_SQL),
    "high_cold_streaks": (q.high_cold_streaks, sql.HIGH_COLD_STREAKS_SQL),
    "keepalive_what_if": (q.keepalive_what_if, sql.KEEPALIVE_WHAT_IF_SQL),
    "idle_container_cost": (q.idle_container_cost, sql.IDLE_CONTAINER_COST_SQL),
    "feature_drift": (q.feature_drift, FEATURE_DRIFT_SQL),
    "rolling_features": (q.rolling_features, sql.ROLLING_FEATURES_SQL),
    "lag_trend_features": (q.lag_trend_features, sql.LAG_TREND_FEATURES_SQL),
    "day_normalized_volume": (q.day_normalized_volume, sql.DAY_NORMALIZED_VOLUME_SQL),
    "burst_and_acceleration": (q.burst_and_acceleration, sql.BURST_AND_ACCELERATION_SQL),
    "horizon_labels": (q.horizon_labels, sql.HORIZON_LABELS_SQL),
    "build_feature_table": (q.build_feature_table, sql.BUILD_FEATURE_TABLE_SQL),
    "feature_table_by_function": (q.feature_table_by_function, sql.FEATURE_TABLE_BY_FUNCTION_SQL),
    "hourly_high_cold_risk": (q.hourly_high_cold_risk, sql.HOURLY_HIGH_COLD_RISK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    fn, text = CASES[name]
    assert_same(fn(spark, sf001), sf001, text)


def test_report_matches_sql_on_odd_rows(spark, odd_dir):
    assert_same(q.trace_file_report(spark, odd_dir), odd_dir, sql.TRACE_FILE_REPORT_SQL)


@pytest.mark.parametrize("name", ["ingest_trace_minutes", "feature_table_by_function", "tenant_daily_cold_rate"])
def test_no_kept_file_is_an_error(spark, odd_dir, name):
    # In the odd tables every file has a missing time somewhere, so every file is rejected.
    with pytest.raises(NoTraceFileKept):
        CASES[name][0](spark, odd_dir)
