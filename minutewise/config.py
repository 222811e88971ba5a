"""Defaults shared by the jobs: trace conventions, feature lists, splits and policy settings.

Every operator takes these as keyword arguments; the values here are only defaults.
"""

from __future__ import annotations

from datetime import datetime

# Day 0 of the trace starts at this instant (UTC, no zone stored).
TRACE_START = datetime(2026, 3, 1, 0, 0, 0)
SECONDS_PER_DAY = 86400

# Text that the landing format uses for a missing value.
MISSING_TOKENS = ("", "NA", "NaN", "null")

# Columns a trace file header must name for the file to be usable.
REQUIRED_TRACE_COLUMNS = ("time", "requestID", "deployDependencyCost")

# Every column of the landed trace, in the order of the landing table.
LANDED_COLUMNS = (
    "source_file", "file_header", "time", "requestID", "funcName", "podID", "userID",
    "deployDependencyCost", "runtimeMs", "errorMessage", "landed_at",
)

# Rolling widths and lags, counted in observed minute rows.
ROLL_WIDTHS = (5, 15, 60)
LAGS = (1, 5, 15, 30)
TREND_LAGS = (5, 15)
ACCELERATION_LAG = 15
EPSILON = 1e-6

# Forward-looking labels: name -> horizon in rows; a mean cold rate above the threshold is 1.
HORIZONS = {"target_1min": 1, "target_5min": 5, "target_15min": 15}
LABEL_THRESHOLD = 0.25
PRIMARY_LABEL = "target_5min"

SEQUENCE_LENGTH = 30

# Day ranges of the three splits.
TRAIN_DAYS = tuple(range(0, 19))
VAL_DAYS = tuple(range(19, 25))
TEST_DAYS = tuple(range(25, 31))
SPLITS = (("train", TRAIN_DAYS), ("val", VAL_DAYS), ("test", TEST_DAYS))

# Tabular features of the forest, in model order.
TABULAR_FEATURES = (
    "hour", "is_business", "day_of_week",
    "roll_mean_5", "roll_std_5", "roll_cold_5",
    "roll_mean_15", "roll_std_15", "roll_cold_15",
    "roll_mean_60", "roll_std_60", "roll_cold_60",
    "lag_total_1", "lag_cold_1", "lag_total_5", "lag_cold_5",
    "lag_total_15", "lag_cold_15", "lag_total_30", "lag_cold_30",
    "trend_5", "trend_15", "burst_ratio", "cold_acceleration",
)

# Per-step features of the sequence model, in model order.
SEQUENCE_FEATURES = (
    "total_norm", "cold_rate", "roll_mean_5", "roll_cold_5",
    "roll_mean_15", "roll_cold_15", "trend_5",
)

# Columns of the feature table after the minute-series columns.
FEATURE_COLUMNS = (
    "hour", "is_business", "day_of_week",
    "roll_mean_5", "roll_std_5", "roll_cold_5",
    "roll_mean_15", "roll_std_15", "roll_cold_15",
    "roll_mean_60", "roll_std_60", "roll_cold_60",
    "lag_total_1", "lag_cold_1", "lag_total_5", "lag_cold_5",
    "lag_total_15", "lag_cold_15", "lag_total_30", "lag_cold_30",
    "trend_5", "trend_15", "total_norm", "burst_ratio", "cold_acceleration",
    "target_1min", "target_5min", "target_15min",
)

# Column order of the per-function feature table.
FUNCTION_FEATURE_COLUMNS = (
    "funcName", "day", "minute", "total", "cold", "cold_rate", "hour", "is_business", "day_of_week",
    "roll_mean_5", "roll_std_5", "roll_cold_5", "roll_mean_15", "roll_std_15", "roll_cold_15",
    "roll_mean_60", "roll_std_60", "roll_cold_60",
    "lag_total_1", "lag_cold_1", "lag_total_5", "lag_cold_5",
    "lag_total_15", "lag_cold_15", "lag_total_30", "lag_cold_30",
    "trend_5", "trend_15", "burst_ratio", "cold_acceleration", "total_norm",
    "target_1min", "target_5min", "target_15min",
)

DECISION_THRESHOLD = 0.5

# Warming strategy names as they appear in reports.
NO_WARMING = "No Warming (Baseline)"
FIXED_THRESHOLD = "Fixed Threshold (0.5)"
ADAPTIVE = "Adaptive (Proposed)"

# Header of the written policy summary CSV.

# Adaptive threshold controller defaults.
CONTROLLER = {
    "base_threshold": 0.5,
    "window": 30,
    "step": 0.03,
    "fp_limit": 0.25,
    "fn_limit": 0.25,
    "min_history": 10,
    "lower": 0.15,
    "upper": 0.85,
}

# Forest defaults.
FOREST = {"num_trees": 300, "max_depth": 8, "seed": 42, "features_per_split": "4"}

# Early stopping of sequence-model training.
PATIENCE = 20
SMOOTHING = 3
MAX_EPOCHS = 120

# Largest small table (rows) that a job broadcasts after counting it.
BROADCAST_ROW_LIMIT = 1_000_000
