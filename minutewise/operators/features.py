"""Feature and label columns over per-minute series.

Each (series key, day) is its own sequence ordered by minute. Frames count observed rows, not
clock minutes (gaps are never filled), and never cross a day or a series. Every window below
shares one partitioning, ``(*keys, day)``, and one ordering, ``minute``, so the whole table
compiles to a single shuffle and a single sort; a sequence holds at most 1,440 rows, so a busy
function spreads over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutewise.config import (
    ACCELERATION_LAG,
    FEATURE_COLUMNS,
    HORIZONS,
    LABEL_THRESHOLD,
    LAGS,
    ROLL_WIDTHS,
    TREND_LAGS,
)
from minutewise.functions.columns import eps_ratio

#: Rows that the widest rolling frame or the longest lag reaches over, the row itself included.
TRAILING_ROWS = max(*ROLL_WIDTHS, *(lag + 1 for lag in (*LAGS, ACCELERATION_LAG)))

MINUTE_COLUMNS = ("day", "minute", "total", "cold", "cold_rate")


def day_window(keys=()):
    """The ordered window of one series-day."""
    return Window.partitionBy(*keys, "day").orderBy("minute")


def calendar_columns() -> dict[str, Column]:
    """hour, is_business (09:00-17:59) and day_of_week ((day - 1) mod 7, non-negative)."""
    hour = F.floor(F.col("minute") / 60).cast("int")
    return {
        "hour": hour,
        "is_business": F.when(hour.between(9, 17), 1).otherwise(0).cast("int"),
        "day_of_week": F.pmod(F.col("day") - 1, F.lit(7)).cast("int"),
    }


def rolling_columns(keys=(), widths=ROLL_WIDTHS) -> dict[str, Column]:
    """Trailing mean and sample deviation of total, and mean of the cold count, per width.

    The frame is the row and up to w - 1 rows before it; a one-row frame has deviation 0.
    """
    w = day_window(keys)
    out = {}
    for width in widths:
        frame = w.rowsBetween(1 - width, 0)
        out[f"roll_mean_{width}"] = F.avg("total").over(frame)
        out[f"roll_std_{width}"] = F.coalesce(F.stddev_samp("total").over(frame), F.lit(0.0))
        out[f"roll_cold_{width}"] = F.avg("cold").over(frame)
    return out


def lag_columns(keys=(), lags=LAGS) -> dict[str, Column]:
    """total and cold k rows earlier in the same series-day, 0 when there is none."""
    w = day_window(keys)
    out = {}
    for k in lags:
        out[f"lag_total_{k}"] = F.lag("total", k, 0).over(w).cast("double")
        out[f"lag_cold_{k}"] = F.lag("cold", k, 0).over(w).cast("double")
    return out


def trend_columns(lags=TREND_LAGS) -> dict[str, Column]:
    """trend_k = total - lag_total_k (needs the lag columns)."""
    return {f"trend_{k}": F.col("total") - F.col(f"lag_total_{k}") for k in lags}


def day_mean_column(keys=()) -> Column:
    """Mean total over the whole series-day (an unordered frame: later rows count too)."""
    return F.avg("total").over(Window.partitionBy(*keys, "day"))


def normalized_columns(keys=(), acceleration_lag=ACCELERATION_LAG) -> dict[str, Column]:
    """total_norm, burst_ratio and cold_acceleration (needs roll_mean_60).

    total_norm divides by the whole day's mean, so it looks ahead within the day; it is kept
    because the sequence model is defined on it, but a backtest using it is optimistic.
    """
    w = day_window(keys)
    earlier = F.coalesce(F.lag("cold_rate", acceleration_lag).over(w), F.lit(0.0))
    return {
        "total_norm": eps_ratio("total", day_mean_column(keys)),
        "burst_ratio": eps_ratio("total", "roll_mean_60"),
        "cold_acceleration": F.col("cold_rate") - earlier,
    }


def label_columns(keys=(), horizons=HORIZONS, threshold=LABEL_THRESHOLD) -> dict[str, Column]:
    """Forward-looking labels; needs ``_pos``, the row number from 0 within the series-day.

    Row i of a day with n rows averages the non-null cold rates of rows max(i + 1, h) ..
    min(i + h, n - 1): the frame (i, i + h] with rows before position h masked out. The mean is
    rounded to 9 places so summation order cannot flip a tie, and must exceed the threshold.
    An empty or all-NULL frame gives 0.
    """
    w = day_window(keys)
    out = {}
    for name, h in horizons.items():
        masked = F.when(F.col("_pos") >= h, F.col("cold_rate"))
        mean = F.avg(masked).over(w.rowsBetween(1, h))
        out[name] = F.when(F.round(mean, 9) > threshold, 1).otherwise(0).cast("int")
    return out


def with_position(df: DataFrame, keys=(), name: str = "_pos") -> DataFrame:
    """Row number from 0 within each series-day, by minute."""
    return df.withColumn(name, (F.row_number().over(day_window(keys)) - 1).cast("int"))


def time_order(df: DataFrame, keys=(), name: str = "position") -> DataFrame:
    """Row number from 0 over each whole series, by day and minute.

    Days are numbered by themselves, and the rows of earlier days are added from a table with one row per
    series-day, so a long series is not sorted in one task.
    """
    keys = list(keys)
    earlier = Window.partitionBy("_series").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # A struct of the keys, so that rows with a null key are a series of their own.
    keyed = with_position(df, keys, "_pos").withColumn("_series", F.to_json(F.struct(F.lit(0).alias("_"), *keys)))
    days = keyed.groupBy("_series", "day").agg(F.count(F.lit(1)).alias("_rows"))
    before = days.select("_series", "day", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return keyed.join(before, ["_series", "day"]).select(*df.columns, (F.col("_before") + F.col("_pos")).alias(name))


def feature_frame(minutes: DataFrame, keys=(), widths=ROLL_WIDTHS, lags=LAGS,
                  horizons=HORIZONS, threshold=LABEL_THRESHOLD) -> DataFrame:
    """All feature and label columns on every minute row (rows with NULL cold_rate kept)."""
    keys = list(keys)
    df = with_position(minutes, keys)
    df = df.withColumns(calendar_columns())
    df = df.withColumns({**rolling_columns(keys, widths), **lag_columns(keys, lags)})
    df = df.withColumns(trend_columns())
    df = df.withColumns({**normalized_columns(keys), **label_columns(keys, horizons, threshold)})
    return df


def trailing_features(minutes: DataFrame, keys=()) -> DataFrame:
    """``minutes`` with the tabular features, which need only a row and the TRAILING_ROWS - 1 rows before it in its day."""
    keys = list(keys)
    df = minutes.withColumns({**calendar_columns(), **rolling_columns(keys), **lag_columns(keys)}).withColumns(trend_columns())
    relative = normalized_columns(keys)
    return df.withColumns({name: relative[name] for name in ("burst_ratio", "cold_acceleration")})


def build_feature_table(minutes: DataFrame, keys=()) -> DataFrame:
    """The 33-column feature and label table (plus keys), incomplete rows dropped last.

    All windows see every row of the day; only then are rows with a NULL cold_rate dropped.
    """
    keys = list(keys)
    df = feature_frame(minutes, keys).filter(F.col("cold_rate").isNotNull())
    return df.select(*keys, *MINUTE_COLUMNS, *FEATURE_COLUMNS)


def rolling_features(minutes: DataFrame, keys=()) -> DataFrame:
    keys = list(keys)
    cols = rolling_columns(keys)
    return minutes.select(*keys, "day", "minute", *[c.alias(n) for n, c in cols.items()])


def lag_trend_features(minutes: DataFrame, keys=()) -> DataFrame:
    keys = list(keys)
    df = minutes.withColumns(lag_columns(keys)).withColumns(trend_columns())
    names = [n for k in LAGS for n in (f"lag_total_{k}", f"lag_cold_{k}")]
    return df.select(*keys, "day", "minute", *names, *[f"trend_{k}" for k in TREND_LAGS])


def day_normalized_volume(minutes: DataFrame, keys=()) -> DataFrame:
    keys = list(keys)
    return minutes.select(*keys, "day", "minute", eps_ratio("total", day_mean_column(keys)).alias("total_norm"))


def burst_and_acceleration(minutes: DataFrame, keys=()) -> DataFrame:
    keys = list(keys)
    df = minutes.withColumn("roll_mean_60", F.avg("total").over(day_window(keys).rowsBetween(-59, 0)))
    cols = normalized_columns(keys)
    return df.select(*keys, "day", "minute", cols["burst_ratio"].alias("burst_ratio"),
                     cols["cold_acceleration"].alias("cold_acceleration"))


def horizon_labels(minutes: DataFrame, keys=()) -> DataFrame:
    keys = list(keys)
    df = with_position(minutes, keys).withColumns(label_columns(keys))
    return df.select(*keys, "day", "minute", *HORIZONS.keys())
