"""Features as a live forecaster would have seen them, from the lines that had landed by the time of each decision.

A minute's counts grow while its lines land, so every decision sees another version of the minutes before it. Lines are
folded to counts per minute and per first decision that knows them. A function's day then holds at most 1,440 minutes
and decisions however many requests it had. Days don't depend on each other, so many are worked out together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutewise.config import ACCELERATION_LAG, EPSILON, FEATURE_COLUMNS, HORIZONS, LAGS, ROLL_WIDTHS, SECONDS_PER_DAY, TREND_LAGS
from minutewise.functions.columns import day_from_file_name, ratio, seconds_since_trace_start
from minutewise.operators.features import MINUTE_COLUMNS, calendar_columns, horizon_labels
from minutewise.operators.rollup import counts, fold_kept_files, summed
from minutewise.session import fresh_path, write_table

MINUTES_PER_DAY = SECONDS_PER_DAY // 60
#: Decisions worked out at once if their day has a row for every minute; more of shorter days.
DECISIONS_AT_ONCE = 256
#: About how many counts one call works on. Most function-days have few, and a call for each would cost more than its work.
ROWS_AT_ONCE = 10_000

SEEN_COLUMNS = (
    *(f"roll_{kind}_{w}" for w in ROLL_WIDTHS for kind in ("mean", "std", "cold")),
    *(f"lag_{kind}_{k}" for k in LAGS for kind in ("total", "cold")),
    *(f"trend_{k}" for k in TREND_LAGS), "total_norm", "burst_ratio", "cold_acceleration",
)


def features_at(decisions: np.ndarray, minutes: np.ndarray, total: np.ndarray, cold: np.ndarray, landed: np.ndarray) -> pd.DataFrame:
    """Features of the minutes ``decisions``, one row each.

    ``minutes``, ``total``, ``cold`` and ``landed`` (whether the minute is a row yet) have a row per decision and a
    column per minute of its day.
    """
    trailing = landed & (minutes <= decisions[:, None])
    # How many rows back each minute lies from the decision's own.
    back = trailing.sum(1, keepdims=True) - trailing.cumsum(1)

    def lagged(values: np.ndarray, rows: int) -> np.ndarray:
        return np.where(trailing & (back == rows), values, 0.0).sum(1)

    own_total, own_cold = lagged(total, 0), lagged(cold, 0)
    out = {"minute": decisions, "total": own_total.astype("int64"), "cold": own_cold.astype("int64")}
    for width in ROLL_WIDTHS:
        frame = trailing & (back < width)
        rows = np.maximum(frame.sum(1), 1)
        mean = np.where(frame, total, 0.0).sum(1) / rows
        squares = np.where(frame, (total - mean[:, None]) ** 2, 0.0).sum(1)
        out |= {f"roll_mean_{width}": mean, f"roll_std_{width}": np.sqrt(squares / np.maximum(rows - 1, 1)),
                f"roll_cold_{width}": np.where(frame, cold, 0.0).sum(1) / rows}
    for k in LAGS:
        out |= {f"lag_total_{k}": lagged(total, k), f"lag_cold_{k}": lagged(cold, k)}
    out |= {f"trend_{k}": own_total - out[f"lag_total_{k}"] for k in TREND_LAGS}
    rate = np.divide(cold, total, out=np.zeros_like(cold), where=total > 0)
    day_mean = np.where(landed, total, 0.0).sum(1) / np.maximum(landed.sum(1), 1)
    out |= {"total_norm": own_total / (day_mean + EPSILON), "burst_ratio": own_total / (out["roll_mean_60"] + EPSILON),
            "cold_acceleration": lagged(rate, 0) - lagged(rate, ACCELERATION_LAG)}
    # A minute of which nothing, or no request ID, has landed has no cold rate, so it gives no row.
    own_landed = (trailing & (minutes == decisions[:, None])).any(1)
    return pd.DataFrame(out)[own_landed & (own_total > 0)]


def features_of_days(versions: pd.DataFrame) -> pd.DataFrame:
    """Features at every decision of some function-days, from counts per (series, minute, first decision that knows them).

    ``series`` numbers the function-days; each row of the result has its own.
    """
    versions = versions.sort_values(["series", "minute"])
    series, minute, known, total, cold = (versions[c].to_numpy() for c in ("series", "minute", "known", "total", "cold"))
    new_day = np.diff(series, prepend=-1) != 0
    new_minute = new_day | (np.diff(minute, prepend=-1) != 0)
    day = new_day.cumsum() - 1
    # Each minute's place among those of its function-day.
    column = new_minute.cumsum()
    column -= column[new_day][day]
    numbers, sizes = series[new_day], np.bincount(day[new_minute])

    cells = DECISIONS_AT_ONCE * MINUTES_PER_DAY
    by_size = np.argsort(sizes, kind="stable")
    parts, start = [], 0
    while start < len(by_size):
        # Days with about as many minutes are stacked, so that little is padding.
        longest = sizes[by_size[start]] * 5 // 4 + 4
        end = np.searchsorted(sizes[by_size], longest, side="right")
        days = by_size[start:min(end, start + max(1, cells // longest ** 2))]
        start += len(days)
        width = sizes[days[-1]]
        layer_of = np.full(len(sizes), -1)
        layer_of[days] = np.arange(len(days))
        own = np.flatnonzero(layer_of[day] >= 0)
        layer = layer_of[day[own]]
        minutes = np.full((len(days), width), MINUTES_PER_DAY)
        minutes[layer, column[own]] = minute[own]

        # Counts go to the first decision that knows them, and are then carried on to all later ones.
        offset = np.arange(len(days)) * (MINUTES_PER_DAY + 1)
        first = np.searchsorted((minutes + offset[:, None]).ravel(), known[own] + offset[layer]) - layer * width
        own, layer, first = (x[first < sizes[days[layer]]] for x in (own, layer, first))
        seen = np.zeros((3, len(days), width, width))
        for counted, values in zip(seen, (total[own], cold[own], 1)):
            np.add.at(counted, (layer, first, column[own]), values)
        seen = seen.cumsum(2, out=seen).reshape(3, -1, width)

        decisions = np.flatnonzero(minutes.ravel() < MINUTES_PER_DAY)
        for rows in np.split(decisions, range(max(1, cells // width), len(decisions), max(1, cells // width))):
            of_day = rows // width
            part = features_at(minutes.ravel()[rows], minutes[of_day], seen[0, rows], seen[1, rows], seen[2, rows] > 0)
            parts.append(part.assign(series=numbers[days[of_day[part.index]]]))
    return pd.concat(parts, ignore_index=True)


def features_as_known(landed: DataFrame, key: str = "funcName", delay_seconds: int = 60) -> DataFrame:
    """The feature table of every function, each row from the lines landed ``delay_seconds`` after its minute ended.

    Labels come from the complete trace, and so does the verdict on each file. A minute of which nothing had landed by
    then has no row and is none for later frames and lags; a late line counts in the later decisions of its day.
    """
    since_midnight = seconds_since_trace_start("landed_at") - day_from_file_name("source_file").cast("bigint") * SECONDS_PER_DAY
    first_decision = F.ceil((since_midnight - delay_seconds) / 60) - 1
    known = F.coalesce(F.least(F.greatest(first_decision, F.lit(0)), F.lit(MINUTES_PER_DAY)), F.lit(MINUTES_PER_DAY)).cast("int")
    folds = fold_kept_files(landed.withColumn("known", known), [key, "minute", "known"], counts(()))
    versions = write_table(
        folds.groupBy(key, F.col("day").cast("int").alias("day"), "minute", "known").agg(*summed("total", "cold")),
        fresh_path(landed.sparkSession, "minute-versions"))

    key_type = versions.schema[key].dataType.simpleString()
    schema = f"`{key}` {key_type}, day int, minute int, total bigint, cold bigint, " + ", ".join(f"{c} double" for c in SEEN_COLUMNS)
    names = [key, "day", "minute", "total", "cold", *SEEN_COLUMNS]

    def seen(rows: pd.DataFrame) -> pd.DataFrame:
        rows["series"] = rows.groupby([key, "day"], dropna=False, sort=False).ngroup()
        days = rows.drop_duplicates("series").set_index("series")[[key, "day"]]
        return features_of_days(rows).join(days, "series")[names]

    in_time = versions.where(F.col("known") < MINUTES_PER_DAY)
    part = F.pmod(F.xxhash64(key, "day"), F.lit(1 + versions.count() // ROWS_AT_ONCE))
    features = in_time.groupBy(part.alias("part")).applyInPandas(seen, schema)
    complete = versions.groupBy(key, "day", "minute").agg(*summed("total", "cold")).withColumn("cold_rate", ratio("cold", "total"))
    labels = horizon_labels(complete, (key,)).withColumnRenamed(key, "_key")
    same = F.col(key).eqNullSafe(F.col("_key")) & (features["day"] == labels["day"]) & (features["minute"] == labels["minute"])
    joined = features.join(labels, same).select(features["*"], *HORIZONS)
    return joined.withColumns({**calendar_columns(), "cold_rate": ratio("cold", "total")}).select(key, *MINUTE_COLUMNS, *FEATURE_COLUMNS)
