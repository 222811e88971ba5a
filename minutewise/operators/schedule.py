"""Windows in which functions are to be kept warm, made from the minutes that forecasts ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutewise.config import DECISION_THRESHOLD

MINUTES_PER_DAY = 1440
#: A forecast covers this many clock minutes after its own.
AHEAD = 5


def warming_windows(scored: DataFrame, key: str = "funcName", prob: str = "prob", threshold: float = DECISION_THRESHOLD,
                    ahead: int = AHEAD) -> DataFrame:
    """(key, first, minutes, triggers): the stretches of minutes that rows with ``prob`` at the threshold ask for.

    ``first`` counts minutes from the start of day 0, so windows run on across midnight. Windows of a function never
    overlap or touch. A function has at most one asking row a minute, so even a year of one is a small group.
    """
    asked = scored.where(F.col(prob) >= threshold).select(
        key, (F.col("day").cast("bigint") * MINUTES_PER_DAY + F.col("minute")).alias("at"))
    in_time = Window.partitionBy(key).orderBy("at")
    opens = F.coalesce(F.col("at") - F.lag("at").over(in_time) > ahead, F.lit(True)).cast("int")
    numbered = asked.select(key, "at", opens.alias("opens")).select(
        key, "at", F.sum("opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("window"))
    return numbered.groupBy(key, "window").agg(
        (F.min("at") + 1).alias("first"), (F.max("at") - F.min("at") + ahead).alias("minutes"),
        F.count(F.lit(1)).alias("triggers")).drop("window")


def warming_schedule(windows: DataFrame, minutes: DataFrame, catalog: DataFrame, key: str = "funcName") -> DataFrame:
    """Each window with the traffic that it meets and the memory that it takes.

    Windows are joined to the traffic minute by minute, on equal keys, so the work grows with the minutes asked for
    and not with pairs of windows and traffic rows.
    """
    covered = windows.select(key, "first", F.explode(F.sequence("first", F.col("first") + F.col("minutes") - 1)).alias("at"))
    traffic = minutes.select(key, (F.col("day").cast("bigint") * MINUTES_PER_DAY + F.col("minute")).alias("at"), "total", "cold")
    met = covered.join(traffic, [key, "at"]).groupBy(key, "first").agg(
        F.sum("total").alias("requests"), F.sum("cold").alias("cold"))
    memory = catalog.select(key, "memoryMB").dropDuplicates([key])
    return windows.join(met, [key, "first"], "left").join(memory, key, "left").select(
        key, F.floor(F.col("first") / MINUTES_PER_DAY).cast("int").alias("day"),
        F.pmod("first", F.lit(MINUTES_PER_DAY)).cast("int").alias("minute"), "minutes", "triggers",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"), F.coalesce("cold", F.lit(0)).cast("bigint").alias("cold"),
        (F.col("minutes") * 60 * F.col("memoryMB") / 1024).alias("gb_seconds"))
