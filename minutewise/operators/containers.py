"""What kept-alive containers cost: time up, time busy, and how many are up at once.

A container is busy while it runs a request and stays up for the function's keep-alive after each. Its stretches
overlap, so only what reaches beyond all earlier stretches adds to its time. Both that and the count of
containers up at once are running values along time. Each is worked out within slots of time, with what
earlier slots leave carried over from a small table, so neither a busy container nor a busy function is one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutewise.config import BROADCAST_ROW_LIMIT, SECONDS_PER_DAY
from minutewise.functions.columns import folder_name
from minutewise.session import bounded_broadcast, fresh_path, write_table
from minutewise.sources.trace import kept_lines, typed_lines

SLOT_SECONDS = 3600


def microseconds(seconds: Column) -> Column:
    return F.round(seconds * 1_000_000).cast("bigint")


def start_instant() -> Column:
    """When a typed line starts, in microseconds since the trace start: its file's day plus its time within the day."""
    day = SECONDS_PER_DAY * 1_000_000
    return F.col("day").cast("bigint") * day + F.pmod(microseconds(F.col("time_s")), F.lit(day))


def busy_time() -> Column:
    """How long a line keeps its container busy, in microseconds; 0 for a missing or negative execution time."""
    runtime = F.when(F.isnan("runtimeMs") | (F.col("runtimeMs") < 0), 0.0).otherwise(F.coalesce("runtimeMs", F.lit(0.0)))
    return microseconds(runtime / 1000)


def container_stretches(landed: DataFrame, catalog: DataFrame, key: str = "funcName",
                        max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """(key, cluster, podID, start, busy_until, up_until) in microseconds, once for all requests that start together.

    Lines without a container, or without a keep-alive in the catalog, are left out.
    """
    settings = catalog.where("keepAliveSec IS NOT NULL").select(key, "keepAliveSec").dropDuplicates([key])
    lines = typed_lines(kept_lines(landed)).where("podID IS NOT NULL").join(
        bounded_broadcast(settings, max_broadcast_rows), key)
    starts = lines.select(key, folder_name("source_file").alias("cluster"), "podID", "keepAliveSec",
                          start_instant().alias("start"), busy_time().alias("busy"))
    together = starts.groupBy(key, "cluster", "podID", "start", "keepAliveSec").agg(F.max("busy").alias("busy"))
    busy_until = F.col("start") + F.col("busy")
    return together.select(key, "cluster", "podID", "start", busy_until.alias("busy_until"),
                           (busy_until + F.col("keepAliveSec").cast("bigint") * 1_000_000).alias("up_until"))


def added_time(stretches: DataFrame, keys, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Each stretch with ``busy_from`` and ``up_from``: where it first reaches beyond its container's earlier ones.

    The parts from there to its ends never overlap, and together cover the same time as all stretches.
    """
    keys = list(keys)
    slotted = write_table(stretches.withColumn("slot", F.floor(F.col("start") / (slot_seconds * 1_000_000))),
                          fresh_path(stretches.sparkSession, "stretches"))
    earlier_slots = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slotted.groupBy(*keys, "slot").agg(
        F.max("busy_until").alias("busy"), F.max("up_until").alias("up")).select(
        *keys, "slot", F.max("busy").over(earlier_slots).alias("busy_before"), F.max("up").over(earlier_slots).alias("up_before"))
    earlier = Window.partitionBy(*keys, "slot").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    joined = slotted.join(carried, [*keys, "slot"])
    return joined.select(
        *stretches.columns,
        F.greatest("start", "busy_before", F.max("busy_until").over(earlier)).alias("busy_from"),
        F.greatest("start", "up_before", F.max("up_until").over(earlier)).alias("up_from"))


def most_at_once(parts: DataFrame, key: str, start: str, end: str, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """(key, peak_up): the most of ``parts`` that last at one instant; ends are exclusive."""
    changes = parts.where(F.col(end) > F.col(start)).select(key, F.inline(F.array(
        F.struct(F.col(start).alias("instant"), F.lit(1).alias("change")),
        F.struct(F.col(end).alias("instant"), F.lit(-1).alias("change")))))
    changes = changes.groupBy(key, F.floor(F.col("instant") / (slot_seconds * 1_000_000)).alias("slot"), "instant").agg(
        F.sum("change").alias("change"))
    changes = write_table(changes, fresh_path(parts.sparkSession, "changes"))
    before = Window.partitionBy(key).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy(key, "slot").agg(F.sum("change").alias("change")).select(
        key, "slot", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    so_far = Window.partitionBy(key, "slot").orderBy("instant").rowsBetween(Window.unboundedPreceding, 0)
    counts = changes.join(carried, [key, "slot"]).select(key, (F.col("carried") + F.sum("change").over(so_far)).alias("up"))
    return counts.groupBy(key).agg(F.max("up").alias("peak_up"))


def idle_container_cost(landed: DataFrame, catalog: DataFrame, key: str = "funcName",
                        slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Per function: containers, seconds up and busy summed over them, idle memory, and most containers up at once.

    ``idle_gb_seconds`` is null where the catalog has no memory size. ``slot_seconds`` changes task sizes only.
    """
    container = (key, "cluster", "podID")
    parts = write_table(added_time(container_stretches(landed, catalog, key), container, slot_seconds),
                        fresh_path(landed.sparkSession, "container-time"))

    def seconds(start: str, end: str) -> Column:
        return F.sum(F.greatest(F.col(end) - F.col(start), F.lit(0))) / 1e6

    per_container = parts.groupBy(*container).agg(
        seconds("up_from", "up_until").alias("up"), seconds("busy_from", "busy_until").alias("busy"))
    per_function = per_container.groupBy(key).agg(
        F.count(F.lit(1)).alias("containers"), F.sum("up").alias("up_seconds"), F.sum("busy").alias("busy_seconds"))
    peaks = most_at_once(parts, key, "up_from", "up_until", slot_seconds)
    memory = catalog.select(key, "memoryMB").dropDuplicates([key])
    idle = (F.col("up_seconds") - F.col("busy_seconds")) * F.col("memoryMB") / 1024
    return per_function.join(peaks, key, "left").join(memory, key, "left").select(
        key, "containers", "up_seconds", "busy_seconds", idle.alias("idle_gb_seconds"),
        F.coalesce("peak_up", F.lit(0)).cast("bigint").alias("peak_up"))
