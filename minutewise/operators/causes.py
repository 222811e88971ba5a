"""Why each cold start happened, told from the containers that earlier requests left behind.

A container takes a new request only while it is up and idle. Whether one was up, and whether one was idle, at the
instant of a cold start are both questions to a running maximum along time: the latest end of all stretches that
began before. Each maximum is worked out within slots of time, with what earlier slots leave carried over from a
small table, so neither a busy container nor a busy function is one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutewise.config import BROADCAST_ROW_LIMIT
from minutewise.functions.columns import folder_name, ratio
from minutewise.operators.containers import SLOT_SECONDS, busy_time, start_instant
from minutewise.session import bounded_broadcast, fresh_path, write_table
from minutewise.sources.trace import kept_lines, typed_lines


def _slot(instant: str | Column, slot_seconds: int) -> Column:
    return F.floor((F.col(instant) if isinstance(instant, str) else instant) / (slot_seconds * 1_000_000))


def idle_stretches(starts: DataFrame, container) -> DataFrame:
    """``starts`` with ``idle_from`` and ``idle_until``: when the container waits between a start and its next one.

    Needs start, busy_until, keep_alive (all in microseconds) and the start's ``slot``. ``idle_until`` is
    exclusive but for the next start itself, which still finds the container idle. A stretch may be empty.
    """
    container = list(container)
    slots = Window.partitionBy(*container).orderBy("slot")
    around = starts.groupBy(*container, "slot").agg(F.max("busy_until").alias("busy"), F.min("start").alias("first")).select(
        *container, "slot", F.max("busy").over(slots.rowsBetween(Window.unboundedPreceding, -1)).alias("busy_before"),
        F.lead("first").over(slots).alias("first_after"))
    in_slot = Window.partitionBy(*container, "slot").orderBy("start")
    free = F.greatest("busy_before", F.max("busy_until").over(in_slot.rowsBetween(Window.unboundedPreceding, 0)))
    following = F.coalesce(F.lead("start").over(in_slot), "first_after")
    return starts.join(around, [*container, "slot"]).select(
        *starts.columns, F.greatest(free, F.col("start") + 1).alias("idle_from"),
        F.least(free + F.col("keep_alive"), following + 1).alias("idle_until"))


def cold_start_causes(landed: DataFrame, catalog: DataFrame, key: str = "funcName", slot_seconds: int = SLOT_SECONDS,
                      max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Per function and cause: its cold starts and their share of all the function's cold starts.

    Only lines of the same landing folder and function that start before the cold start count. The causes are
    ``unknown`` (no keep-alive in the catalog), ``first`` (no earlier line), ``expired`` (no container is up),
    ``scale_out`` (all that are up are busy) and ``evicted`` (one should have been idle). Repeated lines count each
    time; lines without a container share one. ``slot_seconds`` changes task sizes only.
    """
    spark = landed.sparkSession
    settings = catalog.where("keepAliveSec IS NOT NULL").dropDuplicates([key]).select(
        key, (F.col("keepAliveSec").cast("bigint") * 1_000_000).alias("keep_alive"))
    lines = typed_lines(kept_lines(landed)).join(bounded_broadcast(settings, max_broadcast_rows), key, "left")
    series, container = (key, "cluster"), (key, "cluster", "container")
    starts = lines.select(
        key, "keep_alive", "is_cold", folder_name("source_file").alias("cluster"), start_instant().alias("start"),
        F.coalesce(F.concat(F.lit("pod "), "podID"), F.lit("none")).alias("container"), busy_time().alias("busy"),
    ).groupBy(*container, "keep_alive", "start").agg(F.max("busy").alias("busy"), F.sum("is_cold").alias("cold"))
    starts = write_table(starts.select("*", (F.col("start") + F.col("busy")).alias("busy_until"),
                                       _slot("start", slot_seconds).alias("slot")), fresh_path(spark, "starts"))

    nothing = F.lit(None).cast("bigint")

    def event(instant: Column, up_until: Column = nothing, idle_until: Column = nothing, cold: Column = F.lit(0)) -> Column:
        return F.struct(instant.alias("instant"), up_until.alias("up_until"), idle_until.alias("idle_until"),
                        cold.cast("bigint").alias("cold"))

    # A line counts for what starts after it, so its container is up from the next microsecond on.
    events = idle_stretches(starts.where("keep_alive IS NOT NULL"), container).select(*series, F.inline(F.array(
        event(F.col("start") + 1, up_until=F.col("busy_until") + F.col("keep_alive")),
        event(F.col("idle_from"), idle_until=F.col("idle_until")),
        event(F.col("start"), cold=F.col("cold")))))
    latest = [F.max(c).alias(c) for c in ("up_until", "idle_until")]
    events = events.where("up_until IS NOT NULL OR idle_until > instant OR cold > 0").groupBy(
        *series, _slot("instant", slot_seconds).alias("slot"), "instant").agg(*latest, F.sum("cold").alias("cold"))
    events = write_table(events, fresh_path(spark, "container-events"))
    earlier_slots = Window.partitionBy(*series).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(*series, "slot").agg(*latest).select(
        *series, "slot", F.max("up_until").over(earlier_slots).alias("up_before"),
        F.max("idle_until").over(earlier_slots).alias("idle_before"))
    so_far = Window.partitionBy(*series, "slot").orderBy("instant").rowsBetween(Window.unboundedPreceding, 0)
    seen = events.join(carried, [*series, "slot"]).select(
        key, "instant", "cold", F.greatest("up_before", F.max("up_until").over(so_far)).alias("up"),
        F.greatest("idle_before", F.max("idle_until").over(so_far)).alias("idle"))
    cause = (F.when(F.col("up").isNull(), "first").when(F.col("up") <= F.col("instant"), "expired")
             .when(F.col("idle") > F.col("instant"), "evicted").otherwise("scale_out"))
    explained = seen.where("cold > 0").select(key, cause.alias("cause"), "cold").unionByName(
        starts.where("keep_alive IS NULL AND cold > 0").select(key, F.lit("unknown").alias("cause"), "cold"))
    counted = explained.groupBy(key, "cause").agg(F.sum("cold").alias("cold_starts"))
    return counted.select(key, "cause", "cold_starts",
                          ratio("cold_starts", F.sum("cold_starts").over(Window.partitionBy(key))).alias("share"))
