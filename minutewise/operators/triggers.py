"""Which function's requests announce another function's cold starts.

Whether a start has a partner within the minute before or after it depends only on the partner's first and last start
in two neighbouring slots. So starts meet one row per function and slot, never each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutewise.functions.columns import ratio
from minutewise.operators.containers import start_instant
from minutewise.session import fresh_path, write_table
from minutewise.sources.trace import kept_lines, typed_lines


def warming_triggers(landed: DataFrame, key: str = "funcName", tenant: str = "userID", within_seconds: int = 60) -> DataFrame:
    """Per tenant and function: the other function of the tenant that best announces its cold starts.

    A start announces a cold start that follows it by at most ``within_seconds``. Lines that start together are one
    start. ``recall`` is the share of the function's cold starts that are announced, ``precision`` the share of the
    trigger's starts that announce one; the trigger has the highest harmonic mean of both (ties to the smaller name).
    Lines without a tenant and functions without an announced cold start are left out.
    """
    width = within_seconds * 1_000_000
    lines = typed_lines(kept_lines(landed)).where(F.col(tenant).isNotNull() & F.col(key).isNotNull())
    starts = lines.groupBy(F.col(tenant).alias("tenant"), F.col(key).alias("name"), start_instant().alias("start")).agg(
        (F.max("is_cold") == 1).alias("cold")).withColumn("slot", F.floor(F.col("start") / width))
    starts = write_table(starts, fresh_path(landed.sparkSession, "starts"))
    colds = starts.where("cold")

    def ends(rows: DataFrame, name: str, own: str, other: str, step: int) -> DataFrame:
        """Per function and slot: the ``own`` end of its starts there, and the ``other`` end of those ``step`` slots away."""
        none = F.lit(None).cast("bigint")
        per_slot = rows.groupBy("tenant", F.col("name").alias(name), "slot").agg(F.min("start").alias("first"), F.max("start").alias("last"))
        return per_slot.select("tenant", name, F.inline(F.array(
            F.struct(F.col("slot"), F.col(own).alias("here"), none.alias("beside")),
            F.struct((F.col("slot") - step).alias("slot"), none.alias("here"), F.col(other).alias("beside"))))).groupBy(
            "tenant", name, "slot").agg(F.max("here").alias("here"), F.max("beside").alias("beside"))

    pair = ["tenant", "name", "trigger"]
    announced = colds.join(ends(starts, "trigger", "first", "last", -1), ["tenant", "slot"]).where(
        (F.col("name") != F.col("trigger")) & ((F.col("here") < F.col("start")) | (F.col("beside") >= F.col("start") - width)))
    useful = starts.withColumnRenamed("name", "trigger").join(ends(colds, "name", "last", "first", 1), ["tenant", "slot"]).where(
        (F.col("name") != F.col("trigger")) & ((F.col("here") > F.col("start")) | (F.col("beside") <= F.col("start") + width)))
    totals = starts.groupBy("tenant", "name").agg(F.count(F.lit(1)).alias("starts"), F.count_if("cold").alias("cold_starts"))
    pairs = announced.groupBy(*pair).agg(F.count(F.lit(1)).alias("announced")).join(
        useful.groupBy(*pair).agg(F.count(F.lit(1)).alias("useful")), pair).join(
        totals.select("tenant", "name", "cold_starts"), ["tenant", "name"]).join(
        totals.select("tenant", F.col("name").alias("trigger"), "starts"), ["tenant", "trigger"])
    rated = pairs.withColumns({"precision": ratio("useful", "starts"), "recall": ratio("announced", "cold_starts")}).withColumn(
        "f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    columns = ("trigger", "cold_starts", "announced", "useful", "precision", "recall", "f1")
    best = rated.groupBy("tenant", "name").agg(F.min(F.struct((-F.round("f1", 9)).alias("order"), *columns)).alias("best"))
    return best.select(F.col("tenant").alias(tenant), F.col("name").alias(key), *[f"best.{c}" for c in columns])
