"""Keep-alive times chosen for all functions together, within the idle memory they take today.

Each function trades cold starts against idle memory at one common price. As the price rises from 0, functions move
to shorter keep-alive times one by one; the lowest price at which all of them together fit the budget is the answer.
The prices at which a function moves follow from its own few choices, so the search is one running sum over prices.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutewise.config import BROADCAST_ROW_LIMIT, TEST_DAYS, TRAIN_DAYS
from minutewise.operators.containers import SLOT_SECONDS, start_instant
from minutewise.session import bounded_broadcast, fresh_path, write_table
from minutewise.sources.trace import kept_lines, typed_lines

#: Keep-alive times in seconds that every function may take besides its own.
CHOICES = (0, 60, 120, 300, 600, 900, 1800, 3600)
#: Ranges of prices that the running sum over prices is split into.
RANGES = 128
#: Memory is counted in whole megabyte-microseconds, so that sums are exact.
UNITS_PER_GB_SECOND = 1024 * 1_000_000


def gaps_between_starts(starts: DataFrame, keys, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """``starts`` (distinct) with ``gap``: the time since the previous start of the same ``keys``; first starts are left out."""
    keys = list(keys)
    slotted = write_table(starts.withColumn("slot", F.floor(F.col("start") / (slot_seconds * 1_000_000))),
                          fresh_path(starts.sparkSession, "starts"))
    last = slotted.groupBy(*keys, "slot").agg(F.max("start").alias("last")).select(
        *keys, "slot", F.lag("last").over(Window.partitionBy(*keys).orderBy("slot")).alias("last_before"))
    previous = F.coalesce(F.lag("start").over(Window.partitionBy(*keys, "slot").orderBy("start")), "last_before")
    return slotted.join(last, [*keys, "slot"]).select(*starts.columns, (F.col("start") - previous).alias("gap")).where(
        "gap IS NOT NULL")


def priced(options: str = "options"):
    """The options, each with the prices [from_price, to_price) at which it is the function's best.

    The best has the least cold starts + price * memory; ties go to less memory, then to the shorter time.
    """
    def with_prices(own):
        dearer = F.filter(options, lambda o: o["memory"] > own["memory"])
        cheaper = F.filter(options, lambda o: o["memory"] < own["memory"])
        from_price = F.array_max(F.transform(dearer, lambda o: (own["cold"] - o["cold"]) / (o["memory"] - own["memory"])))
        to_price = F.array_min(F.transform(cheaper, lambda o: (o["cold"] - own["cold"]) / (own["memory"] - o["memory"])))
        return F.struct(
            *[own[c].alias(c) for c in ("keep_alive", "cold", "memory", "later_cold", "later_memory")],
            F.greatest(from_price, F.lit(0.0)).alias("from_price"), F.coalesce(to_price, F.lit(math.inf)).alias("to_price"),
            F.exists(options, lambda o: (o["memory"] == own["memory"]) & (o["keep_alive"] < own["keep_alive"])).alias("longer"))

    return F.filter(F.transform(options, with_prices), lambda o: ~o["longer"] & (o["from_price"] < o["to_price"]))


def lowest_price(functions: DataFrame, ranges: int = RANGES) -> float:
    """The lowest price at which the functions' best options need no more memory than ``today`` sums to."""
    moves = functions.select(F.explode("best").alias("o")).select(F.inline(F.array(
        F.struct(F.col("o.from_price").alias("price"), F.col("o.memory").cast("decimal(38,0)").alias("change")),
        F.struct(F.col("o.to_price").alias("price"), (-F.col("o.memory")).cast("decimal(38,0)").alias("change")))))
    moves = write_table(moves.where(F.col("price") < math.inf).groupBy("price").agg(F.sum("change").cast("decimal(38,0)").alias("change")),
                        fresh_path(functions.sparkSession, "prices"))
    budget = functions.agg(F.sum(F.col("today.memory").cast("decimal(38,0)"))).first()[0]
    if budget is None:
        return 0.0
    cuts = moves.agg(F.percentile_approx("price", [i / ranges for i in range(1, ranges)])).first()[0]
    placed = moves.withColumn("range", F.size(F.filter(F.lit(cuts), lambda cut: cut < F.col("price"))))
    sums = sorted(placed.groupBy("range").agg(F.sum("change")).collect())
    # Memory only falls as the price rises, so the budget is first met in the first range that ends within it.
    ends = list(accumulate(change for _, change in sums))
    at = next(i for i, memory in enumerate(ends) if memory <= budget)
    needed = F.lit(ends[at - 1] if at else 0) + F.sum("change").over(
        Window.partitionBy("range").orderBy("price").rowsBetween(Window.unboundedPreceding, 0))
    return placed.where(F.col("range") == sums[at][0]).select("price", needed.alias("needed")).where(
        F.col("needed") <= F.lit(budget)).agg(F.min("price")).first()[0]


def allocate_keepalive(landed: DataFrame, catalog: DataFrame, key: str = "funcName", choices=CHOICES, train_days=TRAIN_DAYS,
                       test_days=TEST_DAYS, slot_seconds: int = SLOT_SECONDS, ranges: int = RANGES,
                       max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Per function with idle gaps in the training days: today's and the chosen keep-alive, and what each costs later.

    A gap between starts costs idle memory until the keep-alive runs out, and a cold start when it is longer. The
    choice uses the training days only; ``old_*`` and ``new_*`` are sums over the test days (0 without gaps).
    Functions without a keep-alive of at least 0 or a memory size above 0 are left out. ``slot_seconds`` and
    ``ranges`` change task sizes only.
    """
    settings = catalog.where("keepAliveSec >= 0 AND memoryMB > 0").dropDuplicates([key]).select(key, "keepAliveSec", "memoryMB")
    lines = typed_lines(kept_lines(landed)).where(F.col("day").isin([*train_days, *test_days])).join(
        bounded_broadcast(settings, max_broadcast_rows), key)
    keys = (key, "keepAliveSec", "memoryMB", "later")
    starts = lines.select(*keys[:3], F.col("day").isin(list(test_days)).alias("later"), start_instant().alias("start")).distinct()
    gaps = gaps_between_starts(starts, keys, slot_seconds)

    limits = [*(F.lit(int(c)) for c in choices), F.col("keepAliveSec")]
    sums = []
    for i, limit in enumerate(limits):
        limit = limit.cast("bigint") * 1_000_000
        for name, chosen in (("", ~F.col("later")), ("later_", F.col("later"))):
            sums += [F.count_if(chosen & (F.col("gap") > limit)).alias(f"{name}cold_{i}"),
                     F.coalesce(F.sum(F.when(chosen, F.least("gap", limit))), F.lit(0)).alias(f"{name}time_{i}")]
    folded = gaps.groupBy(*keys[:3]).agg(F.count_if(~F.col("later")).alias("gaps"), *sums).where("gaps > 0")

    def option(i: int, keep_alive):
        return F.struct(
            keep_alive.cast("int").alias("keep_alive"), F.col(f"cold_{i}").alias("cold"),
            (F.col(f"time_{i}") * F.col("memoryMB")).alias("memory"), F.col(f"later_cold_{i}").alias("later_cold"),
            (F.col(f"later_time_{i}") * F.col("memoryMB")).alias("later_memory"))

    options = [option(i, limit) for i, limit in enumerate(limits)]
    functions = folded.select(key, options[-1].alias("today"), F.array_distinct(F.array(*options)).alias("options"))
    functions = write_table(functions.select(key, "today", priced().alias("best")), fresh_path(landed.sparkSession, "keep-alive-options"))
    price = F.lit(lowest_price(functions, ranges))
    chosen = F.filter("best", lambda o: (o["from_price"] <= price) & (price < o["to_price"]))[0]
    return functions.withColumn("chosen", chosen).select(
        key, F.col("today.keep_alive").alias("keepAliveSec"), F.col("chosen.keep_alive").alias("keep_alive"),
        F.col("today.later_cold").alias("old_cold"), F.col("chosen.later_cold").alias("new_cold"),
        (F.col("today.later_memory") / UNITS_PER_GB_SECOND).alias("old_gb_seconds"),
        (F.col("chosen.later_memory") / UNITS_PER_GB_SECOND).alias("new_gb_seconds"))
