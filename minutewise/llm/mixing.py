"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source's documents form a stream in a seeded order, cut into blocks of equally many words.
The mix has as many seats as it needs blocks, and seats go to the sources with the highest
quotients ``target / (2 * seats + 1)``. A source fills its seats with the first blocks of its
stream and starts over when the stream ends. As the order is random and the chosen blocks are
neighbours, documents stay whole but for those at the cut.

Seats are spread evenly over the output's shards: seat k of Q goes to shard ``(k + 1/2) * shards / Q``.
That gives every source a whole number of seats in each shard, and its share of the first shards together,
however many there are. Each time a document is taken, it goes as a whole to the shard of the seat where it
starts then, so a source's words in a shard differ from its seats by the documents at the shard's ends.

Everything is built-in DataFrame functions. A hot source never meets in one task: positions in its
stream come from sums over fixed slices of the hash range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minutewise.session import fresh_path, write_table

WORD = r"[^\x20\x09-\x0D]+"
#: The end of a word, where a text can be cut without losing a character.
CUT = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class MixParams:
    """``weights`` repeat over the sources in code point order, null last.

    The mix takes ``share`` times all words; no source gives more than ``max_repeats`` times its own.
    """

    weights: tuple[float, ...] = (5.0, 2.0, 1.0)
    share: float = 1.5
    max_repeats: float = 2.0
    block_words: int = 32
    shards: int = 64
    slices: int = 1024
    seed: int = 11


def source_targets(sizes: DataFrame, params: MixParams) -> DataFrame:
    """One row per source with its words, target and seats, from ``sizes`` (source, size).

    Targets share the mix by weight. Where that exceeds a source's limit, the source gets its limit
    and the others share the rest by weight again, until no target is above its limit.
    """
    known = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = known.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weights = F.array(*map(F.lit, params.weights))
    weighted = ranked.select(
        "source", "source_size", "place",
        F.get(weights, F.col("place") % len(params.weights)).alias("weight"),
        (F.col("source_size") * params.max_repeats).alias("limit"))
    # In the order in which rising levels reach the limits, the first source that stays below its
    # limit when all before it have theirs fixes the level for it and all that follow.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * params.share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", left / open_weight)
    below = F.col("level") * F.col("weight") <= F.col("limit")
    level = F.max(F.when(below, F.col("level"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(level * F.col("weight"), F.col("limit")))
    return apportion(levels.withColumn("target", target).select("source", "place", "source_size", "target"), params)


def apportion(targets: DataFrame, params: MixParams) -> DataFrame:
    """Add ``seats``: whole blocks by the highest quotients ``target / (2 * seats + 1)``.

    Rounding with a slightly too large divisor gives each source the seats that it has for certain;
    only the few that remain, at most one for each source, are ranked by quotient.
    """
    everything = Window.partitionBy()
    total, sources = F.sum("target").over(everything), F.count(F.lit(1)).over(everything)
    house = F.round(total / params.block_words)
    sized = targets.withColumns({"total": total, "sources": sources, "house": house})
    certain = F.greatest(F.lit(0), F.floor(
        F.try_divide(F.col("target") * F.greatest(F.col("house") - F.col("sources") / 2, F.lit(0)), F.col("total"))
        + F.lit(0.5)))
    sized = sized.withColumn("certain", F.coalesce(certain, F.lit(0)).cast("long"))
    sized = sized.withColumn("open", F.col("house") - F.sum("certain").over(everything))
    most = F.ceil(F.try_divide(F.col("target") * F.col("sources"), F.col("total"))) + 1
    offers = sized.where("target > 0").select(
        "place", "open", "target", F.explode(F.sequence(F.col("certain"), F.col("certain") + most)).alias("seat"))
    best = Window.orderBy(F.desc(F.col("target") / (2 * F.col("seat") + 1)), "place", "seat")
    won = (offers.withColumn("rank", F.row_number().over(best)).where("rank <= open")
           .groupBy("place").agg(F.count(F.lit(1)).alias("won")))
    return sized.join(won, "place", "left").select(
        "source", "source_size", "target", (F.col("certain") + F.coalesce("won", F.lit(0))).alias("seats"))


def plan_mix(docs: DataFrame, params: MixParams = MixParams()) -> DataFrame:
    """How many words the mix takes from each document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, text_hash, size, source_size, target, seats (of the source), start (words before
    it in its source's stream), taken, passes (times the whole document is taken), part (further words from its
    start), shards (one for each time that it is taken) and shard (the first of them, else null). Null and empty
    texts have no words; nothing is taken from them. The same rows give the same mix.
    """
    spark = docs.sparkSession
    sizes = write_table(docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumn("draw", F.xxhash64("doc_id", "text_hash", F.lit(params.seed)))
        .withColumn("slice", F.pmod("draw", F.lit(params.slices))), fresh_path(spark, "mix-sizes"))
    by_slice = sizes.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = by_slice.select(F.col("source").alias("in_source"), F.col("slice").alias("in_slice"),
                             F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    targets = source_targets(by_slice.select("source", F.col("words").alias("size")), params)
    slices = slices.join(targets, F.col("in_source").eqNullSafe(F.col("source"))).drop("source")
    within = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "text_hash", "size")
    placed = sizes.withColumn("at", F.coalesce(
        F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    placed = placed.join(slices, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("slice") == F.col("in_slice")))
    start, size = F.col("at") + F.col("before"), F.col("size")
    mix = F.least(F.col("seats") * params.block_words, F.floor(F.col("source_size") * F.lit(params.max_repeats)))
    whole = F.coalesce(F.floor(F.try_divide(mix, F.col("source_size"))), F.lit(0))
    part = F.greatest(F.lit(0), F.least(size, mix - whole * F.col("source_size") - start))
    planned = placed.select(
        "doc_id", "source", "text_hash", "size", "source_size", "target", "seats", start.cast("long").alias("start"),
        (whole * size + part).cast("long").alias("taken"), whole.cast("long").alias("passes"),
        part.cast("long").alias("part"))
    last = F.col("passes") - F.when(F.col("part") > 0, 0).otherwise(1)
    shards = F.when(F.col("taken") > 0, F.transform(F.sequence(F.lit(0).cast("long"), last), lambda n: shard_of(n, params)))
    return planned.withColumn("shards", F.coalesce(shards, F.array().cast("array<long>"))).withColumn(
        "shard", F.get("shards", F.lit(0)))


def shard_of(earlier: Column, params: MixParams) -> Column:
    """The shard of a planned document (start, source_size, seats) that was taken ``earlier`` times before."""
    seat = F.floor((earlier * F.col("source_size") + F.col("start")) / params.block_words)
    return F.floor(F.try_divide((seat + 0.5) * params.shards, F.col("seats"))).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """A text up to and with its word number ``count``, white space between words kept."""
    return F.array_join(F.slice(F.split(text, CUT), 1, count), "")


def mix_documents(docs: DataFrame, params: MixParams = MixParams(), shard_column: str | None = None,
                  whole_documents: bool = False) -> DataFrame:
    """The mix as documents: one row for each time that a document is taken, with all its columns.

    ``shard_column`` names a further column for the shard that the row belongs to.

    A document at the end of its source's quota keeps the words that fit, and n_chars, if there is
    such a column, follows the text. With ``whole_documents`` it is taken whole or not at all instead,
    whichever ends nearer the source's target within its limit; equal rows there are taken together.
    """
    # Equal rows share evenly what the mix takes from them, in the shards of the first.
    part = F.floor(F.avg("part"))
    if whole_documents:
        # Rows that stand whole before the cut stay so; the others are judged by what the source has given before them.
        before = F.col("passes") * F.col("source_size") + F.min("start")
        after = before + F.sum("size")
        fits = (after <= F.col("source_size") * params.max_repeats) & (after - F.col("target") < F.col("target") - before)
        part = F.when((F.sum("part") == 0) | (F.sum("part") == F.sum("size")), part).when(fits, F.col("size")).otherwise(0)
    plan = plan_mix(docs, params).where("taken > 0").groupBy(
        F.struct("doc_id", "source", "text_hash").alias("mix_key"), "size", "source_size", "target", "seats", "passes").agg(
        part.cast("long").alias("part"), F.min("start").alias("start"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"),
                       F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias("key"))
    taken = rows.join(plan, F.col("key").eqNullSafe(F.col("mix_key")))
    cuts = F.concat(F.array_repeat("size", F.col("passes").cast("int")),
                    F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<long>")))
    taken = taken.select("doc", "size", "source_size", "seats", "start", F.posexplode(cuts).alias("earlier", "words"))
    text = F.when(F.col("words") == F.col("size"), F.col("doc.text")).otherwise(
        first_words(F.col("doc.text"), F.col("words").cast("int")))
    changed = {"text": text, "n_chars": F.char_length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    shard = [shard_of(F.col("earlier"), params).alias(shard_column)] if shard_column else []
    return taken.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns), *shard)
