"""Removing benchmark passages from training text.

A benchmark item's text is normalised to words and cut into windows of 13 consecutive words (a
shorter item is one window). Their hashes make a small bit table that is tested for every word
position of every document, within the row. Positions that pass are looked up in the broadcast set
of the windows themselves, word for word, so a hit is never a matter of hashing. All steps are
built-in DataFrame functions, and only the few positions that pass become rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutewise.llm.literals import long_array
from minutewise.llm.url_filter import ascii_lower
from minutewise.session import bounded_broadcast, fresh_path, write_table

WINDOW = 13
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BITS_PER_WINDOW = 32
#: Bounds the bit table to 32 MB. More windows fill it more, which costs lookups, not results.
MAX_TABLE_WORDS = 1 << 22
#: Window sets of up to this many rows are broadcast; larger ones are joined by shuffling.
MAX_BROADCAST_WINDOWS = 2_000_000


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if at least one in ``one_in`` of its words is in a benchmark window."""

    one_in: int = 20


def normal_words(text: Column) -> Column:
    """A text's words (digits, letters a to z and characters beyond ASCII) with A-Z in lower case."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each window of ``benchmark`` (item_id, text) once: gram, length and the items that have it."""
    words = benchmark.select("item_id", normal_words(F.col("text")).alias("words")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(WINDOW))
    grams = words.select("item_id", length.alias("length"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1),
        lambda i: F.array_join(F.slice("words", i, length), " "))).alias("gram"))
    return grams.groupBy("gram", "length").agg(F.collect_set("item_id").alias("items"))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document of ``docs`` (doc_id, text): text_hash, n_words, n_hit and items.

    ``n_hit`` counts the words inside any benchmark window and ``items`` the items with such windows.
    Null and empty texts have no words. Repeated rows each get a row.
    """
    spark = docs.sparkSession
    windows = write_table(benchmark_windows(benchmark), fresh_path(spark, "benchmark-windows"))
    size = windows.agg(F.count(F.lit(1)).alias("n"), F.collect_set("length").alias("lengths")).first()
    n_table = max(1, min(MAX_TABLE_WORDS, -(-size["n"] * BITS_PER_WINDOW // 64)))

    def slot(hashed: Column) -> Column:
        return F.pmod(hashed, F.lit(n_table)).cast("int")

    def bit(hashed: Column) -> Column:
        return F.shiftrightunsigned(hashed, 58).cast("int")

    hashed = F.xxhash64(F.split("gram", " "))
    filled = windows.groupBy(slot(hashed).alias("slot")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(hashed))).alias("bits"))
    bits = [0] * n_table
    for row in filled.collect():
        bits[row.slot] = row.bits
    table = long_array(bits)

    def candidates(length: int) -> Column:
        """Windows of this length that pass the bit table, with the place of their first word."""
        def passes(i: Column) -> Column:
            h = F.xxhash64(F.slice("words", i, length))
            return F.getbit(F.get(table, slot(h)), bit(h)) == 1

        places = F.filter(F.sequence(F.lit(1), F.size("words") - length + 1), passes)
        found = F.transform(places, lambda i: F.struct(
            i.alias("at"), F.lit(length).alias("length"), F.array_join(F.slice("words", i, length), " ").alias("gram")))
        return F.when(F.size("words") >= length, found).otherwise(F.array().cast(
            "array<struct<at:int,length:int,gram:string>>"))

    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normal_words(F.col("text")).alias("words"))
    lengths = sorted(size["lengths"]) or [WINDOW]
    # The row numbers are written with the rows, so they stay as they are.
    scanned = write_table(split.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", F.size("words").alias("n_words"),
        F.concat(*map(candidates, lengths)).alias("found")), fresh_path(spark, "benchmark-scan"))
    known = F.broadcast(windows) if size["n"] <= MAX_BROADCAST_WINDOWS else windows
    hits = (scanned.where("size(found) > 0").select("row", F.explode("found").alias("f")).select("row", "f.*")
            .join(known, ["gram", "length"]))
    covered = F.array_distinct(F.flatten(F.collect_list(F.sequence("at", F.col("at") + F.col("length") - 1))))
    by_row = hits.groupBy("row").agg(F.size(covered).alias("n_hit"),
                                     F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    return scanned.drop("found").join(by_row, "row", "left").select(
        "doc_id", "text_hash", F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<long>")).alias("items"))


def is_contaminated(rule: ContaminationRule) -> Column:
    return (F.col("n_hit") > 0) & (rule.one_in * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()) -> DataFrame:
    """The documents that the rule leaves, with all their columns."""
    bad = bounded_broadcast(find_passages(docs, benchmark).where(is_contaminated(rule)).select(
        F.struct("doc_id", "text_hash").alias("bad")).distinct())
    # The columns go into a struct, so none can have the name of a key.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    return rows.join(bad, F.col("key").eqNullSafe(F.col("bad")), "left_anti").select("doc.*")
