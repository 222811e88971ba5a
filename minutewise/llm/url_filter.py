"""Judging page addresses against lists of rules and of canonical URLs.

Every listed entry, a rule such as ``example.com/en/`` or a single page's canonical URL, is a key in
one table and sets eight bits in one block of a Bloom filter. An address makes the few keys that
could list it (its host and parent domains with the starts of its path, and its canonical form).
Nearly all of those fail the filter where the page is read; the rest go to an exact hash join with
the table, which removes the false positives. All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutewise.llm.literals import long_array
from minutewise.session import fresh_path, write_table

BITS_PER_KEY = 16
#: Bounds the filter to 8 MB. Longer lists fill it more, which costs exact lookups, not results.
MAX_BLOCKS = 1 << 17
LANES = 8

RULE_SCHEMA = "host string, path string, verdict string"
#: Query parameters that don't change which page an address means.
TRACKING = r"(?<=[?&])(utm_[a-z]+|ref|fbclid|gclid)=[^&]*&?"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """From behind the first ``://`` up to a slash, question mark, hash or the end, in lower case."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From behind the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host and path without ``www.`` or ``m.``, closing slash, fragment and tracking parameters."""
    query = F.regexp_replace(F.regexp_extract(url, r"://[^?#]*(\?[^#]*)", 1), TRACKING, "")
    return F.concat(F.regexp_replace(url_host(url), r"^(www|m)\.", ""),
                    F.regexp_replace(url_path(url), r"/+$", ""), F.regexp_replace(query, r"[?&]$", ""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bit(key: Column, lane: int) -> Column:
    """One of the 64 bits of a lane's word."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("bits")), lane * 6).bitwiseAND(F.lit(63)).cast("int")


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter of ``keys`` (key): one row for each block with a key, with its number and LANES 64-bit words."""
    lanes = [F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("key"), i))).alias(f"lane{i}") for i in range(LANES)]
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(*lanes)


def bloom_filter(keys: DataFrame, blocks: int) -> list[int]:
    """The filter of ``keys`` (key): LANES 64-bit words for each block."""
    words = [0] * (blocks * LANES)
    for row in bloom_blocks(keys, blocks).select("block", F.array(*(f"lane{i}" for i in range(LANES))).alias("words")).collect():
        words[row.block * LANES:(row.block + 1) * LANES] = row.words
    return words


def may_be_listed(key: Column, words: Column, blocks: int) -> Column:
    """Whether the filter has all of a key's bits; always true for a listed key."""
    at = (_block(key, blocks) * LANES).cast("int")
    tests = [F.getbit(F.get(words, at + i), _bit(key, i)) == 1 for i in range(LANES)]
    found = tests[0]
    for test in tests[1:]:
        found = found & test
    return found


def possibly_listed(rows: DataFrame, key: Column, keys: DataFrame, bits_per_key: int = 8, max_blocks: int = 1 << 16) -> DataFrame:
    """The ``rows`` whose ``key`` is among ``keys`` (key, a written table), and a few more.

    Filtering where the rows are read spares an exact join that follows from shuffling the rest. The filter
    is broadcast as a table of blocks, so query plans stay small. It is kept to 4 MB; more keys than fit let more rows pass.
    """
    blocks = max(1, min(max_blocks, -(-keys.count() * bits_per_key // (64 * LANES))))
    words = bloom_blocks(keys, blocks).select(F.col("block").alias("_block"), *(F.col(f"lane{i}").alias(f"_lane{i}") for i in range(LANES)))
    found = F.col("_block") == _block(key, blocks)
    for i in range(LANES):
        found = found & (F.getbit(F.col(f"_lane{i}"), _bit(key, i)) == 1)
    return rows.join(F.broadcast(words), found, "left_semi")


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every page of ``pages`` (page_id, url): page_id, host, path, rule, verdict and by_list.

    ``rules`` (host, path, verdict) fit their host and its subdomains if the address's path starts
    with theirs; the longest fitting rule wins, and of equally long ones that with the longer host.
    Where none fits, a page whose canonical URL is among ``listed`` (url) is blocked (by_list), and
    any other gets ``default``. A null or odd address has an empty host and path and fits no rule.
    """
    spark = pages.sparkSession
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    entries = rules.select(
        F.concat(F.lit("rule "), "host", F.lit(" "), "path").alias("key"), F.concat("host", "path").alias("rule"),
        "verdict", F.length("host").alias("host_length"), F.length("path").alias("path_length"))
    urls = listed.where("url IS NOT NULL").select(F.concat(F.lit("url "), canonical_url(F.col("url"))).alias("key")).distinct()
    entries = write_table(entries.unionByName(urls, allowMissingColumns=True), fresh_path(spark, "url-list"))
    size = entries.agg(F.count(F.lit(1)).alias("n"), F.collect_set("path_length").alias("starts")).first()
    blocks = max(1, min(MAX_BLOCKS, -(-size["n"] * BITS_PER_KEY // (64 * LANES))))
    words = long_array(bloom_filter(entries.select("key"), blocks))

    # Equal addresses get equal verdicts, so each is judged once.
    addresses = pages.select("url").where("url IS NOT NULL").distinct()
    parts = addresses.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.lit(n) for n in sorted(size["starts"]))).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(
        starts, lambda n: F.concat(F.lit("rule "), d, F.lit(" "), F.substring(F.col("path"), F.lit(1), n)))))
    keys = F.concat(keys, F.array(F.concat(F.lit("url "), canonical_url(F.col("url")))))
    possible = parts.select("url", F.explode(F.filter(keys, lambda k: may_be_listed(k, words, blocks))).alias("key"))
    longest = F.struct(F.col("host_length") + F.col("path_length"), "host_length")
    hits = possible.join(entries, "key").groupBy("url").agg(
        F.max_by(F.struct("rule", "verdict"), F.when(F.col("rule").isNotNull(), longest)).alias("best"),
        F.bool_or(F.col("rule").isNull()).alias("in_list"))
    judged = pages.select("page_id", "url").join(hits, "url", "left")
    by_list = F.col("best.rule").isNull() & F.coalesce("in_list", F.lit(False))
    return judged.select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(by_list, F.lit("block")).otherwise(F.lit(default))).alias("verdict"),
        by_list.alias("by_list"))
