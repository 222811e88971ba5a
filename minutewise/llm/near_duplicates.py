"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its distinct runs of words (shingles). Its signature has 64 slots with 8 bits
of a MinHash each; two sets of similarity s differ in about (1 - s) of the slots. To find all pairs that
differ in at most 25 slots, the slots are split into 13 chunks: by the pigeonhole principle some chunk
differs in one slot at most. So each chunk is looked up with every one of its slots left out in turn.

Documents with equal sets count as one. Within each group of documents that share a chunk, all are
compared with one member a few times, and what that links into one component needs no further pairs.
Members of different components are then compared in blocks, so every pair of the group that could
still join two components is tried. A pair that passes there by its signature must also pass by a sample
of both sets, since fetching the full sets costs most. The sample holds most sets whole, so few pairs that
are just below the wanted similarity pass it. Links hold only if the full sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutewise.functions.shipping import ship_package
from minutewise.llm.components import connected_components
from minutewise.llm.url_filter import possibly_listed
from minutewise.llm.words import mix, returns_memory, split_words, text_slices, word_hashes
from minutewise.session import fresh_path, write_table

SLOTS = 64
CHUNKS = 13
MAX_DIFFERENT = 25
#: How often all members of a group are compared with one of them before blocks are compared.
PIVOT_ROUNDS = 2
#: Where each chunk starts, and the end.
BOUNDS = np.linspace(0, SLOTS, CHUNKS + 1).astype(int)
#: Largest number of members compared in one block.
BLOCK = 1024
#: Members in the sample that tells dissimilar sets apart before their full sets are fetched.
SAMPLE = 512
#: By how many standard deviations a pair of samples may fall short of the wanted similarity.
SAMPLE_SLACK = 5
#: Shingles take many times the memory of their text, so texts are taken in smaller slices than elsewhere.
SLICE_BYTES = 1 << 20
#: Shingle hashes keep 52 bits, which leaves 12 for a text's place in its slice.
PLACE_BITS = np.uint64(12)


@dataclass(frozen=True)
class NearDuplicateRule:
    """Texts are linked if their sets of ``shingle`` consecutive words are at least ``percent`` % alike."""

    shingle: int = 5
    percent: int = 80


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts, sorted within each, and how many each has.

    A text with fewer words than a shingle has its whole sequence as the only one; one without words none.
    """
    words = split_words(texts)
    hashes = word_hashes(words.distinct)[words.index] if len(words.index) else np.zeros(0, dtype=np.uint64)
    n = len(hashes)
    starts = np.cumsum(words.counts) - words.counts
    place = np.arange(n) - starts[words.text]
    left = words.counts[words.text] - place
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(shingle):
        following = np.zeros(n, dtype=np.uint64)
        following[:max(0, n - k)] = hashes[k:]
        rolled = np.where(left > k, mix(rolled + np.uint64(k + 1)) + mix(following), rolled)
    whole = (left >= shingle) | (place == 0)
    keys = np.unique((words.text[whole].astype(np.uint64) << (np.uint64(64) - PLACE_BITS)) | (mix(rolled[whole]) >> PLACE_BITS))
    text = (keys >> (np.uint64(64) - PLACE_BITS)).astype(np.int64)
    return keys & ((np.uint64(1) << (np.uint64(64) - PLACE_BITS)) - np.uint64(1)), np.bincount(text, minlength=len(texts))


def signatures(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of SLOTS bytes for each text; texts without shingles have zeros."""
    out = np.zeros((len(counts), SLOTS), dtype=np.uint8)
    full = np.flatnonzero(counts)
    if len(full):
        starts = (np.cumsum(counts) - counts)[full]
        factors = mix(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)
        scrambled = mix(sets)
        for k, factor in enumerate(factors):
            lowest = np.minimum.reduceat(scrambled * factor, starts)
            out[full, k] = (mix(lowest) & np.uint64(255)).astype(np.uint8)
    return out


def samples(sets: np.ndarray, counts: np.ndarray) -> pa.Array:
    """For each text the SAMPLE lowest 32-bit hashes of its set's members in order, or all if it has fewer."""
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    ordered = np.sort((text << np.uint64(32)) | (mix(sets) >> np.uint64(32)))
    place = np.arange(len(ordered)) - np.repeat(np.cumsum(counts) - counts, counts)
    lowest = ordered[place < SAMPLE].astype(np.uint32)
    ends = 4 * np.cumsum(np.minimum(counts, SAMPLE))
    offsets = np.concatenate([np.zeros(1, dtype=np.int64), ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(lowest)])


def may_be_similar(a: np.ndarray, b: np.ndarray, sample: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets at places ``a`` and ``b`` can be at least ``percent`` % alike, by their samples.

    ``sample`` has the samples of all sets one after another, ``size`` how many members each full set has.
    Up to the lower of both samples' highest hashes, they are a draw without replacement from the union. So
    the share of equal ones strays from the similarity by a known deviation, which vanishes for whole sets.
    """
    lengths = np.minimum(size, SAMPLE)
    starts = np.cumsum(lengths) - lengths
    reach = np.where(size > SAMPLE, sample[starts + lengths - 1], np.uint32(0xFFFFFFFF))
    equal, drawn = np.zeros(len(a), dtype=np.int64), np.zeros(len(a), dtype=np.int64)
    # Members are looked up by 16 bits: a chance match may let a pair pass, but never drops one.
    seen = np.zeros(1 << 16, dtype=bool)
    order = np.argsort(a, kind="stable")
    for pairs in np.split(order, np.flatnonzero(np.diff(a[order])) + 1) if len(a) else []:
        one, others = a[pairs[0]], b[pairs]
        own = sample[starts[one]:starts[one] + lengths[one]]
        first = np.cumsum(lengths[others]) - lengths[others]
        theirs = sample[np.repeat(starts[others] - first, lengths[others]) + np.arange(lengths[others].sum())]
        limit = np.minimum(reach[one], reach[others])
        within = theirs <= np.repeat(limit, lengths[others])
        seen[own & 0xFFFF] = True
        equal[pairs] = np.add.reduceat(within & seen[theirs & 0xFFFF], first, dtype=np.int64)
        seen[own & 0xFFFF] = False
        drawn[pairs] = np.searchsorted(own, limit, side="right") + np.add.reduceat(within, first, dtype=np.int64) - equal[pairs]
    share = percent / 100
    union = (size[a] + size[b]) / (1 + share)
    deviation = np.sqrt(share * (1 - share) * drawn * np.clip(1 - drawn / union, 0, 1))
    return equal + 1 >= share * drawn - SAMPLE_SLACK * deviation


def _set_digests(sets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each set that don't depend on the order of its members."""
    sums = []
    for salt in (1, 2):
        total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(sets + (np.uint64(salt) << np.uint64(56))), dtype=np.uint64)])
        ends = np.cumsum(counts)
        sums.append((total[ends] - total[ends - counts]).view(np.int64))
    return sums[0], sums[1]


def describe_documents(docs: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """doc_id, text_hash, n_shingles, the set's digests and its signature for each document."""
    ship_package()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                sets, counts = shingle_sets(part.column("text"), rule.shingle)
                high, low = _set_digests(sets, counts)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "text_hash": part.column("text_hash"), "n_shingles": counts,
                    "high": high, "low": low,
                    "signature": _byte_rows(signatures(sets, counts)),
                })

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        returns_memory(describe), "doc_id long, text_hash long, n_shingles long, high long, low long, signature binary")


def _byte_rows(values: np.ndarray) -> pa.Array:
    width = values.shape[1]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(values), [None, pa.py_buffer(values.tobytes())]).cast(pa.binary())


def _signature_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, SLOTS)


def chunk_keys(signature: np.ndarray) -> Iterator[np.ndarray]:
    """For each slot, a hash of the other slots of its chunk."""
    for chunk, (start, end) in enumerate(zip(BOUNDS[:-1], BOUNDS[1:], strict=True)):
        for missing in range(start, end):
            key = np.full(len(signature), chunk * SLOTS + missing, dtype=np.uint64)
            for slot in range(start, end):
                if slot != missing:
                    key = (key << np.uint64(8)) | signature[:, slot]
            yield mix(key).view(np.int64)


def first_shared_slot(different: np.ndarray) -> np.ndarray:
    """The first slot whose key two signatures share, from which of their slots differ.

    A pair meets under each key it shares, and this picks the one under which it counts.
    """
    count = np.add.reduceat(different, BOUNDS[:-1], axis=1, dtype=np.int64)
    chunk = np.argmax(count <= 1, axis=1)
    place = np.arange(SLOTS)
    inside = (place >= BOUNDS[chunk][:, None]) & (place < BOUNDS[chunk + 1][:, None])
    differs = np.argmax(inside & different, axis=1)
    return np.where(count[np.arange(len(chunk)), chunk] == 0, BOUNDS[chunk], differs)


def _memberships(classes: DataFrame) -> DataFrame:
    """(key, slot, node): every lookup key of every document class."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _signature_rows(batch.column("signature"))
            for slot, key in enumerate(chunk_keys(rows)):
                yield pa.RecordBatch.from_pydict({
                    "key": key, "slot": np.full(len(key), slot, dtype=np.int32), "node": batch.column("node")})

    return classes.select("node", "signature").mapInArrow(keys, "key long, slot int, node long")


def _similar_pairs(pairs: DataFrame, sets: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough. Only the sets in pairs are shuffled."""
    spark = pairs.sparkSession
    pairs = write_table(pairs, fresh_path(spark, "close-pairs"))
    nodes = write_table(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), fresh_path(spark, "close-nodes"))
    sets = possibly_listed(sets, F.col("node"), nodes)
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(first, "a").join(second, "b")
            .where(100 * both >= rule.percent * (F.size("a_set") + F.size("b_set") - both)).select("a", "b"))


def _pairs_in_blocks(members: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """Pairs of ``members`` of one block that may link components.

    ``members`` has the columns block, slot, side, node, component, n_shingles, signature and sample.

    Each pair is returned once. Rows come sorted by block. Members of the same side of a mixed block meet elsewhere.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def pairs(table: pa.Table) -> pa.RecordBatch:
            block, slot, side, node, component, size = (
                table[c].to_numpy() for c in ("block", "slot", "side", "node", "component", "n_shingles"))
            rows = _signature_rows(table["signature"])
            found = [np.zeros((2, 0), dtype=np.int64)]
            for gap in range(1, len(block)):
                at = np.flatnonzero(block[gap:] == block[:-gap])
                if not len(at):
                    break
                at = at[(component[at] != component[at + gap]) & ((side[at] != side[at + gap]) | (side[at] < 0))]
                low, high = np.minimum(size[at], size[at + gap]), np.maximum(size[at], size[at + gap])
                at = at[100 * low >= rule.percent * high]
                different = rows[at] != rows[at + gap]
                near = different.sum(axis=1) <= MAX_DIFFERENT
                at, different = at[near], different[near]
                at = at[first_shared_slot(different) == slot[at]]
                found.append(np.stack([at, at + gap]))
            one, other = np.concatenate(found, axis=1)
            if len(one):
                sample = np.frombuffer(b"".join(table["sample"].to_pylist()), dtype=np.uint32)
                similar = may_be_similar(one, other, sample, size, rule.percent)
                one, other = node[one[similar]], node[other[similar]]
            return pa.RecordBatch.from_pydict({"a": np.minimum(one, other), "b": np.maximum(one, other)})

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            table = pa.Table.from_batches(held)
            block = table["block"].to_numpy()
            cut = int(np.searchsorted(block, block[-1]))
            if cut:
                yield pairs(table.slice(0, cut))
            held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield pairs(pa.Table.from_batches(held))

    return members.mapInArrow(compare, "a long, b long")


def _open_members(shared: DataFrame, known: DataFrame | None) -> DataFrame:
    """``shared`` with each member's component, without the keys whose members are all in one."""
    if known is None:
        return shared.withColumn("component", F.col("node"))
    placed = shared.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(open_keys.select("key"), "key", "left_semi")


def _pairs_with_pivots(members: DataFrame, round_no: int) -> DataFrame:
    """Each member with one of its key's other components.

    All keys draw by the same order of members, so that they mostly agree and give few pairs; later rounds
    have a few orders each, so that a text that was not similar to the first meets several others.
    """
    draw = F.xxhash64("node", F.lit(round_no), F.col("slot") % (1 + 2 * round_no))
    pivots = members.groupBy("key").agg(F.min(F.struct(draw.alias("draw"), "node", "component")).alias("pivot"))
    pairs = members.join(pivots, "key").where("component <> pivot.component")
    return pairs.select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()) -> DataFrame:
    """Group ``docs`` (doc_id, text): doc_id, text_hash, n_shingles, component_id, keeper_hash.

    ``component_id`` is the smallest doc_id that links lead to, and (component_id, keeper_hash) the group's
    one document to keep. Empty and null texts are linked with nothing, each a group of its own; so is a
    text without a doc_id unless its group has only such texts.
    """
    spark = docs.sparkSession
    described = write_table(describe_documents(docs, rule), fresh_path(spark, "shingles"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    classes = write_table(
        described.where("n_shingles > 0").groupBy("high", "low", "n_shingles")
        .agg(first, F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()), fresh_path(spark, "shingle-sets"))

    # Sets of n members need n / (n + 1) >= percent to be linked with a different one.
    memberships = _memberships(classes.where(100 * F.col("n_shingles") >= rule.percent * (F.col("n_shingles") + 1)))
    groups = memberships.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = write_table(memberships.join(groups, "key"), fresh_path(spark, "shared-chunks"))
    sets = write_table(_shingle_sets_of(docs, classes.join(shared.select("node").distinct(), "node", "left_semi"), rule),
                       fresh_path(spark, "candidate-sets"))

    links, known = None, None
    for round_no in range(PIVOT_ROUNDS):
        pairs = _close(_pairs_with_pivots(_open_members(shared, known), round_no), classes)
        found = write_table(_similar_pairs(pairs, sets, rule), fresh_path(spark, "near-links"))
        links = found if links is None else links.union(found)
        known = connected_components(links)

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    cells = _open_members(shared, known).withColumns({"blocks": blocks, "own": own})
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "slot",
        F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("side"), "node", "component")
    cells = cells.join(classes.select("node", "n_shingles", "signature"), "node").join(sets.select("node", "sample"), "node")
    open_pairs = _pairs_in_blocks(cells.repartition("block").sortWithinPartitions("block"), rule)
    more = write_table(_similar_pairs(open_pairs, sets, rule), fresh_path(spark, "near-links"))
    known = connected_components(links.union(more))

    grouped = classes.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Written first, so that the join can split a large group.
    keepers = write_table(grouped.groupBy("component").agg(F.min("first").alias("keeper")), fresh_path(spark, "keepers"))
    grouped = grouped.join(keepers, "component").select("high", "low", "n_shingles", "keeper")
    found = described.join(grouped, ["high", "low", "n_shingles"], "left")
    alone = F.col("n_shingles") == 0
    return found.select(
        "doc_id", "text_hash", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("component_id"),
        F.when(alone, F.col("text_hash")).otherwise(F.col("keeper.text_hash")).alias("keeper_hash"))


def _close(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures differ in at most MAX_DIFFERENT slots."""
    rows = classes.select("node", "signature")
    joined = (pairs.join(rows.select(F.col("node").alias("a"), F.col("signature").alias("a_signature")), "a")
              .join(rows.select(F.col("node").alias("b"), F.col("signature").alias("b_signature")), "b"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = (_signature_rows(batch.column("a_signature")) != _signature_rows(batch.column("b_signature"))).sum(axis=1)
            yield batch.filter(pa.array(differ <= MAX_DIFFERENT)).select(["a", "b"])

    return joined.mapInArrow(close, "a long, b long")


def _shingle_sets_of(docs: DataFrame, classes: DataFrame, rule: NearDuplicateRule) -> DataFrame:
    """(node, shingles, sample): the full sets of some classes and their samples, from one text of each."""
    def key(doc_id: str, text_hash: str) -> list[Column]:
        return [F.col(doc_id).isNull().alias("no_id"), F.coalesce(doc_id, F.lit(0)).alias("id"), F.col(text_hash).alias("text_hash")]

    names = ["no_id", "id", "text_hash"]
    wanted = write_table(classes.select("node", *key("first.doc_id", "first.text_hash")), fresh_path(docs.sparkSession, "wanted-texts"))
    texts = possibly_listed(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").select(*key("doc_id", "text_hash"), "text"),
                            F.xxhash64(*names), wanted.select(F.xxhash64(*names).alias("key")))
    # Repeated rows of the same document count once.
    texts = texts.groupBy(*names).agg(F.first("text").alias("text")).join(wanted, names).select("node", "text")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                sets, counts = shingle_sets(part.column("text"), rule.shingle)
                offsets = np.concatenate([np.zeros(1, dtype=np.int64), np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "node": part.column("node"),
                    "shingles": pa.ListArray.from_arrays(pa.array(offsets), pa.array(sets.view(np.int64))),
                    "sample": samples(sets, counts)})

    return texts.mapInArrow(returns_memory(expand), "node long, shingles array<long>, sample binary")


def drop_near_duplicates(docs: DataFrame, rule: NearDuplicateRule = NearDuplicateRule()) -> DataFrame:
    """One document of each group, with all its columns. Of equal rows one stays; texts without words all do."""
    kept = near_duplicates(docs, rule).where("n_shingles > 0").where(
        F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("keeper_hash"))
    ).select(F.struct("doc_id", "text_hash").alias("kept")).distinct()
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.where(has_words).select(
        F.struct(*docs.columns).alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    left = rows.join(kept, F.col("key").eqNullSafe(F.col("kept")), "left_semi").dropDuplicates(["key"])
    return left.select("doc.*").union(docs.where(~has_words))
