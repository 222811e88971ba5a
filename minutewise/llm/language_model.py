"""Scoring texts with a word-pair language model smoothed by deleted interpolation.

The probability of a word after another mixes three maximum-likelihood estimates: of the pair, of the
word alone, and a uniform one. The mixture depends on how often the first word was seen, in buckets of
powers of two. Its weights are learned by expectation-maximisation on a held-out part of the training
documents, with counts taken from the rest; afterwards all training documents count.

Counts never meet in one place. Texts are kept in chunks of a few megabytes, each with its distinct
words and pairs as sorted 64-bit hashes. A chunk sends, to each range of hashes, its keys and how often
it has them; the range adds up all chunks' counts and sends each chunk the totals of its keys back. A
frequent word travels once for each chunk, not once for each occurrence.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutewise.functions.shipping import ship_package
from minutewise.llm.words import mix, returns_memory, split_words, text_slices, word_hashes
from minutewise.session import fresh_path, write_table

#: What a chunk's documents are for.
COUNTED, TUNED, SCORED = 0, 1, 2
#: Text in one chunk.
CHUNK_BYTES = 8 << 20
#: Tokens whose keys one range of hashes holds, on average.
TOKENS_PER_RANGE = 2_000_000
BUCKETS = 40
#: Probabilities are rounded to this many steps for a factor of two when the weights are learned.
STEPS = 8

START, END = np.array([1], dtype=np.uint64), np.array([2], dtype=np.uint64)


@dataclass(frozen=True)
class Folds:
    """Documents fall into ``count`` folds by the CRC-32 of their key's text.

    Fold ``held_out`` is never learned from; fold ``tuning`` sets the mixture weights before it counts.
    """

    count: int = 7
    held_out: int = 2
    tuning: int = 3

    def role(self, doc_id: int | None) -> int:
        fold = zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % self.count
        return SCORED if fold == self.held_out else TUNED if fold == self.tuning else COUNTED


def _narrow(values: np.ndarray) -> bytes:
    """32-bit integers with their bytes grouped by significance, which lets zeros compress away."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _widen(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def chunk_documents(docs: DataFrame, folds: Folds) -> DataFrame:
    """Documents in chunks: their keys, lengths in words, distinct words' hashes and each word's place there."""
    ship_package()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, CHUNK_BYTES):
                role = np.array([folds.role(i) for i in part.column("doc_id").to_pylist()], dtype=np.int8)
                for kind in np.unique(role):
                    own = part.filter(pa.array(role == kind))
                    words = split_words(own.column("text"))
                    yield pa.RecordBatch.from_pydict({
                        "chunk": [uuid.uuid4().int >> 65], "role": pa.array([kind], pa.int32()),
                        "doc_ids": pa.array([own.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        "lengths": [_narrow(words.counts)], "n_tokens": [len(words.index) + own.num_rows],
                        "hashes": [word_hashes(words.distinct).tobytes()], "words": [_narrow(words.index)]})

    return docs.select("doc_id", "text").mapInArrow(
        returns_memory(chunks), "chunk long, role int, doc_ids array<long>, lengths binary, n_tokens long, hashes binary, words binary")


@dataclass
class ChunkKeys:
    """A chunk's distinct keys in ascending order, and where each token's word, context and pair are among them."""

    singles: np.ndarray
    single_counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    text: np.ndarray
    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray

    @classmethod
    def of(cls, row: dict) -> ChunkKeys:
        lengths, words = _widen(row["lengths"]), _widen(row["words"])
        hashes = np.concatenate([np.frombuffer(row["hashes"], dtype=np.uint64), START, END])
        order = np.argsort(hashes)
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        text = np.repeat(np.arange(len(lengths)), lengths + 1)
        ends = np.cumsum(lengths + 1) - 1
        is_word = np.ones(len(text), dtype=bool)
        is_word[ends] = False
        word = np.full(len(text), rank[-1])
        word[is_word] = rank[words]
        context = np.concatenate([rank[-2:-1], word[:-1]])
        context[ends - lengths] = rank[-2]
        pairs, pair, pair_counts = np.unique(context * len(order) + word, return_inverse=True, return_counts=True)
        sorted_hashes = hashes[order]
        keys = mix(mix(sorted_hashes[pairs // len(order)]) + sorted_hashes[pairs % len(order)])
        by_key = np.argsort(keys)
        moved = np.empty(len(by_key), dtype=np.int64)
        moved[by_key] = np.arange(len(by_key))
        counts = np.bincount(word, minlength=len(order))
        counts[rank[-2]] = len(lengths)
        return cls(sorted_hashes, counts, keys[by_key], pair_counts[by_key], text, word, context, moved[pair])


def _requests(chunks: DataFrame, ranges: int) -> DataFrame:
    """For each chunk and range of hashes, the chunk's keys there and how often it has them."""
    bounds = np.array([(r << 64) // ranges for r in range(1, ranges)], dtype=np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
            keys = ChunkKeys.of(row)
            for size, (own, counts) in enumerate(((keys.singles, keys.single_counts), (keys.pairs, keys.pair_counts)), 1):
                cuts = [0, *np.searchsorted(own, bounds), len(own)]
                parts = [(r, a, b) for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
                yield pa.RecordBatch.from_pydict({
                    "size": pa.array([size] * len(parts), pa.int32()), "range": [p[0] for p in parts],
                    "chunk": [row["chunk"]] * len(parts), "role": pa.array([row["role"]] * len(parts), pa.int32()),
                    "keys": [own[a:b].tobytes() for _, a, b in parts], "counts": [_narrow(counts[a:b]) for _, a, b in parts]})

    return chunks.mapInArrow(send, "size int, range long, chunk long, role int, keys binary, counts binary")


def _totals(requests: DataFrame) -> DataFrame:
    """The totals of each request's keys: over all training documents, and without the tuning fold.

    One more row for each range of words, without a chunk, has its number of distinct words and of tokens.
    """
    def add(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, dtype=np.uint64) for k in table["keys"].to_pylist()]
        counts = np.concatenate([_widen(c) for c in table["counts"].to_pylist()])
        role = np.repeat(table["role"].to_numpy(), [len(k) for k in keys])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        rest = np.bincount(at, weights=np.where(role == COUNTED, counts, 0), minlength=len(distinct)).astype(np.int64)
        every = rest + np.bincount(at, weights=np.where(role == TUNED, counts, 0), minlength=len(distinct)).astype(np.int64)
        cuts = np.cumsum([0, *map(len, keys)])
        parts = [at[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        word = distinct != START[0]
        tuned = table["role"].to_numpy() == TUNED
        n = len(parts)
        return pa.table({
            "size": pa.array([table["size"][0].as_py()] * (n + 1), pa.int32()), "range": [table["range"][0].as_py()] * (n + 1),
            "chunk": [*table["chunk"].to_pylist(), None], "role": pa.array([*table["role"].to_pylist(), None], pa.int32()),
            "every": [*(_narrow(every[p]) for p in parts), None],
            "rest": [*(_narrow(rest[p]) if t else None for p, t in zip(parts, tuned, strict=True)), None],
            "distinct": [*[None] * n, int((every[word] > 0).sum())], "tokens": [*[None] * n, int(every[word].sum())],
            "distinct_rest": [*[None] * n, int((rest[word] > 0).sum())], "tokens_rest": [*[None] * n, int(rest[word].sum())],
        })

    return requests.groupBy("size", "range").applyInArrow(
        add, "size int, range long, chunk long, role int, every binary, rest binary, "
             "distinct long, tokens long, distinct_rest long, tokens_rest long")


@dataclass
class Mixture:
    """Weights of the pair, single and uniform estimates for each bucket of context frequency."""

    tokens: int
    distinct: int
    weights: np.ndarray

    def estimates(self, pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The three estimates for tokens with these counts."""
        return np.stack([pair / np.maximum(context, 1), word / max(self.tokens, 1),
                         np.full(len(word), 1 / (self.distinct + 1))], axis=1)

    def log10(self, pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        return np.log10((self.weights[bucket(context)] * self.estimates(pair, context, word)).sum(axis=1))


def bucket(context: np.ndarray) -> np.ndarray:
    """0 for contexts never seen, else one more than the whole part of the binary logarithm."""
    return np.minimum(np.frexp(context.astype(float))[1], BUCKETS - 1)


def learn_weights(cells: np.ndarray, tokens: int, distinct: int, rounds: int = 60) -> np.ndarray:
    """Expectation-maximisation over rows of (bucket, pair step, single step, how many tokens).

    Steps are STEPS times the binary logarithm of an estimate; zero estimates have None's value, 1.
    A bucket without tokens, or without pairs in it, leaves its weight to the other estimates.
    """
    weights = np.tile(np.array([0.5, 0.4, 0.1]), (BUCKETS, 1))
    weights[0] = [0, 0.8, 0.2]
    if not len(cells):
        return weights
    kind, many = cells[:, 0], cells[:, 3].astype(float)
    chances = np.stack([*(np.where(cells[:, c] > 0, 0, np.exp2(np.minimum(cells[:, c], 0) / STEPS)) for c in (1, 2)),
                        np.full(len(cells), 1 / (distinct + 1))], axis=1)
    used = np.unique(kind)
    for _ in range(rounds):
        shares = weights[kind] * chances
        shares *= (many / shares.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(kind, weights=s, minlength=BUCKETS) for s in shares.T], axis=1)
        # One token's worth of the uniform estimate keeps every word possible.
        sums[:, 2] += 1
        weights[used] = (sums / sums.sum(axis=1, keepdims=True))[used]
    return weights


def _counts_of(keys: ChunkKeys, replies: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pair, context, word) totals of each token, from a chunk's replies."""
    rows = sorted(replies.select(["size", "range", column]).to_pylist(), key=lambda r: (r["size"], r["range"]))
    singles = np.concatenate([_widen(r[column]) for r in rows if r["size"] == 1])
    pairs = np.concatenate([_widen(r[column]) for r in rows if r["size"] == 2])
    return pairs[keys.pair], singles[keys.context], singles[keys.word]


def score_texts(docs: DataFrame, folds: Folds = Folds()) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of the documents that aren't held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that training has), train_tokens,
    base_score (log10 of the text's probability from single words with one added to each count) and score
    (log10 of its probability in the mixture). A null or empty text is one end.
    """
    spark = docs.sparkSession
    chunks = write_table(chunk_documents(docs, folds), fresh_path(spark, "text-chunks"))
    size = chunks.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    ranges = max(1, math.ceil(size / TOKENS_PER_RANGE))
    totals = write_table(_totals(_requests(chunks, ranges)), fresh_path(spark, "word-totals"))
    seen = totals.where("chunk IS NULL AND size = 1").agg(*(
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("tokens", "distinct", "tokens_rest", "distinct_rest"))).first()
    replies = totals.where("chunk IS NOT NULL")
    without = Mixture(seen.tokens_rest, seen.distinct_rest, np.zeros((BUCKETS, 3)))

    def tally(_: tuple, chunk: pa.Table, replies: pa.Table) -> pa.Table:
        counts = _counts_of(ChunkKeys.of(chunk.to_pylist()[0]), replies, "rest")
        chances = without.estimates(*counts)[:, :2]
        steps = np.where(chances > 0, np.round(STEPS * np.log2(np.maximum(chances, 1e-300))), 1).astype(np.int64)
        cells, many = np.unique(np.column_stack([bucket(counts[1]), steps]), axis=0, return_counts=True)
        return pa.table({"bucket": cells[:, 0], "pair": cells[:, 1], "single": cells[:, 2], "many": many})

    tuned = chunks.where(F.col("role") == TUNED).groupBy("chunk").cogroup(
        replies.where(F.col("role") == TUNED).groupBy("chunk")).applyInArrow(tally, "bucket long, pair long, single long, many long")
    # Steps and buckets are few, whatever the size of the corpus.
    cells = tuned.groupBy("bucket", "pair", "single").agg(F.sum("many").alias("many")).collect()
    weights = learn_weights(np.array([tuple(c) for c in cells], dtype=np.int64).reshape(-1, 4), seen.tokens_rest, seen.distinct_rest)
    model = Mixture(seen.tokens, seen.distinct, weights)

    def score(_: tuple, chunk: pa.Table, replies: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        keys = ChunkKeys.of(row)
        pair, context, word = _counts_of(keys, replies, "every")
        n = len(row["doc_ids"])
        base = np.log10((word + 1) / (model.tokens + model.distinct + 1))
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": np.full(n, row["role"] == SCORED),
            "n_tokens": np.bincount(keys.text, minlength=n), "n_known": np.bincount(keys.text[word > 0], minlength=n),
            "train_tokens": np.full(n, model.tokens), "base_score": np.bincount(keys.text, weights=base, minlength=n),
            "score": np.bincount(keys.text, weights=model.log10(pair, context, word), minlength=n)})

    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
