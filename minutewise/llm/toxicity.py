"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and their five-letter pieces, hashed to a fixed number of slots. The
model adds a weight for each slot that occurs and, through short vectors, a weight for each pair of
slots that occur together. So an insult can count for more beside the mention of a group than
either counts alone, which a purely additive model cannot learn.

The model is fitted on a bounded sample of labelled documents, in one task; scoring runs over all
texts, whole, in parallel.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutewise.functions.shipping import ship_package
from minutewise.llm.words import return_memory, returns_memory, split_words, text_slices

MEMO_WORDS = 300_000
PIECE = 5
#: Each word has several pieces, so texts are taken in smaller slices than elsewhere.
SLICE_BYTES = 3 << 19
#: Most words have no weight. They share one array, as hundreds of thousands are remembered.
NO_ROWS = np.zeros(0, dtype=np.int32)


@dataclass(frozen=True)
class ToxicityParams:
    """Settings of the fit. ``sample`` bounds the labelled documents that it sees.

    A slot carries weight if the classes differ in it by ``min_z`` standard errors, or if beside another of the
    ``paired`` most frequent slots it changes the share of toxic texts by ``min_pair_z`` standard errors more than
    without it. There are millions of pairs, hence the higher bar.
    """

    sample: int = 12_000
    slots: int = 1 << 18
    min_z: float = 5.0
    paired: int = 2048
    min_pair_z: float = 7.0
    factors: int = 8
    epochs: int = 15
    rate: float = 0.1
    decay: float = 1e-4
    seed: int = 7


@dataclass
class FactorizationMachine:
    """The slots that carry weight, with their weights and vectors."""

    slots: int
    bias: float
    kept: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def place(self) -> np.ndarray:
        """For each hash slot its row in the model, or -1."""
        place = np.full(self.slots, -1, dtype=np.int32)
        place[self.kept] = np.arange(len(self.kept), dtype=np.int32)
        return place

    def score(self, rows: np.ndarray, texts: np.ndarray, n_texts: int) -> np.ndarray:
        """Probabilities for texts 0 to n_texts-1; text ``texts[i]`` has the model's row ``rows[i]``."""
        linear = np.bincount(texts, weights=self.weights[rows], minlength=n_texts)
        pairs = np.zeros(n_texts)
        for v in self.vectors.T:
            total = np.bincount(texts, weights=v[rows], minlength=n_texts)
            pairs += total * total - np.bincount(texts, weights=v[rows] ** 2, minlength=n_texts)
        return sigmoid(self.bias + linear + pairs / 2)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Terms:
    """Hash slots of texts' terms; what a word gives is remembered while memory allows."""

    def __init__(self, place: np.ndarray):
        self.place = place
        self.memo: dict[str, np.ndarray] = {}

    def of_word(self, word: str) -> np.ndarray:
        term = f"<{word.strip(string.punctuation)}>"
        pieces = {term, *(term[i:i + PIECE] for i in range(len(term) - PIECE + 1))}
        rows = self.place[[zlib.crc32(p.encode()) % len(self.place) for p in pieces]]
        rows = rows[rows >= 0]
        return np.unique(rows) if len(rows) else NO_ROWS

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(row, text) of every term that occurs, once for each text."""
        words = split_words(texts)
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        for word in words.distinct:
            if word not in self.memo:
                self.memo[word] = self.of_word(word)
        found = [self.memo[w] for w in words.distinct]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        table = np.concatenate([*found, np.zeros(0, dtype=np.int32)]).astype(np.int64)
        if not len(table):
            return table, table
        useful = lengths[words.index] > 0
        n_words = np.int64(len(found))
        seen = np.unique(words.text[useful] * n_words + words.index[useful])
        text, word = seen // n_words, seen % n_words
        counts = lengths[word]
        starts = (np.cumsum(lengths) - lengths)[word]
        at = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))
        pairs = np.unique(np.repeat(text, counts) * len(self.place) + table[at])
        return pairs % len(self.place), pairs // len(self.place)


def interacting_slots(samples: list[np.ndarray], toxic: np.ndarray, slots: np.ndarray, min_z: float) -> np.ndarray:
    """Those of ``slots`` that matter beside another of them, whatever they do alone.

    For each pair the share of toxic texts is taken with both, one, the other and neither. If the two add up, the first
    and last share together equal the middle ones.
    """
    place = np.full(1 + max(int(s.max(initial=0)) for s in (*samples, slots)), -1)
    place[slots] = np.arange(len(slots))
    texts = np.zeros((2, len(slots), len(slots)), dtype=np.float32)
    for label in (0, 1):
        of_label = np.flatnonzero(toxic == label)
        for start in range(0, len(of_label), 1024):
            part = of_label[start:start + 1024]
            has = np.zeros((len(part), len(slots)), dtype=np.float32)
            for row, i in enumerate(part):
                found = place[samples[i]]
                has[row, found[found >= 0]] = 1
            texts[label] += has.T @ has
    matters = np.zeros(len(slots), dtype=bool)
    totals = [float((toxic == label).sum()) for label in (0, 1)]
    alone = [np.diag(texts[label]).astype(float) for label in (0, 1)]
    for one in range(len(slots)):
        contrast, variance, cells = 0.0, 0.0, []
        for label in (0, 1):
            both, own, other = texts[label, one].astype(float), alone[label][one], alone[label]
            cells.append((both, own - both, other - both, totals[label] - own - other + both))
        for sign, clean, bad in zip((1, -1, -1, 1), *cells, strict=True):
            share = (bad + 0.5) / (clean + bad + 1)
            contrast = contrast + sign * share
            variance = variance + share * (1 - share) / (clean + bad + 1)
        strong = np.abs(contrast) >= min_z * np.sqrt(variance)
        strong[one] = False
        matters[one] = strong.any()
    return slots[matters]


def fit_machine(samples: list[np.ndarray], toxic: np.ndarray, params: ToxicityParams) -> FactorizationMachine:
    """Fit to the hash slots of each sample and its 0/1 label.

    ``ToxicityParams`` says which slots get weight. With one class only, or none, every text scores that class's share.
    """
    count, positive = len(toxic), int(toxic.sum())
    share = positive / count if count else 0.0
    bias = float(np.log((share + 1e-9) / (1 - share + 1e-9)))
    if positive in (0, count):
        nothing = np.zeros(0)
        return FactorizationMachine(params.slots, bias, nothing.astype(np.int64), nothing,
                                    np.zeros((0, params.factors)))
    seen = np.zeros((2, params.slots))
    for slots, label in zip(samples, toxic, strict=True):
        seen[label, slots] += 1
    overall = seen.sum(axis=0) / count
    error = np.sqrt(np.maximum(overall * (1 - overall), 1e-9) * (1 / positive + 1 / (count - positive)))
    z = np.abs(seen[1] / positive - seen[0] / (count - positive)) / error
    frequent = np.argsort(-overall, kind="stable")[:params.paired]
    frequent = frequent[overall[frequent] > 0]
    kept = np.union1d(np.flatnonzero(z >= params.min_z), interacting_slots(samples, toxic, frequent, params.min_pair_z))
    rng = np.random.default_rng(params.seed)
    model = FactorizationMachine(params.slots, bias, kept, np.zeros(len(kept)),
                                 rng.normal(0, 0.01, (len(kept), params.factors)))
    place = model.place()
    rows = [r[r >= 0] for r in (place[s] for s in samples)]
    w, v = model.weights, model.vectors
    w_sum, v_sum, bias_sum = np.full(w.shape, 1e-8), np.full(v.shape, 1e-8), 1e-8
    for _ in range(params.epochs):
        for i in rng.permutation(count):
            r = rows[i]
            vr = v[r]
            total = vr.sum(axis=0)
            error = sigmoid(model.bias + w[r].sum() + (total @ total - (vr * vr).sum()) / 2) - toxic[i]
            bias_sum += error * error
            model.bias -= params.rate * error / np.sqrt(bias_sum)
            slope = error + params.decay * w[r]
            w_sum[r] += slope * slope
            w[r] -= params.rate * slope / np.sqrt(w_sum[r])
            slope = error * (total - vr) + params.decay * vr
            v_sum[r] += slope * slope
            v[r] -= params.rate / 2 * slope / np.sqrt(v_sum[r])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, params: ToxicityParams = ToxicityParams()) -> FactorizationMachine:
    """Fit on at most ``params.sample`` labelled documents, drawn by a hash of doc_id.

    ``labels`` has (doc_id, toxic). Rows without a key or a label are left out; a document labelled
    more than once counts as toxic if any label says so.
    """
    ship_package()
    known = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
             .agg((F.max("toxic") > 0).cast("int").alias("toxic")))
    drawn = known.orderBy(F.xxhash64("doc_id", F.lit(params.seed)), "doc_id").limit(params.sample)
    # The sample is bounded by its parameter, so it can always be broadcast.
    texts = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
             .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms(np.arange(params.slots, dtype=np.int32))
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                slots, text = terms.of_texts(part.column("text"))
                cuts = np.searchsorted(text, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "toxic": part.column("toxic"),
                    "slots": pa.array([slots[a:b].astype("<u4").tobytes() for a, b
                                       in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                })

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("doc_id")
        packed = pa.concat_arrays(sample["slots"].cast(pa.large_binary()).chunks)
        ends = np.frombuffer(packed.buffers()[1], dtype=np.int64)[:len(packed) + 1] // 4
        slots = np.split(np.frombuffer(packed.buffers()[2], dtype="<u4")[:ends[-1]], ends[1:-1])
        model = fit_machine(slots, sample["toxic"].to_numpy(), params)
        del sample, packed, slots
        return_memory()
        return pa.table({"bias": [model.bias], "kept": [model.kept.astype("<i8").tobytes()],
                         "weights": [model.weights.astype("<f8").tobytes()],
                         "vectors": [model.vectors.astype("<f8").tobytes()]})

    fitted = (texts.mapInArrow(returns_memory(gather), "doc_id long, toxic int, slots binary").groupBy(F.lit(0).alias("all"))
              .applyInArrow(lambda t: fit(t.select(["doc_id", "toxic", "slots"])),
                            "bias double, kept binary, weights binary, vectors binary").collect())
    if not fitted:
        return fit_machine([], np.zeros(0, dtype=np.int64), params)
    row = fitted[0]
    return FactorizationMachine(params.slots, row.bias, np.frombuffer(row.kept, "<i8"),
                                np.frombuffer(row.weights, "<f8"),
                                np.frombuffer(row.vectors, "<f8").reshape(-1, params.factors))


def _score_batches(docs: DataFrame, model: FactorizationMachine, schema, build) -> DataFrame:
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        terms = Terms(model.place())
        for batch in batches:
            for part in text_slices(batch, SLICE_BYTES):
                rows, texts = terms.of_texts(part.column("text"))
                yield build(part, model.score(rows, texts, part.num_rows))

    return docs.mapInArrow(returns_memory(score), schema)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) for every document; a null or empty text has the model's base score."""
    def build(part: pa.RecordBatch, scores: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": scores,
                                           "predicted": (scores >= threshold).astype(np.int32)})

    return _score_batches(docs.select("doc_id", "text"), model, "doc_id long, score double, predicted int", build)


def drop_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""
    return _score_batches(docs, model, docs.schema,
                          lambda part, scores: part.filter(pa.array(scores < threshold)))
