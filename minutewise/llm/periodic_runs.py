"""Stretches of text that repeat themselves over and over, and texts without the repeats.

A run is a stretch of words with a period, such as "buy now buy now buy now", that cannot be made longer. Each
run holds a Lyndon word of the length of its period: one that is smaller than all its own endings, for
the usual order of words or for the reverse. So the longest Lyndon word at each place gives all periods worth
trying. How far each holds to the right and to the left is read from suffix trees of the text and of its
reversal.

Most of a text can hold no run of several periods, since its words do not come back soon enough. Such words are
left out before trees are built, which changes no result: a run's words all recur within one period.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutewise.functions.shipping import ship_package
from minutewise.llm.suffix_tree import SuffixTree
from minutewise.llm.words import returns_memory, split_words, text_slices

RUNS = "array<struct<start:long,length:long,period:long>>"
#: Words of the stretches whose runs a task remembers. Beyond that it starts afresh, which costs time only.
MEMO_WORDS = 4_000_000


@dataclass(frozen=True)
class RunRule:
    """Runs count from ``words`` words and ``periods`` periods on; at least two periods make a run."""

    words: int = 6
    periods: int = 4


def repeating_stretches(text: np.ndarray, word: np.ndarray, rule: RunRule) -> tuple[np.ndarray, np.ndarray]:
    """Places that runs may cover, and the stretch that each lies in; ``word[i]`` stands in text ``text[i]``.

    In a run each word has an equal one within a period, and a period is at most the stretch's length over
    ``rule.periods``. Words without one cut a stretch, until nothing changes.
    """
    stretch, place = text, np.arange(len(word))
    while len(place):
        order = np.lexsort((place, word[place], stretch))
        s, w, p = stretch[order], word[place][order], place[order]
        gap = np.where((s[1:] == s[:-1]) & (w[1:] == w[:-1]), np.diff(p), len(word) + 1)
        nearest = np.empty(len(place), dtype=np.int64)
        nearest[order] = np.minimum(np.append(gap, len(word) + 1), np.insert(gap, 0, len(word) + 1))
        size = np.bincount(stretch)[stretch]
        stays = (nearest * rule.periods <= size) & (size >= rule.words)
        if stays.all():
            break
        place, stretch = place[stays], stretch[stays]
        cut = (np.diff(place) > 1) | (np.diff(stretch) > 0)
        stretch = np.cumsum(np.insert(cut, 0, False)) if len(place) else stretch
    return place, stretch


def lyndon_lengths(order: list[int]) -> np.ndarray:
    """The length of the longest Lyndon word at each place: up to the next suffix that comes earlier in ``order``."""
    rank = [0] * len(order)
    for k, suffix in enumerate(order):
        rank[suffix] = k
    lengths = [0] * (len(order) - 1)
    later = [len(order) - 1]
    for i in range(len(order) - 2, -1, -1):
        own = rank[i]
        while rank[later[-1]] > own:
            later.pop()
        lengths[i] = later[-1] - i
        later.append(i)
    return np.array(lengths, dtype=np.int64)


def find_runs(words: np.ndarray, rule: RunRule = RunRule()) -> np.ndarray:
    """(start, length, period) of each run in a row of numbered words, by start and then period."""
    size = len(words)
    forward, backward = SuffixTree(words.tolist()), SuffixTree(words[::-1].tolist())
    periods = np.concatenate([lyndon_lengths(forward.order), lyndon_lengths(forward.order_with_larger_first())])
    places = np.tile(np.arange(size), 2)
    worth = (periods * rule.periods <= size) & (places + periods < size)
    places, periods = places[worth], periods[worth]
    # The suffix of the reversal at ``size - i`` is what stands before place i, read backwards.
    start = places - backward.common(size - places, size - places - periods)
    end = places + periods + forward.common(places, places + periods)
    runs = np.stack([start, end - start, periods], axis=1)
    runs = np.unique(runs[(end - start >= rule.words) & (end - start >= rule.periods * periods)], axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


class RunFinder:
    """Finds the runs of many texts; equal stretches are looked at once."""

    def __init__(self, rule: RunRule):
        self.rule = rule
        self.known: dict[bytes, np.ndarray] = {}
        self.held = 0

    def in_stretch(self, words: np.ndarray) -> np.ndarray:
        # Words are numbered by where they come first, so the numbers are the same in every slice of the corpus.
        _, first, index = np.unique(words, return_index=True, return_inverse=True)
        numbers = np.argsort(np.argsort(first))[index].astype(np.int32)
        key = numbers.tobytes()
        if key not in self.known:
            if self.held > MEMO_WORDS:
                self.known, self.held = {}, 0
            self.known[key] = find_runs(numbers, self.rule)
            self.held += len(numbers)
        return self.known[key]

    def in_texts(self, text: np.ndarray, word: np.ndarray) -> np.ndarray:
        """(start, length, period) of all runs; ``start`` counts the words of all texts."""
        place, stretch = repeating_stretches(text, word, self.rule)
        found = [np.zeros((0, 3), dtype=np.int64)]
        cuts = np.flatnonzero(np.diff(stretch)) + 1
        for part in np.split(place, cuts) if len(place) else []:
            found.append(self.in_stretch(word[part]) + [part[0], 0, 0])
        return np.concatenate(found)


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of ``docs`` (doc_id, text), repeated rows included.

    ``runs`` lists start, length and period in words, by start and then period. ``collapsed`` is the text with
    one space between words and only the first period of each run. Null and empty texts have no runs and no words.
    """
    ship_package()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = RunFinder(rule)
        for batch in batches:
            for part in text_slices(batch):
                words = split_words(part.column("text"), lower=False)
                runs = finder.in_texts(words.text, words.index.astype(np.int64))
                start, length, period = runs.T
                change = np.zeros(len(words.text) + 1, dtype=np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                stays = np.cumsum(change)[:-1] == 0

                def lists(values: pa.Array, text: np.ndarray, rows: int = part.num_rows) -> pa.ListArray:
                    cuts = np.searchsorted(text, np.arange(rows + 1)).astype(np.int32)
                    return pa.ListArray.from_arrays(pa.array(cuts), values)

                kept = pa.array(words.distinct, pa.string()).take(pa.array(words.index[stays]))
                text_starts = np.cumsum(words.counts) - words.counts
                within = words.text[start]
                fields = [pa.array(c) for c in (start - text_starts[within], length, period)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"),
                    "runs": lists(pa.StructArray.from_arrays(fields, ["start", "length", "period"]), within),
                    "collapsed": pc.binary_join(lists(kept, words.text[stays]), " "),
                })

    return docs.select("doc_id", "text").mapInArrow(returns_memory(collapse), f"doc_id long, runs {RUNS}, collapsed string")


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """For each text the number of runs, the one with the most periods, and digests of all runs and of what is left.

    Of runs with equally many periods the first counts, then the one with the smaller period; without runs its
    columns are null.
    """
    def more_periods(a, b):
        ahead = b["length"] * a["period"] - a["length"] * b["period"]
        return F.when(ahead != 0, F.signum(ahead)).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(
            F.signum(a["period"] - b["period"])).cast("int")

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.get(F.array_sort("runs", more_periods), 0)
    return collapsed.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), "runs", "collapsed").select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
