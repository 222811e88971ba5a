"""Splitting Arrow text columns into words inside tasks, a bounded slice at a time.

Words are runs of characters other than ASCII white space. Each distinct word of a slice is
looked at once; the rest is array arithmetic on its position in the slice's dictionary.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
SLICE_ROWS = 4096


@dataclass
class Words:
    """The words of some texts: ``distinct[index[i]]`` is word i, which stands in text ``text[i]``."""

    distinct: list[str]
    index: np.ndarray
    text: np.ndarray
    counts: np.ndarray


def return_memory() -> None:
    """Give freed memory back to the system, as this worker process may wait beside others for its next task."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def returns_memory(task: Callable) -> Callable:
    """Let a batch function give freed memory back at its end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        return_memory()

    return run


def without_collector(task: Callable) -> Callable:
    """Run a batch function that makes many small lasting objects without searching them for garbage over and over."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()
        try:
            yield from task(batches)
        finally:
            gc.enable()

    return run


def kept_by_worker(name: str, make: Callable):
    """What ``make`` returns, kept for later tasks of the same job in this worker process.

    Task code is sent along with each task, so its own global names last for that task only; an imported
    module stays as long as the process. Only the latest name is kept.
    """
    kept = vars(xxhash).setdefault("minutewise_kept", {})
    if name not in kept:
        kept.clear()
        kept[name] = make()
    return kept[name]


def text_slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, or one row if it is longer."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = int(np.searchsorted(ends, before + size, side="right"))
        end = min(max(end, start + 1), start + SLICE_ROWS, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Split texts (null: none) at ASCII white space, with A-Z in lower case if asked."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts), dtype=np.int64), lengths)
    flat = lists.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    if not pc.all(real).as_py():
        flat, text = flat.filter(real), text[real.to_numpy(zero_copy_only=False)]
    coded = flat.dictionary_encode()
    return Words(coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False), text,
                 np.bincount(text, minlength=len(texts)))


def word_hashes(words: list[str]) -> np.ndarray:
    """A 64-bit hash of each word; equal on every executor."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w) for w in words), dtype=np.uint64, count=len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that sums of them make independent hashes."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
