"""Exact top-k search by inner product over a bit-sliced index.

Vectors are rounded to integers. For a block of vectors the index keeps, for each component, one
bitmap per binary digit: bit r of the bitmap is that digit of row r. A query's inner products with the
whole block are then sums of shifted bitmaps, added by full adders for all rows at once. The lowest
digits are left out, which makes the sums too small by a known amount at most.

The k highest rows are selected on the sums' bitmaps from the most significant down. Every row whose
sum is close enough to the k-th that it could still belong to the result is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from minutewise.functions.shipping import ship_package
from minutewise.session import bounded_broadcast

#: Rows in a block of the index, at most.
BLOCK_ROWS = 16_384
#: Queries that travel together, and how many such packets are broadcast rather than shuffled.
PACKET_QUERIES = 1024
MAX_BROADCAST_PACKETS = 32
#: Lowest binary digits of a component that the index leaves out.
DROPPED_DIGITS = 2

PACKED = "ids binary, width int, vectors binary"


def rounded(vectors: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Usable rows' numbers, and floor(scale * x) of their components, padded with zeros.

    Rows that are null or hold a null or non-finite component are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False).copy()
    usable[row[~np.isfinite(values)]] = False
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(vectors), int(lengths.max(initial=0))), dtype=np.int64)
    finite = np.isfinite(values)
    out[row[finite], place[finite]] = np.floor(scale * values[finite]).astype(np.int64)
    return np.flatnonzero(usable), out[usable]


def pack_vectors(vectors: DataFrame, scale: int, rows: int) -> DataFrame:
    """Rounded vectors of ``vectors`` (vec_id, embedding) in packets of at most ``rows``."""
    ship_package()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packet(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(parts).combine_chunks()
            usable, values = rounded(table["embedding"].combine_chunks(), scale)
            if len(usable):
                ids = table["vec_id"].to_numpy()[usable]
                yield pa.RecordBatch.from_pydict({
                    "ids": [ids.astype("<i8").tobytes()], "width": pa.array([values.shape[1]], pa.int32()),
                    "vectors": [values.astype("<i8").tobytes()]})

        held: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                if held and sum(p.num_rows for p in held) + part.num_rows > rows:
                    yield from packet(held)
                    held = []
                held.append(part)
        if held:
            yield from packet(held)

    return vectors.where("vec_id IS NOT NULL").select("vec_id", "embedding").mapInArrow(pack, PACKED)


def unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[prefix + "ids"], dtype="<i8")
    return ids, np.frombuffer(row[prefix + "vectors"], dtype="<i8").reshape(len(ids), row[prefix + "width"])


def bitmap(rows: np.ndarray) -> int:
    """An integer whose bit r is set where ``rows[r]`` is."""
    return int.from_bytes(np.packbits(rows, bitorder="little").tobytes(), "little")


@dataclass
class BitSlicedBlock:
    """The digits of a block's components above their minimum, most of them as bitmaps."""

    ids: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        self.every = (1 << len(self.ids)) - 1
        self.lowest = self.vectors.min(axis=0)
        above = self.vectors - self.lowest
        self.digits = [int(m).bit_length() for m in above.max(axis=0)]
        self.slices = [[bitmap((column >> d) & 1) for d in range(DROPPED_DIGITS, n)]
                       for column, n in zip(above.T, self.digits, strict=True)]

    def sums(self, query: np.ndarray) -> tuple[list[int], int]:
        """Bitmaps of each row's sum, lowest digit first, and by how much a sum can be too small.

        A negative factor is applied to the inverted digits, so that only positive numbers are added;
        that shifts all sums of the block by the same amount.
        """
        waiting: list[list[int]] = [[] for _ in range(80)]
        slack = 0
        for factor, slices, digits in zip(query.tolist(), self.slices, self.digits, strict=False):
            size = abs(factor)
            slack += size * ((1 << min(DROPPED_DIGITS, digits)) - 1)
            for shift in range(size.bit_length()):
                if size >> shift & 1:
                    for d, rows in enumerate(slices, DROPPED_DIGITS + shift):
                        waiting[d].append(rows if factor > 0 else rows ^ self.every)
        total = []
        for d, maps in enumerate(waiting):
            while len(maps) > 1:
                a, b, c = maps.pop(), maps.pop(), maps.pop() if maps else 0
                half = a ^ b
                maps.append(half ^ c)
                waiting[d + 1].append(a & b | half & c)
            total.append(maps[0] if maps else 0)
        while total and not total[-1]:
            total.pop()
        return total, slack

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of the k best rows; ties go to smaller ids, the query's own rows are out."""
        allowed = self.every & ~bitmap(self.ids == query_id)
        total, slack = self.sums(query)
        sure, tied, bound = 0, allowed, 0
        for d in range(len(total) - 1, -1, -1):
            high = tied & total[d]
            if (sure | high).bit_count() >= k:
                tied, bound = high, bound | 1 << d
            else:
                sure, tied = sure | high, tied & ~total[d]
        rows = at_least(total, bound - slack, allowed)
        places = np.flatnonzero(np.unpackbits(np.frombuffer(
            rows.to_bytes(-(-len(self.ids) // 8), "little"), dtype=np.uint8), bitorder="little"))
        width = min(len(query), self.vectors.shape[1])
        scores = self.vectors[places, :width] @ query[:width]
        best = np.lexsort((self.ids[places], -scores))[:k]
        return places[best], scores[best]


def at_least(total: list[int], bound: int, rows: int) -> int:
    """Those of the rows whose sum is at least ``bound``."""
    if bound <= 0:
        return rows
    if bound.bit_length() > len(total):
        return 0
    above = 0
    for d in range(len(total) - 1, -1, -1):
        if bound >> d & 1:
            rows &= total[d]
        else:
            above |= rows & total[d]
            rows &= ~total[d]
    return above | rows


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each of ``queries`` the k rows of ``vectors`` with the highest inner product, exactly.

    Both have (vec_id, embedding). Returns query_id, rank (from 1), vec_id and score, the inner product of
    floor(scale * x); ties go to the smaller vec_id. A query's own vec_id is no candidate. Vectors that are
    null or hold null or non-finite components take no part, nor do those without an id; shorter ones
    count as padded with zeros. Of several queries with one id the smallest vector counts.
    """
    ship_package()
    asked = queries.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    packets = bounded_broadcast(
        pack_vectors(asked, scale, PACKET_QUERIES).select(*(F.col(c).alias(f"query_{c}") for c in ("ids", "width", "vectors")))
        .withColumn("packet", F.monotonically_increasing_id()), MAX_BROADCAST_PACKETS)
    numbers = F.lit([row.packet for row in packets.select("packet").collect()]).cast("array<bigint>")
    blocks = pack_vectors(vectors, scale, BLOCK_ROWS).withColumn("packet", F.explode(numbers))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            block = BitSlicedBlock(*unpack(row))
            for query_id, query in zip(*unpack(row, "query_"), strict=True):
                places, scores = block.search(int(query_id), query, k)
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.full(len(places), query_id), "vec_id": block.ids[places], "score": scores})

    found = blocks.join(packets, "packet").drop("packet").mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
