"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Components are taken to integers first, so counts, sums and distances from the mean are exact. The
covariance is that of the distinct integer vectors, so copies carry no extra weight. Its pivoted
Cholesky factor goes straight into a one-sided Jacobi iteration: once its columns are turned to be
orthogonal, their squared lengths are the eigenvalues and their directions the principal components.
That keeps small eigenvalues accurate, since the covariance itself is never diagonalised.

Tasks add up their rows' products and Spark sums those; only a matrix of the vectors' width squared
reaches the driver, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutewise.functions.shipping import ship_package
from minutewise.llm.vector_search import rounded
from minutewise.session import fresh_path, write_table

SCALE = 64
SWEEPS = 60
#: Rows multiplied at a time.
BATCH_ROWS = 8192


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: ``components`` has one column per component.

    ``count`` distinct vectors have the column sums ``sums``. ``variances`` are the components' own, ``explained``
    their shares of all variance, and ``identity_error`` is how far the covariance of the whitened vectors strays
    from the identity at most.
    """

    count: int
    sums: tuple[int, ...]
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def offsets(self, rows: np.ndarray) -> np.ndarray:
        """``count`` times the rows' distance from the mean: exact integers, of any size where 64 bits don't hold them."""
        wide = np.zeros((len(rows), len(self.sums)), dtype=np.int64)
        shared = min(rows.shape[1], wide.shape[1])
        wide[:, :shared] = rows[:, :shared]
        largest = 2 * self.count * max(int(np.abs(wide).max(initial=0)), *(abs(s) // self.count + 1 for s in self.sums), 1)
        if largest ** 2 * max(1, len(self.sums)) >= 1 << 63:
            return self.count * wide.astype(object) - np.array(self.sums, dtype=object)
        return self.count * wide - np.array(self.sums, dtype=np.int64)

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return self.offsets(rows).astype(np.float64) / self.count

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """L and an order of the rows with ``matrix[order][:, order] = L @ L.T``; L has as many columns as the rank."""
    rest = np.diag(matrix).copy()
    order = np.arange(len(matrix))
    factor = np.zeros_like(matrix)
    least = len(matrix) * np.finfo(float).eps * rest.max(initial=0.0)
    for k in range(len(matrix)):
        pivot = k + int(np.argmax(rest[k:]))
        if not rest[pivot] > least:
            return factor[:, :k], order
        for swapped in (rest, order, factor):
            swapped[[k, pivot]] = swapped[[pivot, k]]
        factor[k, k] = np.sqrt(rest[k])
        below = slice(k + 1, None)
        factor[below, k] = (matrix[order[below], order[k]] - factor[below, :k] @ factor[k, :k]) / factor[k, k]
        rest[below] -= factor[below, k] ** 2
    return factor, order


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Turn pairs of columns until all are orthogonal (one-sided Jacobi).

    Each sweep meets every pair once, as in a round-robin tournament, so half of the columns turn at a time.
    """
    columns = factor.T.copy()
    seats = np.arange(len(columns) + len(columns) % 2)
    for _ in range(SWEEPS):
        turned = False
        for _ in range(len(seats) - 1):
            one, other = seats[:len(seats) // 2], seats[:len(seats) // 2 - 1:-1]
            real = (one < len(columns)) & (other < len(columns))
            one, other = one[real], other[real]
            a, b = columns[one], columns[other]
            aa, bb, ab = (np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b)))
            skew = np.abs(ab) > 4 * np.finfo(float).eps * np.sqrt(aa * bb)
            if skew.any():
                turned = True
                ratio = (bb[skew] - aa[skew]) / (2 * ab[skew])
                tangent = np.where(ratio < 0, -1.0, 1.0) / (np.abs(ratio) + np.hypot(1, ratio))
                cosine = (1 / np.hypot(1, tangent))[:, None]
                sine = cosine * tangent[:, None]
                columns[one[skew]] = cosine * a[skew] - sine * b[skew]
                columns[other[skew]] = sine * a[skew] + cosine * b[skew]
            seats[1:] = np.roll(seats[1:], 1)
        if not turned:
            break
    return columns.T


def principal_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues above 0, falling, and their unit eigenvectors as columns."""
    factor, order = pivoted_cholesky(covariance)
    turned = np.zeros_like(factor)
    turned[order] = orthogonal_columns(factor)
    values = np.einsum("ij,ij->j", turned, turned)
    first = np.argsort(-values, kind="stable")[:most]
    vectors = turned[:, first] / np.sqrt(values[first])
    # Either sign is right; the largest entry is made positive so that reruns agree.
    signs = np.sign(vectors[np.argmax(np.abs(vectors), axis=0), np.arange(len(first))]) if len(first) else 1.0
    return values[first], vectors * signs


def _packed_rows(column: pa.Array, width: int) -> np.ndarray:
    data = b"".join(row.ljust(8 * width, b"\0") for row in column.to_pylist())
    return np.frombuffer(data, dtype="<i8").reshape(-1, width)


def distinct_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Each usable vector once, as its integers' bytes without zeros at the end."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows = rounded(batch.column(0), scale)
            data = [row.astype("<i8").tobytes().rstrip(b"\0") for row in rows]
            yield pa.RecordBatch.from_pydict({"packed": pa.array(data, pa.binary())})

    return vectors.select("embedding").mapInArrow(pack, "packed binary").distinct()


def _products(fit: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of the outer product of ``of(row)`` with itself."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = of(_packed_rows(batch.column("packed").slice(start, BATCH_ROWS), width))
                total = total + part.T @ part
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "product": total.ravel()})

    sums = fit.mapInArrow(multiply, "place long, product double").groupBy("place").agg(F.sum("product").alias("product"))
    rows = sorted((row.place, row["product"]) for row in sums.collect())
    size = int(np.sqrt(len(rows)))
    return np.array([value for _, value in rows], dtype=np.float64).reshape(size, size)


def fit_whitening(vectors: DataFrame, components: int = 16, scale: int = SCALE) -> Whitening:
    """Fit to floor(scale * x) of the distinct vectors of ``vectors`` (embedding array of numbers).

    Vectors that are null or hold a null or non-finite entry are left out; shorter ones count as ending in
    zeros. There are at most ``components`` components, and fewer where the vectors span fewer dimensions:
    none without two different vectors.
    """
    ship_package()
    fit = write_table(distinct_vectors(vectors, scale), fresh_path(vectors.sparkSession, "distinct-vectors"))
    size = fit.agg(F.count(F.lit(1)).alias("rows"), F.max(F.ceil(F.octet_length("packed") / 8)).alias("width")).first()
    count, width = size["rows"], int(size["width"] or 0)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = _packed_rows(batch.column("packed"), width).sum(axis=0)
            yield pa.RecordBatch.from_pydict({"place": np.arange(width), "total": total})

    sums = [0] * width
    if width:
        by_place = fit.mapInArrow(add, "place long, total long").groupBy("place").agg(
            F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        for row in by_place.collect():
            sums[row.place] = int(row.total)
    nothing = np.zeros(0)
    model = Whitening(count, tuple(sums), nothing, np.zeros((width, 0)), nothing)
    if not width:
        return model
    covariance = _products(fit, width, model.centred) / count
    variances, directions = principal_components(covariance, components)
    if not len(variances):
        return model
    model = Whitening(count, tuple(sums), variances, directions, variances / np.trace(covariance))
    error = np.abs(_products(fit, width, model.apply) / count - np.eye(len(variances))).max()
    return Whitening(count, tuple(sums), variances, directions, model.explained, float(error))


def whiten(vectors: DataFrame, model: Whitening, scale: int = SCALE) -> DataFrame:
    """(vec_id, deviation, whitened) for each usable row of ``vectors`` (vec_id, embedding), repeated rows included.

    ``whitened`` has one number per component; ``deviation`` is the squared distance from the mean times the
    square of the number of distinct vectors, an exact integer. Unusable rows are those that the fit leaves out.
    """
    ship_package()

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, rows = rounded(batch.column("embedding"), scale)
            away = (model.offsets(rows) ** 2).sum(axis=1)
            white = model.apply(rows)
            cuts = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(usable)),
                "deviation": pa.array([int(x) for x in away], pa.decimal128(38, 0)),
                "whitened": pa.ListArray.from_arrays(pa.array(cuts), pa.array(white.ravel())),
            })

    return vectors.select("vec_id", "embedding").mapInArrow(
        transform, "vec_id long, deviation decimal(38,0), whitened array<double>")
