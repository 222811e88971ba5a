import math

import numpy as np

from minutewise.llm.queries import whitened_vectors
from minutewise.llm.whitening import fit_whitening, orthogonal_columns, pivoted_cholesky, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, whitened string"


def test_factor_and_components_equal_a_dense_eigensolver():
    rng = np.random.default_rng(3)
    for width, rank in ((1, 1), (5, 5), (12, 7), (33, 33)):
        rows = rng.normal(size=(200, rank)) * np.logspace(0, -4, rank) @ rng.normal(size=(rank, width))
        matrix = rows.T @ rows
        factor, order = pivoted_cholesky(matrix)
        assert factor.shape == (width, rank) and np.allclose(factor, np.tril(factor))
        assert np.allclose(factor @ factor.T, matrix[order][:, order], rtol=1e-12, atol=1e-12 * matrix.max())
        turned = orthogonal_columns(factor)
        inner = turned.T @ turned
        assert np.allclose(inner, np.diag(np.diag(inner)), atol=1e-12 * inner.max())
        values, vectors = principal_components(matrix, 4)
        want = np.linalg.eigvalsh(matrix)[::-1][:4][:rank]
        assert np.allclose(values, want, rtol=1e-9)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10 * matrix.max())


def test_equals_a_plain_version(spark):
    """Rows made up for the test, with copies, nulls and entries that are no numbers."""
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=6) * [9, 5, 3, 2, 1, 0.5]], 1, "x") for i in range(300)]
    rows += [(1000 + i, rows[i][1], 2, None) for i in range(50)] + [(7, rows[7][1], 1, "x")] * 30
    rows += [(2000, None, 1, ""), (2001, [1.0, None, 2.0, 3.0, 4.0, 5.0], 1, ""), (2002, [math.nan] * 6, 1, ""),
             (2003, [math.inf] * 6, 1, ""), (None, rows[3][1], 1, "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    model = fit_whitening(vectors, 4)
    got = whiten(vectors, model).collect()
    assert len(got) == 381

    whole = np.floor(64 * np.array([r[1] for r in rows[:300]], dtype=np.float32).astype(np.float64)).astype(np.int64) + 1_000_000
    fit = np.unique(whole, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = (n * fit - total) / n
    values, vectors_ = np.linalg.eigh(centred.T @ centred / n)
    values, vectors_ = values[::-1][:4], vectors_[:, ::-1][:, :4]
    assert model.count == n and model.identity_error < 1e-10
    assert np.allclose(model.explained, values / np.trace(centred.T @ centred / n), rtol=1e-10)
    by_id = {r.vec_id: r for r in got}
    signs = np.sign((vectors_ * model.components).sum(axis=0))
    for i in range(300):
        away = n * whole[i] - total
        assert int(by_id[i].deviation) == int((away ** 2).sum())
        assert np.allclose(by_id[i].whitened, away / n @ vectors_ / np.sqrt(values) * signs, atol=1e-9)


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert fit_whitening(none).count == 0 and whiten(none, fit_whitening(none)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, ""), (3, [], 0, "")][:2], SCHEMA)
    row = whiten(same, fit_whitening(same)).first()
    assert list(row.whitened) == [] and row.deviation == 0
    line = spark.createDataFrame([(1, [1.0, 2.0], 0, ""), (2, [2.0, 4.0], 0, ""), (3, [], 0, "")], SCHEMA)
    model = fit_whitening(line)
    assert len(model.variances) == 1 and model.identity_error < 1e-12
    assert [len(r.whitened) for r in whiten(line, model).collect()] == [1, 1, 1]
    large = spark.createDataFrame([(1, [1e12], 0, ""), (2, [-1e12], 0, "")], SCHEMA)
    assert all(r.deviation > 1 << 63 or r.deviation > 0 for r in whiten(large, fit_whitening(large)).collect())


def test_one_row_for_each_vector_and_component(spark, sf001):
    rows = whitened_vectors(spark, sf001).collect()
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet").count()
    assert len(rows) == 16 * vectors and {r.component for r in rows} == set(range(1, 17))
    assert len({(r.n, r.identity_error) for r in rows}) == 1 and rows[0].identity_error < 1e-9
    strongest = {r.component: r.explained for r in rows}
    assert sorted(strongest.values(), reverse=True) == [strongest[c] for c in range(1, 17)]
