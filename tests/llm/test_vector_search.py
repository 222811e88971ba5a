import math

import numpy as np
import pytest

from minutewise.llm.vector_search import top_inner_products


def brute(rows, k=10):
    def usable(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    good = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and usable(v)]
    out = set()
    for q, a in {i: v for i, v in good if i % 100 == 0}.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q)[:k]
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    return out


@pytest.mark.parametrize("own", ["table", "odd", "few"])
def test_results_match_all_inner_products(spark, sf001, own):
    if own == "table":
        rows = [tuple(r)[:2] for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    else:
        rng = np.random.default_rng(5)
        rows = [(i, [float(x) for x in np.round(rng.normal(0, 0.4, 6), 1)]) for i in range(300 if own == "odd" else 4)]
        rows += [(1000, None), (1001, [0.5, None]), (1100, [math.nan] * 6), (1101, [math.inf] * 6), (None, [1.0] * 6),
                 (1102, [2.0, -3.0]), (1200, []), (1300, [0.0] * 6)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    found = top_inner_products(frame, frame.where("vec_id % 100 = 0")).collect()
    assert {tuple(r) for r in found} == brute(rows) and len(found) == len(brute(rows))


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_inner_products(none, none).count() == 0
