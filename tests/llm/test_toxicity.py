import os

import numpy as np

from minutewise.llm.queries import toxicity_scores
from minutewise.llm.toxicity import FactorizationMachine, ToxicityParams, drop_toxic, fit_machine, fit_toxicity, score_toxicity


def test_held_out_accuracy(spark, sf001):
    tables = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_scores(spark, tables).where("held_out").join(labels, "doc_id").collect()
    scores, toxic = np.array([r.score for r in rows]), np.array([r.toxic for r in rows]) == 1
    assert (scores[toxic][:, None] > scores[~toxic][None, :]).mean() > 0.95
    assert ((scores >= 0.7) == [r.predicted for r in rows]).all()
    assert (scores[~toxic] >= 0.7).mean() < 0.01
    assert (scores[toxic] >= 0.7).mean() > 0.75


def test_pairs_count_for_more_than_their_parts():
    """Label 1 only where slots 1 and 2 occur together or not at all: no sum of single weights can tell."""
    rng = np.random.default_rng(1)
    has = rng.random((4000, 2)) < 0.5
    noise = [rng.choice(np.arange(10, 5000), 30, replace=False) for _ in has]
    samples = [np.array([0, *(np.flatnonzero(h) + 1), *n]) for h, n in zip(has, noise)]
    toxic = (has[:, 0] == has[:, 1]).astype(int)
    model = fit_machine(samples, toxic, ToxicityParams())
    assert {1, 2} <= set(model.kept.tolist()) and len(model.kept) < 20
    place = model.place()
    rows = [(r := place[np.array(s)])[r >= 0] for s in ([0], [0, 1], [0, 2], [0, 1, 2])]
    scores = model.score(np.concatenate(rows), np.repeat(np.arange(4), list(map(len, rows))), 4)
    assert scores[0] > 0.7 and scores[3] > 0.7 and scores[1] < 0.3 and scores[2] < 0.3


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    model = FactorizationMachine(64, -0.3, np.arange(0, 20, 2), rng.normal(size=10), rng.normal(size=(10, 3)) / 4)
    texts = [rng.choice(10, size, replace=False) for size in (0, 1, 4, 10)]
    got = model.score(np.concatenate(texts).astype(int), np.repeat(np.arange(4), list(map(len, texts))), 4)
    for text, score in zip(texts, got):
        total = -0.3 + sum(model.weights[i] for i in text)
        total += sum(model.vectors[i] @ model.vectors[j] for i in text for j in text if i < j)
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12


def test_odd_documents_and_labels(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(10, 1), (10, 0), (None, 1), (20, None), (100, 0), (101, 0), (7777, 1)], "doc_id long, toxic int")
    model = fit_toxicity(odd_documents, labels)
    rows = score_toxicity(odd_documents, model).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert drop_toxic(odd_documents, model, threshold=1.1).collect() == odd_documents.collect()
    nothing = fit_toxicity(no_documents, labels)
    assert {r.predicted for r in score_toxicity(odd_documents, nothing).collect()} == {0}
    assert score_toxicity(no_documents, model).count() == 0
