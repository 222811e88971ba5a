import math
import re
import zlib
from collections import Counter

import numpy as np

from minutewise.llm.language_model import BUCKETS, Mixture, learn_weights, score_texts


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def held_out(doc_id):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 7 == 2


def test_counts_and_base_scores(any_documents):
    rows = any_documents.select("doc_id", "text").collect()
    seen = Counter(t for r in rows if not held_out(r.doc_id) for t in tokens(r.text))
    total, distinct = sum(seen.values()), len(seen)
    expected = Counter()
    for r in rows:
        own = tokens(r.text)
        base = sum(math.log10((seen[t] + 1) / (total + distinct + 1)) for t in own)
        expected[(r.doc_id, held_out(r.doc_id), len(own), sum(seen[t] > 0 for t in own), total, round(base, 5))] += 1
    found = score_texts(any_documents).collect()
    assert Counter((*tuple(r)[:5], round(r.base_score, 5)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_the_mixture_predicts_held_out_texts_better_than_single_words(documents):
    rows = [r for r in score_texts(documents).collect() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_the_mixture_adds_up_to_one():
    """Over all words that can follow a context, and the unknown one."""
    words = np.array([50, 30, 15, 5, 0])
    after = np.array([3, 0, 5, 0, 0])
    model = Mixture(tokens=100, distinct=4, weights=np.tile([0.6, 0.3, 0.1], (BUCKETS, 1)))
    assert np.isclose((10 ** model.log10(after, np.full(5, 8), words)).sum(), 1)


def test_weights_follow_the_better_estimate():
    pairs_help = np.array([[5, 0, -80, 1000]])
    pairs_fail = np.array([[5, 1, -8, 1000]])
    assert learn_weights(pairs_help, 1000, 100)[5, 0] > 0.95
    assert learn_weights(pairs_fail, 1000, 100)[5, 1] > 0.9
    assert np.allclose(learn_weights(pairs_help, 1000, 100).sum(axis=1), 1)
    assert learn_weights(np.zeros((0, 4), dtype=np.int64), 0, 0).shape == (BUCKETS, 3)


def test_no_documents(no_documents):
    assert score_texts(no_documents).count() == 0
