import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from minutewise.llm.components import connected_components
from minutewise.llm.near_duplicates import (
    MAX_DIFFERENT, NearDuplicateRule, chunk_keys, drop_near_duplicates, first_shared_slot, may_be_similar,
    near_duplicates, samples, shingle_sets, signatures,
)


def shingles(text, n):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def expected_groups(rows, n):
    """(doc_id, set size, smallest doc_id reachable), comparing all pairs."""
    sets = [shingles(t, n) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and min(len(a), len(b)) * 100 >= 80 * max(len(a), len(b)):
                both = len(a & b)
                if 100 * both >= 80 * (len(a) + len(b) - both):
                    group[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least.setdefault(root(i), []).append((doc_id is None, doc_id))
    return Counter((d, len(sets[i]), min(least[root(i)])[1]) for i, (d, _) in enumerate(rows))


def near_copies(count):
    """Variants of one made-up text: some pairs are just similar enough, some just not."""
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    out = []
    for i in range(count):
        own = list(base)
        for _ in range(rng.randrange(12)):
            own[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        out.append((10_000 + i, " ".join(own)))
    return out


def test_groups_match_a_comparison_of_all_pairs(spark, any_documents):
    rows = [tuple(r) for r in any_documents.select("doc_id", "text").collect()] + near_copies(250)
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    found = near_duplicates(frame, NearDuplicateRule(shingle=2)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected_groups(rows, 2)


def test_one_document_of_each_group_stays(odd_documents, no_documents):
    kept = drop_near_duplicates(odd_documents)
    assert kept.schema.names == odd_documents.schema.names
    ids = Counter(r.doc_id for r in kept.collect())
    assert [ids[i] for i in (10, 11, 12, 13)] == [1, 0, 0, 0]
    assert ids[20] == 1 and ids[1] == ids[2] == ids[3] == 1 and ids[None] == 2
    assert drop_near_duplicates(no_documents).count() == 0


def test_close_signatures_share_a_key():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 256, (300, 64), dtype=np.uint8)
    changed = rows.copy()
    for row in changed:
        row[rng.choice(64, MAX_DIFFERENT, replace=False)] += 1
    shared = np.array([a == b for a, b in zip(chunk_keys(rows), chunk_keys(changed), strict=True)])
    assert shared.any(axis=0).all()
    assert (first_shared_slot(rows != changed) == shared.argmax(axis=0)).all()


def test_signatures_estimate_similarity():
    words = [f"w{i}" for i in range(2000)]
    sets, counts = shingle_sets(pa.array([" ".join(words[:1500]), " ".join(words[500:]), "", None]), 1)
    assert counts.tolist() == [1500, 1500, 0, 0]
    a, b, *_ = signatures(sets, counts)
    assert abs((a == b).mean() - 0.5) < 0.2


def test_samples_pass_all_similar_sets():
    rng = np.random.default_rng(5)
    for size in (5, 60, 400, 3000):
        texts = []
        # 80 % alike or just above, then 75 %, then a third.
        for changed in [size // 9] * 100 + [size // 7] * 100 + [size // 2] * 100:
            words = rng.integers(0, 10**12, size + changed).astype(str)
            texts += [" ".join(words[:size]), " ".join(words[changed:])]
        sets, counts = shingle_sets(pa.array(texts), 1)
        sample = np.frombuffer(b"".join(samples(sets, counts).to_pylist()), dtype=np.uint32)
        evens = np.arange(0, len(texts), 2)
        passed = may_be_similar(evens, evens + 1, sample, counts, 80)
        assert passed[:100].all()
        assert size < 50 or not passed[200:].any()
        assert size != 400 or not passed[100:].any(), "sets that the sample holds whole are told apart closely"


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50, 90)] + [(200, 200 + i) for i in range(1, 60)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(50, 91), 50), **dict.fromkeys(range(200, 260), 200)}
