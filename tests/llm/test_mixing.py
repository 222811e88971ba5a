import re
from collections import Counter, defaultdict

import pytest

from minutewise.llm.mixing import MixParams, apportion, mix_documents, plan_mix


def expected_targets(sizes: dict, share=1.5, weights=(5, 2, 1), most=2):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        rest = sum(weight[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_targets_and_taken_words(any_documents):
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in any_documents.select("source", "text").collect():
        sizes[r.source] += words(r.text)
    targets = expected_targets(sizes)
    rows = plan_mix(any_documents).collect()
    assert len(rows) == any_documents.count()
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"] and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert (r.shard is None) == (r.taken == 0) and (r.shard is None or 0 <= r.shard < 64)
        taken[r.source] += r.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, abs=33)


def test_seats_go_to_the_highest_quotients(spark):
    params = MixParams(block_words=10)
    targets = {"a": 530.0, "b": 240.0, "c": 164.0, "d": 57.0, "e": 9.0, "f": 0.0}
    rows = spark.createDataFrame([(s, i, 1000, t) for i, (s, t) in enumerate(targets.items())],
                                 "source string, place int, source_size long, target double")
    seats = dict.fromkeys(targets, 0)
    for _ in range(100):
        seats[max(seats, key=lambda s: targets[s] / (2 * seats[s] + 1))] += 1
    assert {r.source: r.seats for r in apportion(rows, params).collect()} == seats


def test_the_mixed_documents_hold_the_planned_words(odd_documents):
    planned = sum(r.taken for r in plan_mix(odd_documents).collect())
    mixed = mix_documents(odd_documents)
    assert mixed.schema.names == odd_documents.schema.names
    rows = mixed.collect()
    # Equal rows share their words evenly, which may round off one word for each of them.
    assert planned - 2 <= sum(words(r.text) for r in rows) <= planned
    texts = defaultdict(set)
    for r in odd_documents.collect():
        texts[r.doc_id].add(r.text or "")
    assert all(any(t.startswith(r.text) for t in texts[r.doc_id]) and r.n_chars == len(r.text) for r in rows)


def test_every_shard_holds_each_sources_share(spark):
    # Made-up texts of 8 words, so that four fill a block; the second source is taken twice.
    docs = spark.createDataFrame([(i, "w " * 8, "a" if i < 3000 else "b") for i in range(4000)], "doc_id long, text string, source string")
    params = MixParams(weights=(1.0, 5.0), shards=16)
    plan = plan_mix(docs, params).collect()
    assert {r.source: r.passes for r in plan} == {"a": 1, "b": 2}
    assert all(len(r.shards) == r.passes + (r.part > 0) and r.shard == r.shards[0] for r in plan)
    seats, planned = {r.source: r.seats for r in plan}, Counter((r.source, shard) for r in plan for shard in r.shards)
    quotas = Counter((source, int((k + 0.5) * 16 / n)) for source, n in seats.items() for k in range(n))
    assert len(quotas) == 32 and all(abs(planned[key] - 4 * quota) <= 1 for key, quota in quotas.items())
    mixed = mix_documents(docs, params, shard_column="shard")
    assert Counter((r.source, r.shard) for r in mixed.collect()) == planned


def test_whole_documents_end_nearest_the_target(odd_documents):
    plan = plan_mix(odd_documents).collect()
    assert any(0 < r.part < r["size"] for r in plan)
    texts, taken = {(r.doc_id, r.source, r.text) for r in odd_documents.collect()}, defaultdict(int)
    for r in mix_documents(odd_documents, whole_documents=True).collect():
        assert (r.doc_id, r.source, r.text) in texts and r.n_chars == len(r.text)
        taken[r.source] += words(r.text)
    for source in {r.source for r in plan}:
        rows = [r for r in plan if r.source == source]
        cut = sum(r["size"] for r in rows if 0 < r.part < r["size"])
        copies = max(Counter((r.doc_id, r.text_hash) for r in rows).values())
        assert taken[source] <= 2 * rows[0].source_size
        assert abs(taken[source] - rows[0].target) <= copies * cut / 2 + 33


def test_reruns_agree(odd_documents):
    assert sorted(map(str, plan_mix(odd_documents).collect())) == sorted(map(str, plan_mix(odd_documents.repartition(5)).collect()))


def test_no_documents_and_no_words(no_documents, odd_documents):
    assert plan_mix(no_documents).count() == 0 and mix_documents(no_documents).count() == 0
    blank = odd_documents.where("doc_id < 4")
    assert [r.taken for r in plan_mix(blank).collect()] == [0, 0, 0] and mix_documents(blank).count() == 0
