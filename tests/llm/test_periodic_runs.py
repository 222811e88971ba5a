import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from minutewise.llm.periodic_runs import RunFinder, RunRule, collapse_runs, find_runs, summarize_runs
from minutewise.llm.suffix_tree import SuffixTree

WHITE_SPACE = " \t\n\v\f\r"


def words_of(text):
    for sign in WHITE_SPACE:
        text = (text or "").replace(sign, " ")
    return [w for w in text.split(" ") if w]


def runs_by_trying(words, rule=RunRule()):
    """All runs, found by trying every period at every place."""
    found = []
    for period in range(1, len(words) // rule.periods + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(rule.words, rule.periods * period):
                run = words[start:start + length]
                if not any(run[q:] == run[:-q] for q in range(1, period)):
                    found.append((start, length, period))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_suffixes_agree_as_far_as_the_tree_says():
    draw = random.Random(4)
    for size in (1, 2, 5, 30):
        for _ in range(40):
            text = [draw.randrange(3) for _ in range(size)]
            tree = SuffixTree(text)
            assert list(tree.order) == sorted(range(size + 1), key=lambda i: text[i:])
            assert tree.order_with_larger_first() == sorted(range(size + 1), key=lambda i: [-x for x in text[i:]])
            pairs = [(a, b) for a in range(size + 1) for b in range(size + 1) if a != b]
            want = [next((k for k in range(size) if [*text, -1, -2][a + k:a + k + 1] != [*text, -1, -3][b + k:b + k + 1]
                          or max(a, b) + k == size), size) for a, b in pairs]
            one, other = np.array(pairs).T
            assert tree.common(one, other).tolist() == want


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(1, 3)])
def test_runs_equal_those_found_by_trying(rule):
    draw = random.Random(2)
    for turn in range(1500):
        size, kinds = draw.randint(1, 40), draw.randint(1, 4)
        words = [draw.randrange(kinds) for _ in range(size)]
        if turn % 2:
            start = draw.randrange(size)
            period = 1 + (size - start) // draw.randint(3, 9)
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(size)]
        want = runs_by_trying(words, rule)
        assert list(map(tuple, find_runs(np.array(words), rule).tolist())) == want
        found = RunFinder(rule).in_texts(np.zeros(size, dtype=np.int64), np.array(words))
        assert list(map(tuple, found.tolist())) == want


def expected(text):
    words = words_of(text)
    runs = runs_by_trying(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_odd_texts(spark, odd_documents, no_documents):
    """Texts made up for the test, two runs that overlap and one that fills a long text among them."""
    more = ["a b a b a b a b a b x", "A a A a A a A a", "x x x x x x y y y y y y", "go \n go\tgo  go go", "b a " * 4 + "b b b b b b",
            "one two three " * 9000, "ab c " * 7]
    docs = odd_documents.unionByName(
        spark.createDataFrame([(500 + i, text) for i, text in enumerate(more)] * 2, "doc_id long, text string"), allowMissingColumns=True)
    docs = docs.where("doc_id IS NULL OR doc_id <> 30")
    got = collapse_runs(docs, RunRule()).collect()
    texts = docs.select("doc_id", "text").collect()
    small = [t for t in texts if len(t.text or "") < 10_000]
    key = lambda row: (row[0] is None, row[0], row[2])
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got if r.doc_id != 505), key=key) == sorted(
        ((t.doc_id, *expected(t.text)) for t in small), key=key)
    assert [(list(map(tuple, r.runs)), r.collapsed) for r in got if r.doc_id == 505] == [([(0, 27000, 3)], "one two three")] * 2
    assert collapse_runs(no_documents).count() == 0


def test_summary(spark):
    rows = [(1, [(0, 8, 2), (9, 12, 3), (30, 9, 2)], "x"), (2, [(5, 12, 3), (5, 8, 2)], "é"), (3, [], "")]
    frame = spark.createDataFrame(rows, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    got = {r.doc_id: r for r in summarize_runs(frame).collect()}
    assert got[1][1:6] == (3, 30, 9, 2, 4500) and got[2][1:6] == (2, 5, 8, 2, 4000) and got[3][1:6] == (0, None, None, None, None)
    assert got[1].runs_sha256 == hashlib.sha256(b"0,8,2\n9,12,3\n30,9,2\n").hexdigest()
    assert got[3].runs_sha256 == got[3].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[2].collapsed_sha256 == hashlib.sha256("é".encode()).hexdigest()


def test_all_documents(spark, documents):
    rows = collapse_runs(documents).select("doc_id", F.size("runs").alias("runs"), "collapsed").collect()
    texts = {r.doc_id: r.text for r in documents.where("length(text) < 3000").collect()}
    assert len(rows) == documents.count()
    for row in rows:
        if row.doc_id in texts:
            runs, collapsed = expected(texts[row.doc_id])
            assert (row.runs, row.collapsed) == (len(runs), collapsed)
