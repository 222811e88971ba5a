import re
from collections import Counter

from minutewise.llm.contamination import ContaminationRule, drop_contaminated, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    windows = {}
    for item_id, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(item_id)
    lengths = {len(w) for w in windows}
    out = Counter()
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        out[(doc_id, len(w), len(hit), tuple(sorted(found)))] += 1
    return out


def benchmark_rows(spark, sf001):
    """Items of the benchmark, and odd ones made up for the test."""
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    long = " ".join(f"w{i}" for i in range(30))
    return [*rows, (900, None), (901, "..."), (902, "Short, one"), (903, long), (904, long), (905, "word")], long


def test_hits_match_a_plain_search(spark, sf001, any_documents):
    items, long = benchmark_rows(spark, sf001)
    docs = [tuple(r) for r in any_documents.select("doc_id", "text").collect()]
    docs += [(5000, f"x {long} y"), (5001, f"x {long.upper()}"), (5002, "a short-ONE b"), (5003, long[:40]), (5004, "É word")] * 2
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, items string, row int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in find_passages(frame, benchmark).collect())
    assert found == expected(docs, items)


def test_only_contaminated_documents_go(spark, odd_documents):
    text = " ".join(f"w{i}" for i in range(13))
    rows = spark.createDataFrame([(1, text), (2, text + " x" * 247), (3, text + " x" * 248), (None, text), (4, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert {r.doc_id for r in drop_contaminated(rows, benchmark).collect()} == {3, 4}
    assert ContaminationRule().one_in == 20
    none = benchmark.where("false")
    assert drop_contaminated(odd_documents, none).count() == odd_documents.count()
    assert find_passages(odd_documents.where("false"), benchmark).count() == 0


def test_columns_may_have_the_names_of_keys(spark):
    text = " ".join(f"w{i}" for i in range(13))
    rows = spark.createDataFrame([(1, text, "x", 1, 2, "d"), (2, "clean", "y", 3, 4, "e")],
                                 "doc_id long, text string, bad string, key int, text_hash int, doc string")
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert list(map(tuple, drop_contaminated(rows, benchmark).collect())) == [(2, "clean", "y", 3, 4, "e")]
