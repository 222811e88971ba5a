"""The named corpus jobs on small tables made up for the tests, each compared with a plain version of all its columns."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from conftest import sentence
from minutewise.llm import queries

PASSAGE = sentence(50, 30)
TEXTS = {
    1: None, 2: "", 3: " \n ", 4: "word", 5: "WORD", 6: "two words", 10: sentence(3, 60), 11: sentence(3, 60).upper(),
    12: sentence(3, 60).replace("red", "pink", 1), 13: sentence(3, 60) + " and more", 20: f"{sentence(4, 40)} {PASSAGE} end",
    21: f"{sentence(5, 3000)}, {PASSAGE.upper()}", 22: "Short item", 23: "a short  item, twice: Short-item", 24: "Été ÉTÉ x",
    **{100 + i: sentence(9 + i, 20 + i) for i in range(30)},
}
ITEMS = {9: PASSAGE, 10: PASSAGE + " tail", 2: "short item", 3: None, 4: "", 5: "never seen anywhere"}


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    draw = np.random.default_rng(1)
    vectors = [(i, draw.normal(size=8).tolist()) for i in range(250)]
    vectors += [(300, vectors[0][1]), (301, vectors[0][1]), (400, None), (401, [math.nan] * 8), (500, [None] + [1.0] * 7)]
    for name, rows, schema in (("documents", [(k, v, "en", "s", 0) for k, v in TEXTS.items()],
                                "doc_id long, text string, lang string, source string, n_chars long"),
                               ("benchmark", list(ITEMS.items()), "item_id long, text string"),
                               ("embeddings", vectors, "vec_id long, embedding array<float>")):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def rows_by_id(frame, *columns):
    return {r[0]: tuple(r)[1:] for r in frame.select("doc_id", *columns).collect()}


def test_token_files(spark, folder, tokenizer_file):
    tokenizer, start, want = Tokenizer.from_file(tokenizer_file), 0, {}
    for doc_id, text in sorted(TEXTS.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, queries.END_ID]
        want[doc_id] = start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert rows_by_id(queries.token_files(spark, folder), "start", "n_tokens", "ids_crc32") == want


def test_language_model_base_scores(spark, folder):
    end = None
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", lower(v)), end] for k, v in TEXTS.items()}
    held_out = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in TEXTS}
    seen = Counter(t for k, own in tokens.items() if not held_out[k] for t in own)
    total = sum(seen.values())
    got = rows_by_id(queries.language_model_scores(spark, folder), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert set(got) == set(TEXTS)
    for k, own in tokens.items():
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own)
        assert got[k][:5] == (held_out[k], len(own), sum(seen[t] > 0 for t in own), total, pytest.approx(base))
        assert -math.inf < got[k][5] < 0


def test_benchmark_overlap(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    want = {}
    for doc_id, text in TEXTS.items():
        own, hit, items = words(text), set(), []
        for item, item_text in ITEMS.items():
            item_words = words(item_text)
            size = min(13, len(item_words))
            windows = {tuple(item_words[i:i + size]) for i in range(len(item_words) - size + 1)} if size else set()
            at = [i for i in range(len(own) - size + 1) if tuple(own[i:i + size]) in windows]
            hit |= {i + j for i in at for j in range(size)}
            items += [str(item)] if at else []
        want[doc_id] = (len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                        bool(hit) and 20 * len(hit) >= len(own))
    assert {w[4] for w in want.values() if w[1]} == {True, False}
    assert rows_by_id(queries.benchmark_overlap(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_duplicate_groups(spark, folder):
    sets = {}
    for doc_id, text in TEXTS.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc_id] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    group = {k: k for k in TEXTS}
    for a in sorted(TEXTS):
        for b in sorted(TEXTS):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert group[13] == group[12] == group[11] == 10 and group[5] == 4
    want = {k: (len(sets[k]), group[k], group[k] == k) for k in TEXTS}
    assert rows_by_id(queries.duplicate_groups(spark, folder), "n_shingles", "component_id", "kept") == want


def test_nearest_vectors(spark, folder):
    vectors = {r.vec_id: np.floor(1024 * np.array(r.embedding, float)).astype(int)
               for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.vec_id < 400}
    want = []
    for query in (k for k in vectors if k % 100 == 0):
        best = sorted((-int(vectors[query] @ v), k) for k, v in vectors.items() if k != query)[:10]
        want += [(query, rank, k, -score) for rank, (score, k) in enumerate(best, 1)]
    got = queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == sorted(want)
