import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from minutewise.llm.byte_pairs import Encoder, TextStream, decode_texts, encode_texts, read_merges
from minutewise.llm.queries import byte_pair_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="session")
def rank_file(tokenizer_file):
    return os.path.join(os.path.dirname(tokenizer_file), "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="session")
def merges(rank_file):
    return read_merges(rank_file)


def known_coding(merges):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=merges.ranks, special_tokens={})


def encode(merges, texts):
    ids, counts = Encoder(merges).encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


def test_random_texts_equal_a_known_encoder(merges):
    """Texts made up of tokens and of characters where pieces begin and end."""
    draw = random.Random(1)
    signs = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "'s", "'", "é", "漢", "0", "12", "--", "====", "\x1c", "\x85",
             " ", "　", "А", "İ", "ß", "🙂", "՘", "http", "://", "."]
    tokens = [token for token in merges.ranks if len(token) > 1]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 30))) for _ in range(4000)]
    texts += [b"".join(draw.choice(tokens) for _ in range(draw.randint(1, 6))).decode("utf-8", "replace") for _ in range(4000)]
    coding = known_coding(merges)
    assert encode(merges, texts) == [coding.encode_ordinary(text) for text in texts]


def test_vocabulary_with_ties_and_a_token_that_no_merge_makes(tmp_path):
    """No two tokens make "bbb", so merging never does; alone it is still one token."""
    ranks = {bytes([i]): i for i in range(256)}
    for token in (b"bbb", b"aa", b"ab", b"aab", b"ba", b"abab", b"aaaa", b"aaa"):
        ranks[token] = len(ranks)
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(token) + b" %d\n" % rank for token, rank in ranks.items()))
    merges = read_merges(str(path))
    assert ranks[b"bbb"] not in merges.halves and ranks[b"aaaa"] in merges.halves
    texts = [format(i, f"0{n}b").replace("0", "a").replace("1", "b") for n in range(1, 11) for i in range(1 << n)]
    coding = known_coding(merges)
    assert encode(merges, texts) == [coding.encode_ordinary(text) for text in texts]


def test_characters_may_be_spread_over_portions(merges):
    text = "Été 漢字 🙂🙂 naïve"
    tokens = {rank: token for token, rank in merges.ranks.items()}
    stream = TextStream(tokens)
    assert "".join([*(stream.feed([merges.ranks[bytes([b])]]) for b in text.encode()), stream.close()]) == text
    broken = TextStream(tokens)
    assert broken.feed([merges.ranks[b"\xf0"], merges.ranks[b"a"]]) + broken.close() == "�a"
    cut = TextStream(tokens)
    assert (cut.feed([merges.ranks[b"\xf0"]]), cut.close()) == ("", "�")


def test_round_trip(spark, any_documents, merges):
    docs = any_documents.select("doc_id", "text").collect()
    coding = known_coding(merges)
    rows = decode_texts(encode_texts(any_documents, merges), merges).collect()
    order = lambda row: (row[0] is None, row[0], row[1])
    assert sorted(((r.doc_id, r.text, r.ids) for r in rows), key=order) == sorted(
        ((d.doc_id, d.text or "", coding.encode_ordinary(d.text or "")) for d in docs), key=order)


def test_null_ids_and_no_rows(spark, no_documents, merges):
    assert encode_texts(no_documents, merges).count() == 0
    row = decode_texts(spark.createDataFrame([(1, None, "x")], "doc_id long, ids array<int>, text string"), merges).first()
    assert (row.ids, row.text) == (None, "")


def test_digests_of_all_documents(spark, sf001, merges):
    coding = known_coding(merges)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = byte_pair_tokens(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = coding.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
