import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from minutewise.llm.token_files import Encoder, read_token_files, write_token_files
from minutewise.session import fresh_path


@pytest.mark.parametrize("by_word", [True, False])
def test_files_hold_what_the_tokenizer_gives(spark, any_documents, tokenizer_file, by_word):
    path = fresh_path(spark, "token-test")
    write_token_files(any_documents, path, tokenizer_file, 1, by_word=by_word)
    found = sorted(tuple(r)[:4] for r in read_token_files(spark, path).drop("shard").collect()
                   if r.doc_id is not None)
    tokenizer, start, expected = Tokenizer.from_file(tokenizer_file), 0, []
    rows = any_documents.select("doc_id", "text").collect()
    for doc_id, text in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        if doc_id is not None:
            expected.append((doc_id, start, len(ids), zlib.crc32(array("I", ids).tobytes())))
        start += len(ids)
    assert found == sorted(expected)


def test_joined_words_are_encoded_as_if_alone(tokenizer_file):
    encoder = Encoder(tokenizer_file, 1, by_word=True)
    assert encoder.between
    words = ["don't", "x1,y2", "\u00e9t\u00e9", "\u200b", "zqxjkv"]
    for some in (words, words[:1], [*words, encoder.between], [f"{encoder.between}-{encoder.between}", *words]):
        alone = [array("H", encoder.tokenizer.encode(word, add_special_tokens=False).ids).tobytes() for word in some]
        assert encoder._encode_new(some) == alone


def test_no_documents(spark, no_documents, tokenizer_file):
    path = fresh_path(spark, "token-test")
    write_token_files(no_documents, path, tokenizer_file, 1)
    assert read_token_files(spark, path).count() == 0
