import os

import pytest

WORDS = "red green blue one two three four five six seven eight nine ten sun moon star rain snow".split()
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, seats string, rank string, key string"


def document(doc_id, text, source="a"):
    """A row of documents with some more columns, named like columns that the operators use."""
    return (doc_id, text, "en", source, None if text is None else len(text), "x", None, "y")


def sentence(seed: int, words: int) -> str:
    return " ".join(WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] + str((seed + i) % 5) for i in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows made up for the tests: nulls, empty and long texts, repeated rows and near copies."""
    base = sentence(3, 60)
    rows = [
        document(1, None), document(2, ""), document(3, " \t\n "), document(4, "word"), document(5, "two words"),
        document(10, base), document(11, base), document(12, base.replace("red", "pink", 1)), document(13, base.upper()),
        document(20, sentence(5, 40), None), document(20, sentence(5, 40), None), document(None, sentence(6, 30), "b"),
        document(None, None, None), document(30, sentence(8, 30_000), "b"), document(31, "Été ÉTÉ  x İi", "c"),
        *(document(100 + i, sentence(9 + i, 20 + i), "abc"[i % 3]) for i in range(40)),
    ]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.fixture(scope="session")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


@pytest.fixture(scope="session")
def tokenizer_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(params=["odd_documents", "documents"])
def any_documents(request):
    return request.getfixturevalue(request.param)
