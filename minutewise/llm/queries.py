"""Named corpus jobs: each applies one operator to a whole table of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutewise.llm.byte_pairs import decode_texts, encode_texts, read_merges
from minutewise.llm.contamination import ContaminationRule, find_passages, is_contaminated
from minutewise.llm.language_model import score_texts
from minutewise.llm.licences import known_licences, scan_licences
from minutewise.llm.mixing import plan_mix
from minutewise.llm.near_duplicates import NearDuplicateRule, near_duplicates
from minutewise.llm.secret_scan import scan_secrets
from minutewise.llm.token_files import read_token_files, write_token_files
from minutewise.llm.toxicity import fit_toxicity, score_toxicity
from minutewise.llm.vector_search import top_inner_products
from minutewise.llm.whitening import fit_whitening, whiten
from minutewise.session import fresh_path, write_table

TOKENIZER_FILE = "word_bpe_49k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
END_ID = 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files and describe each document as read back from them."""
    path = fresh_path(spark, "tokens")
    write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_path(), END_ID, by_word=True)
    return read_token_files(spark, path)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a language model learned from six sevenths of them."""
    return score_texts(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources with target weights takes, and for which shards."""
    return plan_mix(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "shard", "shards")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The credentials in every document."""
    return scan_secrets(_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    found = find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), is_contaminated(ContaminationRule()).alias("contaminated"))


def fitted_labels(labels: DataFrame) -> DataFrame:
    """The labels that a toxicity model may learn from: all but the held-out third of the documents."""
    return labels.where(~_held_out())


def _held_out():
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents from a model fitted to two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, fitted_labels(_table(spark, tables_dir, "labels")))
    return score_toxicity(docs, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are a known licence text or have one-line licence notices."""
    return scan_licences(_table(spark, tables_dir, "documents"), known_licences(spark))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth vector among all vectors."""
    vectors = _table(spark, tables_dir, "embeddings")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 % alike."""
    found = write_table(near_duplicates(_table(spark, tables_dir, "documents"), NearDuplicateRule(shingle=2)),
                        fresh_path(spark, "duplicate-groups"))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the 16 strongest principal components, scaled to unit variance: a row for each of them."""
    vectors = _table(spark, tables_dir, "embeddings")
    model = fit_whitening(vectors)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened", F.get(shares, "place").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"))


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level token ids, and of the bytes that they decode to."""
    merges = read_merges(tokenizer_path(name=RANK_FILE))
    rows = decode_texts(encode_texts(_table(spark, tables_dir, "documents"), merges), merges)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
