"""From raw documents to token files, in stages that each work on what the one before has kept.

``run(spark, tables_dir)`` applies the stages to the table ``documents`` of a folder of Parquet tables
and returns the last one's result. Every stage is written to the shared folder and read back, so a
failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from minutewise.llm.contamination import drop_contaminated
from minutewise.llm.mixing import mix_documents
from minutewise.llm.near_duplicates import drop_near_duplicates
from minutewise.llm.queries import END_ID, fitted_labels, tokenizer_path
from minutewise.llm.token_files import read_token_files, write_token_files
from minutewise.llm.toxicity import drop_toxic, fit_toxicity
from minutewise.session import fresh_path, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a model fitted to the labelled ones finds toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return drop_toxic(docs, fit_toxicity(docs, fitted_labels(labels)))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a benchmark has leaked into."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return mix_documents(docs, whole_documents=True)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents as token files and describe each as read back."""
    path = fresh_path(spark, "tokens")
    write_token_files(docs, path, tokenizer_path(), END_ID, by_word=True)
    return read_token_files(spark, path)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, tables_dir), fresh_path(spark, name.replace(" ", "-")))
    return docs
