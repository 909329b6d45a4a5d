"""From raw documents to packed training sequences.

Toxic documents go, then copies, then near copies; secrets in what is left are
blotted out, and the texts are packed into token sequences. Every stage is
written before the next one starts, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.llm import exact_dedup, ngram_join, packing, secrets, toxicity
from contrail.llm.tokens import tokenizer_file
from contrail.session import work_path
from contrail.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without toxic ones, by a model learned from the table ``labels``."""
    return toxicity.drop_toxic(docs, toxicity.learn_toxicity(docs, read_table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group whose texts differ in white space only."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group connected by near-equal texts."""
    return ngram_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of the training window, one row a piece of a document."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the packed sequences."""
    docs, path = read_table(spark, tables_dir, "documents"), work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
