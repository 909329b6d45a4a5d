"""Exact duplicates: documents whose texts differ in white space only."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# A candidate for the row that stays is ranked by one number, which a hash
# aggregate can update in place: code points, then the smaller id.
_ID_SPAN = Decimal(10**20)
_ABOVE_ANY_ID = Decimal(2**63)


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _rank(n_chars: Column, doc_id: Column) -> Column:
    by_id = F.lit(_ABOVE_ANY_ID) - doc_id.cast("decimal(20,0)")
    return n_chars.cast("decimal(10,0)") * F.lit(_ID_SPAN) + F.coalesce(by_id, F.lit(0))


def _ranked_id(rank: Column) -> Column:
    by_id = rank % F.lit(_ID_SPAN)
    return F.when(by_id > 0, (F.lit(_ABOVE_ANY_ID) - by_id).cast("long"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash=F.md5) -> DataFrame:
    """Every document with its group of equal texts and the row that stays.

    Texts are grouped by a 128-bit hash of their content without white
    space, and inside a hash by the bytes themselves, so colliding texts
    stay apart. Of a group, the row with the most code points in its
    original text stays, then the one with the smallest id. Copies collapse
    before the shuffle, however many there are; the rows joined back to
    their group hold hashes only.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. A null text
    counts as empty, and all empty texts are one group. A row without an id
    never stays while its group has one with an id. Rows that repeat both id
    and text are all reported, and all of them are kept or dropped alike.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.length(text).alias("n_chars"),
        without_white_space(F.col(text_col)).alias("content"),
    ).withColumn("hash", content_hash("content"))
    groups = (
        rows.groupBy("hash", "content")
        .agg(F.count(F.lit(1)).alias("group_size"), F.max(_rank(F.col("n_chars"), F.col("doc_id"))).alias("best"))
        .select("hash", F.sha2("content", 256).alias("text_sha256"), "group_size",
                _ranked_id(F.col("best")).alias("keep_id"))
    )
    members = rows.select("doc_id", "hash", F.sha2("content", 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, all columns kept."""
    dropped = duplicate_groups(docs, id_col, text_col).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-copy groups of all ``documents``."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))
