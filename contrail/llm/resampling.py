"""Documents drawn so that their words are spread like those of a target corpus.

Runs of one and two words are counted in hashed buckets, over all documents
and over the target. A document's weight is the mean logarithm of how much
more often the target holds its runs. To each weight comes a random number of
a Gumbel distribution, fixed by the document's id; the highest sums are a
draw without replacement, in proportion to the exponentials of the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.words import pieces
from contrail.operators.ordering import ordinal
from contrail.session import work_path
from contrail.sources.tables import read_table

BUCKETS = 10_000
# Words in the longest runs that are counted.
LONGEST = 2
# Percent of the documents with at least LEAST_WORDS words that are drawn.
SHARE, LEAST_WORDS = 25, 20

# A to Z lowered; all other ASCII characters but letters and digits part words.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def runs(text: bytes | None) -> Iterator[tuple[int, list[int]]]:
    """For each piece of a text: its number of words, and the checksum of every run that ends in it.

    The checksum of a run is that of its words joined by one space; it goes on from that of the run without its last word.
    """
    before: list[bytes] = []
    for piece in pieces((text or b"").translate(WORD_BYTES)):
        new = piece.split()
        words = before + new
        sums = list(map(crc32, words))
        found, spaced = sums[len(before):], [b" " + w for w in words]
        for n in range(1, LONGEST):
            sums = list(map(crc32, spaced[n:], sums))
            found += sums[max(0, len(before) - n):]
        before = words[len(words) - LONGEST + 1:] if len(words) >= LONGEST else words
        yield len(new), found


def count_buckets(texts: DataFrame, text_col: str = "text") -> Counter:
    """How many runs all rows of ``texts`` have in each bucket; every task sends at most one row a bucket."""
    def count(batches):
        total: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                for _, found in runs(text.as_py()):
                    total.update(map(BUCKETS.__rmod__, found))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.int64())], names=["bucket", "n"])

    own = texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    return Counter({r.bucket: r.n for r in own.groupBy("bucket").agg(F.sum("n").alias("n")).collect()})


def bucket_gains(source: Counter, target: Counter) -> list[int]:
    """Thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    s, t = source.total() + BUCKETS, target.total() + BUCKETS
    return [math.floor(1000 * math.log((target[b] + 1.0) * s / ((source[b] + 1.0) * t))) for b in range(BUCKETS)]


def weigh(docs: DataFrame, gains: list[int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row: the mean gain of its runs, rounded down, 0 without words."""
    def weigh_texts(batches):
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found, n_words = Counter(), 0
                for n, own in runs(text.as_py()):
                    n_words += n
                    found.update(map(BUCKETS.__rmod__, own))
                n = found.total()
                rows.append((n_words, n, sum(gains[b] * k for b, k in found.items()) // n if n else 0))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_words", "n_features", "weight"])

    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return own.mapInArrow(weigh_texts, "doc_id long, n_words long, n_features long, weight long")


def gumbel(doc_id: Column, seed: int) -> Column:
    """Thousand times a random number of the Gumbel distribution, rounded down, fixed by the id and the seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0)))


def rank_draws(docs: DataFrame, target: DataFrame, share: int = SHARE, seed: int = 7) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row; those drawn are ranked from 1, the others have no rank.

    ``share`` percent, rounded down, of the documents with at least
    ``LEAST_WORDS`` words are drawn, by falling score, then smaller id. A null
    text has no words, a null id counts as an empty one, and repeated rows are
    drawn each on its own.
    """
    spark = docs.sparkSession
    gains = bucket_gains(count_buckets(docs), count_buckets(target))
    # The weights are read twice: once for their number, once for the order.
    path = work_path(spark, "weights")
    weigh(docs, gains).write.parquet(path)
    scored = spark.read.parquet(path).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
    too_short = F.col("n_words") < LEAST_WORDS
    drawn = scored.where(~too_short).count() * share // 100
    placed = ordinal(scored, [too_short, F.desc("score"), "doc_id"], "place")
    return placed.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, share: int = SHARE, seed: int = 7) -> DataFrame:
    """The rows of ``docs`` whose id is drawn, all columns kept."""
    drawn = rank_draws(docs, target, share, seed).where("rank is not null").select(F.col("doc_id").alias("_drawn"))
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("_drawn")), "left_semi")


def document_draws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with their rank in a draw that resembles the texts of ``benchmark``."""
    return rank_draws(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
