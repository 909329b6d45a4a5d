"""Document fingerprints: the k smallest hashes of a text's word shingles.

Such a bottom-k sketch is a uniform sample of the distinct shingles. Two
sketches tell how alike their texts are, how far one contains the other and
how many distinct shingles each has, and the sketch of several parts is the
sketch of their merged hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.sources.tables import read_table

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_LEAST, _HASHES = -(2**63), 2.0**64


def sketch(text: Column, size: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The ``size`` smallest distinct shingle hashes, ascending.

    Words are separated by white space and compared in lower case. A text
    of fewer words than a shingle is one shingle; a text without words, or a
    null one, has an empty sketch.
    """
    all_words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(F.array(all_words), lambda ws: F.when(
        F.size(ws) >= words,
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(ws) - words, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(words)])),
    ).when(F.size(ws) > 0, F.array(F.xxhash64(F.array_join(ws, " ")))).otherwise(F.array().cast("array<bigint>")))
    return _smallest(F.get(hashes, F.lit(0)), size)


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of both parts' shingles together."""
    return _smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all; 1 for two empty sketches."""
    both = merge(a, b, size)
    common = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    span = (F.element_at(a, -1).cast("double") - F.lit(float(_LEAST))) / F.lit(_HASHES)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(F.lit(size - 1.0) / span)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 for an empty ``a``."""
    common = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def group_sketches(sketches: DataFrame, key: str, sketch_col: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One merged sketch per ``key``; each task sends at most ``size`` hashes of a key."""
    hashes = sketches.select(F.col(key).alias("key"), F.explode(sketch_col).alias("hash"))
    ranked = hashes.withColumn("place", F.dense_rank().over(Window.partitionBy("key").orderBy("hash")))
    return ranked.where(F.col("place") <= size).groupBy("key").agg(F.sort_array(F.collect_set("hash")).alias("sketch"))


def to_text(a: Column) -> Column:
    """A sketch as lower-case hexadecimal, 16 digits a hash."""
    return F.lower(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, Window]:
    """``doc_id, text, next_text`` in ascending id order; the last row is followed by the first.

    Rows are cut into ranges of ids that each start at an existing id. The
    first row of a range is also sent to the range before it, so every range
    finds its followers on its own. Also returns the window over the ranges,
    in which more columns of the next row can be looked up; rows marked
    ``ahead`` are those copies and are to be dropped afterwards. Null ids
    come first; rows of equal id are ordered by their text.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(_LEAST)).alias("place"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.min("place"), F.percentile_approx("place", [i / ranges for i in range(1, ranges)], 20 * ranges)).first()
    starts = sorted({cuts[0], *(cuts[1] or [])} - {None}) or [0]
    known = F.lit(starts)
    steps = [2**i for i in reversed(range(len(starts).bit_length()))]
    at = F.aggregate(F.lit(steps), F.lit(0), lambda low, step: F.when(
        F.coalesce(F.get(known, low + step) <= F.col("place"), F.lit(False)), low + step).otherwise(low))
    starts_range = F.get(known, F.col("at")) == F.col("place")
    before = F.when(F.col("at") > 0, F.col("at") - 1).otherwise(len(starts) - 1)
    sent = rows.withColumn("at", at).withColumn(
        "ahead", F.explode(F.when(starts_range, F.lit([False, True])).otherwise(F.lit([False]))))
    sent = sent.select("doc_id", "text", "place", "ahead",
                       F.when(F.col("ahead"), before).otherwise(F.col("at")).alias("range"))
    order = Window.partitionBy("range").orderBy("ahead", "place", "text")
    return sent.withColumn("next_text", F.lead("text").over(order)), order


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of an edited copy of each.

    In the edited copy, the last quarter of the text gives way to the start
    of the next document. ``near_edited`` and ``near_next`` are the estimated
    resemblance to that copy and to the next document.
    """
    rows, order = with_next(read_table(spark, tables_dir, "documents"))
    n_chars = F.length("text")
    tail = F.floor(n_chars / 4).cast("int")
    rows = rows.withColumn("own", sketch(F.col("text"))).withColumn("next", F.lead("own").over(order))
    edited = F.concat(F.substring("text", F.lit(1), n_chars - tail), F.substring("next_text", F.lit(1), tail))
    rows = rows.where(~F.col("ahead")).withColumn("edited", edited).withColumn("other", sketch(F.col("edited")))
    return rows.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        to_text(F.col("own")).alias("fingerprint"), to_text(F.col("other")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("other")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next")).alias("near_next"),
    )
