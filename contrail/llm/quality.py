"""Quality of documents by the votes of their nearest labelled neighbours.

A document's terms are its words and its shapes: what kinds of characters
stand between blanks (such as ``a##`` for a word that ends in marks), and how
often a word follows itself. Terms are counted in hashed buckets and weighted
by how few of all documents hold them; words and shapes count alike. The directions in which labelled documents vary most
(latent semantic analysis) turn the counts into short vectors. Every document
is compared with all labelled ones, and the nearest vote with their
similarity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.language_id import fold
from contrail.llm.words import pieces
from contrail.sources.tables import read_table

# Buckets of words, and of all terms; those of shapes follow those of words.
WORDS, BUCKETS = 3584, 4096
DIRECTIONS = 64
# Labelled documents that may vote, at most.
VOTERS = 10_000
NEIGHBOURS = 15
# Documents that are compared with all voters at once.
BLOCK = 256

# White space becomes a blank; A to Z are lowered, or letters and digits become their kind.
LOWERED = bytes(32 if 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))
KINDS = bytes(32 if 9 <= c <= 13 else ord("a") if c > 127 or 97 <= c <= 122 else ord("A") if 65 <= c <= 90 else ord("0") if 48 <= c <= 57 else c
              for c in range(256))


class Model(NamedTuple):
    """``weights`` by bucket, ``directions`` buckets by dimensions, and the voters' unit vectors and labels."""

    weights: np.ndarray
    directions: np.ndarray
    voters: np.ndarray
    labels: np.ndarray


@lru_cache(100_000)
def shape_bucket(kinds: bytes) -> int:
    """The bucket of a shape: runs of letters and digits count once, runs of a mark at most twice."""
    short = re.sub(rb"([aA0])\1+", rb"\1", kinds)
    return WORDS + crc32(re.sub(rb"(.)\1{2,}", rb"\1\1", short)) % (BUCKETS - WORDS)


# No other shape has a blank.
REPEATED = shape_bucket(b" ")


def terms(text: bytes | None) -> Counter:
    """How often a text holds the terms of each bucket."""
    found, last = Counter(), []
    for piece in pieces((text or b"").translate(LOWERED)):
        words = last + piece.split()
        found.update(map(WORDS.__rmod__, map(crc32, words[len(last):])))
        if repeated := sum(map(eq, words, words[1:])):
            found[REPEATED] += repeated
        last = words[-1:]
    for piece in pieces((text or b"").translate(KINDS)):
        found.update(map(shape_bucket, piece.split()))
    return found


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one; those of zeros stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def term_rows(found: list[Counter], weights: np.ndarray) -> np.ndarray:
    """Documents by buckets: weighted logarithms of the counts, words and shapes each of length one."""
    rows = np.zeros((len(found), BUCKETS), np.float32)
    for row, own in zip(rows, found, strict=True):
        row[np.fromiter(own, int, len(own))] = np.fromiter(own.values(), float, len(own))
    rows = np.log1p(rows) * weights
    return np.concatenate([unit(rows[:, :WORDS]), unit(rows[:, WORDS:])], axis=1)


def term_weights(docs: DataFrame) -> np.ndarray:
    """The logarithm of how few of all rows of ``docs`` (column ``text``, binary) hold terms of each bucket."""
    def count(batches):
        held, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                held[list(terms(text.as_py()))] += 1
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS + 1)), pa.array([*held.tolist(), n])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS + 1)
    for r in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return np.log((counts[-1] + 1) / (counts[:-1] + 1)).astype(np.float32)


def main_directions(rows: Iterable[np.ndarray], n: int = DIRECTIONS, steps: int = 8) -> np.ndarray:
    """The ``n`` directions (columns) in which the blocks of rows extend most, by subspace iteration."""
    square = sum((block.T @ block for block in rows), np.zeros((BUCKETS, BUCKETS), np.float32))
    found = np.random.default_rng(11).normal(size=(BUCKETS, n)).astype(np.float32)
    for _ in range(steps):
        found, _ = np.linalg.qr(square @ found)
    return found


def learn_quality(docs: DataFrame, labels: DataFrame, voters: int = VOTERS) -> Model:
    """A model from the labelled documents among ``docs``.

    ``labels`` has ``doc_id, quality``; other values than 0 and 1 don't count,
    and of an id with several labels the highest does. Terms are weighted by
    all documents; at most ``voters`` labelled ones vote, chosen by a hash of
    their id.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    weights = term_weights(texts)
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max("quality").cast("int").alias("quality"))
    sample = texts.join(F.broadcast(known.orderBy(F.xxhash64("labelled"), "labelled").limit(voters)), F.col("doc_id") == F.col("labelled"))

    def count(batches):
        for batch in batches:
            found = [terms(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["quality"], pa.array([np.fromiter(f, np.int16, len(f)).tobytes() for f in found], pa.binary()),
                pa.array([np.fromiter(f.values(), np.int32, len(f)).tobytes() for f in found], pa.binary())], names=["doc_id", "quality", "buckets", "times"])

    own = sample.select(F.col("doc_id").cast("long").alias("doc_id"), "quality", "text").mapInArrow(
        count, "doc_id long, quality int, buckets binary, times binary").orderBy("doc_id", "buckets").limit(2 * voters).collect()
    found = [Counter(dict(zip(np.frombuffer(r.buckets, np.int16).tolist(), np.frombuffer(r.times, np.int32).tolist(), strict=True))) for r in own]
    blocks = lambda: (term_rows(found[at:at + BLOCK], weights) for at in range(0, len(found), BLOCK))
    directions = main_directions(blocks())
    vectors = unit(np.concatenate([b @ directions for b in blocks()])) if found else np.empty((0, DIRECTIONS), np.float32)
    return Model(weights, directions, vectors, np.array([r.quality for r in own], np.float32))


def vote(vectors: np.ndarray, model: Model, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """For each unit vector, the share of good ones among its neighbours, weighted by similarity.

    Neighbours are as similar as the ``neighbours``-th or more, so equally near
    ones all vote. Without any, the share of good ones among all voters
    counts, and 1 without voters.
    """
    usual = float(model.labels.mean()) if len(model.labels) else 1.0
    if not len(model.labels):
        return np.full(len(vectors), usual)
    near = np.maximum(vectors @ model.voters.T, 0)
    k = max(0, near.shape[1] - neighbours)
    near[near < np.partition(near, k, axis=1)[:, k:k + 1] - 1e-6] = 0
    total = near.sum(axis=1)
    return np.where(total > 1e-6, near @ model.labels / np.maximum(total, 1e-9), usual).clip(0, 1)


def quality_score(text: Column, model: Model) -> Column:
    """How likely a whole text is good, 0 to 1; a null text counts as empty, and gets the share of good labels."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known, scores = shared.value, []
        for at in range(0, len(texts), BLOCK):
            rows = term_rows([terms(t.as_py()) for t in texts[at:at + BLOCK]], known.weights)
            scores.append(vote(unit(rows @ known.directions), known))
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return score(text.cast("binary"))


def keep_good(docs: DataFrame, model: Model, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, all columns kept."""
    return docs.where(quality_score(F.col(text_col), model) >= least)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from the labels of four fifths of them; the others are marked ``held_out``."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_quality(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= 0.3).cast("int").alias("predicted"))
