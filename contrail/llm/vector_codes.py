"""Short codes of vectors: a vector is cut into parts, and each part is named by its nearest codebook entry.

Nearest entries are found with a tree of split points (a geometric
near-neighbour access tree). A node knows, for each pair of split points, how
near and how far the entries around the second are from the first. With the
distances from a part to the split points, the triangle inequality rules out
whole branches. Distances are whole numbers and compared exactly; only the
bounds use roots, and these are rounded towards keeping a branch.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import work_path
from contrail.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SCALE = 1024
# Components beyond this count as this, so that sums of squares stay exact in 64-bit floating point numbers.
LARGEST = 1 << 20
# Split points of a node; a node with no more entries than LEAF has no branches.
SPLITS, LEAF = 16, 24
BLOCK = 4096
# Far more than the rounding error of roots and their differences.
SLACK = 1e-6


class Node(NamedTuple):
    """``near`` and ``far`` are split points by branches: distances from one to the entries of the other."""

    entries: np.ndarray
    points: np.ndarray
    branches: list
    near: np.ndarray
    far: np.ndarray


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to those of ``b``; exact for whole numbers up to ``LARGEST``."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def build_tree(codebook: np.ndarray, entries: np.ndarray | None = None) -> Node:
    """The tree over a codebook (entries by components), or over some of its entries."""
    entries = np.arange(len(codebook)) if entries is None else entries
    points = codebook[entries]
    none = np.empty((0, 0))
    if len(entries) <= LEAF:
        return Node(entries, points, [], none, none)
    # Each split point is as far as possible from those before it.
    split, nearest = [0], squares(points, points[:1])[:, 0]
    while len(split) < SPLITS and nearest.max() > 0:
        split.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squares(points, points[split[-1:]])[:, 0])
    if len(split) == 1:
        # All entries are equal: the first is the nearest of them.
        return Node(entries[:1], points[:1], [], none, none)
    split = np.sort(split)
    to_split = squares(points, points[split])
    owner, rest = to_split.argmin(axis=1), np.setdiff1d(np.arange(len(entries)), split)
    branches, near, far = [], np.full((len(split), len(split)), np.inf), np.zeros((len(split), len(split)))
    for k in range(len(split)):
        own = rest[owner[rest] == k]
        branches.append(build_tree(codebook, entries[own]) if len(own) else None)
        if len(own):
            away = np.sqrt(to_split[own])
            near[:, k], far[:, k] = away.min(axis=0), away.max(axis=0)
    return Node(entries[split], points[split], branches, near, far)


def nearest_entries(tree: Node, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, the lower of equally near ones, and the squared distance to it."""
    best, found = np.full(len(parts), np.inf), np.zeros(len(parts), np.int64)
    waiting = [(tree, np.arange(len(parts)), np.zeros(len(parts)))]
    while waiting:
        node, rows, bound = waiting.pop()
        # A branch goes only if all its entries are farther than the best, so that equally near ones are compared.
        keep = bound - SLACK <= np.sqrt(best[rows])
        rows = rows[keep]
        if not len(rows):
            continue
        away = squares(parts[rows], node.points)
        k = away.argmin(axis=1)
        least, entry = away[np.arange(len(rows)), k], node.entries[k]
        better = (least < best[rows]) | ((least == best[rows]) & (entry < found[rows]))
        best[rows[better]], found[rows[better]] = least[better], entry[better]
        roots = np.sqrt(away)
        for j, branch in enumerate(node.branches):
            if branch is not None:
                waiting.append((branch, rows, np.maximum(roots - node.far[:, j], node.near[:, j] - roots).max(axis=1)))
    return found, best.astype(np.int64)


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors by parts by components, scaled and rounded down; zeros fill up the last part."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = np.clip(np.floor(SCALE * flat), -LARGEST, LARGEST).reshape(len(vectors), -1)
    rows = np.pad(rows, ((0, 0), (0, -rows.shape[1] % parts)))
    return rows.reshape(len(rows), parts, -1)


def usable_vectors(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """``rows`` whose vector holds finite numbers only and is as long as most are.

    Rows with a null or empty vector, or with a component that is null or not
    finite, go. Of equally frequent lengths, the greatest counts.
    """
    finite = rows.where(F.size(vector_col) > 0).where(F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    most = finite.groupBy(F.size(vector_col).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return finite.where(F.size(vector_col) == (most.n if most else 0))


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks, parts by entries by components, from all rows of ``vectors`` (see ``usable_vectors``).

    They start as the vectors with the smallest ids; fewer vectors give fewer
    entries. In each round, all parts go to their nearest entry, and an entry
    becomes the mean of its parts, rounded down. Tasks send sums, not vectors.
    """
    own = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    first = own.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    books = whole_numbers(pa.array([r.vector for r in first], pa.list_(pa.float64())), parts).transpose(1, 0, 2) if first else np.empty((parts, 0, 0))
    for _ in range(rounds if first else 0):
        trees = [build_tree(book) for book in books]

        def add_up(batches, trees=trees, shape=books.shape):
            # The last component counts the parts of an entry.
            sums = np.zeros((shape[0], shape[1], shape[2] + 1), np.int64)
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):
                    block = whole_numbers(batch["vector"].slice(at, BLOCK), parts)
                    for k, tree in enumerate(trees):
                        entry, _ = nearest_entries(tree, block[:, k])
                        np.add.at(sums[k], entry, np.pad(block[:, k], ((0, 0), (0, 1)), constant_values=1).astype(np.int64))
            place = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], names=["place", "value"])

        added = own.select("vector").mapInArrow(add_up, "place long, value long").groupBy("place").agg(F.sum("value").alias("value")).collect()
        sums = np.zeros((books.shape[0], books.shape[1], books.shape[2] + 1), np.int64)
        sums.ravel()[[r.place for r in added]] = [r.value for r in added]
        used = sums[..., -1] > 0
        books[used] = sums[used][:, :-1] // sums[used][:, -1:]
    return books


def encode(vector: Column, codebooks: np.ndarray) -> Column:
    """``code`` and ``error`` of a vector: two hex digits a part, and the squared distance to the entries that they name."""
    trees = [build_tree(book) for book in codebooks]

    @F.arrow_udf("struct<code:string,error:long>")
    def nearest(vectors: pa.Array) -> pa.Array:
        codes, errors = [], []
        for at in range(0, len(vectors), BLOCK):
            block = whole_numbers(vectors.slice(at, BLOCK), len(trees))
            entries, away = zip(*(nearest_entries(tree, block[:, k]) for k, tree in enumerate(trees)), strict=True)
            codes += [row.tobytes().hex() for row in np.stack(entries, axis=1).astype(np.uint8)]
            errors += np.sum(away, axis=0).tolist()
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors, pa.int64())], names=["code", "error"])

    return nearest(vector)


def decode(code: str, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[k] for book, k in zip(codebooks, bytes.fromhex(code), strict=True)]) / SCALE


def codebook_checksum(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components as decimal numbers, by part, entry and place."""
    return sha256(",".join(map(str, codebooks.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all usable ``embeddings`` with their error, and the error summed by label."""
    rows = usable_vectors(read_table(spark, tables_dir, "embeddings"))
    books = learn_codebooks(rows)
    path = work_path(spark, "codes")
    rows.select("vec_id", "label", encode(F.col("embedding"), books).alias("nearest")).select("vec_id", "label", "nearest.*").write.parquet(path)
    coded = spark.read.parquet(path)
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_checksum(books)).alias("codebooks_sha256"))
