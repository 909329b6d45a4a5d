"""Packing documents into training sequences of a fixed window without padding.

Documents longer than the window fill whole windows; what is left of each is a
piece shorter than the window. Pieces are counted by length, in units of a
64th of the window. All combinations of up to four lengths that fill a window
are columns of a non-negative least squares problem, whose solution says how
often to use each. These windows are made first; the remaining pieces then
fill all gaps greedily and are cut where a gap ends.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.tokens import map_encoded, tokenizer_file
from contrail.sources.tables import read_table

WINDOW = 4096
UNITS = 64
MOST_PIECES = 4
# Tokens that one task packs together; what doesn't fill a window goes on to the next block.
BLOCK_TOKENS = 1 << 22
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@lru_cache
def combinations(units: int = UNITS, most: int = MOST_PIECES) -> tuple[tuple[int, ...], ...]:
    """All ways to write ``units`` as a sum of at most ``most`` lengths, longest first."""
    def parts(total, longest, left):
        if total == 0:
            yield ()
        elif left:
            for first in range(min(total, longest), (total + left - 1) // left - 1, -1):
                for rest in parts(total - first, first, left - 1):
                    yield (first, *rest)

    return tuple(parts(units, units, most))


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` with the least ``|a x - b|``, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(used, 0, a.T @ (b - a @ x))
        if gain.max(initial=0) <= 1e-6 * max(1.0, b.max(initial=0)):
            break
        used[gain.argmax()] = True
        while True:
            s = np.zeros_like(x)
            s[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (s <= 1e-9)
            if not low.any():
                x = s
                break
            step = (x[low] / np.maximum(x[low] - s[low], 1e-12)).min()
            x = np.maximum(x + step * (s - x), 0)
            used &= x > 1e-9
    return x


def plan_windows(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations and how often each is to be used, for a histogram of lengths 1 to ``UNITS``."""
    ways = combinations()
    table = np.zeros((UNITS, len(ways)))
    for k, way in enumerate(ways):
        np.add.at(table[:, k], np.array(way) - 1, 1)
    times = np.floor(non_negative_least_squares(table, counts.astype(float)) + 1e-6).astype(int)
    return [(ways[k], int(times[k])) for k in np.flatnonzero(times)]


def pack(pieces: list[tuple], window: int = WINDOW) -> tuple[list[list[tuple]], list[tuple]]:
    """Full windows, and the pieces that are left, shorter than a window together.

    A piece is ``(doc_id, start, ids, doc_tokens)`` with four bytes an id, and
    shorter than the window.
    """
    size = lambda p: len(p[2]) // 4
    unit = window // UNITS
    bins: list[list[tuple]] = [[] for _ in range(UNITS + 1)]
    for p in pieces:
        bins[-(-size(p) // unit)].append(p)
    windows = []
    for way, times in plan_windows(np.array([len(b) for b in bins[1:]])):
        for _ in range(times):
            windows.append([bins[n].pop() for n in way if bins[n]])
    rest = [p for b in bins for p in b]
    done = []
    while windows or rest:
        held = windows.pop() if windows else []
        gap = window - sum(map(size, held))
        while gap:
            if not rest:
                if not windows:
                    return done, held
                rest = windows.pop(0)
            doc_id, start, ids, total = rest.pop()
            if len(ids) > 4 * gap:
                rest.append((doc_id, start + gap, ids[4 * gap:], total))
                ids = ids[:4 * gap]
            held.append((doc_id, start, ids, total))
            gap -= len(ids) // 4
        done.append(held)
    return done, []


def powers_of_two(pieces: list[tuple]) -> list[list[tuple]]:
    """Sequences whose lengths are the powers of two that the pieces' tokens add up to, longest first."""
    left, out = sum(len(p[2]) // 4 for p in pieces), []
    rest = pieces[::-1]
    while left:
        gap = 1 << (left.bit_length() - 1)
        left -= gap
        held = []
        while gap:
            doc_id, start, ids, total = rest.pop()
            if len(ids) > 4 * gap:
                rest.append((doc_id, start + gap, ids[4 * gap:], total))
                ids = ids[:4 * gap]
            held.append((doc_id, start, ids, total))
            gap -= len(ids) // 4
        out.append(held)
    return out


def _rows(first: int, sequences: list[list[tuple]]):
    """One row a piece, a few thousand at a time."""
    rows = []
    for number, pieces in enumerate(sequences, first):
        offset = 0
        for doc_id, start, ids, total in pieces:
            rows.append((doc_id, start, len(ids) // 4, total, number, offset, ids))
            offset += len(ids) // 4
    for at in range(0, len(rows), 2000):
        columns = zip(*rows[at:at + 2000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if k < 6 else pa.binary()) for k, c in enumerate(columns)],
                                         names=[c.split()[0] for c in SCHEMA.split(", ")])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, window: int = WINDOW,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All texts as token sequences of exactly ``window`` tokens, one row a piece of a document.

    Each task packs the documents of its own partition, so nothing is
    shuffled. The tokens at a partition's end that don't fill a window make
    sequences whose lengths are powers of two, so no token is padding. Every
    document ends with ``end_id``; a null text is that id alone. Returns
    ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``, where
    ``ids`` are little-endian unsigned 32-bit integers.
    """
    def run(part, documents):
        number, held, size = part << 33, [], 0
        for doc_id, ids in documents:
            total = len(ids) // 4
            whole = total - total % window
            full = [[(doc_id, at, ids[4 * at:4 * (at + window)], total)] for at in range(0, whole, window)]
            yield from _rows(number, full)
            number += len(full)
            if total > whole:
                held.append((doc_id, whole, ids[4 * whole:], total))
                size += total - whole
            if size >= BLOCK_TOKENS:
                done, held = pack(held, window)
                yield from _rows(number, done)
                number, size = number + len(done), sum(len(p[2]) // 4 for p in held)
        done, held = pack(held, window)
        yield from _rows(number, done + powers_of_two(held))

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return map_encoded(rows, tokenizer, end_id.to_bytes(4, "little"), SCHEMA, run)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences, with a checksum of each piece's ids."""
    return digest(pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json")))


def digest(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
