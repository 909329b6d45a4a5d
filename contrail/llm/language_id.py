"""Language of a text by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are
bound into one vector: each letter's vector, rotated by its place, multiplied.
A text is the sum of the vectors of all its triples, a language the sum of its
texts, and a text gets the language whose sum points most nearly the same way.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import read_table

DIMENSIONS = 512
# Vectors that letters are dealt to by a hash of their code point; place 0 stands for all that isn't a letter.
LETTERS = 1 << 12
CHUNK = 1 << 20
UNKNOWN = "und"


@lru_cache
def _vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters' vectors, rotated for each place in a triple."""
    letters = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (LETTERS + 1, DIMENSIONS))
    return letters, np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)


@lru_cache
def _places() -> np.ndarray:
    """Of every code point, the place of its vector, by multiplicative hashing, which spreads the letters of one alphabet evenly."""
    letters = np.array([chr(c).isalpha() for c in range(0x110000)])
    return np.where(letters, (np.arange(0x110000) * 2654435761 % 2**32) * LETTERS // 2**32 + 1, 0)


def triples(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter triples of a text and how often each occurs; a triple may start or end at a word's edge."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = _places()[points]
    if not codes.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keys = (codes[:-2] << 26) | (codes[1:-1] << 13) | codes[2:]
    return np.unique(keys[codes[1:-1] > 0], return_counts=True)


def profile(text: str | None) -> np.ndarray | None:
    """The vector of a text; null for one without letters. Long texts are summed in chunks."""
    first, second, third = _vectors()
    total = None
    for at in range(0, len(text or ""), CHUNK):
        keys, counts = triples(text[at:at + CHUNK])
        if len(keys):
            bound = first[keys >> 26] * second[(keys >> 13) & 8191] * third[keys & 8191]
            part = counts.astype(np.float32) @ bound.astype(np.float32)
            total = part if total is None else total + part
    return total


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """The vector of every language, from all rows with a text and a language.

    Each task sends one vector a language, and they are added up in Spark.
    Languages are expected to be few (thousands at most).
    """
    def sums(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                if (p := profile(text.as_py())) is not None:
                    total[lang.as_py()] = total.get(lang.as_py(), 0) + p.astype(np.int64)
        for lang, vector in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([vector])], names=["lang", "vector"])

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    parts = rows.mapInArrow(sums, "lang string, vector array<long>").select("lang", F.posexplode("vector").alias("place", "value"))
    added = parts.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    vectors: dict[str, np.ndarray] = {}
    for r in added.collect():
        vectors.setdefault(r.lang, np.zeros(DIMENSIONS))[r.place] = r.value
    return dict(sorted(vectors.items()))


def predict_languages(docs: DataFrame, languages: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every row.

    ``score`` is the cosine between the text and its language, 0 if it is
    negative. A text that is null or has no letter, and any text when no
    language is known, is ``und`` with score 0. Of equally near languages,
    the first in alphabetical order is taken.
    """
    names = [*languages, UNKNOWN]
    known = np.array([v / max(np.linalg.norm(v), 1e-9) for v in languages.values()]).reshape(-1, DIMENSIONS)

    def predict(batches):
        for batch in batches:
            best, scores = [], []
            for text in batch["text"]:
                p = profile(text.as_py()) if len(known) else None
                near = known @ (p / max(np.linalg.norm(p), 1e-9)) if p is not None else np.zeros(1)
                best.append(names[int(near.argmax())] if p is not None else UNKNOWN)
                scores.append(float(np.clip(near.max(), 0, 1)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def fold(doc_id, folds: int):
    """A document's fold, by the checksum of its id's digits; a row without an id is in that of an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all ``documents``, learned from three quarters of them; the others are marked ``held_out``."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    languages = learn_languages(docs.where(~held_out))
    return predict_languages(docs, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
