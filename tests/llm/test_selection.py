"""Quality votes, resampling and vector codes: brute force and odd rows, on invented texts and vectors."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import quality, resampling, vector_codes
from contrail.llm import words as long_texts
from tests.llm.helpers import SCHEMA, documents, odd_texts, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_runs(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return found, [zlib.crc32(r.encode()) % 10_000 for r in [*found, *map(" ".join, zip(found, found[1:], strict=False))]]


def plain_draws(texts, target, share):
    """Rows as the operator should return them; ids are places in ``texts``."""
    s, t = (Counter(b for x in own for b in plain_runs(x)[1]) for own in (texts, target))
    big_s, big_t = s.total() + 10_000, t.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * big_s / ((s[b] + 1) * big_t)))
    rows, long_enough = {}, []
    for i, text in enumerate(texts):
        found, own = plain_runs(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if len(found) >= 20:
            long_enough.append(i)
    for rank, i in enumerate(sorted(long_enough, key=lambda i: (-rows[i][2], i))[:share * len(long_enough) // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize("share", [0, 25, 100])
def test_draws_match_plain_python(spark, share):
    rng = random.Random(1)
    texts = [*odd_texts(), *(words(rng, rng.randrange(10, 60), 80) for _ in range(60))]
    target = [None, "", *(words(rng, 30, 20).upper() for _ in range(10))]
    got = resampling.rank_draws(documents(spark, texts, extra=("score", "rank")).repartition(5), documents(spark, target), share).collect()
    assert {r.doc_id: list(r)[1:] for r in got} == plain_draws(texts, target, share)
    drawn = resampling.draw_documents(documents(spark, texts, extra=("score",)), documents(spark, target), share)
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in got if r["rank"]} and "score" in drawn.columns


def test_runs_go_on_from_piece_to_piece(monkeypatch):
    text = " ".join(odd_texts()[7:])
    monkeypatch.setattr(long_texts, "PIECE", 50)
    for longest in (1, 2, 3):
        monkeypatch.setattr(resampling, "LONGEST", longest)
        found, own = plain_runs(text)
        every = [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
        pieces = list(resampling.runs(text.encode()))
        assert len(pieces) > 100 and sum(n for n, _ in pieces) == len(found)
        assert Counter(h for _, hashes in pieces for h in hashes) == Counter(zlib.crc32(r.encode()) for r in every)


def test_draws_of_rows_without_id_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b " * 10), (None, "a b " * 10), (1, None), (1, "c " * 30)], "doc_id long, text string")
    got = resampling.rank_draws(docs, documents(spark, ["a"]), 100)
    assert sorted(r["rank"] or 0 for r in got.collect()) == [0, 1, 2, 3]
    assert resampling.rank_draws(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], SCHEMA)).count() == 0


def plain_codes(vectors, entries, rounds):
    """Codebooks, codes and errors by comparing every part with every entry."""
    parts = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(np.int64).reshape(len(vectors), 4, -1)
    books = [parts[:entries, k].copy() for k in range(4)]
    nearest = lambda k: ((parts[:, k, None] - books[k][None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for k in range(4):
            own = nearest(k).argmin(axis=1)
            for e in set(own.tolist()):
                books[k][e] = parts[own == e, k].sum(axis=0) // (own == e).sum()
    away = [nearest(k) for k in range(4)]
    codes = ["".join(f"{a[i].argmin():02x}" for a in away) for i in range(len(vectors))]
    return np.array(books), codes, [int(sum(a[i].min() for a in away)) for i in range(len(vectors))]


def test_codes_match_plain_numpy(spark, tmp_path):
    rng = np.random.default_rng(2)
    # Coarse values and repeated vectors, so that many entries are equally near.
    vectors = (rng.integers(-3, 4, (400, 8)) / 4).tolist() + rng.normal(0, 0.3, (200, 8)).tolist()
    vectors += vectors[:50]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(-1, None, 1, "x"), (-2, [], 1, "x"), (-3, [0.1] * 7 + [None], 1, "x"), (-4, [0.1] * 7 + [math.nan], 1, "x"),
           (-5, [0.1] * 7 + [math.inf], 1, "x"), (-6, [0.1] * 3, 1, "x")]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, code string").repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    books, codes, errors = plain_codes(vectors, 256, 4)
    got = {r.vec_id: r for r in vector_codes.embedding_codes(spark, str(tmp_path)).collect()}
    assert [got[i].code for i in range(len(rows))] == codes and len(got) == len(rows)
    assert [got[i].error for i in range(len(rows))] == errors
    by_label = Counter()
    for (_, _, label, _), e in zip(rows, errors, strict=True):
        by_label[label] += e
    assert all(got[i].label_error == by_label[label] for i, _, label, _ in rows)
    assert got[0].codebooks_sha256 == hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert np.abs(vector_codes.decode(codes[0], books) - vectors[0]).max() < 1


@pytest.mark.parametrize("scale", [1, 3, 1 << 20])
def test_the_tree_finds_the_first_of_the_nearest_entries(scale):
    rng = np.random.default_rng(scale)
    for dimensions, entries in ((1, 256), (2, 100), (16, 256), (16, 1)):
        book = rng.integers(-scale, scale + 1, (entries, dimensions)).astype(float)
        asked = np.concatenate([rng.integers(-scale, scale + 1, (500, dimensions)).astype(float), book])
        away = ((asked[:, None] - book[None]) ** 2).sum(axis=2)
        found, least = vector_codes.nearest_entries(vector_codes.build_tree(book), asked)
        assert (found == away.argmin(axis=1)).all() and (least == away.min(axis=1)).all()


def test_the_tree_leaves_branches_out(monkeypatch):
    centres = np.random.default_rng(4).integers(-1000, 1000, (16, 4)) * 100.0
    book = np.repeat(centres, 16, axis=0) + np.random.default_rng(5).integers(-20, 20, (256, 4))
    tree, compared, plain = vector_codes.build_tree(book), [], vector_codes.squares
    monkeypatch.setattr(vector_codes, "squares", lambda a, b: compared.append(len(a) * len(b)) or plain(a, b))
    vector_codes.nearest_entries(tree, book)
    assert sum(compared) < 256 * 256 / 4


def test_codes_of_few_vectors_and_of_none(spark):
    schema = "vec_id long, embedding array<float>"
    none = vector_codes.usable_vectors(spark.createDataFrame([(1, None)], schema))
    assert none.count() == 0 and vector_codes.learn_codebooks(none).size == 0
    few = spark.createDataFrame([(None, [1.0] * 5), (2, [2.0] * 5), (2, [2.0] * 5)], schema)
    books = vector_codes.learn_codebooks(few)
    assert books.shape == (4, 3, 2)
    coded = few.select("vec_id", vector_codes.encode(F.col("embedding"), books).alias("c")).collect()
    assert all(r.c.error == 0 for r in coded) and {r.c.code for r in coded if r.vec_id == 2} == {"00000000"}


def low_quality(rng, kind):
    """Made-up junk: marks after words, shouting, or every word many times."""
    own = words(rng, 30).split()
    if kind == "marks":
        return " ".join(w + rng.choice(["##", "$$$", "&&"]) for w in own)
    return " ".join(own).upper().replace(" ", "!! ") if kind == "shouting" else " ".join(w for w in own for _ in range(8))


def test_quality_of_held_out_and_odd_texts(spark):
    rng = random.Random(3)
    kinds = ["marks", "shouting", "repeats"]
    texts = [low_quality(rng, kinds[i // 4 % 3]) if i % 4 == 0 else words(rng, rng.randrange(30, 80)) for i in range(600)]
    docs = documents(spark, [*texts, *odd_texts()], extra=("score", "labelled")).repartition(4)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(None, 1), (3, None), (5, 7), (4, 0)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    assert len(model.labels) == 400
    got = {r.doc_id: r.q for r in docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("q")).collect()}
    assert sum((got[i] >= 0.3) == (i % 4 > 0) for i in range(400, 600)) >= 196
    assert all(0 <= q <= 1 for q in got.values()) and len(got) == len(texts) + len(odd_texts())
    assert math.isclose(got[600], 0.75, abs_tol=0.01)
    kept = quality.keep_good(docs, model)
    assert {r.doc_id for r in kept.collect()} == {i for i, q in got.items() if q >= 0.3} and kept.columns == docs.columns


def test_votes_match_a_full_search():
    rng = np.random.default_rng(6)
    voters, asked = (quality.unit(rng.normal(size=(n, 8)).astype(np.float32)) for n in (200, 40))
    labels = rng.integers(0, 2, 200).astype(np.float32)
    model = quality.Model(np.empty(0), np.empty(0), voters, labels)
    for q, score in zip(asked, quality.vote(asked, model, 7), strict=True):
        near = sorted(((float(q @ v), y) for v, y in zip(voters, labels, strict=True)), reverse=True)[:7]
        assert math.isclose(score, sum(s * y for s, y in near) / sum(s for s, _ in near), abs_tol=1e-4)


def test_terms_of_a_text_don_t_depend_on_its_pieces(monkeypatch):
    text = "One two2 TWO!!! über-lang (x) (x) (x) " * 40
    whole = quality.terms(text.encode())
    monkeypatch.setattr(long_texts, "PIECE", 60)
    assert quality.terms(text.encode()) == whole
    assert quality.shape_bucket(b"aaa###") == quality.shape_bucket(b"a##") != quality.shape_bucket(b"a#")


def test_quality_without_labels_or_documents(spark):
    nothing = quality.learn_quality(documents(spark, ["a b"]), spark.createDataFrame([], "doc_id long, quality int"))
    assert [r[0] for r in documents(spark, ["a b", None]).select(quality.quality_score(F.col("text"), nothing)).collect()] == [1, 1]
    empty = spark.createDataFrame([], SCHEMA)
    model = quality.learn_quality(empty, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert empty.select(quality.quality_score(F.col("text"), model)).count() == 0
