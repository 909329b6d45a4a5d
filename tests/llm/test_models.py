"""Language, toxicity and likelihood models: held-out accuracy, brute force and odd rows, on invented texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from contrail.llm import language_id, language_model, toxicity
from contrail.session import work_path
from tests.llm.helpers import SCHEMA, documents, odd_texts, words

# Syllables of two made-up languages.
SYLLABLES = {"aa": ["tho", "ing", "er", "an", "st"], "bb": ["sch", "ü", "lich", "ung", "be"]}


def text_in(lang, rng, n=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_languages_of_held_out_and_odd_texts(spark):
    rng = random.Random(1)
    known = None
    for i, lang in enumerate(SYLLABLES):
        own = documents(spark, [text_in(lang, rng) for _ in range(20)], i * 100, lang)
        known = own if known is None else known.union(own)
    languages = language_id.learn_languages(known.union(documents(spark, [None, "12 !"], 500, None)))
    assert list(languages) == ["aa", "bb"]
    new = [text_in(lang, rng) for lang in ("aa", "bb") * 10]
    got = {r.doc_id: r for r in language_id.predict_languages(documents(spark, [*new, *odd_texts()], extra=("score",)), languages).collect()}
    assert [got[i].lang_pred for i in range(20)] == ["aa", "bb"] * 10
    assert [got[i].lang_pred for i in range(20, 24)] == ["und"] * 4 and got[24].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.learn_languages(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in language_id.predict_languages(documents(spark, new), nothing).collect()} == {"und"}


def test_a_long_text_is_summed_in_chunks(monkeypatch):
    text = "the quick brown fox " * 50
    whole = language_id.profile(text)
    monkeypatch.setattr(language_id, "CHUNK", 100)
    assert np.allclose(language_id.profile(text), whole)


def test_profile_matches_brute_force():
    letters, size = language_id._vectors()[0].astype(int), language_id.DIMENSIONS
    for text in ("Ab c", "x", "Straße, 東京 и Köln 42 ab ab", " \n"):
        points = [language_id._places()[ord(c)] for c in f" {text.lower()} "]
        total = [sum(letters[a][d] * letters[b][d - 1] * letters[c][d - 2] for a, b, c in zip(points, points[1:], points[2:]) if b) for d in range(size)]
        got = language_id.profile(text)
        assert (np.zeros(size) if got is None else got).tolist() == total


def test_letters_of_common_alphabets_have_vectors_of_their_own():
    letters = [c for block in ((0x61, 0x7B), (0xDF, 0x100), (0x3B1, 0x3CA), (0x430, 0x450), (0x3041, 0x3097)) for c in range(*block) if chr(c).isalpha()]
    assert len({int(language_id._places()[c]) for c in letters}) > 0.95 * len(letters)
    assert len({int(language_id._places()[c]) for c in range(0x61, 0x7B)} | {int(language_id._places()[c]) for c in range(0x3041, 0x3097)}) > 105


def test_toxic_terms_are_learned_from_labels_and_found_in_other_texts(spark):
    rng = random.Random(2)
    # Made-up insults that begin alike, in every third document.
    texts = [f"{words(rng, 40)} {f'zork{rng.choice(['an', 'or', 'il'])} blarg' if i % 3 == 0 else ''} {words(rng, 20)}" for i in range(300)]
    docs = documents(spark, [*texts, *odd_texts()], extra=("score",))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (3, None), (6, 1)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    assert {"zork*", "blar*"} <= set(model.terms)
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i] >= 0.5) == (i % 3 == 0) for i in range(200, 300))
    assert all(got[i] < 0.5 for i in range(300, len(got)))


def test_toxic_terms_are_counted_in_all_labelled_documents(spark):
    rng = random.Random(5)
    docs = documents(spark, [f"{words(rng, 30)} {'blarg' if i % 4 == 0 else ''}" for i in range(200)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    assert "blar*" in toxicity.learn_toxicity(docs, labels, rows=12).terms


def test_toxic_texts_of_a_language_with_few_labels_are_found(spark):
    rng = random.Random(6)
    ending = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    # Made-up insults: many labels in one language; in the other, eight, and every second clean text has a word that begins alike.
    common = [(f"{words(rng, 30)} {'blarg' if i % 4 == 0 else ''}", int(i % 4 == 0)) for i in range(400)]
    rare = [(" ".join([text_in("bb", rng), *(f"zorku{ending()}" for _ in range(4 if i % 5 == 0 else i % 2))]), int(i % 5 == 0)) for i in range(80)]
    docs = documents(spark, [t for t, _ in common + rare])
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(common + rare) if i < 440], "doc_id long, toxic int")
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert [got[i] for i in range(440, 480)] == [bool(toxic) for _, toxic in rare[40:]]


def test_toxic_texts_of_many_languages_are_found(spark):
    rng = random.Random(8)
    # Ninety made-up languages, each with an insult of its own.
    insults = ["".join(rng.choice("bcdfghklmnprstvz") + rng.choice("aeiou") for _ in range(4)) for _ in range(90)]
    texts = [f"{words(rng, 10)} {insult if i % 3 == 0 else ''} {words(rng, 5)}" for insult in insults for i in range(60)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(len(texts)) if i % 60 < 48], "doc_id long, toxic int")
    docs = documents(spark, texts)
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    asked = [i for i in range(len(texts)) if i % 60 >= 48]
    assert sum(got[i] == (i % 3 == 0) for i in asked) >= 0.98 * len(asked)


def test_toxicity_without_labels_uses_the_general_list(spark):
    docs = documents(spark, ["you stupid idiot, you are trash", "a kind text", None, ""])
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score >= 0.5 for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()] == [True, False, False, False]


def test_label_model_ranks_voters_by_accuracy_and_sees_copies():
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.3
    good = np.where(truth, rng.random(4000) < 0.8, rng.random(4000) < 0.02)
    bad = np.where(truth, rng.random(4000) < 0.3, rng.random(4000) < 0.2)
    posterior, accuracies, correlations = toxicity.label_model(np.stack([good, bad, bad], axis=1).astype(float), truth.astype(int))
    assert accuracies[0] > accuracies[1] and correlations[1, 2] > 0.9 > abs(correlations[0, 1])
    assert ((posterior > 0.5) == truth).mean() > 0.95


def test_rows_that_stand_for_many_documents_teach_as_those_would():
    rng = np.random.default_rng(5)
    rows, documents = (rng.random((40, 3)) < 0.4).astype(float), rng.integers(1, 300, 40)
    labels = (rows[:, 0] > 0).astype(int)
    every = np.repeat(np.arange(40), documents)
    for got, expected in zip(toxicity.label_model(rows, labels, documents), toxicity.label_model(rows[every], labels[every]), strict=True):
        assert np.allclose(got[every] if len(got) == 40 else got, expected)
    weights = toxicity.linear_classifier(rows, labels, documents)
    assert np.allclose(weights, toxicity.linear_classifier(rows[every], labels[every], np.ones(len(every))))


def test_a_word_beyond_every_class_and_words_of_one_class_sum_to_one():
    net = network(30)
    h = np.random.default_rng(2).normal(0, 1, (1, language_model.HIDDEN)).astype(np.float32)
    found, _ = net.log_likelihood(np.repeat(h, 31, axis=0), np.arange(31))
    assert math.isclose(np.exp(found).sum(), 1, rel_tol=1e-4)


def network(n=6):
    counts = np.array([*range(40, 40 - n, -1), 30.0])
    net = language_model.Network(counts)
    net.weights += np.random.default_rng(1).normal(0, 0.3, len(net.weights)).astype(np.float32)
    return net


def test_network_probabilities_sum_to_one_at_every_step():
    net = network()
    likelihood = lambda d: net.score([np.array(d, np.int32)])[0]
    for start in ([], [2], [2, 6, 1]):
        before = likelihood(start) if start else 0.0
        assert math.isclose(sum(math.exp(likelihood([*start, k]) - before) for k in range(7)), 1, rel_tol=1e-4)


def test_gradient_matches_differences():
    net = network()
    net.weights = net.weights.astype(np.float64)
    net.p = net.views(net.weights)
    x, y, _ = language_model.lanes([np.array([1, 6, 3, 0], np.int32), np.array([2, 2], np.int32)], net.n, 1).window(0, 6)

    def total(gradient=None):
        states, tape = net.forward(x, np.zeros((1, language_model.HIDDEN)))
        found, back = net.log_likelihood(states[y >= 0].astype(np.float64), y[y >= 0], gradient)
        if gradient is not None:
            net.backward(tape, back.reshape(states.shape), gradient)
        return found.sum()

    flat = np.zeros_like(net.weights)
    total(net.views(flat))
    for k in np.argsort(-np.abs(flat))[::40][:12]:
        net.weights[k] += 1e-2
        up = total()
        net.weights[k] -= 2e-2
        down = total()
        net.weights[k] += 1e-2
        assert abs((up - down) / 2e-2 - flat[k]) < 0.02 * max(1, abs(flat[k]))


def test_gradients_of_equal_lanes_add_up():
    net, (x, y, _) = network(), language_model.lanes([np.array([1, 6, 1, 1, 3, 0, 1], np.int32), np.array([2, 2], np.int32)], 6, 1).window(0, 9)

    def gradient(times):
        inputs, found = np.repeat(x, times, axis=1), net.views(np.zeros_like(net.weights))
        states, tape = net.forward(inputs, np.zeros((times, language_model.HIDDEN), np.float32))
        _, back = net.log_likelihood(states.reshape(-1, language_model.HIDDEN), np.repeat(y, times), found)
        assert sorted(net.backward(tape, back.reshape(states.shape), found)) == sorted(set(x.ravel()))
        return found

    once, often = gradient(1), gradient(11)
    assert all(np.allclose(often[k], 11 * once[k], rtol=1e-3, atol=1e-4) for k in once)


def test_softmax_near_the_limits_of_single_precision():
    h = np.array([[0.5, 1], [-0.5, 1]], np.float32)
    for bias in (0, 300, -300):
        weights = np.array([[1, bias], [2, bias], [-1, bias + 1]], np.float32)
        exact = h.astype(float) @ weights.T.astype(float)
        exact -= np.log(np.exp(exact - bias).sum(axis=1, keepdims=True)) + bias
        gradient = np.zeros_like(weights)
        found, back = language_model.softmax(h, weights, np.array([2, 0]), gradient)
        d = np.eye(3)[[2, 0]] - np.exp(exact)
        assert np.allclose(found, exact[[0, 1], [2, 0]], atol=1e-4)
        assert np.allclose(back, d @ weights[:, :1], atol=1e-4) and np.allclose(gradient, d.T @ h, atol=1e-4)


def test_words_are_split_at_ascii_white_space_only(monkeypatch):
    # Invented, partly invalid texts.
    texts = [b" A\xff  b\x0bC ", None, b"", b"x", b"\x1cq\x85 \xc2\xa0Z\x00", b" \n", b"a b " * 9, "\u00c4 \u2003 a".encode()]
    for size in (1, 20, 1000):
        monkeypatch.setattr(language_model, "SPLIT_BYTES", size)
        for known in ([b"a", language_model.END, b"x"], [b"b"], []):
            found = language_model.number_words(pa.array([b"cut off", *texts], pa.binary())[1:], pa.array(known, pa.binary()))
            for text, (places, others) in zip(texts, found, strict=True):
                words = [*(text or b"").lower().split(), language_model.END]
                assert places.tolist() == [known.index(w) if w in known else -1 for w in words]
                assert others.to_pylist() == [w for w in words if w not in known]


def test_training_learns_what_follows_and_keeps_state_over_windows():
    documents = [np.array([0, 1, 2, 3] * 20, np.int32) for _ in range(60)]
    net = language_model.Network(np.array([10.0, 10, 10, 10, 1]))
    before = net.score(documents).sum()
    for _ in range(20):
        net.train(documents)
    assert net.score(documents).sum() > 0.3 * before
    assert np.allclose(net.score(documents[:3], window=7), net.score(documents[:3], width=1, window=50), rtol=1e-4)


def test_a_very_long_document_takes_no_room_in_other_lanes():
    rng = np.random.default_rng(7)
    documents = [rng.integers(0, 7, n).astype(np.int32) for n in (50_000, *range(1, 300))]
    own = language_model.lanes(documents, 6, 100)
    assert len(own.words) == sum(map(len, documents)) and own.steps == 50_000
    last = own.window(49_990, 32)
    assert [a.shape for a in last] == [(10, 1)] * 3 and (last[1][:, 0] == documents[0][-10:]).all()
    net = network()
    assert np.allclose(net.score(documents[1:40]), [net.score([d])[0] for d in documents[1:40]], rtol=1e-4)


def test_scores_don_t_depend_on_the_parts_that_are_scored_together(spark, monkeypatch):
    docs = documents(spark, odd_texts()).select("doc_id", F.col("text").cast("binary").alias("text")).coalesce(1)
    corpus = language_model.count_words(docs, work_path(spark, "counts"))
    weights = language_model.Network(corpus.head).weights
    scores = lambda: np.array([tuple(r) for r in language_model.score_documents(docs, corpus, weights, work_path(spark, "scores")).orderBy("doc_id").collect()])
    whole = scores()
    monkeypatch.setattr(language_model, "PART_WORDS", 40)
    assert np.allclose(scores(), whole, rtol=1e-4)


def test_counts_and_base_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 30)
    monkeypatch.setattr(language_model, "HEAD_WORDS", 10)
    docs = documents(spark, odd_texts(), extra=("n_tokens",)).select("doc_id", F.col("text").cast("binary").alias("text")).repartition(3)
    seen = docs.where("doc_id % 3 <> 1")
    corpus = language_model.count_words(seen, work_path(spark, "counts"))
    weights = language_model.learn_network(seen, corpus)
    got = {r.doc_id: r for r in language_model.score_documents(docs, corpus, weights, work_path(spark, "scores")).collect()}
    tokens = {r.doc_id: [*(r.text or b"").lower().split(), None] for r in docs.collect()}
    counts = Counter(w for i, t in tokens.items() if i % 3 != 1 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in t)
        assert (got[i].n_tokens, got[i].n_known) == (len(t), sum(counts[w] > 0 for w in t))
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0


def test_the_network_learns_from_every_document_that_is_not_held_out(spark, monkeypatch, tmp_path):
    documents(spark, odd_texts() * 4).write.parquet(f"{tmp_path}/documents.parquet")
    learned = []

    def learn(texts, corpus):
        learned.append(texts.count())
        return language_model.Network(corpus.head).weights

    monkeypatch.setattr(language_model, "learn_network", learn)
    scores = language_model.document_likelihoods(spark, str(tmp_path))
    assert learned == [scores.where("not held_out").count()]


def test_the_network_tells_words_beyond_the_first_thousand_apart(spark):
    rng = random.Random(4)
    common = [f"c{k}" for k in range(1500)]
    texts = [" ".join([*rng.sample(common, 750), "left right" if i % 2 else "other", *rng.sample(common, 750)]) for i in range(60)]
    docs = documents(spark, texts).select("doc_id", F.col("text").cast("binary").alias("text")).coalesce(1)
    corpus = language_model.count_words(docs, work_path(spark, "counts"))
    weights = language_model.learn_network(docs, corpus)
    new = documents(spark, ["left right", "left other"]).select("doc_id", F.col("text").cast("binary").alias("text"))
    after = language_model.score_documents(new, corpus, weights, work_path(spark, "scores")).orderBy("doc_id").collect()
    assert after[0].base_score == after[1].base_score and after[0].score > after[1].score + 0.01


def test_likelihoods_without_any_document(spark):
    docs = spark.createDataFrame([], "doc_id long, text binary")
    corpus = language_model.count_words(docs, work_path(spark, "counts"))
    weights = language_model.learn_network(docs, corpus)
    assert language_model.score_documents(docs, corpus, weights, work_path(spark, "scores")).count() == 0


def test_folds_follow_the_checksum_of_the_id(spark):
    got = [r[0] for r in spark.range(50).select(language_id.fold(F.col("id"), 5)).collect()]
    assert got == [zlib.crc32(str(i).encode()) % 5 for i in range(50)]
