"""Toxic documents by weak supervision.

Voters are words and word beginnings: a general list of insults, and terms
that labelled toxic documents hold far more often than others. A generative
model of their votes estimates how accurate each voter is and how much voters
repeat each other, and gives each training document a probability of being
toxic. A linear classifier learns these from counts of the voters' terms, and
scores all texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.language_id import fold
from contrail.session import checkpoint_dir
from contrail.sources.tables import read_table

# Common English insults.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

# Labelled documents that the weights of voters and classifier are fitted to, at most; terms are counted in all.
TRAINING_ROWS = 20_000
# Terms that may vote, at most; a language needs about ten.
MOST_VOTERS = 512
# Beginnings of words that may be terms, besides whole words.
BEGINNINGS = (4, 5, 6)
# A term's likelihood ratio against chance, and how many times likelier toxic documents must hold it.
LEAST_EVIDENCE, LEAST_ODDS = 30.0, 8.0
# The same for beginnings that occur twice in a text. That is rare by chance, so a language with few toxic labels needs no more.
LEAST_EVIDENCE_TWICE = 12.0
KNOWN_WORDS = 500_000
WORDS = re.compile(r"[^\W\d_]+").findall


class Model(NamedTuple):
    terms: tuple[str, ...]
    weights: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray


class Terms(dict):
    """The voter of a word, or -1; up to ``KNOWN_WORDS`` are kept.

    A term ending in ``*`` is a word's beginning; with ``**``, a text must
    hold it twice.
    """

    def __init__(self, terms):
        super().__init__()
        self._terms = {t.replace("**", "*"): k for k, t in enumerate(terms)}
        self.twice = {k for k, t in enumerate(terms) if t.endswith("**")}

    def __missing__(self, word: str) -> int:
        w = word.lower()
        found = next((k for t in (w, *(w[:n] + "*" for n in BEGINNINGS)) if (k := self._terms.get(t)) is not None), -1)
        if len(self) < KNOWN_WORDS:
            self[word] = found
        return found


def votes(text: str | None, terms: Terms) -> Counter:
    """How often each voter's term occurs in a text."""
    found = Counter(map(terms.__getitem__, WORDS(text or "")))
    found.pop(-1, None)
    for k in terms.twice & found.keys():
        if found[k] < 2:
            del found[k]
    return found


def features(voters: Iterable[int], times: int, n_voters: int) -> np.ndarray:
    """Whether each voter votes, the logarithm of all terms' count, and a constant."""
    row = np.zeros(n_voters + 2)
    row[list(voters)] = 1
    row[-2], row[-1] = math.log1p(times), 1
    return row


def find_terms(labelled: DataFrame) -> tuple[str, ...]:
    """Words and beginnings that labelled toxic documents hold far more often than others.

    ``labelled`` has ``text, toxic``. Of terms that contain one another, the
    shortest that is good enough counts. A beginning may also be a term where
    it occurs twice: clean texts hold many a beginning once, by chance.
    """
    def rows(n):
        keys = list({*n[0], *n[1]})
        for at in range(0, len(keys), 100_000):
            part = keys[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *(pa.array([n[k][t] for t in part], pa.int64()) for k in (1, 0))],
                                             names=["term", "toxic", "clean"])

    def count(batches):
        n: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                words = [w.lower() for w in WORDS(text.as_py() or "")]
                own = n[toxic.as_py()]
                own.update({"", *words})
                for k in BEGINNINGS:
                    begun = Counter([w[:k] for w in words if len(w) >= k])
                    own.update([w + "*" for w in begun])
                    own.update([w + "**" for w, times in begun.items() if times > 1])
                if len(n[0]) + len(n[1]) > 1_000_000:
                    yield from rows(n)
                    n = Counter(), Counter()
        yield from rows(n)

    counts = labelled.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 0").checkpoint()
    total = counts.where("term = ''").first()
    if total is None or not total.toxic or not total.clean:
        return INSULTS
    share = total.toxic / (total.toxic + total.clean)
    n = F.col("toxic") + F.col("clean")
    part = lambda k, p: F.when(k > 0, k * F.log(k / (n * F.lit(p)))).otherwise(0.0)
    evidence = 2 * (part(F.col("toxic"), share) + part(F.col("clean"), 1 - share))
    odds = (F.col("toxic") + 0.5) / total.toxic / ((F.col("clean") + 0.5) / total.clean)
    least = F.when(F.col("term").endswith("**"), LEAST_EVIDENCE_TWICE).otherwise(LEAST_EVIDENCE)
    good = counts.where((F.col("term") != "") & (evidence >= least) & (odds >= LEAST_ODDS))
    terms = list(INSULTS)
    for r in good.orderBy(F.desc(evidence), "term").limit(20 * MOST_VOTERS).collect():
        stem = r.term.rstrip("*")
        if len(terms) < MOST_VOTERS and not any(stem.startswith(t.rstrip("*")) for t in terms):
            terms = [t for t in terms if not (r.term.endswith("*") and t.startswith(stem))] + [r.term]
    return tuple(terms)


def label_model(voted: np.ndarray, labels: np.ndarray, documents: np.ndarray | None = None, rounds: int = 25) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Posterior of each document, accuracies of each voter, and correlations between voters.

    ``voted`` is rows by voters, 0 or 1; a row stands for as many equal
    ``documents``. Expectation maximisation of a
    model in which voters fire with their own rate in either class. A voter's
    evidence is divided by how much it repeats others beyond what the class
    explains. The given ``labels`` are one more voter, right 98 times in 100.
    """
    documents = np.ones(len(voted)) if documents is None else documents
    posterior = np.where(labels == 1, 0.98, 0.02)
    given = np.log(0.98 / 0.02) * np.where(labels == 1, 1, -1)
    rates, correlations = np.zeros((2, voted.shape[1])), np.eye(voted.shape[1])
    for _ in range(rounds):
        weight = np.stack([1 - posterior, posterior]) * documents
        rates = (weight @ voted + 0.1) / (weight.sum(axis=1, keepdims=True) + 1)
        left = voted - posterior[:, None] * rates[1] - (1 - posterior[:, None]) * rates[0]
        covariance = (left * documents[:, None]).T @ left / documents.sum()
        scale = np.sqrt(np.diag(covariance)) + 1e-9
        correlations = covariance / scale / scale[:, None]
        repeats = np.clip(correlations, 0, 1).sum(axis=1)
        on, off = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        mean = np.average(posterior, weights=documents)
        prior = math.log((mean + 1e-6) / (1 - mean + 1e-6))
        logit = prior + given + (voted * on + (1 - voted) * off) @ (1 / np.maximum(repeats, 1))
        new = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            break
        posterior = new
    return posterior, rates[1] / rates.sum(axis=0), correlations


def linear_classifier(x: np.ndarray, y: np.ndarray, documents: np.ndarray, penalty: float = 0.05, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression on probabilities ``y``, by Newton's method; a row counts once for each of its ``documents``."""
    w = np.zeros(x.shape[1])
    keep = np.full(x.shape[1], penalty)
    keep[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (documents * p * (1 - p))[:, None]).T @ x + np.diag(keep), x.T @ (documents * (y - p)) - keep * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """A model from the labelled documents among ``docs``.

    ``labels`` has ``doc_id, toxic``. Terms are counted in all labelled
    documents; the weights are fitted to at most ``rows`` of them, chosen by a
    hash of their id. Without both classes, the general list of insults votes
    alone.
    """
    checkpoint_dir(docs.sparkSession)
    known = labels.select(F.col("doc_id").alias("labelled"), "toxic").where("labelled is not null and toxic in (0, 1)")
    known = known.groupBy("labelled").agg(F.max("toxic").cast("int").alias("toxic"))
    texts, is_labelled = docs.select("doc_id", "text"), F.col("doc_id") == F.col("labelled")
    # Labels grow with the documents, so both are always sorted, never sent to every task.
    terms = find_terms(texts.hint("merge").join(known, is_labelled))
    sample = texts.join(F.broadcast(known.orderBy(F.xxhash64("labelled"), "labelled").limit(rows)), is_labelled)

    def vote(batches):
        known = Terms(terms)
        for batch in batches:
            found = [votes(t.as_py(), known) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([sorted(f) for f in found], pa.list_(pa.int32())),
                                              pa.array([sum(f.values()) for f in found], pa.int64())], names=["toxic", "voters", "times"])

    # Most documents have no votes at all, so far fewer rows than documents come to the driver.
    cast = sample.select("text", "toxic").mapInArrow(vote, "toxic int, voters array<int>, times long").limit(2 * rows)
    cast = cast.groupBy("toxic", "voters", "times").agg(F.count(F.lit(1)).alias("documents")).collect()
    y = np.array([r.toxic for r in cast], int)
    if len(set(y.tolist())) < 2:
        weights = np.r_[np.full(len(terms), 1.0), 2.0, -3.0]
        return Model(terms, weights, np.full(len(terms), 0.5), np.eye(len(terms)))
    x, documents = np.array([features(r.voters, r.times, len(terms)) for r in cast]), np.array([r.documents for r in cast], float)
    posterior, accuracies, correlations = label_model(x[:, :-2], y, documents)
    return Model(terms, linear_classifier(x, posterior, documents), accuracies, correlations)


def toxicity_score(text: Column, model: Model) -> Column:
    """How likely a whole text is toxic, 0 to 1; a null text counts as empty."""
    known = None

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        nonlocal known
        known = known or Terms(model.terms)
        found = [votes(t.as_py(), known) for t in texts]
        x = np.array([features(f, sum(f.values()), len(model.terms)) for f in found]).reshape(-1, len(model.weights))
        return pa.array(1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30))))

    return score(text)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every row; see ``toxicity_score``."""
    return docs.select(F.col(id_col).alias("doc_id"), toxicity_score(F.col(text_col), model).alias("score"))


def drop_toxic(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score 0.5 or more, all columns kept."""
    return docs.where(toxicity_score(F.col(text_col), model) < 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labels of four fifths of them; the others are marked ``held_out``."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = learn_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
