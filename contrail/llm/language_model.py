"""Log-likelihood of documents under a gated recurrent language model.

A text is its words and one end token. The network reads one word after the
other and keeps its state through a whole document. It predicts first the
class of the next word, then the word inside the class. The most frequent
words have classes of their own; all others form one class, in which words
are as likely as their share in the corpus says. Those counts cover every
training document. They are too many to send to every task, so only the most
frequent are, and the others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from heapq import heapreplace
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.language_id import fold
from contrail.session import work_path
from contrail.sources.tables import read_table

HEAD_WORDS = 32_768
CLASSES = 64
HIDDEN = 16
# Words whose counts every task holds, the head included.
FREQUENT_WORDS = 200_000
# Parts that the training documents are learned in; after each, the weights of all tasks are averaged.
ROUNDS = 2
STEPS, LANES, RATE = 32, 256, 0.1
# Squared gradient that a weight's rate starts from: small, so that words seen a few times only are learned too.
SEEN = 1e-4
# Weights that are averaged together.
PART = 65_536
# Weights that are changed together, so few that they stay in the processor's cache.
CACHED = 16_384
# In training, longer documents are read in pieces of so many words, each from a new state.
PIECE = 2000
# Words that are learned or scored together; a longer document makes a part of its own.
PART_WORDS = 500_000
# Words whose likelihoods are computed in one call.
TOGETHER = 32_768
# Bytes of text that are split into words in one call; a longer text makes a part of its own.
SPLIT_BYTES = 1 << 23
END = b" "


def softmax(h: np.ndarray, weights: np.ndarray, chosen: np.ndarray, gradient: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Logarithm of each row's chosen probability; with ``gradient``, adds that of the weights to it and returns that of the rows.

    The last column of ``h`` is 1 and that of ``weights`` the bias. Most time goes into reading and writing
    one number for each row and output, so these stay as they are and the much smaller factors are scaled.
    """
    def exponents(shift):
        e = h @ weights.T
        own = e.ravel()[places]
        if shift:
            highest = e.max(axis=1, keepdims=True)
            own -= highest[:, 0]
            e -= highest
        np.exp(e, out=e)
        return own, e, e @ np.ones(e.shape[1], e.dtype)

    places = np.arange(0, len(h) * len(weights), len(weights)) + chosen
    with np.errstate(over="ignore"):
        own, e, total = exponents(False)
    if not (total.min() > 1e-30 and total.max() < 1e30):
        # Near the limits of single precision, only differences from the highest number are safe.
        own, e, total = exponents(True)
    back = None
    if gradient is not None:
        e.ravel()[places] -= total
        share = (-1 / total)[:, None]
        gradient += e.T @ (h * share)
        back = e @ weights[:, :-1]
        back *= share
    return own - np.log(total), back


def adagrad(weights: np.ndarray, seen: np.ndarray, gradient: np.ndarray) -> None:
    """Change the weights along the gradient, each at a rate that falls with the squares ``seen`` so far."""
    seen += gradient * gradient
    step = np.sqrt(seen)
    np.divide(gradient, step, out=step)
    step *= np.float32(RATE)
    weights += step


class Network:
    """Gated recurrent units in numpy; inputs and outputs are head words 0 to n - 1, and n for all others."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None):
        """``counts`` has one number a head word, by falling frequency, and last that of all others."""
        self.n = len(counts) - 1
        mass = np.cumsum(np.sqrt(counts[:-1] + 1.0))
        of = np.r_[np.minimum((mass / mass[-1:] * CLASSES).astype(int), CLASSES - 1), CLASSES] if self.n else np.array([CLASSES])
        # Small numbers are sorted by counting.
        self.of = of.astype(np.uint8)
        # The words of a class follow one another.
        ends = np.searchsorted(self.of[:-1], np.arange(CLASSES + 1))
        self.members = [slice(a, b) for a, b in zip(ends, ends[1:], strict=False)]
        # The last column of the outputs' weights, of classes and of words, is their bias.
        self.shapes = {"x": (self.n + 2, 3 * HIDDEN), "u": (HIDDEN, 3 * HIDDEN), "c": (CLASSES + 1, HIDDEN + 1), "w": (self.n + 1, HIDDEN + 1)}
        if weights is None:
            rng = np.random.default_rng(6)
            p = {k: rng.normal(0, 0.1, s) if k in "xu" else np.zeros(s) for k, s in self.shapes.items()}
            # Without any training, the network predicts every word by its share of the corpus.
            p["c"][:, -1] = np.log(np.bincount(self.of, counts + 0.5, CLASSES + 1) + 1e-9)
            p["w"][:, -1] = np.log(counts + 0.5)
            weights = np.concatenate([p[k].ravel() for k in self.shapes])
        self.weights = weights.astype(np.float32)
        self.p = self.views(self.weights)
        # While learning: the sums of squared gradients, and the gradient of a window.
        self.seen = self.flat = None

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        ends = np.cumsum([0, *(int(np.prod(s)) for s in self.shapes.values())])
        return {k: flat[a:b].reshape(s) for (k, s), a, b in zip(self.shapes.items(), ends, ends[1:], strict=False)}

    def forward(self, inputs: np.ndarray, h: np.ndarray, learn: bool = True) -> tuple[np.ndarray, tuple]:
        """States after each step; inputs are steps by lanes, and n + 1 starts a document with a new state.

        To ``learn``, all steps' gates are kept, else those of one.
        """
        x, u = self.p["x"], self.p["u"]
        states, (gates, new, b) = np.empty((*inputs.shape, HIDDEN), x.dtype), (
            np.empty((len(inputs) if learn else 1, inputs.shape[1], k * HIDDEN), x.dtype) for k in (2, 1, 1))
        first = inputs == self.n + 1
        tape = inputs, first, h, states, gates, new, b
        for t, some in enumerate(first.any(axis=1)):
            if some:
                h = np.where(first[t][:, None], x.dtype.type(0), h)
            k, a = t if learn else 0, x.take(inputs[t], axis=0)
            g = np.matmul(h, u[:, :2 * HIDDEN], out=gates[k])
            g += a[:, :2 * HIDDEN]
            np.exp(np.negative(g, out=g), out=g)
            g += 1
            np.reciprocal(g, out=g)
            own = np.multiply(np.matmul(h, u[:, 2 * HIDDEN:], out=b[k]), g[:, HIDDEN:], out=new[k])
            own += a[:, 2 * HIDDEN:]
            np.tanh(own, out=own)
            h = np.subtract(h, own, out=states[t])
            h *= g[:, :HIDDEN]
            h += own
        return states, tape

    def log_likelihood(self, h: np.ndarray, y: np.ndarray, gradient: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural logarithm of each word's probability; with ``gradient``, adds to it and returns that of the states."""
        p, c = self.p, self.of[y]
        order = np.argsort(c, kind="stable")
        c, y = c[order], y[order]
        rows = np.ones((len(h), HIDDEN + 1), h.dtype)
        rows[:, :-1] = h.take(order, axis=0)
        found, back = softmax(rows, p["c"], c, gradient and gradient["c"])
        cuts = np.searchsorted(c, np.arange(CLASSES + 1))
        for members, start, end in zip(self.members, cuts, cuts[1:], strict=False):
            if start == end:
                continue
            at = slice(start, end)
            inside, more = softmax(rows[at], p["w"][members], y[at] - members.start, gradient and gradient["w"][members])
            found[at] += inside
            if back is not None:
                back[at] += more
        out = np.empty_like(found)
        out[order] = found
        if back is not None:
            back[order] = back.copy()
        return out, back

    def backward(self, tape: tuple, back: np.ndarray, gradient: dict) -> np.ndarray:
        """Backpropagation through the steps of one window; returns the inputs whose vectors have a gradient."""
        inputs, first, h, states, gates, new, b = tape
        before = np.concatenate([h[None], states[:-1]])
        before[first] = 0
        z, r, u = gates[..., :HIDDEN], gates[..., HIDDEN:], self.p["u"]
        # What a state's gradient is multiplied by, for both gates and the new state; the steps then turn it into their gradients.
        d_x = np.empty((*inputs.shape, 3 * HIDDEN), states.dtype)
        d_z, d_r, d_new = (d_x[..., k * HIDDEN:(k + 1) * HIDDEN] for k in range(3))
        rest = 1 - z
        np.multiply(rest, 1 - new * new, out=d_new)
        np.multiply(before - new, z * rest, out=d_z)
        np.multiply(d_new * b, r * (1 - r), out=d_r)
        carried, d_b = np.zeros_like(back[0]), np.empty_like(states)
        for t in range(len(inputs))[::-1]:
            d = back[t] + carried
            by_part = d_x[t].reshape(-1, 3, HIDDEN)
            by_part *= d[:, None]
            np.multiply(d_new[t], r[t], out=d_b[t])
            carried = d_x[t, :, :2 * HIDDEN] @ u[:, :2 * HIDDEN].T
            carried += d_b[t] @ u[:, 2 * HIDDEN:].T
            carried += np.multiply(d, z[t], out=d)
            carried[first[t]] = 0
        before, d_x = before.reshape(-1, HIDDEN), d_x.reshape(-1, 3 * HIDDEN)
        gradient["u"][:, :2 * HIDDEN] += before.T @ d_x[:, :2 * HIDDEN]
        gradient["u"][:, 2 * HIDDEN:] += before.T @ d_b.reshape(-1, HIDDEN)
        words = inputs.ravel()
        order = np.argsort(words.astype(np.min_scalar_type(self.n + 1)), kind="stable")
        words = words[order]
        starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
        # Of each word's places, pairs are added into their first, then pairs of pairs, until one is left.
        own = np.diff(starts, append=len(words))
        number, apart = np.arange(len(words)) - np.repeat(starts, own), 1
        while apart < own.max():
            at = np.flatnonzero(number & (2 * apart - 1) == apart)
            d_x[order[at - apart]] += d_x.take(order[at], axis=0)
            apart *= 2
        gradient["x"][words[starts]] += d_x.take(order[starts], axis=0)
        return words[starts]

    def train(self, documents: list[np.ndarray]) -> None:
        """One pass of truncated backpropagation with a rate by weight (Adagrad); the state goes on from window to window.

        Of the input vectors, only those of the words in a window change.
        """
        if self.seen is None:
            self.seen, self.flat = np.full_like(self.weights, SEEN), np.zeros_like(self.weights)
        flat, gradient = self.flat, self.views(self.flat)
        own, tables = lanes(documents, self.n, min(LANES, len(documents))), (self.p["x"], self.views(self.seen)["x"], gradient["x"])
        h = np.zeros((len(own.size), HIDDEN), np.float32)
        for at in range(0, own.steps, STEPS):
            x, y, _ = own.window(at, STEPS)
            states, tape = self.forward(x, h[:x.shape[1]])
            real = y >= 0
            back = np.zeros_like(states)
            _, back[real] = self.log_likelihood(states[real], y[real], gradient)
            words = self.backward(tape, back, gradient)
            weights, seen, found = (table[words] for table in tables)
            found /= len(x)
            adagrad(weights, seen, found)
            for table, changed in zip(tables, (weights, seen, 0), strict=True):
                table[words] = changed
            for start in range(gradient["x"].size, len(flat), CACHED):
                part = slice(start, start + CACHED)
                flat[part] /= len(x)
                adagrad(self.weights[part], self.seen[part], flat[part])
                flat[part] = 0
            h = states[-1]

    def score(self, documents: list[np.ndarray], width: int = 1024, window: int = 32) -> np.ndarray:
        """Natural log-likelihood of each whole document."""
        own, out = lanes(documents, self.n, min(width, max(1, len(documents)))), np.zeros(len(documents))
        h, waiting, n = np.zeros((len(own.size), HIDDEN), np.float32), [], 0
        for at in range(0, own.steps, window):
            x, y, owner = own.window(at, window)
            states, _ = self.forward(x, h[:x.shape[1]], learn=False)
            h, real = states[-1], y >= 0
            waiting.append((states[real], y[real], owner[real]))
            n += len(waiting[-1][1])
            # Many words at once, for a class costs time in each call.
            if n >= TOGETHER or at + window >= own.steps:
                states, y, owner = map(np.concatenate, zip(*waiting, strict=True))
                found, _ = self.log_likelihood(states, y)
                out += np.bincount(owner, found, len(documents))
                waiting, n = [], 0
        return out


class Lanes(NamedTuple):
    """Documents one after another in lanes: each lane's words follow one another, from ``start`` on; longer lanes come first."""

    inputs: np.ndarray
    words: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @property
    def steps(self) -> int:
        return int(self.size.max(initial=0))

    def window(self, at: int, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs, words (-1: none) and documents of some steps, by the lanes that still have words."""
        k = np.count_nonzero(self.size > at)
        place = np.arange(at, min(at + steps, self.steps))[:, None]
        there = place < self.size[:k]
        place = np.where(there, self.start[:k] + place, self.start[:k])
        return self.inputs[place], np.where(there, self.words[place], -1), self.owner[place]


def lanes(documents: list[np.ndarray], n: int, width: int) -> Lanes:
    """``width`` lanes of about equal length; memory grows with the words, not with the longest document."""
    held: list[list[int]] = [[] for _ in range(width)]
    size = [(0, lane) for lane in range(width)]
    for k in sorted(range(len(documents)), key=lambda k: -len(documents[k])):
        words, lane = size[0]
        held[lane].append(k)
        heapreplace(size, (words + len(documents[k]), lane))
    sizes = np.zeros(width, int)
    for words, lane in size:
        sizes[lane] = words
    order = np.argsort(-sizes, kind="stable")
    own = [k for lane in order for k in held[lane]]
    lengths = np.array([len(documents[k]) for k in own], int)
    words = np.concatenate([documents[k] for k in own]) if own else np.empty(0, np.int32)
    inputs = np.r_[np.int32(n + 1), words[:-1]].astype(np.int32)[:len(words)]
    # Each document starts with a new state.
    inputs[(np.cumsum(lengths) - lengths)[lengths > 0]] = n + 1
    sizes = sizes[order]
    return Lanes(inputs, words, np.repeat(np.array(own, np.int32), lengths), np.cumsum(sizes) - sizes, sizes)


class Corpus(NamedTuple):
    """What is known of the training documents; ``counts`` are those of the ``frequent`` words."""

    counts_path: str
    tokens: int
    distinct: int
    frequent: pa.Array
    counts: np.ndarray
    head: np.ndarray


def split_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Words between ASCII white space, with A to Z lowered, of some texts at a time: each one's number of words, and all words."""
    texts, at = texts.fill_null(b""), 0
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    while at < len(texts):
        start, before = at, ends[at - 1] if at else 0
        at = max(at + 1, int(np.searchsorted(ends, before + SPLIT_BYTES, side="right")))
        # These functions look at single bytes, which need not be valid UTF-8.
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts[start:at].cast(pa.string(), safe=False)))
        words, sizes = lists.flatten().cast(pa.binary()), lists.value_lengths().to_numpy()
        there = pc.binary_length(words).to_numpy() > 0
        if not there.all():
            # White space at either end of a text leaves an empty word.
            sizes = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[there], minlength=len(sizes))
            words = words.filter(pa.array(there))
        yield sizes, words


def number_words(texts: pa.Array, known: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Each text's words and its end token by their place in ``known``, or -1, and the words that aren't there."""
    end = np.int32(known.index(END).as_py())
    for sizes, words in split_words(texts):
        places = pc.index_in(words, value_set=known)
        others, places = words.filter(places.is_null()), places.fill_null(-1).to_numpy()
        before, start = np.r_[0, np.cumsum(places < 0)], 0
        for stop in np.cumsum(sizes):
            own = others[before[start]:before[stop]]
            yield np.append(places[start:stop], end), own if end >= 0 else pa.concat_arrays([own, pa.array([END], pa.binary())])
            start = stop


def count_words(texts: DataFrame, path: str) -> Corpus:
    """Count the words of all rows of ``texts`` (column ``text``, binary), into a table at ``path``."""
    def count(batches):
        for batch in batches:
            for sizes, words in split_words(batch["text"]):
                for found, n in (words.value_counts().flatten(), (pa.array([END], pa.binary()), pa.array([len(sizes)]))):
                    yield pa.RecordBatch.from_arrays([found, n], names=["word", "n"])

    spark = texts.sparkSession
    texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("n"), F.count("n")).first()
    # Only words above a count come to the driver: the least one that no more than FREQUENT_WORDS reach, to a hundredth.
    step, least, n = F.floor(100 * F.log("n")), 0, 0
    for r in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        n += r["count"]
        if n > FREQUENT_WORDS:
            least = r.step + 1
            break
    most = sorted(counts.where(step >= least).collect(), key=lambda r: (-r.n, r.word))
    head = [r.n for r in most[:HEAD_WORDS]]
    return Corpus(path, total[0] or 0, total[1], pa.array([bytes(r.word) for r in most], pa.binary()),
                  np.array([r.n for r in most], float), np.array([*head, (total[0] or 0) - sum(head)], float))


def in_parts(documents: Iterable, length: Callable = len) -> Iterator[list]:
    """Documents in lists of about ``PART_WORDS`` words."""
    part, n = [], 0
    for d in documents:
        part.append(d)
        n += length(d)
        if n >= PART_WORDS:
            yield part
            part, n = [], 0
    if part:
        yield part


def mean_weights(tasks: pa.Table) -> pa.Table:
    """The mean of one part of all tasks' weights, each task counted by its words."""
    total, words = 0.0, 0
    for n, own in zip(tasks["words"], tasks["weights"], strict=True):
        total, words = total + n.as_py() * np.frombuffer(own.as_py(), np.float32).astype(float), words + n.as_py()
    return pa.table({"part": tasks["part"][:1], "weights": pa.array([(total / words).astype(np.float32).tobytes()], pa.binary())})


def learn_network(texts: DataFrame, corpus: Corpus) -> np.ndarray:
    """Weights learned from ``texts``: every task trains on its own rows, and the averages go into the next round."""
    spark = texts.sparkSession
    known = spark.sparkContext.broadcast(corpus.frequent[:HEAD_WORDS])
    head = corpus.head
    weights = Network(head).weights
    for number in range(ROUNDS):
        start = spark.sparkContext.broadcast(weights)

        def train(batches, start=start):
            network, words = Network(head, start.value), 0
            documents = (np.where(d < 0, np.int32(network.n), d) for batch in batches for d, _ in number_words(batch["text"], known.value))
            for part in in_parts(d[at:at + PIECE] for d in documents for at in range(0, len(d), PIECE)):
                network.train(part)
                words += sum(map(len, part))
            if words:
                for part, at in enumerate(range(0, len(network.weights), PART)):
                    own = network.weights[at:at + PART].tobytes()
                    yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([words]), pa.array([own], pa.binary())], names=["part", "words", "weights"])

        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number).select("text")
        trained = own.mapInArrow(train, "part long, words long, weights binary")
        means = trained.groupBy("part").applyInArrow(mean_weights, "part long, weights binary").collect()
        if means:
            weights = np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(means, key=lambda r: r.part)])
    return weights


def score_documents(docs: DataFrame, corpus: Corpus, weights: np.ndarray, path: str) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row; logarithms to base 10.

    ``base_score`` takes every token by its count alone, ``score`` is the
    network's. ``docs`` has ``doc_id, text`` with binary texts; a null text is
    the end token alone. ``path`` takes what the tasks score before the rarer
    words' counts are joined.
    """
    spark = docs.sparkSession
    frequent, start = spark.sparkContext.broadcast(corpus.frequent), spark.sparkContext.broadcast(weights)
    head, counts = corpus.head, corpus.counts
    schema = "row long, doc_id long, n_tokens long, n_others long, n_known long, counted double, likelihood double, rare array<binary>"
    types = [pa.int64()] * 5 + [pa.float64()] * 2

    def score(batches):
        network, row = Network(head, start.value), TaskContext.get().partitionId() << 33
        # The last number is that of words which aren't frequent; their counts are joined later.
        logs = np.r_[np.log10(counts + 0.5), 0.0]
        documents = ((doc_id.as_py(), *found) for batch in batches
                     for doc_id, found in zip(batch["doc_id"], number_words(batch["text"], frequent.value), strict=True))
        for part in in_parts(documents, lambda d: len(d[1])):
            rows, inputs = [], []
            for doc_id, ids, rare in part:
                # The network gives the class of all words beyond the head; their counts there are added below.
                counted, others = logs[ids], (ids < 0) | (ids >= network.n)
                rows.append([row, doc_id, len(ids), int(others.sum()), len(ids) - len(rare), float(counted.sum()), float(counted[others].sum())])
                inputs.append(np.where(others, np.int32(network.n), ids))
                row += 1
            for r, found in zip(rows, network.score(inputs) / np.log(10), strict=True):
                r[6] += float(found)
            for at in range(0, len(rows), 2000):
                words = [rare for _, _, rare in part[at:at + 2000]]
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, words)]), pa.int32()), pa.concat_arrays(words))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows[at:at + 2000], strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*columns, lists], names=[c.split()[0] for c in schema.split(", ")])

    docs.select("doc_id", "text").mapInArrow(score, schema).write.parquet(path)
    scored = spark.read.parquet(path)
    rare = scored.select("row", F.explode("rare").alias("word")).join(spark.read.parquet(corpus.counts_path), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"))
    others, kinds = corpus.head[-1], corpus.distinct - (len(corpus.head) - 1)
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        (F.col("counted") + logs - F.col("n_tokens") * log10(corpus.tokens + 0.5 * (corpus.distinct + 1))).alias("base_score"),
        (F.col("likelihood") + logs - F.col("n_others") * log10(others + 0.5 * (kinds + 1))).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of all ``documents``, learned from four fifths of them; the others are marked ``held_out``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.col("text").cast("binary").alias("text"))
    held_out = fold(F.col("doc_id"), 5) == 1
    path = work_path(spark, "likelihoods")
    known = docs.where(~held_out)
    corpus = count_words(known, f"{path}/counts")
    scores = score_documents(docs, corpus, learn_network(known, corpus), f"{path}/scores")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score")
