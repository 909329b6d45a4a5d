"""Secrets in texts: known forms, and random-looking strings found by entropy."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import read_table

# Assigned values after a telling name, access key ids, and long hexadecimal runs.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]+)"
HEX = r"([0-9a-f]{24,})"
KINDS = ("assign", "access", "hex", "entropy")

# Strings that may be secrets of no known form, and the shortest one looked at.
WINDOW = 20
CANDIDATE = rf"([A-Za-z0-9+=_-]{{{WINDOW},}})"
# The same with slashes, which base64 has as well as paths and URLs.
SLASHED = rf"([A-Za-z0-9+/=_-]{{{WINDOW},}})"

# Character classes with the entropy, in bits a character, from which a window
# of WINDOW characters counts as random. The first class that fits a candidate holds.
CLASSES = ((r"^[0-9]+$", 9.0), (r"^[0-9A-Fa-f]+$", 3.0), (r"^[a-z0-9]+$|^[A-Z0-9]+$", 3.6), (r"", 3.8))

# Spans that are gathered together.
BLOCK = 256

# Strings that look random and are none: letters only, UUIDs, numbers in groups, sample values, words with a few digits
# joined by - or _ (also after a name and =), such as class names, slugs and user agents, and paths and URLs: strings with slashes that have a plain word between two of them, or no capital or no small letter.
ALLOWED = (r"^[A-Za-z+/=_-]*$", r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$", r"^[0-9+/=_-]*$",
           r"(?i)example|sample|placeholder|your[_-]", r"^([A-Za-z_-]+=)?[A-Za-z]*[0-9]{0,4}([_-]+[A-Za-z]*[0-9]{0,4})+$",
           r"/[A-Za-z][a-z]{3,}(/|$)|^[A-Za-z][a-z]{3,}/", r"^(?=[^/]*/)([^A-Z]*|[^a-z]*)$")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def located(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches: ``start, stop, value`` of group 1.

    Each step matches from where the last match ended, with the gap before
    the next match as a group of its own, so lengths add up to positions.
    Positions count code points; ``stop`` is exclusive.
    """
    step = rf"\G((?s:.*?))({pattern})"
    parts = F.arrays_zip(*[F.regexp_extract_all(text, F.lit(step), F.lit(k)).alias(n)
                           for k, n in ((1, "gap"), (2, "found"), (3, "value"))])
    spans = "array<struct<start:int,stop:int,value:string>>"

    def add(state, part):
        start = state["at"] + F.length(part["gap"])
        stop = start + F.length(part["found"])
        span = F.struct(start.alias("start"), stop.alias("stop"), part["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def in_blocks(parts):
        # A step copies the spans before it, so they are gathered in blocks, and only the list of blocks grows with the text.
        def add_block(state, at):
            block = F.aggregate(F.slice(parts, at, BLOCK), F.struct(state["at"].alias("at"), F.array().cast(spans).alias("spans")), add)
            return bound(block, lambda b: F.struct(b["at"].alias("at"), F.concat(state["blocks"], F.array(b["spans"])).alias("blocks")))

        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans}>").alias("blocks"))
        return F.aggregate(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), none, add_block, lambda s: F.flatten(s["blocks"]))

    return F.when(text.rlike(pattern), bound(parts, in_blocks)).otherwise(F.array().cast(spans))


def top_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` neighbouring characters.

    The window slides by one character: of the counts by character, only those
    of the character that leaves and the one that enters change, and so the sum
    of ``count * log2(count)`` changes by their terms only. Characters beyond
    ASCII count as one. A value shorter than the window has no entropy (0).
    """
    term = F.lit([0.0] + [n * math.log2(n) for n in range(1, window + 2)])
    codes = F.transform(F.split(value, ""), lambda c: F.least(F.ascii(c), F.lit(127)))
    start = F.struct(F.lit([0] * 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))

    def slide(codes):
        def move(state, i):
            new, old = F.get(codes, i), F.when(i >= window, F.get(codes, i - window)).otherwise(-1)
            had = F.when(old >= 0, F.get(state["counts"], old)).otherwise(0)
            left = F.when(old >= 0, state["sum"] - F.get(term, had) + F.get(term, had - 1)).otherwise(state["sum"])
            now = F.get(state["counts"], new) - (new == old).cast("int")
            total = left - F.get(term, now) + F.get(term, now + 1)
            counts = F.transform(state["counts"], lambda n, k: n + (k == new).cast("int") - (k == old).cast("int"))
            least = F.when(i >= window - 1, F.least(state["least"], total)).otherwise(state["least"])
            return F.struct(counts.alias("counts"), total.alias("sum"), least.alias("least"))

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, move,
                           lambda s: F.greatest(F.lit(0.0), math.log2(window) - s["least"] / window))

    return F.when(F.length(value) >= window, F.get(F.transform(F.array(codes), slide), F.lit(0))).otherwise(0.0)


def looks_random(value: Column) -> Column:
    """Whether a candidate's entropy reaches its character class's bound and no allow-list entry fits."""
    least_bits = F.lit(CLASSES[-1][1])
    for pattern, least in reversed(CLASSES[:-1]):
        least_bits = F.when(value.rlike(pattern), F.lit(least)).otherwise(least_bits)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return F.when(allowed, F.lit(False)).otherwise(top_entropy(value) >= least_bits)


def secret_spans(text: Column) -> Column:
    """All secrets of a text as an array of ``start, rank, kind, stop``, by start.

    Of each known form, the leftmost non-overlapping matches count; assigned
    values need six characters and access key ids twenty. To these, strings
    that look random are added where they overlap none of them: first whole
    ones with slashes, then those between slashes, as a path or URL may hold
    a secret. A null text has no secrets.
    """
    text = F.coalesce(text, F.lit(""))

    def kind(rank, spans):
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     F.lit(KINDS[rank]).alias("kind"), s["stop"].alias("stop")))

    known = F.concat(
        kind(0, F.filter(located(text, ASSIGN), lambda s: F.length(s["value"]) >= 6)),
        kind(1, F.filter(located(text, ACCESS), lambda s: F.length(s["value"]) >= 20)),
        kind(2, located(text, HEX)),
    )
    slashed = kind(3, F.filter(located(text, SLASHED), lambda s: F.when(s["value"].contains("/"), looks_random(s["value"])).otherwise(False)))
    random = kind(3, F.filter(located(text, CANDIDATE), lambda s: looks_random(s["value"])))

    def add(spans, more):
        return bound(spans, lambda old: F.concat(old, F.filter(
            more, lambda new: ~F.exists(old, lambda s: (s["start"] < new["stop"]) & (new["start"] < s["stop"])))))

    return F.sort_array(add(add(known, slashed), random))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, secrets`` for every row; see ``secret_spans``."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn(
        "secrets", secret_spans(F.col("text")))


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with ``mark`` in place of every span; overlapping spans give one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state, s):
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], kept, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"), out.alias("out"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))))


def redact_secrets(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """``docs`` with every secret in the text replaced; a length column, if there is one, follows the new text."""
    clean = docs.withColumn(text_col, F.when(F.col(text_col).isNotNull(), redacted(F.col(text_col), secret_spans(F.col(text_col)))))
    return clean.withColumn(length_col, F.length(text_col).cast("long")) if length_col in docs.columns else clean


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all ``documents``: counts of the known forms, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    known = F.filter("secrets", lambda s: s["rank"] < 3)
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
