"""Small document tables that the tests build; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first_id=0, lang="en", extra=()):
    """One row a text, with ids from ``first_id`` on, and clashing extra columns set to 'x'."""
    rows = [(first_id + i, t, lang, "s", len(t or "")) + ("x",) * len(extra) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA + "".join(f", {c} string" for c in extra))


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_texts(seed=3):
    """Null, empty, blank, very short, repeated, non-Latin and long texts."""
    rng = random.Random(seed)
    own = [words(rng, rng.randrange(1, 60)) for _ in range(12)]
    return [None, "", " ", "\n\t ", "a", "Ünïcode ß 漢字 😀 é́ x", "İstanbul ΣΑΣ ﬁ Ⅷ ²³ ½", *own, own[0], own[0] + " ", own[1].upper(),
            words(rng, 5000), "x" * 3000, "a  b \n\n c d e\x1c;f\r\n"]
