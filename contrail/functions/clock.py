"""Local clock times written as HHMM text in on-time exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions.text import first_digit_run, zfill

# One or two hour digits, an optional colon, two minute digits.
_CLOCK = r"(\d{1,2}):?(\d{2})"


def pad_clock(c: Column | str) -> Column:
    """First digit run padded to at least four characters (``726.0`` -> ``0726``).

    ``7:30`` gives ``0007`` because only the first run counts; no digits or
    null gives null.
    """
    return zfill(first_digit_run(c), 4)


def pad_clocks(df, columns):
    """Pad clock columns in place as :func:`pad_clock` does.

    The digit runs are computed in one projection and referenced by name in the
    next, so each text's regular expression is evaluated once.
    """
    runs = df.withColumns({c: F.regexp_extract(c, r"\d+", 0) for c in columns})
    return runs.withColumns({c: F.when(F.col(c) != "", zfill(c, 4)) for c in columns})


def clock_hhmm(c: Column | str) -> Column:
    """The clock digits of a text as one integer ``HHMM`` (or ``MM``), or null.

    The first ``H?H:?MM`` match gives the digits (``7:30`` -> 730, ``0730.0``
    -> 730, ``12345`` -> 1234). Without one, the first digit run (then at most
    two digits) is taken as minutes (``5`` -> 5, ``45.0`` -> 45). Surrounding
    blanks never change which digits match.
    """
    c = F.col(c) if isinstance(c, str) else c
    matched = F.replace(F.regexp_extract(c, _CLOCK, 0), F.lit(":"), F.lit(""))
    return F.coalesce(F.nullif(matched, F.lit("")).try_cast("int"), F.regexp_extract(c, r"\d+", 0).try_cast("int"))


def hhmm_minutes(h: Column | str) -> Column:
    """Minutes after midnight of an ``HHMM`` integer.

    ``2400`` means midnight (0); any other hour above 23 or minute above 59
    gives null.
    """
    h = F.col(h) if isinstance(h, str) else h
    hour = F.floor(h / 100)
    minute = h % 100
    return F.when(h == 2400, F.lit(0)).when((hour <= 23) & (minute <= 59), hour * 60 + minute).cast("int")


def clock_minutes(c: Column | str) -> Column:
    """Minutes after midnight of a clock text, or null.

    ``730``, ``0730``, ``7:30`` and ``0730.0`` give 450; ``12345`` gives 12:34;
    ``5`` gives 5, ``75`` null; ``2400`` gives 0; text without digits null.
    For many columns prefer :func:`add_clock_minutes`, which evaluates each
    text's regular expressions once per row.
    """
    return hhmm_minutes(clock_hhmm(c))


def add_clock_minutes(df, mapping: dict):
    """Add minute columns ``{text column: minutes column}`` to a DataFrame.

    The ``HHMM`` integers are computed in one projection and referenced by
    name in the next, so the optimizer keeps them apart and no regular
    expression is evaluated twice for a row.
    """
    tmp = {src: f"_hhmm_{i}" for i, src in enumerate(mapping)}
    out = df
    for src, t in tmp.items():
        out = out.withColumn(t, clock_hhmm(src))
    for src, dst in mapping.items():
        out = out.withColumn(dst, hhmm_minutes(tmp[src]))
    return out.drop(*tmp.values())
