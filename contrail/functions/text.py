"""Text cleaning expressions for codes, keys and descriptions.

Everything here returns a ``Column`` so that it compiles into whole-stage
code; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end (Java's \s alone misses e.g. NBSP).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"

# Text values that CSV exports use for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "null", "<NA>")

# All texts that statistics packages write for a missing value.
MISSING_TEXTS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
                 "NaN", "None", "n/a", "nan", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_code(c: Column | str) -> Column:
    """Airport, station or carrier code: stripped and upper-cased."""
    return F.upper(strip(c))


def zfill(c: Column | str, width: int) -> Column:
    """Left-pad with zeros to at least ``width`` characters, never truncating."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def first_digit_run(c: Column | str) -> Column:
    """The first run of digits, or null when there is none (or input is null)."""
    run = F.regexp_extract(_col(c), r"(\d+)", 1)
    return F.when(run != "", run)


def aircraft_segment_key(c: Column | str) -> Column:
    """Aircraft code as a segment export writes it, reduced to a lookup key.

    Every non-digit is removed and the rest padded to three digits, so
    ``26`` -> ``026``, ``A-614`` -> ``614``, ``622.0`` -> ``6220`` and a null or
    digit-free code -> ``000``.
    """
    digits = F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"[^0-9]", "")
    return zfill(digits, 3)


def aircraft_lookup_key(c: Column | str) -> Column:
    """Code of the aircraft type file reduced to a key.

    Same as :func:`aircraft_segment_key`, except that a code without digits
    (or null) gives the empty key instead of ``000``.
    """
    digits = F.regexp_replace(F.coalesce(_col(c), F.lit("")), r"[^0-9]", "")
    return F.when(digits == "", F.lit("")).otherwise(zfill(digits, 3))


def description_key(c: Column | str) -> Column:
    """Aircraft description for matching: upper case, single spaces, trimmed.

    Null gives the empty text.
    """
    collapsed = F.regexp_replace(F.coalesce(_col(c), F.lit("")), _SPACE_RUN, " ")
    return F.upper(strip(collapsed))


def null_tokens_to_null(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Turn the text markers of a missing value into a real null."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c: Column | str) -> Column:
    """Read text as a double after stripping; junk and null give null.

    ``01``, ``1`` and ``1.0`` all give 1.0, so text keys written differently
    by different exports compare equal. Only plain decimal numbers count, with
    or without an exponent: not ``nan``, nor numbers with a type letter.
    """
    text = strip(c)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))
