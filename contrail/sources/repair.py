"""Repair of raw on-time export files, then one row per data line.

Two defects occur in exports: a header whose ``DEP_TIME`` is broken by a
line break (``DEP_`` + newline + ``TIME``), and a first data row fused to the
header line after ``DIVERTED`` with a single space. Each file's text is
repaired as one value and split into lines inside Spark; CSV fields are then
parsed with ``from_csv``. Files held in a table are handled by one task each;
``scan_flight_exports`` reads files from storage in splits, of whatever size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.lines import numbered_lines

# The 13 positional columns of an on-time export.
FLIGHT_COLUMNS = (
    "FL_DATE", "MKT_UNIQUE_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST",
    "CRS_DEP_TIME", "DEP_TIME", "WHEELS_OFF", "CRS_ARR_TIME", "ARR_TIME", "WHEELS_ON",
    "CANCELLED", "DIVERTED",
)

_TEXT_SCHEMA = ", ".join(f"{c} STRING" for c in FLIGHT_COLUMNS)


def repair_flight_files(files: DataFrame, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """Repair export texts and return one row per data line.

    Columns: file name, ``line_no`` (data lines counted from 1 within the
    file, empty lines skipped), the 13 flight columns as text except
    ``CANCELLED`` and ``DIVERTED`` as double, and ``n_fields`` (fields found on
    the line, to report malformed lines).
    """
    text = F.regexp_replace(F.col(content_col), r"DEP_\r?\nTIME", "DEP_TIME")
    text = F.regexp_replace(text, r"\r\n", "\n")
    lines = F.split(text, "\n")
    header = F.get(lines, 0)
    # Header fused with the first data line: "...,DIVERTED <first row>".
    fused = F.regexp_extract(header, r"DIVERTED (.*)$", 1)
    body = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    data = F.when(fused != "", F.concat(F.array(fused), body)).otherwise(body)
    exploded = files.select(
        F.col(name_col).alias("file_name"),
        F.filter(data, lambda ln: F.length(ln) > 0).alias("_lines"),
    ).select("file_name", F.posexplode("_lines").alias("_pos", "_line"))
    return parse_lines(exploded.select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "_line"))


def scan_flight_exports(spark: SparkSession, paths) -> DataFrame:
    """Export files read in splits, repaired; the rows of ``repair_flight_files``.

    A header is known by its first and last names. Where it is broken, both
    parts go, and of a line fused to it, the names before the data. Quoted
    values can't hold line breaks.
    """
    data = F.regexp_replace("value", "^(FL_DATE|TIME),.*,DIVERTED( |$)", "")
    lines = numbered_lines(spark, paths, F.when(~F.endswith("value", F.lit(",DEP_")), data))
    return parse_lines(lines.select("file_name", F.col("line_no").cast("int").alias("line_no"), F.col("line").alias("_line")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no``, the flight columns and ``n_fields`` of each ``_line``."""
    parsed = lines.select(
        "file_name",
        "line_no",
        F.from_csv(F.col("_line"), _TEXT_SCHEMA, {"mode": "PERMISSIVE", "escape": '"'}).alias("r"),
        _field_count(F.col("_line")).alias("n_fields"),
    )
    cols = []
    for c in FLIGHT_COLUMNS:
        v = F.col(f"r.{c}")
        v = F.when(v != "", v)
        if c in ("CANCELLED", "DIVERTED"):
            v = v.try_cast("double")
        cols.append(v.alias(c))
    return parsed.select("file_name", "line_no", *cols, "n_fields")


def _field_count(line):
    """Number of CSV fields on a line, ignoring commas inside quotes."""
    unquoted = F.regexp_replace(line, r'"([^"]|"")*"', "")
    return (F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1).cast("int")


__all__ = ["repair_flight_files", "scan_flight_exports", "FLIGHT_COLUMNS"]
