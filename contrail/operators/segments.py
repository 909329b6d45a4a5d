"""Segment exports whose headers drift between years.

Each logical column is found under one of several alias names, matched
without case, in priority order. ``canonical_scan`` takes per row the first
non-null alias; ``layout_report`` says per file which alias actually
supplies each logical column, to catch header drift before merging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.text import NULL_TOKENS, null_tokens_to_null

# Alias names of each logical column, highest priority first.
SEGMENT_ALIASES = {
    "UNIQUE_CARRIER": ("UNIQUE_CARRIER", "OP_UNIQUE_CARRIER", "MKT_UNIQUE_CARRIER", "REPORTING_AIRLINE", "CARRIER"),
    "ORIGIN": ("ORIGIN", "ORIGIN_AIRPORT", "ORIGIN_AIRPORT_ID"),
    "DEST": ("DEST", "DEST_AIRPORT", "DEST_AIRPORT_ID"),
    "YEAR": ("YEAR", "FLIGHT_YEAR"),
    "MONTH": ("MONTH", "MONTH_NUM"),
    "AIRCRAFT_TYPE": ("AIRCRAFT_TYPE", "AIRCRAFT_CONFIG", "AIRCRAFT_GROUP", "AIRCRAFT_TYPE_CODE"),
}
REQUIRED = ("UNIQUE_CARRIER", "ORIGIN", "DEST", "YEAR", "MONTH")
PASS_THROUGH = ("DEPARTURES_PERFORMED", "SEATS", "PASSENGERS", "DISTANCE")
ID_COLUMNS = ("seg_id", "src_file", "line_no")


def resolve_aliases(columns, aliases=SEGMENT_ALIASES) -> dict:
    """Map each logical column to the present alias columns, in priority order."""
    by_lower = {}
    for c in columns:
        by_lower.setdefault(c.lower(), c)
    return {logical: [by_lower[a.lower()] for a in names if a.lower() in by_lower]
            for logical, names in aliases.items()}


def require_columns(df: DataFrame, source: str, aliases=SEGMENT_ALIASES, required=REQUIRED) -> None:
    """Fail naming ``source`` when a required logical column has no alias among its columns."""
    found = resolve_aliases(df.columns, aliases)
    missing = [lg for lg in required if not found.get(lg)]
    if missing:
        raise ValueError(f"{source} has no column for {missing}")


def canonical_scan(df: DataFrame, aliases=SEGMENT_ALIASES, required=REQUIRED, keep=ID_COLUMNS,
                   pass_through=PASS_THROUGH, tokens=NULL_TOKENS, source: str | None = None) -> DataFrame:
    """One row per input row with canonical logical columns as raw text.

    Missing-value markers become null first. A required logical column with
    no alias among the columns is an error naming ``source``.
    """
    require_columns(df, source or "input", aliases, required)
    found = resolve_aliases(df.columns, aliases)

    def cleaned(c):
        return null_tokens_to_null(F.col(f"`{c}`"), tokens)

    logical = []
    for lg in aliases:
        srcs = found.get(lg) or []
        v = F.coalesce(*[cleaned(c) for c in srcs]) if srcs else F.lit(None).cast("string")
        logical.append(v.alias(lg))
    keep_cols = [F.col(c) for c in keep if c in df.columns]
    passes = [cleaned(c).alias(c) for c in pass_through if c in df.columns]
    return df.select(*keep_cols, *logical, *passes)


def layout_report(df: DataFrame, aliases=SEGMENT_ALIASES, tokens=NULL_TOKENS, file_col: str = "src_file") -> DataFrame:
    """Per file and logical column: the first alias with any value, row and null counts."""
    found = resolve_aliases(df.columns, aliases)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for lg, srcs in found.items():
        for i, c in enumerate(srcs):
            aggs.append(F.count(null_tokens_to_null(F.col(f"`{c}`"), tokens)).alias(f"{lg}__{i}"))
        value = F.coalesce(*[null_tokens_to_null(F.col(f"`{c}`"), tokens) for c in srcs]) if srcs else F.lit(None)
        aggs.append(F.count_if(value.isNull()).alias(f"{lg}__nulls"))
    per_file = df.groupBy(F.col(file_col).alias("src_file")).agg(*aggs)
    entries = []
    for lg, srcs in found.items():
        source = F.lit(None).cast("string")
        for i in reversed(range(len(srcs))):
            source = F.when(F.col(f"{lg}__{i}") > 0, F.lit(srcs[i])).otherwise(source)
        entries.append(F.struct(F.lit(lg).alias("logical"), source.alias("source"),
                                F.col(f"{lg}__nulls").cast("long").alias("null_rows")))
    return per_file.select("src_file", "n_rows", F.explode(F.array(*entries)).alias("e")).select(
        "src_file", "e.logical", "e.source", "n_rows", "e.null_rows"
    )


def check_layout(df: DataFrame, aliases=SEGMENT_ALIASES, required=REQUIRED) -> None:
    """Fail naming the files in which a required logical column has no source.

    Runs one small aggregation, to one row per missing column.
    """
    report = layout_report(df, aliases)
    bad = report.where(F.col("logical").isin(list(required)) & F.col("source").isNull())
    rows = bad.groupBy("logical").agg(F.array_join(F.sort_array(F.collect_set("src_file")), ", ").alias("files")).orderBy("logical").collect()
    if rows:
        detail = "; ".join(f"{r.files}: {r.logical}" for r in rows)
        raise ValueError(f"segment files lack required columns: {detail}")


def union_by_name(frames, index_col: str = "input_index"):
    """Append inputs in order, aligning columns by name (gaps are null).

    Each row is tagged with its input's position so that "input order"
    stays well defined after the union.
    """
    from pyspark.sql import functions as F

    out = None
    for i, df in enumerate(frames):
        tagged = df.withColumn(index_col, F.lit(i))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("nothing to union")
    return out


def conform_columns(df, schema):
    """Select ``schema``'s columns in its order, adding absent ones as typed nulls."""
    from pyspark.sql import functions as F

    present = {c.lower(): c for c in df.columns}
    return df.select(*[
        F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name) if f.name.lower() in present
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
