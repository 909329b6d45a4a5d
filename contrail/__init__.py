"""contrail: airline operations data jobs on Apache Spark.

The package turns raw airline exports into clean, joined tables:

* ``functions``  column expressions (code cleaning, clock and date parsing,
  quarter-hour rounding) that stay inside Spark's generated code;
* ``sources``    readers and writers (Parquet tables, CSV exports, repaired
  export files, JSON records);
* ``operators``  reusable ``DataFrame -> DataFrame`` steps (keep-first
  dedupe, lookups, weather buckets and joins, response resolution, filters);
* ``plans``      the jobs themselves, one function per result table, each
  taking ``(spark, tables_dir)``;
* ``streaming``  incremental and Structured Streaming versions of the ingest
  and enrichment jobs.
"""

DEFAULT_HUBS = ("DFW", "LGA", "JFK", "PHL", "DCA", "CLT", "MIA", "ORD", "PHX", "LAX")
DEFAULT_CARRIER = "AA"

__all__ = ["DEFAULT_HUBS", "DEFAULT_CARRIER"]
