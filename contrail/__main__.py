"""Run one job and write its result: ``python -m contrail JOB TABLES_DIR OUT_PATH``."""

from __future__ import annotations

import sys

from contrail.plans.catalog import JOBS
from contrail.session import build_session
from contrail.sources.sinks import write_table


def main(argv=None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__)
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    name, tables_dir, out = argv
    spark = build_session(f"contrail-{name}")
    write_table(JOBS[name](spark, tables_dir), out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
