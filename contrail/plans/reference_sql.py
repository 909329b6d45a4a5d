"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each ``contrail/plans/sql/<job>.sql`` file computes the same table as the
job of that name, over views named after the input tables. The tests run
both and compare the rows; nothing in the jobs themselves uses these files.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files("contrail.plans").joinpath("sql", f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    """Every job that has reference SQL, by job name."""
    folder = resources.files("contrail.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in sorted(folder.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
