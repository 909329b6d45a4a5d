"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import os

import pytest

from contrail.plans.catalog import JOBS
from contrail.plans.reference_sql import all_reference_sql
from tests.compare import compare

SQL = all_reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    diff = compare(JOBS[name](spark, tables), tables, SQL[name])
    assert diff == "", f"{name} at {scale}: {diff}"
