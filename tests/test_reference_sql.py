"""Every query with reference SQL returns the same bag of rows as DuckDB running that SQL."""

import pytest

from edrscope import jobs
from edrscope.plans.reference_sql import reference_sql, reference_sql_names
from tests.compare import assert_same_bag, duckdb_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    job = getattr(jobs, name)
    got = job(spark, path).collect()
    want = duckdb_rows(path, reference_sql(name))
    assert_same_bag(got, want, f"{name} on {folder}")
