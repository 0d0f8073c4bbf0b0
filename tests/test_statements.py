"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

from importlib.resources import files

import pytest

from evenkeel import dashboard, plans, quality, reports, streaming
from evenkeel.config import INGESTED_AT_COLUMN
from evenkeel.statements import load_sql
from tests.support import assert_matches_sql

SQL_JOBS = [
    pytest.param(package, name, id=name)
    for package in (plans, quality, dashboard, reports, streaming)
    for name in sorted(
        path.name.removesuffix(".sql") for path in (files(package) / "sql").iterdir()
    )
]


@pytest.mark.parametrize("package, name", SQL_JOBS)
def test_job_matches_reference_sql(spark, data_dir, package, name):
    result_df = getattr(package, name)(spark, data_dir)
    assert_matches_sql(
        result_df.drop(INGESTED_AT_COLUMN), data_dir, load_sql(package, name)
    )
