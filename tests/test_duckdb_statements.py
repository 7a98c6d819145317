"""Each deterministic job equals its DuckDB statement, on a regular and on an odd table set."""

import pytest

from roadtime.plans import duckdb_statement, duckdb_statement_names
from roadtime.plans.catalog import JOBS
from tests.helpers import assert_same_rows

NAMES = duckdb_statement_names()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_its_duckdb_statement(spark, sf_medium, name):
    assert_same_rows(JOBS[name](spark, sf_medium), duckdb_statement(name), sf_medium)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_its_duckdb_statement_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), duckdb_statement(name), odd_dir)
