"""Compare SQL-expressible plans with their equivalent DuckDB queries on the sample tables."""

from pathlib import Path

import duckdb
import pytest

from logsilt.plans.index import PLANS
from logsilt.plans.sql import SQL_PLANS, load_plan_sql
from logsilt.sources.tables import TABLE_SCHEMAS
from tests.compare import assert_same_rows
from tests.models import get_reference_model
from tests.models.terms import Tables
from tests.plan_runs import running


@pytest.fixture(scope="module")
def results(request, spark, sample_dir):
    with running(request, PLANS, spark, sample_dir) as futures:
        yield futures


def run_duckdb_query(plan_name, data_dir):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{path / '*' if path.is_dir() else path}')"
            )
        result = connection.sql(load_plan_sql(plan_name))
        return list(result.columns), result.fetchall()


@pytest.mark.parametrize("name", SQL_PLANS)
def test_plan_matches_sql(results, sample_dir, name):
    (columns, expected), actual = (
        run_duckdb_query(name, sample_dir),
        results[name].result(),
    )
    assert_same_rows(actual, expected)
    assert list(actual[0].asDict()) == columns


@pytest.mark.parametrize("name", SQL_PLANS)
def test_sql_matches_reference_model_on_edge_cases(odd_dir, name):
    assert_same_rows(
        run_duckdb_query(name, odd_dir)[1], get_reference_model(name)(Tables(odd_dir))
    )
