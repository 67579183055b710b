"""Compare every query expressible in SQL with its reference SQL in DuckDB."""

import importlib
import pkgutil

import pytest

import tapewatch
from tapewatch.catalog import QUERIES
from tapewatch.operators import ordered
from tests.compare import assert_matches_sql


def _expected_sql() -> dict[str, str]:
    names = [
        module.name
        for module in pkgutil.walk_packages(tapewatch.__path__, "tapewatch.")
    ]
    sql_modules = [
        importlib.import_module(name) for name in names if name.endswith("_sql")
    ]
    constants = {
        name: value for module in sql_modules for name, value in vars(module).items()
    }
    return {
        name: constants[name.upper()] for name in QUERIES if name.upper() in constants
    }


EXPECTED_SQL = _expected_sql()
SKEW_AWARE_QUERIES = [
    "prevailing_quote_match",
    "no_quote_causes",
    "alert_evidence_bundles",
    "flagged_execution_markouts",
    "mid_jump_stream",
]


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_edge_cases(spark, harsh, name):
    assert_matches_sql(QUERIES[name](spark, harsh), EXPECTED_SQL[name], harsh)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_matches_sql_on_sample_data(spark, sample_data, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_data), EXPECTED_SQL[name], sample_data
    )


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_skew_aware_plan_matches_sql(spark, harsh, monkeypatch, name):
    monkeypatch.setattr(ordered, "MAX_BLOCK_ROWS", 0)
    assert_matches_sql(QUERIES[name](spark, harsh), EXPECTED_SQL[name], harsh)
