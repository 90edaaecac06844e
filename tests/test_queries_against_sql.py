"""Tests that each query with a SQL equivalent returns the same rows as that SQL run in DuckDB."""

import importlib
import pkgutil

import pytest

from cohortspark import queries
from cohortspark.operators import lookup
from tests.support import assert_same_rows, run_sql


def _queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        members = vars(
            importlib.import_module(f"{queries.__name__}.{module_info.name}")
        )
        for name, query in members.items():
            if (
                f"{name.upper()}_SQL" in members
                and getattr(query, "__module__", None) == members["__name__"]
            ):
                yield pytest.param(query, members[f"{name.upper()}_SQL"], id=name)


QUERIES = list(_queries_with_sql())


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_generated_tables(spark, small_tables, query, sql):
    assert_same_rows(query(spark, small_tables), run_sql(sql, small_tables))


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_matches_sql_on_edge_case_tables_with_low_size_thresholds(
    spark, odd_tables, tiny_ranges, monkeypatch, query, sql
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 200)
    assert_same_rows(query(spark, odd_tables), run_sql(sql, odd_tables))
