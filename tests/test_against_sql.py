"""Every query expressible in SQL matches its DuckDB reference query.

Each runs on sample data, on edge-case data with large-input query plans, and on empty tables.
"""

import importlib
import inspect
import pkgutil

import pytest

import tallywash
from tallywash.sources import tables
from tests.building import write
from tests.comparing import assert_matches_sql


def find_queries_with_sql():
    """Yield each query that has a matching uppercase constant in its package's `duckdb_sql`."""
    module_names = [
        module.name
        for module in pkgutil.walk_packages(tallywash.__path__, "tallywash.")
    ]
    for name in module_names:
        sql_module = f"{name.rpartition('.')[0]}.duckdb_sql"
        if sql_module in module_names:
            for _, query in inspect.getmembers(
                importlib.import_module(name), inspect.isfunction
            ):
                sql = getattr(
                    importlib.import_module(sql_module), query.__name__.upper(), None
                )
                if sql and query.__module__ == name:
                    yield pytest.param(query, sql, id=query.__name__)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in vars(tables).values():
        if isinstance(table, tables.Table):
            write(table.path(data_dir), table, [])
    return data_dir


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "sql"), list(find_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, query, sql, folder):
    if folder == "odd_dir":
        request.getfixturevalue("as_if_large")
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
