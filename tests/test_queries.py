"""Run every query on the provided, edge-case and empty tables, and compare it with its reference SQL if available."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pkgutil import iter_modules

import pytest

import tablelens.queries
from tests.compare import assert_same_rows, run_sql


def discover_query_cases():
    modules = {
        info.name: import_module(f"tablelens.queries.{info.name}")
        for info in iter_modules(tablelens.queries.__path__)
    }
    for module_name, module in modules.items():
        if module_name == "lender" or module_name.endswith("_sql"):
            continue
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                sql = getattr(modules.get(f"{module_name}_sql"), name.upper(), None)
                # Queries without reference SQL have dedicated tests on the provided tables.
                for dataset in ("given", "odd", "empty") if sql else ("odd", "empty"):
                    yield pytest.param(query, sql, dataset, id=f"{name}-{dataset}")


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield a future per selected case. Planning dominates runtime on small tables, so queries run concurrently."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]

    def run_query(query, dataset):
        return query(spark, folders[dataset]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(
                run_query, case["query"], case["tables"]
            )
            for case in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql", "tables"), list(discover_query_cases()))
def test_query(results, folders, query, sql, tables):
    actual = results[query, tables].result()
    if sql:
        expected = run_sql(folders[tables], sql)
        assert (actual.schema.names, actual.schema.types) == (
            expected.schema.names,
            expected.schema.types,
        )
        assert_same_rows(actual, expected)
    elif "error" in actual.column_names and "readable" not in actual.column_names:
        assert actual["error"].drop_null().to_pylist() == []
