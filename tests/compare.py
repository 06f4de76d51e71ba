"""Helpers for comparing query results regardless of row order."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest


def collect_rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(
            *(
                arrow_table[name].to_pylist()
                for name in columns or arrow_table.column_names
            )
        )
    )


def collect_records(df):
    return df.toArrow().to_pylist()


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def read_records(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, sql, **overrides):
    """Run DuckDB SQL on the tables in ``data_dir``, optionally overriding some with Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in overrides:
                connection.register(path.stem, overrides[path.stem])
            else:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected, rel=1e-9):
    """Assert that rows match in any order, with float tolerance ``rel``. Null and NaN are treated as distinct."""
    actual, expected = (
        sorted(
            rows if isinstance(rows, list) else collect_rows(rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert list(actual_row) == [
                _approx_if_float(value, rel) for value in expected_row
            ]


def _approx_if_float(value, rel):
    return (
        pytest.approx(value, rel=rel, abs=rel, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _row_sort_key(row):
    """Sort by non-float values first, so floating-point rounding errors can't reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, floats, [value is None for value in row]
