"""Compare results with DuckDB or expected rows, ignoring row order and floating-point error."""

import math
from datetime import datetime

import duckdb

from stemwood.queries.sql import load_sql
from stemwood.sources.tables import TABLE_SCHEMAS, table_path


def connect_duckdb(data_dir=None, **tables):
    """Open an in-process DuckDB over ``data_dir``; DataFrames in ``tables`` override by name."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS.keys() - tables.keys() if data_dir else ():
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    for name, df in tables.items():
        connection.from_arrow(df.toArrow()).create(name)
    return connection


def run_named_query(name, data_dir=None, **tables):
    """Run a named SQL query in DuckDB and return the result as an Arrow table."""
    return connect_duckdb(data_dir, **tables).sql(load_sql(name)).to_arrow_table()


def collect_rows(table):
    """Return the rows of a DataFrame, Arrow table or list as tuples."""
    if hasattr(table, "toArrow"):
        table = table.toArrow()
    if hasattr(table, "to_pydict"):
        return list(zip(*table.to_pydict().values(), strict=True))
    return [tuple(row) for row in table]


def _sort_key(row):
    exact_values = [
        repr(_normalize_value(value)) for value in row if not isinstance(value, float)
    ]
    return exact_values, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _normalize_value(value):
    return value.timestamp() if isinstance(value, datetime) else value


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return _normalize_value(actual) == _normalize_value(expected)


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row}\n!=\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(df, expected):
    """Assert that ``df`` has the same column names, type ids and rows as an Arrow table."""
    actual = df.toArrow()
    actual_columns, expected_columns = (
        [(field.name, field.type.id) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_columns == expected_columns, f"{actual.schema}\n!=\n{expected.schema}"
    assert_same_rows(actual, expected)
