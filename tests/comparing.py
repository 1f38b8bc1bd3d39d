"""Assertion helpers that compare Spark results with DuckDB results or expected rows."""

import math
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

TOLERANCE = 1e-9


@cache
def _get_connection(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def run_sql(query, data_dir):
    return _get_connection(data_dir).sql(query).fetchall()


def assert_matches_sql(df, query, data_dir):
    """Assert that ``df`` matches the DuckDB query's columns, types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = _get_connection(data_dir).sql(query).to_arrow_table()
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(expected_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=TOLERANCE, atol=TOLERANCE, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            raise AssertionError(
                f"{name}: {next(pair for pair in pairs if pair[0] != pair[1])}"
            )


def assert_rows(df, expected):
    """Assert that ``df`` has exactly the expected rows, in any order; naive datetimes are UTC."""
    _assert_same_multiset(
        collect_rows(df), [tuple(map(_normalize_value, row)) for row in expected]
    )


def collect_rows(df):
    return list(
        zip(
            *(
                map(_normalize_value, values.to_pylist())
                for values in df.toArrow().columns
            )
        )
    )


def _sort_table(table):
    """Sort by all columns, non-float columns first, with timestamps cast to epoch microseconds."""
    columns = {}
    for field in sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    ):
        values = table[field.name]
        columns[field.name] = (
            values.cast("int64") if pa.types.is_timestamp(field.type) else values
        )
    return duckdb.from_arrow(pa.table(columns)).order("ALL").to_arrow_table()


def _column_types(table):
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type):
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return actual == expected


def _assert_same_multiset(actual, expected):
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
