"""Helpers for comparing tables with each other and with DuckDB query results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb


def run_sql(query, data_dir):
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(query).to_arrow_table()


def _row_sort_key(row):
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that two collections of rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _values_match(actual_row, expected_row, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, such as {mismatches[:2]}"


def _normalize_schema(table):
    return [
        (field.name, str(field.type).replace(" not null", "").replace("element", "l"))
        for field in table.schema
    ]


def assert_matches_sql(df, query, data_dir):
    """Assert that a DataFrame has the same schema and rows as the result of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _normalize_schema(actual) == _normalize_schema(expected), (
        _normalize_schema(actual),
        _normalize_schema(expected),
    )
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


@contextmanager
def sql_settings(spark, settings):
    """Override Spark session configs for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def run_concurrently(request, check):
    """Run ``check`` on the parameters of every selected test that uses this fixture; return futures by test name.

    Query planning dominates runtime on small tables, so several concurrent jobs take little longer than one.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            item.name: pool.submit(check, **item.callspec.params)
            for item in selected_tests
        }
