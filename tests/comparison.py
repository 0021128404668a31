"""Helpers for comparing query results as multisets of rows and running reference SQL in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(statement)


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    expected = run_sql(statement, data_dir)
    assert result.columns == expected.columns
    expected_rows = expected.fetchall()
    assert expected_rows, "an empty result would prove nothing"
    assert_same_rows(result.collect(), expected_rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order. Floats use a tolerance because summation order affects rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [(math.isnan(value), value) for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
