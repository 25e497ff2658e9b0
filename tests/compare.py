"""Helpers for comparing results, ignoring row order and small floating-point differences."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.samples import ALL_TABLES


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return float(value) if isinstance(value, Decimal) else value


def _sort_rows(rows):
    def sort_key(row):
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_match(first, second):
    if isinstance(first, float) and isinstance(second, int | float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with naive UTC timestamps."""
    table = df.select(*(columns or df.columns)).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = collect_rows(df)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match DuckDB's result for `sql` on the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(table.path(data_dir))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                source = f"read_parquet('{files}', union_by_name = true)"
                connection.execute(
                    f"CREATE VIEW {table.name} AS SELECT * FROM {source}"
                )
        cursor = connection.execute(sql)
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    assert sorted(df.columns) == sorted(columns), f"{df.columns} != {columns}"
    assert_rows(df.select(columns), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain('formatted')`."""
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
