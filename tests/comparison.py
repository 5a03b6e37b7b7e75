"""Helpers for comparing DataFrames with DuckDB results computed from the same tables."""

import math
from collections.abc import Callable, Mapping
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from cylmart.sources.tables import Table, Tables


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the <table>.parquet files or directories in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by their non-float values, so that rounding errors cannot affect the order."""
    columns = (
        (
            column.cast("int64").to_pylist()
            if pa.types.is_timestamp(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    )
    return sorted(
        zip(*columns),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{data_type.value_type}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and order match, and that the rows match in any order."""
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(result.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as tuples sorted ascending, nulls first. Dates and decimals become strings."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    normalized_rows = (
        tuple(
            str(value) if isinstance(value, date | Decimal) else value for value in row
        )
        for row in rows
    )
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def collect_tables(tables: Tables, *table_defs: Table) -> dict[str, list[tuple]]:
    return {table.name: collect_sorted_rows(tables[table]) for table in table_defs}


def parametrize_queries(sql_by_query: Mapping[Callable, str]):
    """Parametrize a test with each `query` and the reference `sql` that gives its expected result."""
    names = [query.__name__ for query in sql_by_query]
    return pytest.mark.parametrize(
        ("query", "sql"), list(sql_by_query.items()), ids=names
    )
