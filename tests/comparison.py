"""Helpers for comparing a job's output with its reference SQL definition."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from shoptrail.plans.sql import definition

SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "array<string>": "VARCHAR[]"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` against the tables in `data_dir` and return all rows."""
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return _sort_rows(frame.collect())


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return frame.sparkSession._jvm.PythonSQLUtils.explainString(
        frame._jdf.queryExecution(), "formatted"
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicates. Floats use the relative `tolerance`."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            _is_close(a, b, tolerance) for a, b in zip(got, wanted, strict=True)
        ), (got, wanted)
    assert len(actual) == len(expected)


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `result` has the same schema and rows as the SQL definition `name`."""
    sql = definition(name)
    expected_schema = [
        (column, sql_type)
        for column, sql_type, *_ in query(data_dir, f"DESCRIBE {sql}")
    ]
    assert [
        (column, SQL_TYPES.get(dtype, dtype.upper())) for column, dtype in result.dtypes
    ] == expected_schema
    assert_same_rows(result.collect(), query(data_dir, sql))


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-3)
    return a == b
