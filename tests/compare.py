"""Helpers to compare Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import inspect
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from nearpast import queries

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in queries.get_queries_by_name().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with one view per Parquet file or directory in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_reference_sql(
    spark: SparkSession, query_name: str, data_dir: str | Path
) -> None:
    """Run a query and assert that its result matches that of its reference SQL."""
    query, reference_sql = QUERIES_WITH_SQL[query_name]
    assert_same_rows(
        query(spark, str(data_dir)), connect_duckdb(data_dir).sql(reference_sql)
    )


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | duckdb.DuckDBPyRelation
) -> None:
    """Assert equal columns, types and rows, ignoring row order and small float differences."""
    actual_table = actual.toArrow()
    expected_table = (
        expected.toArrow()
        if isinstance(expected, DataFrame)
        else expected.to_arrow_table()
    )
    assert actual_table.column_names == expected_table.column_names
    actual_table, expected_table = _sort_rows(actual_table), _sort_rows(expected_table)
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    for name in actual_table.column_names:
        if not actual_table[name].equals(expected_table[name]):
            for index, values in enumerate(
                zip(actual_table[name].to_pylist(), expected_table[name].to_pylist())
            ):
                assert _is_close(*values), [
                    table.take([index]).to_pylist()
                    for table in (actual_table, expected_table)
                ]


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order_by = ", ".join(f'"{field.name}"' for field in sort_fields)
    return duckdb.connect().from_arrow(table).order(order_by).to_arrow_table()


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
