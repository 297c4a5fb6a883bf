"""Test helpers for writing small source tables and comparing results with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.sources.schemas import SCHEMAS

Rows = Sequence[Mapping[str, Any]]

# Force large-table plans on small inputs: no broadcast joins and multiple shuffle partitions.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


def write_rows(path: Path, table_name: str, rows: Rows) -> None:
    """Write source table rows to a single Parquet file, filling omitted columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write the given source tables to a directory and return its path."""
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def query_duckdb(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the source tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final adaptive plan."""
    with redirect_stdout(StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def get_rows_scanned(spark: SparkSession) -> int:
    """Return the cumulative number of rows read from files by the session's tasks."""
    return _get_executor_counter(spark, "recordsRead")


def get_io_bytes(spark: SparkSession) -> int:
    """Return the cumulative bytes shuffled, spilled and written by the session's tasks."""
    counters = "shuffleBytesWritten", "diskBytesSpilled", "bytesWritten"
    return sum(_get_executor_counter(spark, name) for name in counters)


def _get_executor_counter(spark: SparkSession, counter_name: str) -> int:
    context = spark._jsc.sc()
    executor_source = context.env().metricsSystem().getSourcesByName("executor").head()
    return executor_source.metricRegistry().getCounters().get(counter_name).getCount()


def to_records(rows: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Convert a DataFrame or Arrow table to a list of dictionaries, preserving row order."""
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as a sorted list of tuples."""
    return sort_rows(tuple(row) for row in rows.select(*columns).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, ignoring floating-point fields."""
    return sorted(
        rows,
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    left, right = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert [(f.name, f.type) for f in left.schema] == [
        (f.name, f.type) for f in right.schema
    ]
    assert left.num_rows == right.num_rows
    sort_keys = [
        (f.name, "ascending") for f in left.schema if not pa.types.is_floating(f.type)
    ]
    left, right = left.sort_by(sort_keys), right.sort_by(sort_keys)
    for name in left.column_names:
        if left[name].equals(right[name]):
            continue
        pairs = zip(left[name].to_pylist(), right[name].to_pylist(), strict=True)
        for index, (left_value, right_value) in enumerate(pairs):
            assert _values_match(left_value, right_value), (
                name,
                to_records(left.slice(index, 1)),
            )


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
