"""Schema and row validation of the document tables at ingestion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.operators.repeats import split_duplicates
from duebook.session import run_concurrently
from duebook.sources.schemas import (
    CHARGES,
    INSTALLMENTS,
    PARENT_TABLE_BY_KEY,
    PAYMENT_LINES,
    PAYMENTS,
    SCHEMAS,
)
from duebook.sources.tables import Source, Tables
from duebook.storage.published import PartitionedTable
from duebook.storage.scratch import resolve_output_dir

ACCEPTED = "accepted"
QUARANTINE = "quarantine"

_HEADER_IDS = ("emp_id", "pro_id", "tpdc_id")
_REQUIRED = {
    CHARGES: (*_HEADER_IDS, "mon_id", "cgpr_fecha"),
    PAYMENTS: (*_HEADER_IDS, "mon_id", "enab_fecha"),
    INSTALLMENTS: ("cgpr_id", "ctcg_fecha", "ctcg_val_capital", "ctcg_iva_capital"),
    PAYMENT_LINES: ("enab_id", "dtpa_val_pagado"),
}
# Journal foreign keys are not checked, since a document may arrive before its journal.
_MUST_RESOLVE = {
    CHARGES: _HEADER_IDS,
    PAYMENTS: _HEADER_IDS,
    INSTALLMENTS: ("cgpr_id",),
    PAYMENT_LINES: ("enab_id", "ctcg_id"),
}


class SchemaMismatchError(ValueError):
    """Raised when a source table's columns or types differ from its declared schema."""


def source_validated_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the four document tables, quarantine invalid rows, and return counts per outcome.

    Nothing is written unless all four match their declared schemas. Use ``get_load_table`` to open
    a table's output. A rerun replaces its accepted and quarantined rows atomically.
    """
    tables = Tables.of(spark, source)
    output_dir = resolve_output_dir(spark, target, "validated")
    run_concurrently(spark, lambda name: check_schema(tables, name), _REQUIRED)

    def validate_and_load(name: str) -> DataFrame:
        load_table = get_load_table(spark, f"{output_dir}/{name}")
        write_by_outcome(load_table, with_validation_outcome(tables, name))
        return load_table.read().selectExpr(f"'{name}' AS source_table", "outcome")

    outcomes = reduce(
        DataFrame.union, run_concurrently(spark, validate_and_load, _REQUIRED)
    )
    return outcomes.groupBy("source_table", "outcome").agg(
        expr("count(*) AS row_count")
    )


def get_load_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return a load's output table, with the partitions ``ACCEPTED`` and ``QUARANTINE``."""
    return PartitionedTable(spark, folder, "zone")


def write_by_outcome(load_table: PartitionedTable, rows: DataFrame) -> None:
    """Overwrite ``load_table`` with ``rows``, routing each row to a partition by ``outcome``."""
    zone_expr = f"IF(outcome = '{ACCEPTED}', outcome, '{QUARANTINE}') AS zone"
    load_table.replace(rows.selectExpr("*", zone_expr))


def check_schema(tables: Tables, name: str) -> None:
    """Raise ``SchemaMismatchError`` if a column is missing, unexpected or of the wrong type.

    Column order and case are ignored.
    """
    actual, expected = (
        {f"{field.name.lower()} {field.dataType.simpleString()}" for field in schema}
        for schema in (tables.as_delivered(name).schema, SCHEMAS[name])
    )
    if actual != expected:
        raise SchemaMismatchError(
            f"{name} lacks {sorted(expected - actual)} and has instead {sorted(actual - expected)}"
        )


def with_validation_outcome(tables: Tables, name: str) -> DataFrame:
    """Return a document table with an added ``outcome`` column.

    Each row gets the first outcome that applies: 'repeat' (duplicate), 'missing' (null in a
    required column), 'orphan' (unmatched foreign key) or 'accepted'.
    """
    df, duplicates = (
        split_duplicates(tables[name])
        if name == PAYMENT_LINES
        else (tables[name], None)
    )
    for column in _MUST_RESOLVE[name]:
        parent_keys = tables[PARENT_TABLE_BY_KEY[column]].selectExpr(
            column, f"true AS found_{column}"
        )
        df = df.join(parent_keys, column, "left")
    has_missing_value = " OR ".join(f"{column} IS NULL" for column in _REQUIRED[name])
    is_orphan = " OR ".join(
        f"({column} IS NOT NULL AND found_{column} IS NULL)"
        for column in _MUST_RESOLVE[name]
    )
    validated = df.selectExpr(
        *SCHEMAS[name].names,
        f"CASE WHEN {has_missing_value} THEN 'missing' WHEN {is_orphan} THEN 'orphan'"
        f" ELSE '{ACCEPTED}' END AS outcome",
    )
    return (
        validated
        if duplicates is None
        else validated.union(duplicates.selectExpr("*", "'repeat'"))
    )
