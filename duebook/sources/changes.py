"""Change data capture (CDC) for the header tables, from a change log that arrives out of order.

A change record has its table's columns, a ``change_no`` that increases per document, and an
``operation``: 'insert', 'update' or 'delete'. Of the table's columns, a delete needs only the id.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from duebook.operators.ranges import covering
from duebook.session import run_concurrently
from duebook.sources.schemas import CHARGES, PAYMENTS, SCHEMAS, get_key_column
from duebook.storage.published import KeyedTable

DELETE = "delete"

# Parquet's default page row limit. A smaller gap between ids skips no pages but adds a predicate
# to evaluate on every row.
_ROWS_PER_PAGE = 20_000

# Change records keyed by table name.
Batch = Mapping[str, DataFrame]


def merge_changes(
    spark: SparkSession,
    batches: Iterable[Batch],
    target: str | os.PathLike,
    first_number: int = 0,
) -> DataFrame:
    """Upsert consecutive batches into the charge and payment headers and return the current rows.

    Each document keeps its highest ``change_no`` regardless of arrival order, so duplicate and
    stale changes have no effect. Deletes are stored as permanent tombstones. Each table skips
    batches it has already merged, so repeating the call resumes an interrupted run.
    """
    for number, batch in enumerate(batches, first_number):
        run_concurrently(
            spark,
            partial(_merge_batch, spark, target, batch, number),
            (CHARGES, PAYMENTS),
        )
    charges = read_current_snapshot(spark, target, CHARGES).selectExpr(
        "'C' AS tipo_mov", "cgpr_id AS documento_id", "cgpr_fecha AS fecha", "*"
    )
    payments = read_current_snapshot(spark, target, PAYMENTS).selectExpr(
        "'A' AS tipo_mov", "enab_id AS documento_id", "enab_fecha AS fecha", "*"
    )
    columns = (
        "tipo_mov",
        "documento_id",
        "emp_id",
        "pro_id",
        "fecha",
        "enpo_id",
        "enab_anulado",
    )
    return charges.unionByName(payments, allowMissingColumns=True).select(
        *columns, "change_no"
    )


def read_current_snapshot(
    spark: SparkSession, target: str | os.PathLike, table: str
) -> DataFrame:
    """Read a header table as of its last merged batch, with each row's latest ``change_no``."""
    snapshot = _stored(spark, target, table).read(one_pass=True)
    return snapshot.filter(f"operation != '{DELETE}'").drop("operation")


def _stored(spark: SparkSession, target: str | os.PathLike, table: str) -> KeyedTable:
    return KeyedTable(spark, f"{os.fspath(target)}/{table}", [get_key_column(table)])


def _merge_batch(
    spark: SparkSession,
    target: str | os.PathLike,
    batch: Batch,
    number: int,
    table: str,
) -> None:
    target_table = _stored(spark, target, table)
    key = get_key_column(table)
    if target_table.has_batch(number):
        return
    change_struct = struct("change_no", "operation", *SCHEMAS[table].names[1:])
    latest_changes = batch[table].groupBy(key).agg(F.max(change_struct).alias("new"))
    if target_table.exists():
        # Each version supersedes the previous one, so comparing against all stored versions is
        # equivalent to comparing against the latest.
        versions = target_table.versions(
            covering(batch[table], key, least_gap=_ROWS_PER_PAGE)
        )
        existing = versions.selectExpr(f"{key} AS known_id", "change_no", "operation")
        supersedes = f"change_no IS NULL OR new.change_no > change_no AND operation != '{DELETE}'"
        is_stale = expr(f"{key} = known_id AND ({supersedes}) IS NOT TRUE")
        latest_changes = latest_changes.join(existing, is_stale, "left_anti")
    columns = *SCHEMAS[table].names, "change_no", "operation"
    target_table.upsert(latest_changes.select(key, "new.*").select(*columns), number)
