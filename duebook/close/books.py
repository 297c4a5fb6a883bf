"""Write the ledger and ageing report as tables partitioned by company."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.money import select_output
from duebook.options import PERIOD_END, Moment
from duebook.plans.ageing import sorted_ageing
from duebook.plans.ledger import LEDGER_COLUMNS, Ledger
from duebook.sources.tables import Source
from duebook.storage.published import PartitionedTable
from duebook.storage.scratch import resolve_output_dir


def ledger_all_companies(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: Moment = PERIOD_END,
    companies: Collection[int] | None = None,
) -> DataFrame:
    """Write the ledger to ``target``, partitioned by company, and return the table.

    A rerun for specific ``companies`` overwrites only their partitions.
    """
    ledger = Ledger.at(spark, source, cutoff, companies=companies)
    table = PartitionedTable(
        spark, resolve_output_dir(spark, target, "ledger"), "emp_id"
    )
    table.replace(select_output(ledger.rows, "emp_id", *LEDGER_COLUMNS), companies)
    return table.read()


def ageing_all_companies(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: Moment = PERIOD_END,
    companies: Collection[int] | None = None,
) -> DataFrame:
    """Write the ageing report, partitioned by company and sorted by vendor, and return it.

    Amounts are never netted across companies. A rerun overwrites the partitions for ``companies``,
    or all partitions by default.
    """
    ledger = Ledger.at(spark, source, cutoff, companies=companies)
    table = PartitionedTable(
        spark, resolve_output_dir(spark, target, "ageing"), "emp_id"
    )
    table.replace(sorted_ageing(ledger), companies)
    return table.read()
