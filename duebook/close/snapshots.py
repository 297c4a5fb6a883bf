"""Month-end ageing snapshots per vendor."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.dates import day
from duebook.functions.money import select_output
from duebook.options import PERIOD_END, to_moment
from duebook.plans.ageing import get_items_as_of, summarize
from duebook.plans.ledger import ACCOUNT_KEY, Ledger
from duebook.sources.tables import Source
from duebook.storage.published import PartitionedTable
from duebook.storage.scratch import resolve_output_dir

CURRENT_YEAR = to_moment(PERIOD_END).year


def ageing_month_end_snapshots(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    year: int = CURRENT_YEAR,
    months_per_commit: int = 4,
) -> DataFrame:
    """Write and return each vendor's ageing totals for the twelve month ends of a year.

    Only missing snapshots are computed, so an interrupted backfill can resume. They share a single
    ledger scan and are committed in batches; a snapshot is complete only once it is committed.
    """
    table = PartitionedTable(
        spark, resolve_output_dir(spark, target, "ageing-snapshots"), "cutoff_day"
    )
    month_ends = [
        date(year, month, monthrange(year, month)[1]) for month in range(1, 13)
    ]
    existing_partitions = table.parts()
    if missing_days := [
        month_end
        for month_end in month_ends
        if str(month_end) not in existing_partitions
    ]:
        items = get_items_as_of(
            Ledger.at(spark, source, missing_days[-1]), missing_days
        )
        for offset in range(0, len(missing_days), months_per_commit):
            batch_days = missing_days[offset : offset + months_per_commit]
            batch_items = items.filter(
                f"cutoff_day IN ({', '.join(map(day, batch_days))})"
            )
            table.replace(
                select_output(
                    summarize(batch_items, ["cutoff_day", *ACCOUNT_KEY]), "*"
                ),
                batch_days,
            )
    return table.read(month_ends)
