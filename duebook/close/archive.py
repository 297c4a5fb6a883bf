"""Archive settled documents so later runs do not have to scan them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from duebook.functions.dates import timestamp_literal
from duebook.operators.joins import label_by_id, lookup_join, pack_labels
from duebook.options import PERIOD_END, Moment, to_moment
from duebook.plans.balances import build_movements
from duebook.plans.ledger import Ledger
from duebook.session import PARQUET_COMPRESSION_CONF, defaults, run_concurrently
from duebook.sources.schemas import (
    CHARGES,
    INSTALLMENTS,
    PAYMENT_LINES,
    PAYMENTS,
    SCHEMAS,
)
from duebook.sources.tables import Source, Tables
from duebook.storage.published import StagedWrite, TableSet
from duebook.storage.scratch import Materializer, resolve_output_dir, workspace
from duebook.treasury.clearing import clearing_groups

ARCHIVE_BEFORE = "01/01/2024"

# The id comes first because Spark sorts fastest when the leading key has high cardinality.
_DOCUMENT = ["documento_id", "tipo_mov"]
_ENTRY = (*_DOCUMENT, "emp_id", "cuota_id", "valor", "copies")
_ITEM = ("origin", "documento_id", "emp_id", "cuota_id", "valor", "pagado", "debitos")
_STILL_OPEN = "origin != 'installment' OR valor + pagado IS DISTINCT FROM 0"

# The document type of each table, and the header id column of each document type.
_OWNERS = {CHARGES: "C", INSTALLMENTS: "C", PAYMENTS: "A", PAYMENT_LINES: "A"}
_HEADER_IDS = {"C": "cgpr_id", "A": "enab_id"}


class ArchiveMismatch(RuntimeError):
    """Raised before publishing if archiving would lose rows or change outstanding balances."""


class _ObservedTables:
    """Tables with row-count observations, collected by the first job that reads ``frames``."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self._tables = tables
        self._seen = {name: Observation() for name in tables}
        self.frames = {
            name: df.observe(self._seen[name], expr("count(*) AS rows"))
            for name, df in tables.items()
        }

    def seen(self, name: str) -> int:
        """Return the observed row count. An action must already have run on the DataFrame."""
        try:
            return self._seen[name].get["rows"]
        except Py4JJavaError:
            # No metric is recorded if Spark pruned the scan, e.g. in a join with an empty relation.
            return 0

    def recount(self, name: str) -> int:
        """Count the table's rows with a separate scan."""
        return self._tables[name].count()


def settled_document_archive(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: Moment = PERIOD_END,
    before: Moment = ARCHIVE_BEFORE,
) -> DataFrame:
    """Split the four document tables into archived and live rows; return the archived documents.

    A group from ``clearing_groups`` is archived as a unit if all its documents are in the ledger
    and dated earlier than ``before``, all its installments have a zero balance at the cut-off, and
    none of its payments has an unapplied line. The source is not modified. Archived and live rows
    are published atomically, after validating that the row counts reconcile and the live rows yield
    the same open items. A rerun with the same ``before`` overwrites them. Read the result with
    ``filter_live_tables`` and ``read_archived_rows``.
    """
    tables = Tables.of(spark, source)
    output_dir = resolve_output_dir(spark, target, "archive")
    archive = TableSet(spark, output_dir)
    if archive.holds(_version_key(before), tables[CHARGES]):
        raise ArchiveMismatch(
            "the source is the live half of the archive that would be replaced"
        )
    with defaults(spark, PARQUET_COMPRESSION_CONF), workspace(spark) as store:
        ledger = _build_minimal_ledger(tables, cutoff, store, "fecha")
        open_items = store(_open_items(ledger))
        staged_docs = archive.draft(_settled(ledger, open_items, before, store))
        version_tables = {"documents": staged_docs}
        years = {
            kind: _pack_closing_years(archive.open(staged_docs), kind)
            for kind in _HEADER_IDS
        }
        source_tables = _ObservedTables({name: tables[name] for name in _OWNERS})
        split_table = partial(
            _split_live_and_archived, source_tables.frames, archive, years
        )
        for name, splits in zip(
            _OWNERS, run_concurrently(spark, split_table, _OWNERS), strict=True
        ):
            version_tables[name], version_tables[f"archived_{name}"] = splits

        live_tables = _ObservedTables(
            {name: archive.open(version_tables[name]) for name in _OWNERS}
        )
        live_open_items = _open_items(
            _build_minimal_ledger(tables.replacing(live_tables.frames), cutoff, store)
        )
        for name in _OWNERS:
            _check_row_counts(
                name,
                source_tables,
                live_tables,
                archive.open(version_tables[f"archived_{name}"]).count(),
            )
        item_counts = (
            open_items.union(live_open_items).groupBy(live_open_items.columns).count()
        )
        if not item_counts.filter("count != 2").isEmpty():
            raise ArchiveMismatch("the live rows give other open balances or debits")
    archive.publish(_version_key(before), version_tables)
    return archive.open(staged_docs)


def filter_live_tables(
    tables: Tables, target: str, before: Moment = ARCHIVE_BEFORE
) -> Tables:
    """Return ``tables`` with only the live document rows, usable as any job's ``source``."""
    archive = TableSet(tables.spark, target)
    live_tables = {
        name: archive.read(_version_key(before), name).drop("closed_year")
        for name in _OWNERS
    }
    return tables.replacing(live_tables)


def read_archived_rows(
    spark: SparkSession, target: str, table: str, before: Moment = ARCHIVE_BEFORE
) -> DataFrame:
    """Read a table's archived rows. Filtering on ``closed_year`` enables partition pruning."""
    return TableSet(spark, target).read(_version_key(before), f"archived_{table}")


def _version_key(before: Moment) -> str:
    return to_moment(before).isoformat()


def _build_minimal_ledger(
    tables: Tables, cutoff: Moment, store: Materializer, *extra_columns: str
) -> Ledger:
    """Join the ledger's ids and amounts once. Names and due dates do not affect balances."""
    ledger = Ledger.at(tables.spark, tables, cutoff)
    entries = store(ledger.entries.select(*_ENTRY, *extra_columns))
    return ledger.with_entries(
        entries.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS fecha_pago")
    )


def _open_items(ledger: Ledger) -> DataFrame:
    return (
        build_movements(ledger, ["documento_id", "emp_id"])
        .filter(_STILL_OPEN)
        .select(*_ITEM)
    )


def _settled(
    ledger: Ledger, open_items: DataFrame, before: Moment, store: Materializer
) -> DataFrame:
    kind_expr = "IF(origin = 'installment', 'C', 'A') AS tipo_mov"
    unsettled = open_items.selectExpr("documento_id", kind_expr, "NULL", "NULL", "true")
    header_aggs = (F.max(name).alias(name) for name in ("emp_id", "fecha", "is_open"))
    settled_docs = (
        ledger.entries.selectExpr(*_DOCUMENT, "emp_id", "fecha", "false AS is_open")
        .filter(f"fecha < {timestamp_literal(to_moment(before))}")
        .union(unsettled)
        .groupBy(_DOCUMENT)
        .agg(expr("count(*) AS line_rows"), *header_aggs)
        .filter("NOT is_open")
    )
    group_members = clearing_groups(ledger.tables.spark, ledger.tables).selectExpr(
        *_DOCUMENT, "group_id", "group_charges + group_payments AS needed"
    )
    settled_members = store(group_members.join(settled_docs, _DOCUMENT))
    settled_groups = (
        settled_members.groupBy("group_id", "needed")
        .agg(expr("count(*) AS found"), expr("CAST(max(fecha) AS DATE) AS closed_day"))
        .filter("found = needed")
    )
    columns = (
        "tipo_mov",
        "documento_id",
        "group_id",
        "emp_id",
        "line_rows",
        "closed_day",
    )
    return lookup_join(settled_members, settled_groups, ["group_id"]).select(*columns)


def _pack_closing_years(archived_docs: DataFrame, kind: str) -> DataFrame:
    """Pack the closing-year lookup for one document type, shared by its header and line tables."""
    id_col = _HEADER_IDS[kind]
    years = archived_docs.filter(f"tipo_mov = '{kind}'").selectExpr(
        f"documento_id AS {id_col}", "year(closed_day) AS closed_year"
    )
    return pack_labels(years, id_col)


def _split_live_and_archived(
    tables: Mapping[str, DataFrame],
    archive: TableSet,
    years: Mapping[str, DataFrame],
    name: str,
) -> tuple[StagedWrite, StagedWrite]:
    """Stage one table and split it into live and archived partitions."""
    kind = _OWNERS[name]
    labelled = label_by_id(tables[name], years[kind], _HEADER_IDS[kind])
    df = labelled.select(*SCHEMAS[name].names, "closed_year")
    return archive.draft(df, by="closed_year").split([None])


def _check_row_counts(
    name: str,
    source_tables: _ObservedTables,
    live_tables: _ObservedTables,
    archived_count: int,
) -> None:
    if 0 < source_tables.seen(name) == live_tables.seen(name) + archived_count:
        return
    # Spark may skip or repeat a scan, so confirm a mismatch with explicit counts before failing.
    if source_tables.recount(name) != live_tables.recount(name) + archived_count:
        raise ArchiveMismatch(f"the live and archived rows of {name} do not add up")
