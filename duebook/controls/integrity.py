"""Data quality checks for source table errors that the ledger silently ignores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or

from duebook.functions.money import select_output, total
from duebook.operators.joins import broadcast_if_small
from duebook.options import PERIOD_END, Moment
from duebook.plans.ageing import LINE_KEY, pair_entries, build_postings
from duebook.plans.documents import get_all_headers
from duebook.plans.ledger import Ledger
from duebook.plans.master_data import prepare_company_lookup, get_company_setups
from duebook.sources import schemas
from duebook.sources.repairs import deduplicate_sources
from duebook.sources.tables import Source, Tables

# Drop reasons in order of precedence, each mapped to the column that is null when it applies.
_DROP_REASONS = {
    "company": f"has_{schemas.COMPANIES}",
    "city": f"has_{schemas.CITIES}",
    "department": f"has_{schemas.DEPARTMENTS}",
    "type": f"has_{schemas.DOCUMENT_TYPES}",
    "vendor": f"has_{schemas.VENDORS}",
    "entity": f"has_{schemas.PARTIES}",
    "no_lines": "has_lines",
    "no_date": "dated_at",
}

# Foreign keys and parent keys are encoded as indexes into these lists to reduce shuffle size.
_LINKS = [
    (table, column)
    for table, columns in schemas.FOREIGN_KEYS.items()
    for column in columns
]
_PARENT_KEYS = sorted({column for _, column in _LINKS})


def dropped_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return active charges and payments excluded from every ledger, with the first drop reason.

    A document is dropped if its company, city, department, type, vendor or legal party ('entity')
    is missing, or if it has no lines or no date.
    """
    tables = Tables.of(spark, source)
    charges = _find_dropped_documents(
        tables, "C", tables[schemas.INSTALLMENTS].select("cgpr_id")
    )
    payments = _find_dropped_documents(
        tables, "A", tables[schemas.PAYMENT_LINES].select("enab_id")
    )
    return charges.union(payments)


def broken_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned values for every foreign key in the source tables.

    Each table is read once and aggregated to counts per id, which are matched against all parent
    ids in a single join.
    """
    tables = Tables.of(spark, source)
    child_ids = reduce(
        DataFrame.union,
        (_foreign_key_values(tables, table) for table in schemas.FOREIGN_KEYS),
    )
    parent_ids = reduce(
        DataFrame.union, (_parent_key_values(tables, key) for key in _PARENT_KEYS)
    )
    is_orphan = "id IS NOT NULL AND found IS NULL"
    counts = (
        child_ids.groupBy("link", "parent", "id")
        .count()
        .join(parent_ids, ["id", "parent"], "left")
        .groupBy("link")
        .agg(
            total("count", "row_count"),
            total("count", "null_rows", where="id IS NULL"),
            total("count", "orphan_rows", where=is_orphan),
            total("1", "orphan_ids", where=is_orphan),
        )
    )
    values_sql = ", ".join(
        repr((index, *foreign_key)) for index, foreign_key in enumerate(_LINKS)
    )
    foreign_keys = spark.sql(
        f"VALUES {values_sql} AS links(link, child_table, child_column)"
    )
    return foreign_keys.join(counts, "link", "left").drop("link").fillna(0)


def repeat_distortion(
    spark: SparkSession, source: Source, cutoff: Moment = PERIOD_END
) -> DataFrame:
    """Measure how duplicate settings and payment lines affect each company's reported balance.

    Compares the net ageing balance before and after ``deduplicate_sources``. Deduplication changes
    entry amounts but not the set of report lines, so both balances are computed in a single pass
    over the documents.
    """
    tables = Tables.of(spark, source)
    sum_exprs = total("as_stored"), total("as_repaired")
    balances = (
        _post_stored_and_repaired(Ledger.at(spark, tables, cutoff))
        .groupBy(*LINE_KEY)
        .agg(*sum_exprs, bool_or("valued").alias("shown"))
        .filter("shown")
        .groupBy("emp_id")
        .agg(*sum_exprs)
    )
    comparison = (
        tables[schemas.COMPANIES]
        .join(tables[schemas.SETTINGS].groupBy("emp_id").count(), "emp_id", "left")
        .join(balances, "emp_id", "left")
    )
    return select_output(
        comparison,
        "emp_id",
        "coalesce(count, 0) AS configuration_rows",
        "coalesce(as_stored, 0) AS reported",
        "coalesce(as_repaired, 0) AS repaired",
        "reported - repaired AS distortion",
    )


def _post_stored_and_repaired(ledger: Ledger) -> DataFrame:
    """Return one row per entry with its amount before and after deduplication.

    ``as_stored`` includes all duplicates; ``as_repaired`` counts the entry once, using a single
    company setup.
    """
    detail_exprs = (
        "tipo_mov",
        "pago_id",
        "cuota_id",
        "IF(tipo_mov = 'C', charge_converted_local, -valor) AS single",
        "tipo_mov = 'C' AND (charge_moneda_id = charge_local_currency) IS NOT TRUE AS exchanged",
    )
    postings = build_postings(
        pair_entries(ledger), ledger.options.cutoff, detail_exprs
    ).drop("dias", "scenarios")
    setups = get_company_setups(deduplicate_sources(ledger.tables)).select(
        "emp_id", "difference_type"
    )
    return (
        postings.groupBy(*postings.columns)
        .count()
        .join(prepare_company_lookup(setups, ledger.tables), "emp_id")
        .selectExpr(
            "*",
            "amount * count AS as_stored",
            "IF(exchanged AND tipo_docto_id = difference_type, 0, single) AS as_repaired",
        )
    )


def _flag_existing_parents(tables: Tables, *table_names: str) -> DataFrame:
    """Return the first table's ids with a ``has_`` flag for each table in the foreign key chain."""
    flagged_tables = {
        name: tables[name].selectExpr("*", f"true AS has_{name}")
        for name in table_names
    }
    joined = flagged_tables[table_names[0]]
    for parent in table_names[1:]:
        joined = joined.join(
            flagged_tables[parent], schemas.get_key_column(parent), "left"
        )
    flags = joined.select(
        schemas.get_key_column(table_names[0]), *(f"has_{name}" for name in table_names)
    )
    return broadcast_if_small(flags, [tables[name] for name in table_names])


def _find_dropped_documents(
    tables: Tables, kind: str, line_document_ids: DataFrame
) -> DataFrame:
    """Return dropped documents of one kind, given the document id of each line of that kind."""
    companies = _flag_existing_parents(
        tables, schemas.COMPANIES, schemas.CITIES, schemas.DEPARTMENTS
    )
    document_types = _flag_existing_parents(tables, schemas.DOCUMENT_TYPES)
    vendors = _flag_existing_parents(tables, schemas.VENDORS, schemas.PARTIES)
    ids_with_lines = (
        line_document_ids.toDF("documento_id")
        .distinct()
        .selectExpr("*", "true AS has_lines")
    )
    headers = (
        get_all_headers(tables)
        .filter(f"tipo_mov = '{kind}'")
        .selectExpr("*", "NULL AS cause")
    )
    checked = _with_first_drop_reason(
        headers.join(companies, "emp_id", "left").join(
            document_types, "tpdc_id", "left"
        )
    )
    checked = _with_first_drop_reason(
        checked.join(ids_with_lines, "documento_id", "left")
    )
    checked = _with_first_drop_reason(checked.join(vendors, "pro_id", "left"))
    reason_expr = f"array({', '.join(map(repr, _DROP_REASONS))})[cause] AS reason"
    return checked.filter("cause IS NOT NULL").selectExpr(
        f"'{kind}' AS tipo_mov", "documento_id", "emp_id", "pro_id", reason_expr
    )


def _with_first_drop_reason(flagged_documents: DataFrame) -> DataFrame:
    """Reduce the available flags to ``cause``, the index of a document's first drop reason.

    This limits the next shuffle to that index and the ids.
    """
    when_clauses = " ".join(
        f"WHEN {required_column} IS NULL THEN {index}"
        for index, required_column in enumerate(_DROP_REASONS.values())
        if required_column in flagged_documents.columns
    )
    cause_expr = f"least(cause, CASE {when_clauses} END) AS cause"
    return flagged_documents.selectExpr("documento_id", "pro_id", "emp_id", cause_expr)


def _foreign_key_values(tables: Tables, table: str) -> DataFrame:
    foreign_keys = schemas.FOREIGN_KEYS[table]
    stack_args = ", ".join(
        f"{_LINKS.index((table, key))}, {_PARENT_KEYS.index(key)}, {key}"
        for key in foreign_keys
    )
    return tables[table].selectExpr(
        f"stack({len(foreign_keys)}, {stack_args}) AS (link, parent, id)"
    )


def _parent_key_values(tables: Tables, key: str) -> DataFrame:
    return tables[schemas.PARENT_TABLE_BY_KEY[key]].selectExpr(
        f"{_PARENT_KEYS.index(key)} AS parent", f"{key} AS id", "true AS found"
    )
