"""SQL table functions for the ledger and the ageing report."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duebook.functions.money import MONEY
from duebook.functions.text import type_label
from duebook.options import Currency, DateMode, LedgerOptions, Locality
from duebook.plans.ageing import (
    LINE_KEY,
    REPORT_COLUMNS,
    AMOUNT_CONDITIONS,
    posting_columns,
)
from duebook.plans.ledger import DATE_COLUMNS, LEDGER_COLUMNS, Ledger
from duebook.plans.master_data import get_vendor_directory
from duebook.sources.schemas import DOCUMENT_TYPES
from duebook.sources.tables import Tables

LEDGER_FUNCTION = "payables_ledger"
AGEING_FUNCTION = "payables_ageing"

# Argument names and SQL types of the table functions, in positional order.
ARGUMENTS = {
    "company": "BIGINT",
    "cutoff": "TIMESTAMP_NTZ",
    "locality": "INT",
    "currency": "INT",
    "date_mode": "INT",
    "type_flag": "INT",
    "type_list": "STRING",
    "vendor_flag": "INT",
    "vendor_list": "STRING",
}


def register_ledger_function(tables: Tables, name: str = LEDGER_FUNCTION) -> None:
    """Register the ledger as the table function ``name(<nine arguments>)`` in ``tables.spark``.

    The function only filters and projects a view of the unfiltered ledger, so the business logic
    stays in one place. Spark inlines it: constant folding prunes the unused branch of the union,
    and constant arguments are pushed down to the file scans along with the caller's own filters.
    """
    query = _build_function_body(
        tables, name, lambda ledger: ledger.rows, list(LEDGER_COLUMNS), "cutoff"
    )
    _create_table_function(tables, name, ARGUMENTS, LEDGER_COLUMNS, query)


def register_ageing_function(tables: Tables, name: str = AGEING_FUNCTION) -> None:
    """Register ``ageing_report`` as the table function ``name(<nine arguments>)``.

    The cut-off is a day/month/year string, and rows are sorted by vendor. The query is built from
    the same expressions as the report, and is inlined like the ledger function.
    """
    cutoff_expr = "to_timestamp_ntz(cutoff, 'd/M/yyyy')"
    entry_columns = [*LINE_KEY, "tipo_mov", "cuota_id", "fecha_pago", "valor", "copies"]
    charge_aliases = ", ".join(
        f"{column} AS charge_{column}" for column in entry_columns
    )
    group_keys = ", ".join(LINE_KEY)
    amount_aggs = (
        f"coalesce(sum(amount) FILTER (WHERE {condition}), 0) AS {column}"
        for column, condition in AMOUNT_CONDITIONS.items()
    )
    output_schema = {
        column: LEDGER_COLUMNS.get(column, MONEY) for column in REPORT_COLUMNS[1:]
    }
    query = f"""
        WITH entries AS ({_build_function_body(tables, name, lambda ledger: ledger.entries, entry_columns, cutoff_expr)}),
        owed AS (SELECT * FROM entries WHERE tipo_mov = 'C' AND cuota_id IS NOT NULL),
        pairs AS (
            SELECT *, charge_cuota_id IS NULL AS debit
            FROM entries LEFT JOIN (SELECT {charge_aliases} FROM owed) ON cuota_id = charge_cuota_id
            WHERE tipo_mov = 'A'
            UNION ALL
            SELECT *, {charge_aliases}, false FROM owed),
        lines AS (
            SELECT {group_keys}, {", ".join(amount_aggs)}
            FROM (SELECT {", ".join(posting_columns(cutoff_expr))} FROM pairs)
            GROUP BY {group_keys} HAVING bool_or(valued) AND saldo_aplicado != 0)
        SELECT {", ".join(output_schema)}
        FROM lines JOIN {name}_types USING (tipo_docto_id)
        JOIN {name}_vendors USING (codigo_proveedor)
        ORDER BY codigo_proveedor, documento, fecha"""
    label_expr = f"{type_label('tpdc_id', 'tpdc_descripcion')} AS tipo_docto"
    document_types = tables[DOCUMENT_TYPES].selectExpr(
        "tpdc_id AS tipo_docto_id", label_expr
    )
    document_types.createOrReplaceTempView(f"{name}_types")
    get_vendor_directory(tables).createOrReplaceTempView(f"{name}_vendors")
    _create_table_function(
        tables, name, ARGUMENTS | {"cutoff": "STRING"}, output_schema, query
    )


def _build_function_body(
    tables: Tables,
    name: str,
    get_df: Callable[[Ledger], DataFrame],
    columns: Sequence[str],
    cutoff_expr: str,
) -> str:
    """Create a temp view of the full ledger and return SQL filtering it by the function arguments.

    ``get_df`` selects which of the ledger's DataFrames backs the view.
    """
    if not name.isidentifier():
        raise ValueError(f"not a plain function name: {name!r}")
    without_journals, with_journals = (
        get_df(
            Ledger(tables, LedgerOptions(cutoff=None, show_journal_date=use_journals))
        ).withColumn("with_journals", lit(use_journals))
        for use_journals in (False, True)
    )
    without_journals.unionByName(with_journals).createOrReplaceTempView(f"{name}_rows")

    date_cases = " ".join(
        f"WHEN {mode} THEN {column}" for mode, column in DATE_COLUMNS.items()
    )
    column_overrides = {
        "fecha": f"CASE date_mode {date_cases} END",
        "valor": f"IF(currency = {Currency.LOCAL}, valor_local, valor_ext)",
    }
    return f"""
        SELECT {", ".join(f"{column_overrides.get(c, c)} AS {c}" for c in columns)}
        FROM {name}_rows
        WHERE emp_id = company
          AND with_journals = (date_mode = {DateMode.JOURNAL})
          AND locality IN ({Locality.ALL}, localidad)
          AND CASE date_mode
                WHEN {DateMode.DOCUMENT} THEN dated_at <= {cutoff_expr}
                WHEN {DateMode.ENTRY} THEN entered_at < to_timestamp_ntz(date_add({cutoff_expr}, 1))
                WHEN {DateMode.JOURNAL} THEN posted_at <= {cutoff_expr}
              END
          AND {_build_id_filter_predicate("tipo_docto_id", "type_list", "type_flag")}
          AND {_build_id_filter_predicate("codigo_proveedor", "vendor_list", "vendor_flag")}"""


def _create_table_function(
    tables: Tables,
    name: str,
    arguments: dict[str, str],
    output_schema: dict[str, str],
    body: str,
) -> None:
    tables.spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({_format_column_ddl(arguments)})"
        f" RETURNS TABLE ({_format_column_ddl(output_schema)}) RETURN {body}"
    )


def _format_column_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def _build_id_filter_predicate(column: str, list_arg: str, flag_arg: str) -> str:
    """Build the SQL equivalent of ``IdFilter.from_text`` for a list known only at query time."""
    return f"IF(length({list_arg}) > 0, locate(format_string(',%d,', {column}), {list_arg}) = {flag_arg}, true)"
