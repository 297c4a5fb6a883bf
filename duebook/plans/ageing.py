"""The ageing report, built in four steps from one pass over each side of the ledger.

1. ``pair_entries`` puts beside every entry the installment that it belongs to.
2. ``post`` turns each pair into a signed amount on a report line.
3. ``open_items`` nets the postings; whatever is settled, usually most of the books, ends here.
4. ``report_lines`` or ``summarize`` spreads the rest over the fifteen amount columns.

Reports that differ only in which documents count share the first three steps. Each such
*scenario* is one bit of the ``scenarios`` column; a single report is scenario 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.functions.buckets import AGEING_BUCKETS, quantize_days
from duebook.functions.dates import day, days_after, timestamp_literal
from duebook.functions.money import select_output, total
from duebook.functions.text import type_label
from duebook.functions.windows import ALL_ROWS, ROWS_BEFORE_CURRENT, window
from duebook.operators.joins import fits_broadcast_threshold
from duebook.options import to_moment
from duebook.plans.ledger import Ledger, build_cutoff_predicate
from duebook.plans.master_data import with_document_type, with_vendor
from duebook.sources.schemas import PARTIES, VENDORS
from duebook.sources.tables import Tables
from duebook.storage.scratch import materialize

# Documents that agree in these share a report line, even if their ids or currencies differ.
LINE_KEY = (
    "emp_id",
    "codigo_proveedor",
    "tipo_docto_id",
    "ingreso_orden",
    "documento",
    "fecha",
)
# The same key as the report shows it.
REPORT_KEY = (
    "emp_id",
    "codigo_proveedor",
    "tipo_docto",
    "ingreso_orden",
    "documento",
    "fecha",
)

# The amount columns of the report, and the items that each one sums.
AMOUNT_CONDITIONS = {
    **{bucket: f"dias {span}" for bucket, span in AGEING_BUCKETS.items()},
    "saldo": "NOT debit",
    "debito_por_aplicar": "debit",
    "saldo_aplicado": "true",
}
AMOUNT_COLUMNS = tuple(AMOUNT_CONDITIONS)
REPORT_COLUMNS = (*REPORT_KEY[:2], "proveedor", *REPORT_KEY[2:], *AMOUNT_COLUMNS)

# The column prefixes of a pair's payment line and of its installment.
SIDE_PREFIXES = ("", "charge_")
_MAX_SCENARIOS = 63


def sorted_ageing(ledger: Ledger) -> DataFrame:
    """A ledger's report by company and vendor. The rest of the key lets a vendor span tasks."""
    # An early order is of use only if joining the vendors' names will not shuffle it away.
    in_order = fits_broadcast_threshold(
        [ledger.tables[VENDORS], ledger.tables[PARTIES]]
    )
    return sorted_report(
        report_lines(get_ledger_open_items(ledger, in_order)), ledger.tables
    )


def sorted_report(lines: DataFrame, tables: Tables) -> DataFrame:
    """The ``report_lines`` with their names, in order."""
    return select_output(with_names(lines, tables).orderBy(*LINE_KEY), *REPORT_COLUMNS)


def get_ledger_open_items(ledger: Ledger, in_order: bool = False) -> DataFrame:
    """The ``open_items`` of a ledger at its own cut-off."""
    return open_items(
        build_postings(pair_entries(ledger), ledger.options.cutoff), in_order=in_order
    )


def get_items_as_of(ledger: Ledger, days: Sequence[date]) -> DataFrame:
    """The ``reported_items`` at midnight on each ``cutoff_day``, computed right away in one pass.

    None of the days may be after the ledger's own cut-off.
    """
    payment_in, charge_in = (
        [
            build_cutoff_predicate(ledger.options.date_mode, to_moment(cutoff), side)
            for cutoff in days
        ]
        for side in SIDE_PREFIXES
    )
    pairs = split_by_scenario(pair_entries(ledger), payment_in, charge_in)
    last = max(days)
    look_back = (max(days) - min(days)).days
    items = open_items(
        build_postings(pairs, to_moment(last)), look_back=look_back, in_order=True
    )
    return (
        _explode_scenarios(materialize(_mark_reported(items, len(days), ())), len(days))
        .selectExpr("*", f"array({', '.join(map(day, days))})[scenario] AS cutoff_day")
        .withColumn("dias", expr(f"dias + datediff({day(last)}, cutoff_day)"))
    )


def pair_entries(ledger: Ledger) -> DataFrame:
    """One row per ledger entry, with its installment's columns prefixed ``charge_``.

    A payment line that finds no installment is a ``debit``. An installment's own row has only its
    id and the prefixed columns. Adding those rows to a left join does the work of a full outer
    one, in which a hot installment's lines could not be split over tasks.
    """
    # The join would imply this filter for one use only, and the two would not share their shuffles.
    installments = ledger.installments.filter("cuota_id IS NOT NULL")
    charges = installments.toDF(*(f"charge_{name}" for name in installments.columns))
    own = charges.selectExpr("*", "'C' AS tipo_mov", "charge_cuota_id AS cuota_id")
    belongs = expr("cuota_id = charge_cuota_id AND emp_id = charge_emp_id")
    return (
        ledger.payments.join(charges, belongs, "left")
        .unionByName(own, allowMissingColumns=True)
        .selectExpr("*", "charge_cuota_id IS NULL AS debit", "1L AS scenarios")
    )


def split_by_scenario(
    pairs: DataFrame, payment_in: Sequence[str], charge_in: Sequence[str]
) -> DataFrame:
    """Set the ``scenarios`` in which each pair counts, from one test per scenario and side.

    A line pays its installment where both count, and is a debit where only the line does, so
    it can come out as two rows.
    """
    if len(payment_in) > _MAX_SCENARIOS:
        raise ValueError(f"one pass holds at most {_MAX_SCENARIOS} scenarios")
    return (
        pairs.selectExpr(
            "* EXCEPT (debit, scenarios)",
            f"{_bits(charge_in)} AS charge_bits",
            f"IF(tipo_mov = 'C', charge_bits, {_bits(payment_in)}) AS own_bits",
        )
        .selectExpr("*", "explode(array(false, true)) AS debit")
        .selectExpr("*", "own_bits & IF(debit, ~charge_bits, charge_bits) AS scenarios")
        .filter("scenarios != 0")
    )


def build_postings(
    pairs: DataFrame, cutoff: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Each pair as an ``amount`` on a report line: the charge's line, or a debit's own.

    Payments on an installment without a value are not ``valued`` and have no ``dias``: they
    lower the balance of its line but enter no bucket. Every copy of a payment line counts against
    every copy of its installment.
    """
    return pairs.selectExpr(
        *keep, "scenarios", *posting_columns(timestamp_literal(cutoff))
    )


def posting_columns(cutoff: str) -> tuple[str, ...]:
    """The columns that ``post`` makes, given the SQL for the cut-off."""
    return (
        *(f"IF(debit, {name}, charge_{name}) AS {name}" for name in LINE_KEY),
        "debit",
        "debit OR charge_valor IS NOT NULL AS valued",
        f"IF(valued AND NOT debit, {days_after('charge_fecha_pago', cutoff)}, NULL) AS dias",
        "coalesce(IF(tipo_mov = 'C', charge_valor,"
        " -valor * IF(debit, copies, copies * copies)), 0) AS amount",
    )


def open_items(
    postings: DataFrame,
    by: Sequence[str] = (),
    look_back: int = 0,
    in_order: bool = False,
) -> DataFrame:
    """Net the postings by line and age, and keep what is not zero.

    A line is shown only in the scenarios where it has a valued posting, settled or not. The
    window that finds those sees netted rows with coarse days, so a bounded number per line.
    ``look_back`` is how many days before the postings' cut-off the earliest scenario lies.
    ``in_order`` brings a line's items together by range, so that sorting needs no further shuffle.
    """
    return _filter_shown_items(net(postings, by, look_back), by, in_order)


def net(postings: DataFrame, by: Sequence[str] = (), look_back: int = 0) -> DataFrame:
    """Add up the postings that agree in line, kind and coarse age."""
    return (
        postings.withColumn("dias", expr(quantize_days("dias", look_back)))
        .groupBy(*by, *LINE_KEY, "dias", "debit", "valued", "scenarios")
        .agg(total("amount"))
    )


def report_lines(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The amounts of every line of one scenario whose net balance is not zero."""
    amounts = (
        total("amount", name, where=test) for name, test in AMOUNT_CONDITIONS.items()
    )
    return items.groupBy(*LINE_KEY, *by).agg(*amounts).filter("saldo_aplicado != 0")


def all_lines(netted: DataFrame) -> DataFrame:
    """The ``report_lines`` after ``net``, and those not ``shown`` for lack of a valued posting."""
    marked = netted.selectExpr(
        "*", f"bool_or(valued) {_line_window((), ALL_ROWS)} AS shown"
    )
    return report_lines(marked.filter("amount != 0"), ["shown"])


def reported_items(
    items: DataFrame, scenarios: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Each item once per ``scenario`` whose report shows its line, ready to ``summarize``."""
    return _explode_scenarios(_mark_reported(items, scenarios, by), scenarios)


def summarize(
    items: DataFrame, by: Sequence[str], amounts: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """What the report lines of each group add up to, and how many (``report_rows``) there are.

    Summing ``reported_items`` touches a few amounts per row, where summing lines touches all.
    """
    return items.groupBy(*by).agg(
        expr("count_if(opens_line) AS report_rows"),
        *(total("amount", name, where=AMOUNT_CONDITIONS[name]) for name in amounts),
    )


def with_type_label(lines: DataFrame, tables: Tables) -> DataFrame:
    """Add ``tipo_docto`` as the report shows it."""
    label = expr(type_label("tipo_docto_id", "tipo_docto"))
    return with_document_type(lines, tables).withColumn("tipo_docto", label)


def with_names(lines: DataFrame, tables: Tables) -> DataFrame:
    """Add the type's label and the vendor. Joined last, names travel through no earlier shuffle."""
    return with_vendor(with_type_label(lines, tables), tables)


def _filter_shown_items(
    netted: DataFrame, by: Sequence[str], in_order: bool
) -> DataFrame:
    shown = f"bit_or(IF(valued, scenarios, 0)) {_line_window(by, ALL_ROWS)}"
    return (
        (netted.repartitionByRange(*by, *LINE_KEY) if in_order else netted)
        .withColumn("scenarios", expr(f"scenarios & {shown}"))
        .filter("scenarios != 0 AND amount != 0")
    )


def _mark_reported(items: DataFrame, scenarios: int, by: Sequence[str]) -> DataFrame:
    """Clear the scenarios in which a line nets to zero, and note those of its earlier items."""
    unbalanced = _bits(
        f"sum(IF(getbit(scenarios, {scenario}) = 1, amount, NULL)) {_line_window(by, ALL_ROWS)} != 0"
        for scenario in range(scenarios)
    )
    return items.selectExpr(
        "* EXCEPT (scenarios)",
        f"scenarios & ({unbalanced}) AS scenarios",
        f"coalesce(bit_or(scenarios) {_line_window(by, ROWS_BEFORE_CURRENT)}, 0) AS opened",
    )


def _line_window(by: Sequence[str], frame: str) -> str:
    """A window on a line's items. All share one sort, quickest if led by the most varied keys."""
    return f"OVER ({window([*reversed(LINE_KEY), *by], ['dias'])} {frame})"


def _explode_scenarios(marked: DataFrame, scenarios: int) -> DataFrame:
    return (
        marked.selectExpr("*", f"explode(sequence(0, {scenarios - 1})) AS scenario")
        .filter("getbit(scenarios, scenario) = 1")
        .selectExpr("*", "getbit(opened, scenario) = 0 AS opens_line")
    )


def _bits(tests: Iterable[str]) -> str:
    return " + ".join(f"IF({test}, {1 << bit}L, 0L)" for bit, test in enumerate(tests))
