"""Roll rates between ageing states, and balance projections based on them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.functions.dates import day, timestamp_literal
from duebook.functions.money import select_output, total
from duebook.options import PERIOD_END, PREVIOUS_PERIOD_END, Moment, to_moment
from duebook.plans.balances import net_installments
from duebook.plans.ledger import Ledger
from duebook.sources.tables import Source

# Maximum calendar days overdue (inclusive) for each state of an open installment.
_OPEN_STATES = {"current": 0, "d30": 30, "d60": 60, "d90": 90, "d120": 120}
STATES = (*_OPEN_STATES, "older", "closed")


def ageing_roll_rates(
    spark: SparkSession,
    source: Source,
    previous_cutoff: Moment = PREVIOUS_PERIOD_END,
    cutoff: Moment = PERIOD_END,
) -> DataFrame:
    """Count the installments in each ageing state transition between two cut-offs.

    ``roll_rate`` is their share of the company's installments with the same starting state. The
    later ledger is a superset of the earlier one, so both balances are computed in a single pass.
    """
    start_cutoff = to_moment(previous_cutoff)
    end_cutoff = to_moment(cutoff)
    if start_cutoff > end_cutoff:
        raise ValueError("the previous cut-off is after the cut-off")
    exists_at_start = f"fecha <= {timestamp_literal(start_cutoff)}"
    balances = net_installments(
        Ledger.at(spark, source, end_cutoff),
        paid_earlier=f"IF({exists_at_start}, valor, NULL)",
    )
    transitions = (
        balances.filter("valor IS NOT NULL AND fecha_pago IS NOT NULL")
        .selectExpr(
            "emp_id",
            f"IF({exists_at_start}, greatest(valor + paid_earlier, 0), 0) AS opening",
            "greatest(open_balance, 0) AS closing",
            f"IF({exists_at_start}, {_state('opening', start_cutoff)}, 'absent') AS from_state",
            f"{_state('closing', end_cutoff)} AS to_state",
        )
        .groupBy("emp_id", "from_state", "to_state")
        .agg(expr("count(*) AS installments"), total("opening"), total("closing"))
    )
    from_state_count = "sum(installments) OVER (PARTITION BY emp_id, from_state)"
    return select_output(
        transitions, "*", f"installments / {from_state_count} AS roll_rate"
    )


def ageing_projection(
    spark: SparkSession,
    source: Source,
    previous_cutoff: Moment = PREVIOUS_PERIOD_END,
    cutoff: Moment = PERIOD_END,
    months: int = 12,
) -> DataFrame:
    """Project the monthly run-off of open payables, holding the latest roll rates constant.

    No new charges are added, so each company's total, including 'closed', is the same every month.
    """
    return project_states(
        ageing_roll_rates(spark, source, previous_cutoff, cutoff), months
    )


def project_states(roll_rates: DataFrame, months: int) -> DataFrame:
    """Apply each company's roll rates to its closing balances for ``months`` iterations.

    'closed' and states with no observed outgoing transitions are absorbing. A company has at most
    one rate per pair of states, so its entire Markov chain is iterated within a single row.
    """
    states_array = f"array{STATES!r}"
    transition = "struct(from_state, to_state, roll_rate, closing)"
    initial_balance = (
        "aggregate(moves, 0D, (sum, m) -> sum + IF(m.to_state = state, m.closing, 0))"
    )
    retained = "IF(exists(flows, m -> m.from_state = state), 0, held)"
    inflow = (
        "aggregate(flows, 0D, (sum, m) -> sum + IF(m.to_state = state,"
        " m.roll_rate * element_at(history, -1)[m.from_state], 0))"
    )
    next_balances = f"transform_values(element_at(history, -1), (state, held) -> {retained} + {inflow})"
    return (
        roll_rates.groupBy("emp_id")
        .agg(expr(f"sort_array(collect_list({transition})) AS moves"))
        .selectExpr(
            "emp_id",
            "filter(moves, m -> m.from_state NOT IN ('absent', 'closed')) AS flows",
            f"map_from_arrays({states_array}, transform({states_array}, state -> {initial_balance})) AS today",
        )
        .selectExpr(
            "emp_id",
            f"posexplode(aggregate(array_repeat(0, {months}), array(today),"
            f" (history, step) -> array_append(history, {next_balances}))) AS (months_ahead, amounts)",
        )
        .filter("months_ahead > 0")
        .selectExpr("emp_id", "months_ahead", "explode(amounts) AS (bucket, amount)")
    )


def _state(balance: str, cutoff: datetime) -> str:
    days_overdue = f"datediff({day(cutoff)}, fecha_pago)"
    when_clauses = " ".join(
        f"WHEN {days_overdue} <= {max_days} THEN '{state}'"
        for state, max_days in _OPEN_STATES.items()
    )
    return f"CASE WHEN {balance} <= 0 THEN 'closed' {when_clauses} ELSE 'older' END"
