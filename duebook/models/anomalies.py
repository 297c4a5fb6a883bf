"""Anomaly detection for vendor charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import select_output
from duebook.operators.joins import lookup_join
from duebook.operators.ordered import with_running_totals
from duebook.plans.documents import compute_charge_totals
from duebook.sources.schemas import CHARGES, VENDORS
from duebook.sources.tables import Source, Tables
from duebook.storage.scratch import materialize

_SIGNED_LOG = "signum({0}) * log1p(abs({0}))"
# Per-charge features. Amounts and payment terms are long-tailed, so they are log-scaled.
_TRAITS = {
    "size": _SIGNED_LOG.format("total"),
    "size_squared": "size * size",
    "term": _SIGNED_LOG.format("datediff(first_due, cgpr_fecha) / 30"),
    "term_squared": "term * term",
    "off_hours": "DOUBLE(weekday(bit_creado) > 4 OR hour(bit_creado) NOT BETWEEN 7 AND 19)",
}
# Variance floor, so small changes do not score as outliers for vendors with constant billing.
_LEAST_VARIANCE = 0.04


def unusual_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each company's charges for fraud review, most anomalous first.

    Each charge is compared with its vendor's other charges in the same currency. Vendors in the
    same country act as a prior weighted as one charge, which matters when the history is short.
    ``score`` sums the surprisal (negative log-likelihood) of the amount, payment term, currency
    and entry time, and ``reason`` names the largest contributor.
    """
    tables = Tables.of(spark, source)
    base_cols = ("cgpr_id", "emp_id", "pro_id", "mon_id", "total")
    feature_exprs = (f"{expr} AS {name}" for name, expr in _TRAITS.items())
    charges = materialize(
        tables[CHARGES]
        .join(tables[VENDORS], "pro_id", "left")
        .join(compute_charge_totals(tables), "cgpr_id", "left")
        .selectExpr(*base_cols, "pais_id", *feature_exprs)
    )
    enriched = charges
    for group_col, name in (("pro_id", "own"), ("pais_id", "peers")):
        enriched = lookup_join(
            enriched, _profiles(charges, group_col, name), [group_col, "mon_id"]
        )

    surprisals = {
        "amount": _surprisal("size"),
        "term": _surprisal("term"),
        "currency": "-ln((own.charges - 1 + peers.charges / peers.overall) / own.overall)",
        "entry_time": f"-ln(1 - abs(off_hours - {_expected_value('off_hours')}))",
    }
    surprisal_cols = [f"{name}_surprise" for name in surprisals]
    reason_structs = (
        f"named_struct('size', {name}_surprise, 'name', '{name}')"
        for name in surprisals
    )
    # A surprisal that cannot be computed is null and contributes 0 to the score.
    scored = enriched.selectExpr(
        *base_cols,
        *(
            f"round(greatest({expr}, 0), 6) AS {name}_surprise"
            for name, expr in surprisals.items()
        ),
        f"{' + '.join(surprisal_cols)} AS score",
        f"greatest({', '.join(reason_structs)}).name AS reason",
    )
    ranked = with_running_totals(scored, ["emp_id"], ["-score", "cgpr_id"], place="1")
    return select_output(ranked, *scored.columns, "place")


def _profiles(charges: DataFrame, group_col: str, output_col: str) -> DataFrame:
    """Aggregate feature sums and counts by group and currency into the struct ``output_col``."""
    stats = charges.groupBy(group_col, "mon_id").agg(
        F.expr("count(*) AS charges"),
        *(F.expr(f"sum({feature}) AS {feature}_sum") for feature in _TRAITS),
        *(F.expr(f"count({feature}) AS {feature}_count") for feature in _TRAITS),
    )
    group_counts = charges.groupBy(group_col).agg(F.expr("count(*) AS overall"))
    profiles = lookup_join(stats, group_counts, [group_col]).selectExpr(
        group_col, "mon_id", f"struct(*) AS {output_col}"
    )
    return materialize(profiles)


def _expected_value(feature: str) -> str:
    """Build SQL for the vendor's feature mean, replacing this charge's value with the peer mean."""
    peer_mean = f"try_divide(peers.{feature}_sum, peers.{feature}_count)"
    return (
        f"try_divide(own.{feature}_sum - {feature} + {peer_mean}, own.{feature}_count)"
    )


def _surprisal(feature: str) -> str:
    """Build SQL for a feature's surprisal under Student's t with four degrees of freedom."""
    mean = _expected_value(feature)
    mean_square = _expected_value(f"{feature}_squared")
    variance = f"{mean_square} - pow({mean}, 2) + {_LEAST_VARIANCE}D"
    return f"2.5D * log1p(pow({feature} - {mean}, 2) / ({variance}) / 4)"
