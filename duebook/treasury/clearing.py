"""Document clearing groups and intercompany payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.functions.dates import month_start
from duebook.functions.money import select_output, total
from duebook.operators.components import connected_components, link_by_shared_key
from duebook.operators.joins import lookup_join
from duebook.plans.documents import join_payment_lines_to_charges, get_payment_headers
from duebook.sources.schemas import CHARGES, INSTALLMENTS, PAYMENT_LINES
from duebook.sources.tables import Source, Tables
from duebook.storage.scratch import materialize


def clearing_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group documents transitively linked by payments, to reconcile or archive them together.

    The group ID is the smallest charge ID in the group. Only payments that cover several charges
    create edges, so connected components runs on that small charge-to-charge graph. Each payment
    then inherits the component of one of its charges.
    """
    tables = Tables.of(spark, source)
    installments = tables[INSTALLMENTS].join(tables[CHARGES], "cgpr_id", "left_semi")
    payment_charge_pairs = materialize(
        tables[PAYMENT_LINES]
        .join(get_payment_headers(tables), "enab_id", "left_semi")
        .join(installments, "ctcg_id")
        .select("enab_id", "cgpr_id")
    )
    components = connected_components(
        link_by_shared_key(payment_charge_pairs, "cgpr_id", shared="enab_id")
    )
    payments = payment_charge_pairs.groupBy("enab_id").agg(expr("min(cgpr_id) AS node"))
    # A charge uses its own ID as the node; a null enab_id distinguishes it from its payments.
    documents = materialize(
        payments.join(components, "node", "left")
        .unionByName(components, allowMissingColumns=True)
        .selectExpr("enab_id", "node", "coalesce(component, node) AS component")
    )
    groups = documents.groupBy("component").agg(
        expr("min(node) AS group_id"),
        expr("greatest(count_if(enab_id IS NULL), 1) AS group_charges"),
        expr("count(enab_id) AS group_payments"),
    )
    members = documents.selectExpr(
        "IF(enab_id IS NULL, 'C', 'A') AS tipo_mov",
        "coalesce(enab_id, node) AS documento_id",
        "component",
    )
    # A charge with no edges has no row in documents, so recover its ID from the group ID.
    isolated_charges = groups.filter("group_charges = 1").selectExpr(
        "'C'", "group_id", "*"
    )
    return (
        lookup_join(members, groups, ["component"])
        .union(isolated_charges)
        .drop("component")
    )


def intercompany_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each company's monthly payments on other companies' charges, for recharging.

    The ageing report shows these as the payer's debits while the other company's installments stay
    open. Amounts are in the payer's local and foreign currencies.
    """
    tables = Tables.of(spark, source)
    monthly_totals = (
        join_payment_lines_to_charges(tables, tables[CHARGES])
        .filter("emp_id != charge_emp_id")
        .groupBy(
            "emp_id",
            "charge_emp_id",
            expr(f"{month_start('enab_fecha')} AS month_start"),
        )
        .agg(
            expr("count(*) AS line_count"),
            total("dtpa_val_pagado", "paid_local"),
            total("dtpa_val_pagado_ext", "paid_foreign"),
        )
    )
    return select_output(monthly_totals, "*")
