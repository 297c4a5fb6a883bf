"""Corrected views of the source tables, which any job accepts as its ``source``.

By default the jobs match the accounting system, including its defects. These fixes are opt-in.
"""

from __future__ import annotations

from pyspark.sql.functions import expr

from duebook.functions.text import filled
from duebook.sources.schemas import INSTALLMENTS, PARTIES, PAYMENT_LINES, SETTINGS
from duebook.sources.tables import Tables


def deduplicate_sources(tables: Tables) -> Tables:
    """Deduplicate payment lines and settings, keeping each company's lowest difference type id."""
    min_difference_type = expr(
        "min(coalesce(tpdc_car_dif_cam_id, 0)) AS tpdc_car_dif_cam_id"
    )
    return tables.replacing(
        {
            SETTINGS: tables[SETTINGS].groupBy("emp_id").agg(min_difference_type),
            PAYMENT_LINES: tables[PAYMENT_LINES].distinct(),
        }
    )


def truncate_due_dates(tables: Tables) -> Tables:
    """Truncate due dates to midnight so that no installment falls between two ageing buckets."""
    due_date = expr("to_timestamp_ntz(CAST(ctcg_fecha AS DATE))")
    return tables.replacing(
        {INSTALLMENTS: tables[INSTALLMENTS].withColumn("ctcg_fecha", due_date)}
    )


def format_person_names(tables: Tables) -> Tables:
    """Format person names as space-separated parts, without duplicating the surname."""
    name_parts = ", ".join(map(filled, ("ent_apellido1", "ent_nombre1", "ent_nombre2")))
    parties = tables[PARTIES].selectExpr(
        "ent_id",
        "ent_genero",
        "IF(ent_genero = 0, ent_apellido1, NULL) AS ent_apellido1",
        f"IF(ent_genero = 0, ent_nombre1, concat_ws(' ', {name_parts})) AS ent_nombre1",
        "IF(ent_genero = 0, ent_nombre2, NULL) AS ent_nombre2",
    )
    return tables.replacing({PARTIES: parties})
