"""Master data lookups for companies, vendors and document types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import any_value, broadcast, expr

from duebook.functions.text import display_name, filled
from duebook.operators.joins import broadcast_if_small, fits_broadcast_threshold
from duebook.options import Locality
from duebook.sources.schemas import (
    CITIES,
    COMPANIES,
    DEPARTMENTS,
    DOCUMENT_TYPES,
    PARTIES,
    SETTINGS,
    VENDORS,
)
from duebook.sources.tables import Tables

# Classifies a vendor as domestic or foreign to a company; null if either country is null.
LOCALITY_EXPR = (
    f"CASE vendor_country = home_country WHEN true THEN {Locality.DOMESTIC} "
    f"WHEN false THEN {Locality.FOREIGN} END"
)


def get_company_setups(tables: Tables) -> DataFrame:
    """Return one row per company and settings row, or a single row if it has no settings.

    A company with no matching city or department is dropped, and so has no ledger.
    """
    return (
        tables[COMPANIES]
        .join(tables[CITIES], "ciu_id")
        .join(tables[DEPARTMENTS], "dep_id")
        .join(tables[SETTINGS], "emp_id", "left")
        .selectExpr(
            "emp_id",
            "mon_id AS local_currency",
            "mon_id_e AS foreign_currency",
            "pais_id AS home_country",
            "coalesce(tpdc_car_dif_cam_id, 0) AS difference_type",
        )
    )


def get_company_profiles(tables: Tables) -> DataFrame:
    """Return one row per company, ready to join to documents.

    ``difference_types`` holds the exchange-difference type of each setup, normally just one.
    Collecting them into an array prevents join fan-out when a company has multiple settings rows.
    """
    profiles = (
        get_company_setups(tables)
        .groupBy("emp_id", "local_currency", "foreign_currency", "home_country")
        .agg(expr("collect_list(difference_type) AS difference_types"))
    )
    return prepare_company_lookup(profiles, tables)


def prepare_company_lookup(lookup: DataFrame, tables: Tables) -> DataFrame:
    """Broadcast a lookup with at most one row per company setup if its source tables are small."""
    source_tables = [
        tables[name] for name in (COMPANIES, CITIES, DEPARTMENTS, SETTINGS)
    ]
    return broadcast_if_small(lookup, source_tables)


def get_vendor_directory(tables: Tables) -> DataFrame:
    """Return vendors that have a matching legal party, with display name and country."""
    name_expr = display_name(
        "ent_genero = 0", "ent_apellido1", "ent_nombre1", "ent_nombre2"
    )
    return (
        tables[VENDORS]
        .join(tables[PARTIES], "ent_id")
        .selectExpr(
            "pro_id AS codigo_proveedor",
            f"{name_expr} AS proveedor",
            "pais_id AS vendor_country",
            "ent_id",
            "ent_genero = 0 AS is_firm",
        )
    )


def with_vendor(df: DataFrame, tables: Tables) -> DataFrame:
    """Join the vendor directory on ``codigo_proveedor``, dropping unmatched rows.

    Vendor names exceed the broadcast threshold long before the ids and countries do. In that case
    they are joined separately, with an outer join on a key that Spark knows is unique, so the
    optimiser can eliminate the join when its columns are unused.
    """
    join_key = "codigo_proveedor"
    directory = get_vendor_directory(tables)
    if fits_broadcast_threshold([tables[VENDORS], tables[PARTIES]]):
        return df.join(broadcast(directory), join_key)
    if not fits_broadcast_threshold([tables[VENDORS].select("pro_id", "pais_id")]):
        return df.join(directory, join_key)
    countries = directory.select(join_key, "vendor_country")
    detail_aggs = (
        any_value(name).alias(name)
        for name in directory.drop(*countries.columns).columns
    )
    # Rebalancing gives the names their own join shuffle, in which skewed vendor keys can be split.
    names = directory.groupBy(join_key).agg(*detail_aggs).hint("rebalance")
    return df.join(broadcast(countries), join_key).join(names, join_key, "left")


def with_document_type(df: DataFrame, tables: Tables) -> DataFrame:
    """Join the ``tipo_docto`` description on ``tipo_docto_id``, dropping unmatched rows."""
    document_types = tables[DOCUMENT_TYPES].selectExpr(
        "tpdc_id AS tipo_docto_id", f"{filled('tpdc_descripcion')} AS tipo_docto"
    )
    return df.join(document_types, "tipo_docto_id")
