"""Detect duplicate parties in the vendor master data."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from duebook.functions.text import normalise_name
from duebook.operators.components import connected_components, link_by_shared_key
from duebook.operators.joins import (
    filter_by_membership,
    repartition_for_fan_out,
    lookup_join,
)
from duebook.operators.similarity import one_edit_patterns, similar_texts
from duebook.sources.schemas import PARTIES, VENDORS
from duebook.sources.tables import Source, Tables
from duebook.storage.scratch import materialize

# Shorter names are mostly placeholders and are prone to false matches.
_TELLING = "length(name) >= 8"
_PARTIES_PER_LOT = 1000


def vendor_duplicate_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group vendor codes that likely belong to the same party, so their balances can be netted.

    Vendors match if they share a legal party or their names are at most one edit apart. Matches
    are transitive, and the smallest code in each group is its master.
    """
    tables = Tables.of(spark, source)
    vendors = materialize(
        tables[VENDORS]
        .join(_party_names(tables), "ent_id")
        .selectExpr(
            "pro_id", "name", f"IF({_TELLING}, name, concat('#', ent_id)) AS pattern"
        )
    )
    names = vendors.filter(_TELLING).groupBy("name").agg(expr("min(pro_id) AS pro_id"))
    match_keys = vendors.unionByName(one_edit_patterns(names, "name"))
    members = connected_components(
        link_by_shared_key(match_keys, "pro_id", shared="pattern")
    )
    groups = members.groupBy("component").agg(
        expr("min(node) AS master_pro_id"), expr("count(*) AS group_size")
    )
    grouped_vendors = lookup_join(members, groups, ["component"])
    return grouped_vendors.selectExpr("node AS pro_id", "master_pro_id", "group_size")


def similar_vendor_names(
    spark: SparkSession, source: Source, threshold: Decimal = Decimal("0.7")
) -> DataFrame:
    """Return all pairs of vendor legal parties whose names are similar enough to need review.

    Names are deduplicated before the similarity search. Their parties are then joined back on
    salted keys, which spreads the pairs for a very common name across many tasks.
    """
    tables = Tables.of(spark, source)
    parties = filter_by_membership(
        _party_names(tables), tables[VENDORS], "ent_id"
    ).filter(_TELLING)
    names = parties.groupBy("name").agg(
        expr("min(ent_id) AS id"), expr(f"ceil(count(*) / {_PARTIES_PER_LOT}) AS lots")
    )
    salted_parties = materialize(
        lookup_join(parties, names, ["name"]).selectExpr(
            "*", "pmod(hash(ent_id), lots) AS lot"
        )
    )
    distinct_names = salted_parties.filter("ent_id = id")
    similar_pairs = similar_texts(
        distinct_names.selectExpr("id", "name AS text"), Fraction(str(threshold))
    )
    pairs = similar_pairs.union(
        salted_parties.filter("ent_id != id").selectExpr("id", "id", "1D").distinct()
    )
    salts = distinct_names.selectExpr("id", "explode(sequence(0, lots - 1))")
    for side in "ab":
        pairs = pairs.join(salts.toDF(f"id_{side}", f"lot_{side}"), f"id_{side}")
    pairs = repartition_for_fan_out(pairs, "id_a", "lot_a", "id_b", "lot_b")
    for side in "ab":
        join_key = [f"id_{side}", f"lot_{side}"]
        pairs = pairs.join(
            salted_parties.select("id", "lot", "ent_id").toDF(*join_key, side), join_key
        )
    return pairs.filter("id_a != id_b OR a < b").selectExpr(
        "least(a, b) AS ent_id_a", "greatest(a, b) AS ent_id_b", "similarity"
    )


def _party_names(tables: Tables) -> DataFrame:
    name_expr = normalise_name("ent_apellido1", "ent_nombre1", "ent_nombre2")
    return tables[PARTIES].selectExpr("ent_id", f"{name_expr} AS name")
