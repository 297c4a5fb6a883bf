"""Tests for clearing groups and duplicate vendor detection against brute-force results."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import pytest

from duebook.controls.vendors import similar_vendor_names, vendor_duplicate_groups
from duebook.plans.crosscheck_sql import LINES_IN_FORCE_SQL
from duebook.sources import schemas
from duebook.treasury.clearing import clearing_groups
from tests.brute_force import (
    find_connected_components,
    normalize_party_name,
    find_similar_pairs,
    within_one_edit,
)
from tests.support import query_duckdb, to_records, values

# Synthetic data: one company name with cumulative typos, non-Latin scripts, and placeholders.
NAMES = [
    *[
        "Química Peñón, S.A.",
        "QUIMICA PENON SA",
        "Química  Peñón S A",
        "Quimica Penon SAS",
    ],
    *["Quimca Penon SAS", "Quimca Pemon SAS", "Quiimca Pemno SAS"],
    *["Ферма Восход", "ФЕРМА ВОСХОД 2"],
    *["abcdefg", "abcdefg", "abcdefgh", "N/D", "N/D", "", None, "-- ½ --"],
    *["aaaaaaaa", "aaaaaaaaaaa"],
]


@pytest.fixture(params=["sample", "retyped"])
def vendor_master(request, small):
    if request.param == "sample":
        return request.getfixturevalue("sample")
    for vendor_id, name in enumerate(NAMES, 10):
        small.vendor(
            vendor_id, ent_apellido1=name and name[:4], ent_nombre2=name and name[4:]
        )
    small.add(schemas.PARTIES, ent_id=500, ent_apellido1=NAMES[0])
    for vendor_id, party_id in enumerate([1, 10, None, None, 404, 404], 100):
        small.add(schemas.VENDORS, pro_id=vendor_id, ent_id=party_id)
    return small.save()


def read_vendors(source_dir):
    return to_records(
        query_duckdb(
            source_dir, "FROM gen_proveedores JOIN gen_entidades USING (ent_id)"
        )
    )


def test_clearing_groups_match_connected_components(spark, books):
    edges = query_duckdb(
        books,
        f"""SELECT cgpr_id, enab_id FROM ({LINES_IN_FORCE_SQL})
            JOIN cxp_cuo_cargos USING (ctcg_id) JOIN cxp_cargos_prov USING (cgpr_id)""",
    )
    expected = []
    for group in find_connected_components(
        (("C", row["cgpr_id"]), ("A", row["enab_id"])) for row in to_records(edges)
    ):
        charge_ids = [
            document_id for document_type, document_id in group if document_type == "C"
        ]
        summary = (min(charge_ids), len(charge_ids), len(group) - len(charge_ids))
        expected += [(*document, *summary) for document in group]
    assert values(clearing_groups(spark, books), "*") == sorted(expected)


def test_duplicate_vendors_are_grouped_transitively_by_name_or_party(
    spark, vendor_master
):
    vendors = [
        (row["pro_id"], row["ent_id"], normalize_party_name(row))
        for row in read_vendors(vendor_master)
    ]
    groups = find_connected_components(
        (id_a, id_b)
        for (id_a, party_a, name_a), (id_b, party_b, name_b) in combinations(vendors, 2)
        if party_a == party_b
        or (min(len(name_a), len(name_b)) >= 8 and within_one_edit(name_a, name_b))
    )
    assert groups
    assert values(vendor_duplicate_groups(spark, vendor_master), "*") == sorted(
        (vendor_id, min(group), len(group)) for group in groups for vendor_id in group
    )


def test_similar_name_pairs_and_scores_match_brute_force(spark, vendor_master):
    names = {
        row["ent_id"]: normalize_party_name(row) for row in read_vendors(vendor_master)
    }
    eligible_names = {
        party_id: name for party_id, name in names.items() if len(name) >= 8
    }
    expected = find_similar_pairs(eligible_names, Fraction(7, 10))
    assert expected
    assert values(similar_vendor_names(spark, vendor_master), "*") == expected


def test_high_frequency_name_yields_each_pair_once(spark, small):
    for vendor_id in range(10, 1210):
        small.vendor(
            vendor_id, ent_apellido1="Proveedores Varios" + "x" * (vendor_id < 15)
        )
    pairs_df = similar_vendor_names(spark, small.save())
    assert pairs_df.count() == 1200 * 1199 // 2
    assert pairs_df.count() == pairs_df.filter("ent_id_a < ent_id_b").distinct().count()
