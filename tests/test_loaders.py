"""Tests for the validated source load and the CSV export loader."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from duebook import Tables
from duebook.sources.delimited import load_export, read_export
from duebook.sources.schemas import CHARGES, INSTALLMENTS, PAYMENT_LINES, SCHEMAS
from duebook.sources.validation import (
    ACCEPTED,
    QUARANTINE,
    SchemaMismatchError,
    get_load_table,
    source_validated_load,
)
from tests.support import assert_results_equal, values

CSV_HEADER = ",".join(SCHEMAS[CHARGES].names)


def test_every_row_is_accepted_or_quarantined_and_rerun_overwrites_both_zones(
    spark, sample, odd, tmp_path
):
    source_validated_load(spark, sample, str(tmp_path))
    source_validated_load(spark, odd, str(tmp_path))
    table = get_load_table(spark, f"{tmp_path}/{PAYMENT_LINES}")
    assert_results_equal(
        table.read().select(SCHEMAS[PAYMENT_LINES].names),
        Tables(spark, odd)[PAYMENT_LINES],
    )
    outcomes = {
        zone: set(values(table.read([zone]), "outcome"))
        for zone in (ACCEPTED, QUARANTINE)
    }
    assert outcomes[ACCEPTED] == {("accepted",)}
    assert outcomes[QUARANTINE] == {("missing",), ("orphan",), ("repeat",)}


@pytest.mark.parametrize(
    "columns",
    [
        ["* EXCEPT (ctcg_fecha)"],
        ["*", "1 AS surprise"],
        ["* EXCEPT (ctcg_val_capital)", "DOUBLE(ctcg_val_capital) AS ctcg_val_capital"],
    ],
)
def test_schema_mismatch_fails_load_before_writing(spark, odd, tmp_path, columns):
    tables = Tables(spark, odd)
    mismatched_tables = tables.replacing(
        {INSTALLMENTS: tables[INSTALLMENTS].selectExpr(*columns)}
    )
    with pytest.raises(SchemaMismatchError, match=INSTALLMENTS):
        source_validated_load(spark, mismatched_tables, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_export_load_applies_schema_and_quarantines_malformed_records(spark, tmp_path):
    # Synthetic data: two invalid dates, a non-numeric ID, and a truncated record.
    malformed_records = [
        '3,100,1,1,1,,A,1,"two\nlines",00/00/0000,,1,1',
        "4,100,1,1,1,,A,1,,30/2/2024 0:00:00,,1,1",
        "5,many,1,1,1,,A,1,,1/2/2024 0:00:00,,1,1",
        "6,100",
    ]
    valid_records = [
        '1,100,1,1,1,, ñ ,7,"a, ""b""\r\nc\\",'
        "8/9/2024 0:30:00,31/12/2024 23:59:59,7.123456,0.000001",
        '2,,,,,,"",,#,05/02/2024 09:00:00,,,',
    ]
    export_path = tmp_path / "export.csv"
    export_path.write_bytes(
        "\n".join(
            [CSV_HEADER, valid_records[0], *malformed_records, valid_records[1], ""]
        ).encode()
    )
    loaded_df = load_export(
        read_export(spark, str(export_path), CHARGES), f"{tmp_path}/loaded"
    )
    assert loaded_df.schema == SCHEMAS[CHARGES]
    columns = (
        "cgpr_id",
        "cgpr_serie",
        "cgpr_ing_bodega",
        "cgpr_fecha",
        "cgpr_tasa_ext",
    )
    assert values(loaded_df, *columns) == [
        (1, " ñ ", 'a, "b"\r\nc\\', datetime(2024, 9, 8, 0, 30), Decimal("0.000001")),
        (2, None, "#", datetime(2024, 2, 5, 9), None),
    ]
    quarantine_df = get_load_table(spark, f"{tmp_path}/loaded").read([QUARANTINE])
    assert [
        text for (text,) in values(quarantine_df, "raw_record")
    ] == malformed_records


def test_export_load_rejects_mismatched_header(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        CSV_HEADER.replace("emp_id,pro_id", "pro_id,emp_id") + "\n1,,,,,,,,,,,,\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        load_export(read_export(spark, str(export_path), CHARGES), f"{tmp_path}/loaded")
