"""Tests for the command-line interface."""

from __future__ import annotations

from pathlib import Path

import pytest

from duebook import ageing_report
from duebook.cli import main
from duebook.jobs import JOBS
from tests.support import assert_results_equal


def test_passes_options_to_job_and_writes_result(spark, odd, tmp_path):
    output = str(tmp_path / "report")
    options = ["--company", "101", "--cutoff", "8/9/2024", "--type-list", ",3,"]
    main(["ageing_report", "--source", odd, "--output", output, *options])
    expected_df = ageing_report(spark, odd, 101, "8/9/2024", type_list=",3,")
    assert_results_equal(spark.read.parquet(output), expected_df)


def test_fails_if_output_path_exists(spark, odd, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["company_context", "--source", odd, "--output", str(tmp_path)])


def test_prints_rows_when_output_is_omitted(spark, odd, capsys):
    main(["company_context", "--source", odd])
    assert "tipo_cargodif" in capsys.readouterr().out


def test_loads_csv_export(spark, tmp_path, capsys):
    export_path = tmp_path / "types.csv"
    export_path.write_text("tpdc_id,tpdc_descripcion\n1,INVOICE\nno id,CHEQUE\n")
    path_options = ["--files", str(export_path), "--target", str(tmp_path / "loaded")]
    main(["load_export", "--table", "cxp_tip_documentos", *path_options])
    stdout = capsys.readouterr().out
    assert "INVOICE" in stdout and "CHEQUE" not in stdout


def test_every_job_is_documented():
    job_docs = Path(__file__).parents[1].joinpath("docs", "jobs.md").read_text()
    assert [name for name in JOBS if f"### {name}\n" not in job_docs] == []


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in JOBS)


def test_rejects_invalid_date_before_running_job(capsys):
    with pytest.raises(SystemExit):
        main(["ageing_report", "--source", "unused", "--cutoff", "31/9/2024"])
    assert "31/9/2024" in capsys.readouterr().err
