"""Test physical query plans: table scans, broadcasts, shuffles and skew handling."""

from __future__ import annotations

import re

import pytest

from duebook import (
    DateMode,
    Tables,
    ageing_report,
    ledger_as_of,
    register_ledger_function,
)
from duebook.close.period import period_close
from duebook.controls.integrity import dropped_documents
from duebook.controls.invoices import duplicate_invoices
from duebook.operators.ordered import with_rank, with_running_totals, skew_safe_sort
from duebook.options import IdFilter
from duebook.reports.registers import vendor_locality
from duebook.sources.schemas import (
    CHARGES,
    INSTALLMENTS,
    JOURNALS,
    PAYMENT_LINES,
    PAYMENTS,
    VENDORS,
)
from duebook.storage.scratch import materialize
from tests.support import assert_results_equal, plan_of


@pytest.fixture(autouse=True)
def whole_scan_lines(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture
def hot(spark, sample):
    """Return skewed, multi-file tables where a third of the rows share one value per key."""
    tables = Tables(spark, sample)
    hot_values = {
        CHARGES: {
            "emp_id": "100",
            "pro_id": "1",
            "cgpr_serie": "'A'",
            "cgpr_correlativo": "1",
        },
        PAYMENTS: {"emp_id": "100", "pro_id": "1", "enpo_id": "1"},
        INSTALLMENTS: {"cgpr_id": "3"},
        PAYMENT_LINES: {"enab_id": "3", "ctcg_id": "1"},
    }

    def skew_table(name):
        df, overrides = tables[name], hot_values[name]
        predicate = f"{df.columns[0]} % 3 = 0"
        columns = (
            f"IF({predicate}, {overrides.get(c, c)}, {c}) AS {c}" for c in df.columns
        )
        return materialize(df.selectExpr(*columns).repartition(8))

    unused_vendors_df = spark.range(-5000, -1000).selectExpr("id", "xxhash64(id)", "id")
    vendors_df = materialize(tables[VENDORS].union(unused_vendors_df))
    return tables.replacing(
        {VENDORS: vendors_df} | {name: skew_table(name) for name in hot_values}
    )


@pytest.fixture
def like_a_cluster(configure):
    """Return a callback that scales size thresholds down to the sample and adds partitions."""
    return lambda: configure(
        {
            "spark.sql.shuffle.partitions": "48",
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.autoBroadcastJoinThreshold": "6k",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        }
    )


def find_table_scans(df, table):
    return [line for line in plan_of(df).splitlines() if f"{table}.parquet" in line]


def get_shuffled_columns(df, key):
    """Return the column names and types in planned shuffles whose first key is ``key``."""
    columns = set()
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        nodes += [node.children().apply(n) for n in range(node.children().size())]
        if node.simpleString(9).startswith(f"Exchange hashpartitioning({key}#"):
            columns |= {
                (f.name(), f.dataType().simpleString()) for f in node.schema().fields()
            }
    return dict(columns)


def get_skew_join_keys(df):
    """Execute the query and return the keys of joins where AQE split skewed partitions."""
    df.collect()
    skew_joins = (
        line for line in plan_of(df).splitlines() if "Join(skew=true)" in line
    )
    return {key for line in skew_joins for key in re.findall(r"(\w+)#", line)}


def test_report_scans_each_document_table_once_with_predicate_pushdown(
    spark, sample, like_a_cluster
):
    like_a_cluster()
    report_df = ageing_report(
        spark, sample, date_mode=DateMode.ENTRY, type_list=",3,7,"
    )
    report_df.collect()
    assert len(find_table_scans(report_df, INSTALLMENTS)) == 1
    [charge_scan], [payment_scan], [line_scan] = (
        find_table_scans(report_df, t) for t in (CHARGES, PAYMENTS, PAYMENT_LINES)
    )
    for pushed_filter in (
        "EqualTo(emp_id,100)",
        "Not(In(tpdc_id",
        "LessThanOrEqual(bit_creado",
    ):
        assert pushed_filter in charge_scan
    assert "EqualTo(enab_anulado,0)" in payment_scan
    assert "dtpa_val_pagado_ext" not in line_scan and "enpo_id" not in charge_scan
    assert not find_table_scans(report_df, JOURNALS)


def test_headers_are_not_shuffled_by_vendor_when_only_name_lookup_is_large(
    spark, sample, like_a_cluster
):
    expected = (
        ageing_report(spark, sample).toArrow(),
        ledger_as_of(spark, sample).toArrow(),
    )
    like_a_cluster()
    report_df = ageing_report(spark, sample)
    netting_plan = (
        plan_of(report_df)
        .partition("Window [")[2]
        .rpartition(f"{INSTALLMENTS}.parquet")[0]
    )
    assert netting_plan and not re.search(
        r"hashpartitioning\(codigo_proveedor#\w+, \d", netting_plan
    )
    assert not any(
        "PushedFilters: []" in scan
        for scan in find_table_scans(report_df, INSTALLMENTS)
    )
    assert_results_equal(report_df, expected[0])
    assert_results_equal(ledger_as_of(spark, sample), expected[1])


def test_dropped_documents_shuffles_only_ids_and_cause(spark, sample, as_if_large):
    columns = get_shuffled_columns(dropped_documents(spark, sample), "documento_id")
    assert columns.keys() == {"documento_id", "emp_id", "pro_id", "cause"}


def test_close_joins_entries_without_shuffling_wide_decimals(
    spark, small, as_if_large, monkeypatch
):
    def capture_and_abort(postings_df):
        raise InterruptedError(postings_df)

    monkeypatch.setattr("duebook.plans.ageing.net", capture_and_abort)
    small.payment("P", 3, small.charge("A", 10))
    with pytest.raises(InterruptedError) as exc_info:
        period_close(spark, small.save())
    [postings_df] = exc_info.value.args
    installment_columns = get_shuffled_columns(postings_df, "charge_cuota_id")
    assert installment_columns and "charge_valor" not in installment_columns
    assert get_shuffled_columns(postings_df, "cuota_id")["valor"] == "decimal(15,2)"


def test_vendor_locality_uses_broadcast_cross_join_without_shuffle(spark, sample):
    plan = plan_of(vendor_locality(spark, sample))
    assert (
        "BroadcastNestedLoopJoin BuildRight, Cross" in plan
        and "partitioning(" not in plan
    )


def test_running_total_shuffles_input_once(spark, as_if_large):
    df = spark.range(1000).selectExpr("id", "id % 3 AS team")
    plan = plan_of(with_running_totals(df, ["team"], ["id"], n="1"))
    assert plan.partition("BroadcastExchange")[0].count("Exchange") == 1


def test_report_sort_adds_no_shuffle(spark, sample):
    plan_above_window = plan_of(ageing_report(spark, sample)).partition("Window [")[0]
    assert "Sort [" in plan_above_window and "Exchange" not in plan_above_window


def test_charge_filter_on_sql_function_prunes_payment_and_journal_scans(spark, sample):
    register_ledger_function(Tables(spark, sample))
    call = "payables_ledger(100, DATE '2024-09-30', 0, 0, 0, 0, NULL, 0, NULL)"
    df = spark.sql(f"SELECT * FROM {call} WHERE tipo_mov = 'C'")
    [charge_scan] = find_table_scans(df, CHARGES)
    assert (
        "EqualTo(emp_id,100)" in charge_scan
        and "LessThanOrEqual(cgpr_fecha" in charge_scan
    )
    assert not find_table_scans(df, PAYMENTS) and not find_table_scans(df, JOURNALS)


def test_report_respects_session_broadcast_threshold(spark, sample, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    plan = plan_of(ageing_report(spark, sample))
    assert "Broadcast" not in plan and plan.count("rangepartitioning") == 1


def test_report_uses_skew_join_for_every_hot_key(spark, hot, like_a_cluster):
    expected = ageing_report(spark, hot).toArrow()
    like_a_cluster()
    report_df = ageing_report(spark, hot)
    assert_results_equal(report_df, expected)
    skew_joins = [
        line for line in plan_of(report_df).splitlines() if "Join(skew=true)" in line
    ]
    for key in ("codigo_proveedor", "cgpr_id", "enab_id", "cuota_id"):
        assert any(f"[{key}#" in line for line in skew_joins), key


def test_hot_vendor_uses_skew_join_when_only_name_lookup_is_large(
    spark, sample, hot, like_a_cluster
):
    like_a_cluster()
    tables_with_few_vendors = hot.replacing({VENDORS: Tables(spark, sample)[VENDORS]})
    assert "codigo_proveedor" in get_skew_join_keys(
        ledger_as_of(spark, tables_with_few_vendors)
    )


def test_hot_key_uses_skew_join_against_its_own_aggregate(spark, hot, like_a_cluster):
    like_a_cluster()
    duplicates_df = duplicate_invoices(spark, hot)
    duplicates_df.collect()
    assert "Join(skew=true)" in plan_of(duplicates_df)


def test_hot_vendor_uses_skew_join_against_large_id_filter(spark, hot, like_a_cluster):
    like_a_cluster()
    filtered_df = IdFilter(spark.range(5000)).apply(hot[CHARGES], "pro_id")
    filtered_df.collect()
    assert "Join(skew=true)" in plan_of(filtered_df)


def test_ordered_operators_balance_partitions_for_large_groups_and_ties(
    spark, as_if_large
):
    df = spark.range(0, 20_000, numPartitions=20).selectExpr(
        "id", "id DIV 20000 AS same"
    )
    for result_df in (
        with_running_totals(df, ["same"], ["id"], n="1"),
        with_rank(df, ["same"], ["same"], "n"),
        skew_safe_sort(df, df.same),
    ):
        partition_sizes = (
            result_df.selectExpr("spark_partition_id() AS task")
            .toArrow()["task"]
            .value_counts()
        )
        assert max(partition_sizes.field("counts").to_pylist()) < 6_000


def test_ledger_plan_has_no_python_udfs_or_document_aggregation(spark, sample):
    plan = plan_of(ledger_as_of(spark, sample))
    assert "Python" not in plan and "Arrow" not in plan and "sum(" not in plan
