"""Tests for the accuracy of models and estimates on held-out data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from duebook import Tables
from duebook.models.anomalies import unusual_charges
from duebook.models.forecast import cash_outflow_forecast
from duebook.models.segments import vendor_segments
from duebook.plans.crosscheck_sql import INSTALLMENT_SETTLEMENT_SQL, LINES_IN_FORCE_SQL
from duebook.sources.schemas import CHARGES, PAYMENTS
from tests.small_books import THIRD
from tests.support import query_duckdb, assert_results_equal, to_records, values

HOLDOUT_SQL = f"({INSTALLMENT_SETTLEMENT_SQL}) WHERE due_day BETWEEN '2024-07-01' AND '2024-10-31'"
FEATURES = ["log_volume", "late_share", "open_share"]


@pytest.mark.parametrize(
    "model, outcome",
    [
        (cash_outflow_forecast, "actual"),
    ],
)
def test_future_payments_do_not_leak_into_predictions(spark, sample, model, outcome):
    tables = Tables(spark, sample)
    training_tables = tables.replacing(
        {PAYMENTS: tables[PAYMENTS].where("enab_fecha < '2024-07-01'")}
    )
    assert_results_equal(
        model(spark, training_tables).drop(outcome), model(spark, tables).drop(outcome)
    )


def query_weekly_payments(source_dir):
    return query_duckdb(
        source_dir,
        f"""SELECT emp_id, week_start,
                   coalesce(sum(dtpa_val_pagado)
                       FILTER (enab_fecha::DATE - week_start BETWEEN 0 AND 6), 0) AS actual,
                   coalesce(sum(dtpa_val_pagado)
                       FILTER (DATE '2024-07-01' - enab_fecha::DATE BETWEEN 1 AND 364), 0)
                       / 52 AS mean
            FROM ({LINES_IN_FORCE_SQL}),
                 (SELECT DATE '2024-07-01' + 7 * range::INT AS week_start FROM range(13))
            WHERE emp_id IS NOT NULL GROUP BY ALL HAVING min(enab_fecha) < '2024-07-01'""",
    )


def test_forecast_covers_every_company_with_payment_history(spark, books):
    forecast_df = cash_outflow_forecast(spark, books)
    assert_results_equal(
        forecast_df.drop("forecast"), query_weekly_payments(books).drop_columns("mean")
    )
    assert (
        forecast_df.toArrow()
        .to_pandas()
        .forecast.between(0, np.inf, inclusive="left")
        .all()
    )


def test_forecast_error_is_less_than_ten_percent_above_yearly_mean_baseline(
    spark, sample
):
    forecasts = to_records(cash_outflow_forecast(spark, sample))
    baseline_error = sum(
        abs(float(row["actual"]) - row["mean"])
        for row in to_records(query_weekly_payments(sample))
    )
    assert (
        sum(abs(float(row["actual"]) - row["forecast"]) for row in forecasts)
        < 1.1 * baseline_error
    )


def test_forecast_is_robust_to_a_single_outlier(spark, small):
    for week in range(1, 60):
        paid_at = datetime(2024, 7, 1) - timedelta(weeks=week)
        small.payment("P", 70_000 if week == 2 else 700, None, enab_fecha=paid_at)
    first_week = values(
        cash_outflow_forecast(spark, small.save()), "week_start", "forecast"
    )[0]
    assert first_week == (date(2024, 7, 1), pytest.approx(700))


def test_payments_older_than_a_year_contribute_to_forecast(spark, small):
    for week in range(1, 105):
        paid_at = datetime(2024, 7, 1) - timedelta(weeks=week)
        small.payment("P", 100 if week <= 52 else 400, None, enab_fecha=paid_at)
    # The earlier year has half the weight of the most recent year.
    for (forecast,) in values(cash_outflow_forecast(spark, small.save()), "forecast"):
        assert forecast == pytest.approx(200, rel=0.02)


def test_forecast_captures_month_end_seasonality(spark, small):
    def get_payment_amount(paid_at):
        return 110 if (paid_at + timedelta(3)).month != paid_at.month else 10

    for days in range(-364, 91):
        paid_at = datetime(2024, 7, 1) + timedelta(days)
        small.payment("P", get_payment_amount(paid_at), None, enab_fecha=paid_at)
    weeks = values(cash_outflow_forecast(spark, small.save()), "actual", "forecast")
    assert {actual for actual, _ in weeks} == {70, 270, 370}
    assert all(
        forecast == pytest.approx(float(actual), rel=0.03) for actual, forecast in weeks
    )


def test_segment_features_match_duckdb_for_every_vendor(spark, books):
    features_sql = f"""
        SELECT pro_id, ln(count(*)) AS log_volume,
               count_if(days_late > 0 IS TRUE) / count(*) AS late_share,
               1 - count(settled_day) / count(*) AS open_share
        FROM ({INSTALLMENT_SETTLEMENT_SQL}) WHERE pro_id IS NOT NULL GROUP BY ALL"""
    assert_results_equal(
        vendor_segments(spark, books).drop("segment"), query_duckdb(books, features_sql)
    )


def test_segments_are_compact_clusters_numbered_by_volume(spark, sample):
    vendors = vendor_segments(spark, sample).toArrow().to_pandas()
    scaled = (vendors[FEATURES] - vendors[FEATURES].mean()) / vendors[FEATURES].std()
    centroids = scaled.groupby(vendors.segment).mean()
    squared_distances = pd.DataFrame(
        {
            segment: ((scaled - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.log_volume.is_monotonic_increasing
    )
    assert (squared_distances.idxmin(axis=1) == vendors.segment).mean() > 0.97
    assert squared_distances.min(axis=1).sum() < 0.45 * (scaled**2).sum().sum()
    assert vendors.groupby(FEATURES).segment.nunique().max() == 1


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, small):
    rng = random.Random(4)
    office_hours = datetime(2024, 1, 16, 10)
    for vendor_id, typical_amount in ((1, 100), (2, 100_000)):
        for _ in range(80):
            amount = round(typical_amount * rng.uniform(0.8, 1.25))
            small.charge(
                "usual", amount, -229, pro_id=vendor_id, bit_creado=office_hours
            )
    injected_anomalies = [
        (
            small.charge(
                "as large as the other's", 100_000, -229, bit_creado=office_hours
            ),
            "amount",
        ),
        (small.charge("a year to pay", 100, 100, bit_creado=office_hours), "term"),
        (
            small.charge("new money", 100, -229, mon_id=THIRD, bit_creado=office_hours),
            "currency",
        ),
        (
            small.charge("at night", 100, -229, bit_creado=datetime(2024, 1, 16, 3)),
            "entry_time",
        ),
    ]
    top_ranked_df = unusual_charges(spark, small.save()).where("place <= 4")
    assert values(top_ranked_df, "cgpr_id", "reason") == injected_anomalies


def test_every_charge_is_ranked_once_with_a_finite_score(spark, books):
    ranked_df = unusual_charges(spark, books)
    assert_results_equal(
        ranked_df.select("cgpr_id"), Tables(spark, books)[CHARGES].select("cgpr_id")
    )
    charges_by_rank = ranked_df.toArrow().to_pandas().sort_values("place")
    for _, charges in charges_by_rank.groupby("emp_id", dropna=False):
        assert (
            np.isfinite(charges.score).all() and charges.score.is_monotonic_decreasing
        )
        assert list(charges.place) == list(range(1, len(charges) + 1))
