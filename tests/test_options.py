"""Test cutoff date parsing and ID filters."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.options import IdFilter, to_moment
from tests.support import values


@pytest.mark.parametrize(
    "written", ["5/2/2024", "05/02/2024", date(2024, 2, 5), datetime(2024, 2, 5)]
)
def test_parses_date_as_midnight(written):
    assert to_moment(written) == datetime(2024, 2, 5)


@pytest.mark.parametrize(
    "written",
    [
        "31/09/2024",
        "2024-09-30",
        "",
        None,
        "30/09/2024'--",
        datetime(2024, 1, 1, tzinfo=timezone.utc),
    ],
)
def test_rejects_invalid_or_timezone_aware_dates(written):
    with pytest.raises(ValueError):
        to_moment(written)


@settings(database=None, max_examples=1000, deadline=None)
@given(text=st.text(",,,012- ", max_size=12), flag=st.none() | st.integers(-1, 8))
def test_id_passes_filter_when_flag_equals_its_text_position(text, flag):
    id_filter = IdFilter.from_text(text, flag)
    for candidate_id in (0, 1, 2, 10, 12, -1):
        passes = id_filter is None or (candidate_id in id_filter.ids) == id_filter.keep
        assert passes == (not text or text.find(f",{candidate_id},") + 1 == flag)


def test_ignores_ids_that_overflow_bigint():
    assert IdFilter.from_text(f",{2**63},{2**63 - 1},", 0).ids == (2**63 - 1,)


@pytest.mark.parametrize("keep, expected", [(True, [(2,), (2,)]), (False, [(-1,)])])
def test_id_filter_is_consistent_for_short_lists_long_lists_and_dataframes(
    spark, keep, expected
):
    df = spark.createDataFrame([(2,), (2,), (-1,), (None,)], "vendor bigint")
    for ids in ([2, 2, 3], [2, *range(1000)], spark.range(5).union(spark.range(5))):
        assert values(IdFilter(ids, keep).apply(df, "vendor"), "vendor") == expected


@pytest.mark.parametrize("keep, expected", [(True, []), (False, [(-1,)])])
@pytest.mark.parametrize("size", [0, 199, 200, 201])
def test_id_filter_ignores_null_entries_at_any_list_size(spark, keep, expected, size):
    df = spark.createDataFrame([(-1,), (None,)], "vendor bigint")
    assert (
        values(IdFilter([None, *range(size)], keep).apply(df, "vendor"), "vendor")
        == expected
    )
