"""Tests for the transform and warehouse load: features, quarantine, quality checks and reruns."""

from datetime import UTC, date, datetime, timedelta

import pytest
from barlake.operators.features import processed_bars
from tests.support import (
    FRI,
    MON,
    NEXT_MON,
    TUE,
    make_raw_bar,
    landings,
    collect_sorted_rows,
)


def test_features_match_expected_values(spark):
    raw_df = landings(
        spark,
        make_raw_bar("A", MON, 50.0),
        make_raw_bar("A", TUE, 55.0, open=40.0, high=65.0, low=45.0, volume=3),
    )
    bar = processed_bars(raw_df).where(f"trade_date = '{TUE}'").first()
    assert (bar.prev_close, bar.daily_return, bar.vwap, bar.dollar_volume) == (
        50.0,
        0.1,
        55.0,
        165.0,
    )
    assert (bar.intraday_range_pct, bar.gap_pct, bar.is_green) == (50.0, -20.0, True)
    assert abs(bar.processed_at.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=5
    )


@pytest.mark.parametrize("across_gaps, expected", [(False, None), (True, 50.0)])
def test_prev_close_across_weekend_gap(spark, across_gaps, expected):
    processed_df = processed_bars(
        landings(spark, make_raw_bar("A", FRI, 50.0), make_raw_bar("A", NEXT_MON)),
        across_gaps=across_gaps,
    )
    assert collect_sorted_rows(processed_df, "trade_date", "prev_close") == [
        (FRI, None),
        (NEXT_MON, expected),
    ]


def test_invalid_latest_record_supersedes_earlier_valid_record(spark):
    raw_df = landings(
        spark,
        make_raw_bar("A", MON),
        make_raw_bar("A", MON, None, at="13:35:00.000001"),
        make_raw_bar("A", TUE),
    )
    assert collect_sorted_rows(processed_bars(raw_df), "trade_date", "prev_close") == [
        (TUE, None)
    ]
