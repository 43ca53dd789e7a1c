"""Tests for audits and analytics, using synthetic price histories with known results."""

from datetime import date, timedelta

import numpy as np
import pytest

from barlake.analytics.backtests import backtest_trend_following, backtest_value_at_risk
from barlake.analytics.market import compute_market_beta
from barlake.analytics.symbols import compute_range_volatilities
from barlake.audits.drift import FEATURE_RANGES, compute_monthly_drift
from barlake.audits.landings import summarise_feed_conflicts
from barlake.audits.prices import classify_jumps, repair_closes
from barlake.operators.corporate_actions import build_company_prices
from barlake.operators.landings import latest_bars, traded_bars
from barlake.operators.point_in_time import (
    expand_to_snapshots,
    compute_point_in_time_metrics,
)
from barlake.operators.rolling import rolling_metrics
from barlake.operators.staging import staged_bars
from barlake.queries.backtests import trend_signal_backtest, value_at_risk_backtest
from barlake.queries.histories import symbol_liquidity
from tests.support import (
    MON,
    TUE,
    WED,
    assert_same_rows,
    make_dataframe,
    make_raw_bar,
    landings,
    collect_sorted_rows,
    write_tables,
)


def day(offset):
    return MON + timedelta(days=offset)


def make_price_history(symbol, closes):
    return [
        make_raw_bar(symbol, day(offset), float(close))
        for offset, close in enumerate(closes)
    ]


def test_classifies_each_price_jump_cause(spark):
    closes = {
        "SLIP": [100, 1010, 102],
        "SPIKE": [100, 160, 101],
        "STAYS": [100, 101, 102],
        "HALVES": [100, 50.5, 51],
        "SOARS": [100, 140, 141],
        "SPLITS": [100, 50, 51],
    }
    bars = traded_bars(
        landings(
            spark,
            *(
                row
                for symbol in closes
                for row in make_price_history(symbol, closes[symbol])
            ),
        )
    )
    actions = make_dataframe(
        spark,
        "corporate_actions",
        [(1, "STAYS", TUE, "split", 0.5), (2, "SPLITS", TUE, "split", 0.5)],
    )
    assert collect_sorted_rows(
        classify_jumps(bars, actions),
        "symbol",
        "trade_date",
        "cause",
        "suggested_close",
    ) == [
        ("HALVES", TUE, "unannounced_split", None),
        ("SLIP", TUE, "decimal_slip", 101.0),
        ("SLIP", WED, "rebound", None),
        ("SOARS", TUE, "large_move", None),
        ("SPIKE", TUE, "spike", None),
        ("SPIKE", WED, "rebound", None),
        ("STAYS", TUE, "notice_not_followed", None),
    ]


def test_feed_conflicts_use_latest_record_per_source(spark):
    raw_df = landings(
        spark,
        make_raw_bar("A", MON, 50.0, "10:00:00"),
        make_raw_bar("A", MON, 125.0, "11:00:00"),
        make_raw_bar("A", MON, 100.0, "12:00:00", source="backup"),
        make_raw_bar("A", TUE),
    )
    actual = collect_sorted_rows(
        summarise_feed_conflicts(raw_df).drop("month", "mean_gap")
    )
    assert actual == [("backup", 1, 0, 0, None), ("feed", 2, 1, 1, 0.25)]


def test_split_after_rename_adjusts_old_symbol_bars(spark):
    renamed_bars = [make_raw_bar("NEW", TUE, 102.0), make_raw_bar("NEW", WED, 52.0)]
    bars = traded_bars(
        landings(spark, *make_price_history("OLD", [100, 7]), *renamed_bars)
    )
    actions = [(1, "OLD", TUE, "rename", None, "NEW"), (2, "NEW", WED, "split", 0.5)]
    prices_df = build_company_prices(
        bars, make_dataframe(spark, "corporate_actions", actions)
    )
    assert collect_sorted_rows(
        prices_df, "trade_date", "symbol", "listed_as", "adj_close"
    ) == [
        (MON, "NEW", "OLD", 50.0),
        (TUE, "NEW", "NEW", 51.0),
        (WED, "NEW", "NEW", 52.0),
    ]


@pytest.mark.parametrize(
    "evening", [date(2024, 12, 30), date(2025, 3, 20), date(2025, 4, 21)]
)
def test_point_in_time_metrics_match_as_of_rebuild(odd, evening):
    date_filter = f"trade_date = '{evening}'"
    expected_df = rolling_metrics(
        staged_bars(odd.raw_bars.where(f"CAST(ingested_at AS DATE) <= '{evening}'"))
    )
    assert expected_df.where(date_filter).count() > 5
    assert_same_rows(
        compute_point_in_time_metrics(odd.raw_bars).where(date_filter),
        expected_df.where(date_filter),
    )


def test_correction_applies_only_from_its_ingestion_date(spark):
    raw_df = landings(
        spark,
        *make_price_history("A", [100, 100, 100]),
        make_raw_bar("A", MON, 200.0, f"{WED}T09:00:00"),
    )
    assert collect_sorted_rows(
        compute_point_in_time_metrics(raw_df), "trade_date", "drawdown_from_20d_high"
    ) == [(MON, 0), (TUE, 0), (WED, -50)]


def test_daily_restatements_expand_to_at_most_one_window_per_day(spark):
    restated = [
        make_raw_bar("A", day(n), 101.0 + n % 3, f"{day(n + 1)}T08:00:00")
        for n in range(320)
    ]
    unchanged = [
        make_raw_bar("B", day(n), 100.0, f"{day(n + 1)}T08:00:00") for n in range(320)
    ]
    raw_df = landings(
        spark,
        *make_price_history("A", [100] * 320),
        *make_price_history("B", [100] * 320),
        *restated,
        *unchanged,
    )
    row_counts = dict(
        collect_sorted_rows(expand_to_snapshots(raw_df).groupBy("symbol").count())
    )
    assert row_counts["A"] <= 22 * 320
    assert row_counts["B"] == 320
    expected_df = rolling_metrics(
        staged_bars(raw_df.where(f"ingested_at < '{day(100)}'"))
    )
    assert_same_rows(
        *(
            mart.where(f"trade_date = '{day(99)}'")
            for mart in (compute_point_in_time_metrics(raw_df), expected_df)
        )
    )


def random_walks(n_symbols, n_days):
    return 100 * np.cumprod(
        1 + np.random.default_rng(1).normal(0, 0.015, (n_symbols, n_days)), axis=1
    )


def market(closes):
    return [
        make_raw_bar(
            f"S{symbol_id}", day(n), close, high=close * 1.011, low=close * 0.986
        )
        for symbol_id, symbol_closes in enumerate(closes.tolist())
        for n, close in enumerate(symbol_closes)
    ]


def test_stationary_market_shows_no_drift(spark):
    drift = compute_monthly_drift(
        rolling_metrics(staged_bars(landings(spark, *market(random_walks(200, 118)))))
    )
    assert collect_sorted_rows(drift.groupBy("has_shifted").count()) == [
        (False, 3 * 6),
        (None, 6),
    ]


@pytest.mark.parametrize(
    "query", [trend_signal_backtest, value_at_risk_backtest, symbol_liquidity]
)
def test_decimal_error_and_split_do_not_affect_analytics(
    spark, tmp_path_factory, query
):
    closes = random_walks(4, 70)
    baseline_dir = write_tables(
        tmp_path_factory.mktemp("plain"), raw_bars=market(closes)
    )
    closes[0, 40] *= 10
    closes[1, :50] *= 2
    rows = [
        bar | {"volume": 500} if 70 <= i < 120 else bar
        for i, bar in enumerate(market(closes))
    ]
    actions = [(1, "S1", day(50), "split", 0.5)]
    actual_df = query(
        spark,
        write_tables(
            tmp_path_factory.mktemp("spoilt"), raw_bars=rows, corporate_actions=actions
        ),
    )
    assert_same_rows(
        actual_df.drop("n_repaired"), query(spark, baseline_dir).drop("n_repaired")
    )
    if query is trend_signal_backtest:
        assert collect_sorted_rows(
            actual_df.where("n_repaired > 0"), "trade_date", "n_repaired"
        ) == [(day(40), 1)]


def test_drift_flags_only_the_shifted_feature(spark):
    feature_exprs = {
        name: f"{low} + id % 100 / 100 * {high - low}"
        for name, (low, high) in FEATURE_RANGES.items()
    }
    feature_exprs["vol_20d"] += " * IF(id < 2000, 1, 3)"
    rolling_df = spark.range(3000).selectExpr(
        "add_months(DATE '2025-01-15', id DIV 1000) AS trade_date",
        *(f"{sql} AS {name}" for name, sql in feature_exprs.items()),
    )
    drift = compute_monthly_drift(rolling_df)
    assert collect_sorted_rows(drift.where("has_shifted"), "month", "feature") == [
        (date(2025, 3, 1), "vol_20d")
    ]
    assert set(
        collect_sorted_rows(drift.where("stability_index IS NULL"), "month")
    ) == {(date(2025, 1, 1),)}


def test_value_at_risk_is_rejected_only_where_volatility_is_understated(spark):
    returns = np.random.default_rng(0).normal(0, 0.02, 4000).tolist()
    rows = [
        (symbol, day(offset), daily_return, volatility, 1.0)
        for symbol, volatility in (("RIGHT", 0.02), ("LOW", 0.012))
        for offset, daily_return in enumerate(returns)
    ]
    rolling_df = spark.createDataFrame(
        rows, ["symbol", "trade_date", "daily_return", "vol_20d", "roc_20d"]
    )
    backtest_df = backtest_value_at_risk(
        rolling_df, make_dataframe(spark, "symbol_metadata", [("RIGHT", "Banks")])
    )
    assert set(collect_sorted_rows(backtest_df, "sector", "is_rejected")) == {
        ("Banks", False),
        (None, True),
    }


def test_trend_strategy_trades_from_the_bar_after_the_signal(spark):
    rising_bars = make_price_history("UP", [100] * 20 + [128, 160])
    split_bars = make_price_history("SPLITS", [80] * 20 + [40, 40])
    bars = traded_bars(landings(spark, *rising_bars, *split_bars))
    actions = make_dataframe(
        spark, "corporate_actions", [(1, "SPLITS", day(20), "split", 0.5)]
    )
    backtest_df = backtest_trend_following(repair_closes(bars, actions)).where(
        f"trade_date >= '{day(20)}'"
    )
    assert collect_sorted_rows(
        backtest_df, "trade_date", "n_long", "n_short", "n_trades", "strategy_return"
    ) == [
        (day(20), 0, 0, 0, 0.0),
        (day(21), 1, 0, 1, 0.25),
    ]


def test_split_and_decimal_error_do_not_inflate_true_range(spark):
    closes = [80.0] * 5 + [800.0] + [80.0] * 4 + [40.0] * 10
    rows = (
        make_raw_bar("A", day(n), close, high=close * 1.01, low=close * 0.99)
        for n, close in enumerate(closes)
    )
    actions = make_dataframe(
        spark, "corporate_actions", [(1, "A", day(10), "split", 0.5)]
    )
    volatility_df = compute_range_volatilities(
        repair_closes(traded_bars(landings(spark, *rows)), actions)
    )
    assert [
        atr for _, atr in collect_sorted_rows(volatility_df, "trade_date", "atr_14")
    ] == pytest.approx([1.6] * 10 + [0.8] * 10)


def test_latest_bars_skips_dates_without_valid_bars(spark):
    invalid_bars = [make_raw_bar("A", day(offset), None) for offset in range(3, 20)]
    raw_df = landings(
        spark,
        *make_price_history("A", [1, 2, 3]),
        *invalid_bars,
        make_raw_bar("B", day(19)),
    )
    assert collect_sorted_rows(latest_bars(raw_df, 3), "symbol", "trade_date") == [
        ("A", TUE),
        ("A", WED),
        ("B", day(19)),
    ]
    assert latest_bars(raw_df, 10).count() == 4


def test_beta_is_null_while_the_market_return_is_constant(spark):
    closes = [1.5**i for i in range(25)] + [7]
    betas = collect_sorted_rows(
        compute_market_beta(
            traded_bars(landings(spark, *make_price_history("A", closes)))
        ),
        "n_returns",
        "beta",
    )
    assert betas == [(count, None) for count in range(1, 25)] + [(25, pytest.approx(1))]
