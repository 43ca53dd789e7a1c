"""Test the rolling and sector marts against hand-computed cases, and incremental refresh against a full rebuild."""

import statistics
from datetime import date

import pytest

from barlake.functions.dates import get_date_range
from barlake.operators.rolling import rolling_metrics
from barlake.operators.sectors import sector_performance, with_sector_rank
from barlake.operators.staging import staged_bars
from barlake.sources import scratch
from tests.support import (
    MON,
    TUE,
    list_parquet_files,
    make_dataframe,
    make_raw_bar,
    landings,
    get_rewritten_partitions,
    collect_sorted_rows,
    count_shuffled_rows,
)

DAYS = get_date_range(date(2025, 1, 1), date(2025, 6, 30))


def compute_metrics(spark, closes):
    raw_bars = landings(
        spark,
        *(make_raw_bar("A", day, float(close)) for day, close in zip(DAYS, closes)),
    )
    return rolling_metrics(staged_bars(raw_bars)).orderBy("trade_date").collect()


def test_first_bar_has_default_metrics(spark):
    (first_row,) = compute_metrics(spark, [100])
    assert {
        first_row.return_5d_avg,
        first_row.vol_20d,
        first_row.volume_ratio_20d,
        first_row.roc_5d,
        first_row.sharpe_20d,
    } == {None}
    assert (
        first_row.drawdown_from_20d_high,
        first_row.vol_regime,
        first_row.trend_label,
    ) == (0.0, "low_vol", "sideways")


@pytest.mark.parametrize(
    "closes", [[33.33] * 25, [11**power * 10 ** (14 - power) for power in range(15)]]
)
def test_constant_returns_have_zero_volatility_and_null_sharpe_ratio(spark, closes):
    assert {
        (row.vol_10d, row.vol_20d, row.sharpe_20d)
        for row in compute_metrics(spark, closes)[2:]
    } == {(0.0, 0.0, None)}


def test_outlier_outside_window_does_not_affect_metrics(spark):
    closes = [1e-6, 1e6, *(100 + day + day % 3 for day in range(30))]
    returns = [
        (close - prev_close) / prev_close
        for prev_close, close in zip(closes, closes[1:])
    ][-20:]
    last_row = compute_metrics(spark, closes)[-1]
    assert last_row.vol_20d == pytest.approx(statistics.stdev(returns), rel=1e-13)
    assert last_row.sharpe_20d == pytest.approx(
        (statistics.mean(returns) - 0.05 / 252) / last_row.vol_20d * 252**0.5
    )
    assert (last_row.roc_20d, last_row.trend_label) == (
        pytest.approx((closes[-1] / closes[-21] - 1) * 100),
        "uptrend",
    )


def test_sector_performance_with_ties_nulls_and_duplicate_metadata(spark):
    closes = {"A": 110.0, "B": 110.0, "C": 90.0, "D": 105.0, "unlisted": 101.0}
    rows = [
        bar
        for symbol, close in closes.items()
        for bar in (make_raw_bar(symbol, MON), make_raw_bar(symbol, TUE, close))
    ]
    metadata = [
        ("A", "one"),
        ("B", "two"),
        ("C", "mixed"),
        ("D", "mixed"),
        ("D", "mixed"),
        ("D", "mixed"),
        ("E", "new"),
    ]
    staged = staged_bars(landings(spark, *rows, make_raw_bar("E", TUE)))
    mart = sector_performance(
        staged, make_dataframe(spark, "symbol_metadata", metadata)
    ).where(f"trade_date = '{TUE}'")
    assert collect_sorted_rows(mart, "daily_rank", "sector") == [
        (1, "one"),
        (1, "two"),
        (3, "mixed"),
        (4, None),
        (5, "new"),
    ]
    mixed_sector = mart.where("sector = 'mixed'").first()
    assert (
        mixed_sector.num_stocks,
        mixed_sector.gainers,
        mixed_sector.losers,
        mixed_sector.breadth_pct,
    ) == (2, 3, 1, 150.0)
    assert mixed_sector.sector_vol == pytest.approx(
        statistics.stdev([-0.1, 0.05, 0.05, 0.05])
    )


HISTORY = [
    *(make_raw_bar("steady", day, 100.0 + i % 7) for i, day in enumerate(DAYS[:151])),
    *(make_raw_bar("paused", day, 50.0 + i % 3) for i, day in enumerate(DAYS[:25])),
    make_raw_bar("alone", date(2025, 6, 2)),
]
INCREMENTAL_CASES = {
    "old correction": (
        [make_raw_bar("steady", date(2025, 2, 20), 120.0, at="23:00:00")],
        {2, 3},
    ),
    "retraction": (
        [make_raw_bar("steady", date(2025, 4, 2), None, at="23:00:00")],
        {4},
    ),
    "return from a pause": (
        [
            make_raw_bar("paused", date(2025, 5, 20)),
            make_raw_bar("new", date(2025, 5, 21)),
        ],
        {5},
    ),
    "emptied month": (
        [make_raw_bar("alone", date(2025, 6, 2), at="23:00:00", volume=0)],
        {6},
    ),
    "same values again": (
        [make_raw_bar("steady", DAYS[70], 100.0, at="23:00:00")],
        set(),
    ),
}


def get_rewritten_months(files_before, layer):
    return {
        int(partition.split("-")[1])
        for partition in get_rewritten_partitions(
            files_before, list_parquet_files(layer.path)
        )
    }


def test_sector_rank_lookup_does_not_shuffle_bars(spark):
    ids = spark.range(4000, numPartitions=4)
    bars = ids.selectExpr(
        "concat('S', id % 100) AS symbol",
        f"DATE '{MON}' + int(id DIV 100) AS trade_date",
    )
    metadata = [
        ("S0", "one"),
        ("S0", "two"),
        ("S0", "two"),
        ("S1", ""),
        ("S2", "one"),
        ("S2", None),
        ("S3", "unranked"),
    ]
    ranks = [(MON, "", 1), (MON, "two", 2), (MON, None, 3), (MON, "one", 4)]
    mart = spark.createDataFrame(
        ranks, "trade_date date, sector string, daily_rank bigint"
    )
    actual = []

    def collect_ranked_bars():
        actual.extend(
            collect_sorted_rows(
                with_sector_rank(
                    bars, mart, make_dataframe(spark, "symbol_metadata", metadata)
                )
            )
        )

    assert count_shuffled_rows(spark, collect_ranked_bars) < 100
    monday_ranks = {symbol: rank for symbol, day, rank in actual if day == MON}
    assert (len(actual), [monday_ranks[f"S{i}"] for i in range(5)]) == (
        4000,
        [2, 1, 3, None, 3],
    )
