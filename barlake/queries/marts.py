"""Queries that build, refresh and read the rolling metrics and sector performance marts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.analytics.regimes import get_latest_regimes
from barlake.functions.bars import is_late
from barlake.functions.dates import ONE_DAY
from barlake.operators.joins import join_null_safe
from barlake.operators.landings import latest_bars
from barlake.operators.point_in_time import compute_point_in_time_metrics
from barlake.operators.rolling import rolling_metrics
from barlake.operators.sectors import build_leaderboard, sector_performance
from barlake.operators.staging import staged_bars
from barlake.plans.marts import (
    build_marts,
    build_rolling_mart,
    build_sector_mart,
    run_mart_tests,
)
from barlake.plans.refresh import refresh_rolling_mart, refresh_sector_mart
from barlake.queries.shared_sql import (
    WITH_LAYERS,
    with_layers_across_gaps,
    with_layers_over,
)
from barlake.sources.lake import Lake
from barlake.sources.scratch import broadcast_if_small, materialize
from barlake.sources.tables import Tables


def rolling_metrics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the per-symbol rolling metrics mart and read it back."""
    lake = Lake.scratch(spark)
    build_rolling_mart(lake, staged_bars(Tables(spark, data_dir).raw_bars))
    return lake.rolling_mart.read()


ROLLING_METRICS_MART_SQL = f"{WITH_LAYERS} SELECT * FROM rolling_mart"


def rolling_metrics_across_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling metrics from bar-to-bar returns, so risk metrics include weekend and holiday moves."""
    return rolling_metrics(
        staged_bars(Tables(spark, data_dir).raw_bars, across_gaps=True)
    )


ROLLING_METRICS_ACROSS_GAPS_SQL = (
    f"{with_layers_across_gaps()} SELECT * FROM rolling_mart"
)


def point_in_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling metrics as of each trade date, excluding later corrections to avoid look-ahead bias."""
    return compute_point_in_time_metrics(Tables(spark, data_dir).raw_bars)


_END_OF_DAY_SNAPSHOTS = """
WITH versions AS (
    SELECT *, greatest(run_date, CAST(ingested_at[:10] AS DATE)) AS known_on,
           lead(known_on, 1, DATE '9999-12-31') OVER (PARTITION BY symbol, run_date ORDER BY ingested_at) AS ends
    FROM (SELECT DISTINCT * FROM raw_bars) QUALIFY known_on < ends
), known AS NOT MATERIALIZED (
    SELECT v.*, evening.run_date AS day
    FROM versions evening JOIN versions v ON v.symbol = evening.symbol
    WHERE evening.known_on = evening.run_date AND day >= v.known_on AND day < v.ends
), lookbacks AS (
    SELECT symbol, day, max(run_date, 21)[21] AS oldest FROM known
    WHERE CAST(bar_ts AS DATE) = run_date AND close > 0 AND high >= low AND volume > 0 GROUP BY ALL
)
SELECT day || symbol AS symbol, run_date, bar_ts, open, high, low, close, volume, ingested_at, source
FROM known JOIN lookbacks USING (symbol, day) WHERE run_date >= coalesce(oldest, run_date)
"""

POINT_IN_TIME_METRICS_SQL = f"""{with_layers_over(_END_OF_DAY_SNAPSHOTS)}
SELECT * REPLACE (symbol[11:] AS symbol) FROM rolling_mart WHERE trade_date = CAST(symbol[:10] AS DATE)
"""


def sector_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily sector performance mart and read it back."""
    tables = Tables(spark, data_dir)
    lake = Lake.scratch(spark)
    build_sector_mart(lake, staged_bars(tables.raw_bars), tables.symbol_metadata)
    return lake.sector_mart.read()


SECTOR_PERFORMANCE_MART_SQL = f"{WITH_LAYERS} SELECT * FROM sector_mart"


def mart_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both marts and run key and range checks to report data quality issues that remain after cleaning."""
    tables = Tables(spark, data_dir)
    lake = Lake.scratch(spark)
    build_marts(lake, staged_bars(tables.raw_bars), tables.symbol_metadata)
    return run_mart_tests(lake)


MART_TESTS_SQL = f"""{WITH_LAYERS}, counts AS (
    SELECT 'rolling_mart' AS layer, count(*) AS checked_rows,
           count(*) - count(DISTINCT (symbol, trade_date)) AS key_unique,
           count(*) FILTER (close_price < low_price OR close_price > high_price) AS close_within_range,
           count(*) FILTER (open_price < low_price OR open_price > high_price) AS open_within_range,
           count(*) FILTER (daily_return < -0.5 OR daily_return > 0.5) AS return_plausible,
           count(*) FILTER (drawdown_from_20d_high > 0) AS drawdown_not_positive,
           count(*) - count(vol_regime || trend_label) AS labels_not_null
    FROM rolling_mart
    UNION ALL BY NAME
    SELECT 'sector_mart' AS layer, count(*) AS checked_rows,
           count(*) - count(DISTINCT (sector, trade_date)) AS key_unique,
           count(*) - count(sector) AS sector_not_null,
           count(*) FILTER (gainers + losers > num_stocks) AS movers_within_stocks,
           count(*) FILTER (breadth_pct > 100) AS breadth_within_100
    FROM sector_mart
)
SELECT layer, test, checked_rows, failing_rows, failing_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (layer, checked_rows)) INTO NAME test VALUE failing_rows)
"""


def latest_rolling_top10(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the latest ``count`` rolling mart rows, computing metrics only for the symbols in those rows."""
    raw_bars = Tables(spark, data_dir).raw_bars
    symbols = [bar.symbol for bar in latest_bars(raw_bars, count).collect()]
    return get_latest_regimes(
        rolling_metrics(staged_bars(raw_bars.where(F.col("symbol").isin(symbols)))),
        count,
    )


LATEST_ROLLING_TOP10_SQL = f"""{WITH_LAYERS}
SELECT CAST(row_number() OVER (ORDER BY trade_date DESC, symbol) AS INTEGER) AS position,
       symbol, trade_date, vol_regime, sharpe_20d, drawdown_from_20d_high
FROM rolling_mart QUALIFY position <= 10
"""


def sector_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all daily sector rows by trade date, then by return, both descending."""
    tables = Tables(spark, data_dir)
    return build_leaderboard(
        materialize(
            sector_performance(staged_bars(tables.raw_bars), tables.symbol_metadata)
        )
    )


SECTOR_LEADERBOARD_SQL = f"""{WITH_LAYERS}
SELECT row_number() OVER (ORDER BY trade_date DESC, daily_rank, sector NULLS LAST) AS position,
       trade_date, sector, sector_return, breadth_pct, daily_rank
FROM sector_mart
"""

NEW_FROM = date(2025, 4, 24)
LATE_FROM = date(2025, 1, 1)


def _is_new_or_late(new_from: date, late_from: date) -> Column:
    """Match the rows of an incremental refresh: all since ``new_from``, plus late arrivals since ``late_from``."""
    run_date = F.col("run_date")
    return (run_date >= new_from) | ((run_date >= late_from) & is_late())


def _staged_since(raw_bars: DataFrame, start: date) -> DataFrame:
    return staged_bars(raw_bars.where(F.col("run_date") >= start - ONE_DAY)).where(
        F.col("trade_date") >= start
    )


_WITH_LAYERS_BEFORE_ARRIVALS = with_layers_over(f"""
    SELECT * FROM raw_bars
    WHERE run_date < '{NEW_FROM}' AND (run_date < '{LATE_FROM}' OR CAST(ingested_at[:10] AS DATE) <= run_date)
""")


def refresh_rolling_metrics(
    spark: SparkSession,
    data_dir: str,
    new_from: date = NEW_FROM,
    late_from: date = LATE_FROM,
) -> DataFrame:
    """Build a baseline rolling mart, refresh it with new and late bars, and return it with the previous regimes."""
    raw_bars = Tables(spark, data_dir).raw_bars
    lake = Lake.scratch(spark)
    is_incremental = _is_new_or_late(new_from, late_from)
    build_rolling_mart(lake, staged_bars(raw_bars.where(~is_incremental)))

    start = min(new_from, late_from)
    join_keys = ["symbol", "trade_date"]
    mart = lake.rolling_mart
    baseline = broadcast_if_small(
        mart.read_between(start).selectExpr(*join_keys, "vol_regime AS old_vol_regime")
    )
    refresh_rolling_mart(
        mart, _staged_since(raw_bars, start), raw_bars.where(is_incremental)
    )
    refreshed = mart.read_between(start).join(baseline, join_keys, "left")
    unchanged = mart.read_between(last=start - ONE_DAY).withColumn(
        "old_vol_regime", F.col("vol_regime")
    )
    return refreshed.unionByName(unchanged).select(
        "symbol",
        "trade_date",
        "close_price",
        "daily_return",
        "return_20d_avg",
        "vol_20d",
        "volume_ratio_20d",
        "roc_20d",
        "drawdown_from_20d_high",
        "sharpe_20d",
        "vol_regime",
        "trend_label",
        "old_vol_regime",
    )


REFRESH_ROLLING_METRICS_SQL = f"""{WITH_LAYERS}
SELECT symbol, trade_date, close_price, daily_return, return_20d_avg, vol_20d, volume_ratio_20d, roc_20d,
       drawdown_from_20d_high, sharpe_20d, vol_regime, trend_label, old_vol_regime
FROM rolling_mart LEFT JOIN (
    {_WITH_LAYERS_BEFORE_ARRIVALS} SELECT symbol, trade_date, vol_regime AS old_vol_regime FROM rolling_mart
) USING (symbol, trade_date)
"""


def refresh_sector_performance(
    spark: SparkSession,
    data_dir: str,
    new_from: date = NEW_FROM,
    late_from: date = LATE_FROM,
) -> DataFrame:
    """Build a baseline sector mart, refresh it with new and late bars, and return it with the previous metrics."""
    tables = Tables(spark, data_dir)
    lake = Lake.scratch(spark)
    raw_bars = tables.raw_bars
    metadata = tables.symbol_metadata
    is_incremental = _is_new_or_late(new_from, late_from)
    build_sector_mart(lake, staged_bars(raw_bars.where(~is_incremental)), metadata)

    join_keys = ["trade_date", "sector"]
    mart = lake.sector_mart
    baseline_exprs = [
        "num_stocks AS old_num_stocks",
        "sector_return AS old_sector_return",
    ]
    baseline = broadcast_if_small(mart.read().selectExpr(*join_keys, *baseline_exprs))
    refresh_sector_mart(
        mart,
        _staged_since(raw_bars, min(new_from, late_from)),
        metadata,
        raw_bars.where(is_incremental),
    )
    refreshed = mart.read().drop(
        "sector_vol", "gainers", "losers", "best_stock_return", "worst_stock_return"
    )
    return join_null_safe(refreshed, baseline, join_keys, "left")


REFRESH_SECTOR_PERFORMANCE_SQL = f"""{WITH_LAYERS}
SELECT m.* EXCLUDE (sector_vol, gainers, losers, best_stock_return, worst_stock_return),
       was.num_stocks AS old_num_stocks, was.sector_return AS old_sector_return
FROM sector_mart m LEFT JOIN ({_WITH_LAYERS_BEFORE_ARRIVALS} SELECT * FROM sector_mart) was
    ON was.trade_date = m.trade_date AND was.sector IS NOT DISTINCT FROM m.sector
"""
