"""Approximate reports built on mergeable sketches, whose size is independent of a group's row count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import truncate_to_month
from barlake.operators.features import bar_returns
from barlake.operators.sectors import with_sector

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14

# With this many counters, the error in a symbol's row count is below 0.1% of all rows.
TRACKED_SYMBOLS = 3000


def estimate_return_quantiles(bars: DataFrame, metadata: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of returns per sector and month. Each estimate is an observed return."""
    quantiles = F.percentile_approx(
        "bar_return", list(RETURN_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(RETURN_QUANTILES)
    )
    return (
        with_sector(bar_returns(bars), metadata)
        .groupBy(truncate_to_month("trade_date").alias("month"), "sector")
        .agg(F.expr("count(*) AS n_returns"), quantiles.alias("quantiles"))
        .selectExpr("month", "sector", "n_returns", *quantile_exprs)
    )


def estimate_active_symbols(raw_bars: DataFrame) -> DataFrame:
    """Estimate each source's daily, rolling 30-day and cumulative distinct symbol counts from daily HLL sketches."""
    daily_sketches = raw_bars.groupBy("source", "run_date").agg(
        F.expr("count(*) AS n_rows"),
        F.hll_sketch_agg(F.xxhash64("symbol"), HLL_PRECISION).alias("sketch"),
    )
    date_window = Window.partitionBy("source").orderBy(F.unix_date("run_date"))
    merged_sketch = F.hll_union_agg("sketch")
    return daily_sketches.select(
        "source",
        "run_date",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("symbols_day"),
        F.hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(-29, 0))
        ).alias("symbols_30d"),
        F.hll_sketch_estimate(merged_sketch.over(date_window)).alias("symbols_to_date"),
    )


def find_heavy_hitters(raw_bars: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find the symbols estimated to account for at least ``min_share`` of a month's raw rows."""
    top_k = int(1 / min_share) + 1
    top_symbols = F.expr(
        f"approx_top_k(symbol, {top_k}, {max(TRACKED_SYMBOLS, top_k)}) AS leaders"
    )
    return (
        raw_bars.groupBy(truncate_to_month("run_date").alias("month"))
        .agg(top_symbols, F.expr("count(*) AS month_rows"))
        .selectExpr("month", "inline(leaders) AS (symbol, est_rows)", "month_rows")
        .where(F.col("est_rows") >= min_share * F.col("month_rows"))
    )


def assign_liquidity_deciles(bars: DataFrame) -> DataFrame:
    """Assign each bar a turnover decile within its date, using nine approximate cut points to avoid a sort."""
    turnover = bars.selectExpr("symbol", "trade_date", "close * volume AS turnover")
    cut_points = F.percentile_approx(
        "turnover", [decile / 10 for decile in range(1, 10)], QUANTILE_ACCURACY
    )
    daily_cut_points = turnover.groupBy("trade_date").agg(
        F.expr("count(*) AS n"), cut_points.alias("cuts")
    )
    n_cuts_below = " + ".join(f"CAST(cuts[{i}] < turnover AS INT)" for i in range(9))
    # Derive the decile from the first rank above those cut points, so dates with fewer than ten bars stay correct.
    position = f"(({n_cuts_below}) * n + 9) DIV 10 + 1"
    return turnover.join(F.broadcast(daily_cut_points), "trade_date").selectExpr(
        "symbol",
        "trade_date",
        "turnover",
        f"CAST(least((10 * ({position}) + n - 1) DIV n, 10) AS INT) AS decile",
    )
