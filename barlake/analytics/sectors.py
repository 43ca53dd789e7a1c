"""Sector analytics: comparisons across sectors and of symbols against their sector."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.bars import percent_change
from barlake.functions.dates import truncate_to_month
from barlake.functions.windows import lag_by_symbol, expanding_window
from barlake.operators.features import bar_returns
from barlake.operators.joins import join_null_safe
from barlake.operators.ranking import is_median_row, with_position
from barlake.operators.rolling import LOOKBACK_ROWS
from barlake.operators.sectors import with_sector
from barlake.sources.scratch import broadcast_if_small


def compute_turnover_rollup(bars: DataFrame, metadata: DataFrame) -> DataFrame:
    """Aggregate monthly turnover by sector and market cap bucket, with sector subtotals and market totals.

    Bars are pre-aggregated to one row per symbol and month to avoid a distinct count.
    """
    monthly_turnover = bars.groupBy(
        "symbol", truncate_to_month("trade_date").alias("month")
    ).agg(F.expr("count(*) AS n_bars"), F.expr("sum(close * volume) AS turnover"))
    group_cols = ["month", "sector", "market_cap_bucket"]
    totals = (
        with_sector(monthly_turnover, metadata)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            F.expr(
                "CASE WHEN grouping(sector) = 1 THEN 'market' WHEN grouping(market_cap_bucket) = 1 THEN 'sector'"
                " ELSE 'bucket' END AS level"
            ),
            F.expr("count(*) AS n_symbols"),
            F.expr("sum(n_bars) AS n_bars"),
            F.expr("sum(turnover) AS turnover"),
        )
    )
    share_expr = (
        "turnover / sum(turnover) OVER (PARTITION BY month, level) AS turnover_share"
    )
    return totals.selectExpr(
        "month", "level", *group_cols[1:], "n_symbols", "n_bars", "turnover", share_expr
    )


def compute_sector_indices(
    bars: DataFrame, metadata: DataFrame, base: float = 100.0
) -> DataFrame:
    """Compound each sector's equal-weight daily return into an index, with its ratio to the running peak."""
    daily_returns = (
        with_sector(bar_returns(bars), metadata)
        .groupBy("sector", "trade_date")
        .agg(F.expr("count(*) AS n_symbols"), F.expr("avg(bar_return) AS mean_return"))
    )
    levels = daily_returns.withColumn(
        "index_level",
        base * F.product(1 + F.col("mean_return")).over(expanding_window("sector")),
    )
    running_peak = F.greatest(
        F.lit(base), F.max("index_level").over(expanding_window("sector"))
    )
    return levels.withColumn("peak_ratio", F.col("index_level") / running_peak)


def compute_quarterly_correlations(
    sector_returns: DataFrame, min_days: int = 10
) -> DataFrame:
    """Compute the quarterly correlation of daily returns for each pair of non-null sectors.

    The self-join runs on data aggregated to one row per date and sector, so its cost depends on
    the number of sectors rather than the number of symbols.
    """
    valid_returns = sector_returns.where(
        "sector IS NOT NULL AND sector_return IS NOT NULL"
    )
    returns_a = valid_returns.selectExpr(
        "trade_date", "sector AS sector_a", "sector_return AS a"
    )
    returns_b = valid_returns.selectExpr(
        "trade_date", "sector AS sector_b", "sector_return AS b"
    )
    # Computed explicitly because the built-in corr raises on a constant series.
    pearson_expr = "try_divide(covar_samp(a, b), stddev_samp(a) * stddev_samp(b))"
    return (
        returns_a.join(returns_b, "trade_date")
        .where("sector_a < sector_b")
        .groupBy(
            F.trunc("trade_date", "quarter").alias("quarter"), "sector_a", "sector_b"
        )
        .agg(
            F.expr("count(*) AS n_days"),
            F.expr(
                f"IF(min(a) < max(a) AND min(b) < max(b), {pearson_expr}, NULL) AS correlation"
            ),
            F.expr("covar_samp(a, b) AS covariance"),
        )
        .where(F.col("n_days") >= min_days)
    )


def compute_relative_strength(bars: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute each bar's 20-bar momentum, with the median and its percentile rank within its sector and date.

    Stale prices can leave much of a sector tied. Adding symbol to the sort key avoids the resulting skew, and
    a separate aggregation finds the rank that tied rows share.
    """
    momentum = bars.select(
        "symbol",
        "trade_date",
        percent_change(F.col("close"), lag_by_symbol("close", LOOKBACK_ROWS)).alias(
            "roc_20d"
        ),
    ).where("roc_20d IS NOT NULL")
    group_cols = ["trade_date", "sector"]
    ranked = with_position(
        with_sector(momentum, metadata).drop("market_cap_bucket"),
        group_cols,
        ["roc_20d", "symbol"],
    )
    medians = (
        ranked.where(is_median_row())
        .groupBy(*group_cols)
        .agg(F.expr("avg(roc_20d) AS sector_median"))
    )
    tie_groups = ranked.groupBy(*group_cols, "roc_20d").agg(
        F.expr("min(position) AS tied_at"), F.expr("count(*) AS n_tied")
    )
    ranked_with_ties = join_null_safe(
        ranked,
        broadcast_if_small(tie_groups.where("n_tied > 1")),
        [*group_cols, "roc_20d"],
        "left",
    )
    n_peers_below = F.coalesce("tied_at", "position") - 1
    return join_null_safe(
        ranked_with_ties, broadcast_if_small(medians), group_cols
    ).select(
        "symbol",
        *group_cols,
        "roc_20d",
        F.col("group_size").alias("n_peers"),
        "sector_median",
        (n_peers_below / F.expr("greatest(group_size - 1, 1)")).alias("strength"),
    )
