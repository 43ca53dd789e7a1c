"""Daily and monthly market-wide analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import truncate_to_month
from barlake.functions.windows import trailing_window, with_preceding_min_max
from barlake.operators.features import bar_returns, with_previous_bar
from barlake.operators.ranking import with_position
from barlake.operators.sectors import with_sector


def get_top_movers(bars: DataFrame, metadata: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Each task applies the top-N limit locally before the shuffle."""
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs("bar_return").desc(), "symbol"
    )
    top_movers = (
        bar_returns(bars)
        .where("bar_return <> 0")
        .withColumn("side", F.expr("IF(bar_return > 0, 'gainer', 'loser')"))
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= count)
    )
    return with_sector(top_movers, metadata).select(
        "trade_date", "side", "position", "symbol", "sector", "bar_return"
    )


def compute_market_breadth(bars: DataFrame, lookback_bars: int = 251) -> DataFrame:
    """Compute daily advancers, decliners, new highs and lows over the lookback, and the advance-decline line."""
    daily_counts = (
        with_preceding_min_max(with_previous_bar(bars), "close", lookback_bars)
        .groupBy("trade_date")
        .agg(
            F.expr("count(*) AS n_symbols"),
            F.expr("count_if(close > prev_close) AS advancers"),
            F.expr("count_if(close < prev_close) AS decliners"),
            F.expr("count_if(close = prev_close) AS unchanged"),
            F.expr("count_if(close > highest) AS new_highs"),
            F.expr("count_if(close < lowest) AS new_lows"),
        )
    )
    # An unpartitioned window is safe here because only one row per date remains.
    return daily_counts.withColumn(
        "ad_line", F.expr("sum(advancers - decliners) OVER (ORDER BY trade_date)")
    )


def compute_market_beta(
    bars: DataFrame, window_size: int = 60, min_returns: int = 20
) -> DataFrame:
    """Compute each symbol's rolling beta against the equal-weight market over its last ``window_size`` returns."""
    returns = bar_returns(bars)
    market_returns = returns.groupBy("trade_date").agg(
        F.expr("avg(bar_return) AS market_return")
    )
    window = trailing_window(window_size)
    betas = returns.join(F.broadcast(market_returns), "trade_date").select(
        "symbol",
        "trade_date",
        "market_return",
        F.count("*").over(window).alias("n_returns"),
        F.regr_slope("bar_return", "market_return").over(window).alias("beta"),
    )
    return betas.withColumn(
        "beta", F.when(F.col("n_returns") >= min_returns, F.col("beta"))
    )


def compute_monthly_returns(bars: DataFrame) -> DataFrame:
    """Compute each symbol's return between month-end closes, with the following month's as ``next_return``."""
    month_window = Window.partitionBy("symbol").orderBy("month")
    month_end_closes = bars.groupBy(
        "symbol", truncate_to_month("trade_date").alias("month")
    ).agg(F.expr("max_by(close, trade_date) AS close"))

    def get_close_at_offset(month_offset: int) -> Column:
        is_adjacent = F.lead("month", month_offset).over(month_window) == F.add_months(
            "month", month_offset
        )
        return F.when(is_adjacent, F.lead("close", month_offset).over(month_window))

    return month_end_closes.select(
        "symbol",
        "month",
        (F.col("close") / get_close_at_offset(-1) - 1).alias("month_return"),
        (get_close_at_offset(1) / F.col("close") - 1).alias("next_return"),
    ).where("month_return IS NOT NULL")


def compute_momentum_quintiles(bars: DataFrame) -> DataFrame:
    """Rank each month's symbols into exact return quintiles and compute each quintile's mean next-month return."""
    return (
        with_position(
            compute_monthly_returns(bars), ["month"], ["month_return", "symbol"]
        )
        .groupBy(
            "month",
            F.expr("CAST(5 * (position - 1) DIV group_size + 1 AS INT) AS quintile"),
        )
        .agg(
            F.expr("count(*) AS n_symbols"),
            F.expr("avg(month_return) AS mean_return"),
            F.expr("count(next_return) AS n_followed"),
            F.expr("avg(next_return) AS mean_next_return"),
        )
    )
