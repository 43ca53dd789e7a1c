"""Backtests of the rolling mart's metrics. Each metric is lagged by one bar and compared with the realised return."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.bars import percent_change
from barlake.functions.windows import lag_by_symbol
from barlake.operators.rolling import LOOKBACK_ROWS, MIN_VOLATILITY, trend_label
from barlake.operators.sectors import with_sector

# One-sided standard normal quantiles (z-scores), keyed by confidence level in percent.
NORMAL_QUANTILES = {95: 1.645, 99: 2.326}

# Chi-squared critical value for one degree of freedom at the 5% significance level.
KUPIEC_CRITICAL_VALUE = 3.841


def backtest_value_at_risk(rolling: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute the breach rate of the normal value at risk from ``vol_20d``, per sector and confidence level.

    ``kupiec_ratio`` is the likelihood ratio of the observed breach rate against the expected rate, from Kupiec,
    "Techniques for Verifying the Accuracy of Risk Measurement Models" (1995). A forecast requires a full
    lookback window in which prices were not stale.
    """
    usable_vol = F.expr(
        f"IF(roc_20d IS NOT NULL AND vol_20d > {MIN_VOLATILITY}, vol_20d, NULL)"
    )
    forecasts = (
        rolling.withColumn("usable_vol", usable_vol)
        .withColumn("forecast", lag_by_symbol("usable_vol"))
        .dropna(subset=["forecast", "daily_return"])
    )
    map_entries = ", ".join(
        f"{level}, count_if(daily_return < -{z}D * forecast)"
        for level, z in NORMAL_QUANTILES.items()
    )
    breach_counts = (
        with_sector(forecasts, metadata)
        .groupBy("sector")
        .agg(
            F.expr("count(*) AS n_forecasts"), F.expr(f"map({map_entries}) AS breaches")
        )
    )

    def log_ratio_term(count_col: str, expected_percent: str) -> str:
        return f"coalesce({count_col} * ln(100 * {count_col} / ({expected_percent} * n_forecasts)), 0)"

    kupiec_ratio = f"2 * ({log_ratio_term('n_breaches', '(100 - confidence)')} + {log_ratio_term('n_within', 'confidence')})"
    return (
        breach_counts.selectExpr(
            "sector", "n_forecasts", "explode(breaches) AS (confidence, n_breaches)"
        )
        .withColumn("n_within", F.expr("n_forecasts - n_breaches"))
        .selectExpr(
            "sector",
            "confidence",
            "n_forecasts",
            "n_breaches",
            "n_breaches / n_forecasts AS breach_rate",
            f"{kupiec_ratio} AS kupiec_ratio",
        )
        .withColumn("is_rejected", F.col("kupiec_ratio") > KUPIEC_CRITICAL_VALUE)
    )


def backtest_trend_following(repaired_bars: DataFrame) -> DataFrame:
    """Compute the daily returns of an equal-weight strategy that is long uptrends and short downtrends.

    Trends and returns use the output of ``repair_closes``, so splits and decimal-point errors do not trigger trades;
    ``n_repaired`` counts the corrected errors. Positions are opened at the close that produced the signal.
    ``n_trades`` counts position changes. Transaction costs are excluded.
    """
    close = F.col("adj_close")
    trend = trend_label(
        percent_change(close, lag_by_symbol("adj_close", LOOKBACK_ROWS))
    )
    signal = F.when(trend == "uptrend", 1).when(trend == "downtrend", -1).otherwise(0)
    positions = repaired_bars.withColumns(
        {"signal": signal, "move": close / lag_by_symbol("adj_close") - 1}
    ).withColumns(
        {
            "side": lag_by_symbol("signal"),
            "side_before": F.zeroifnull(lag_by_symbol("signal", 2)),
        }
    )
    daily_results = (
        positions.where("side IS NOT NULL")
        .groupBy("trade_date")
        .agg(
            F.expr("count_if(side = 1) AS n_long"),
            F.expr("count_if(side = -1) AS n_short"),
            F.expr("count_if(side <> side_before) AS n_trades"),
            F.expr("count_if(is_repaired) AS n_repaired"),
            F.expr("avg(move) AS market_return"),
            F.expr("coalesce(avg(nullif(side, 0) * move), 0) AS strategy_return"),
        )
    )
    # An unpartitioned window is safe here because only one row per date remains.
    return daily_results.withColumn(
        "summed_return", F.expr("sum(strategy_return) OVER (ORDER BY trade_date)")
    )
