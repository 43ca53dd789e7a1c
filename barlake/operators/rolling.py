"""The per-symbol feature table: rolling returns, volatility, volume, momentum, drawdown and labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.bars import TRADING_DAYS_PER_YEAR, annualise, percent_change
from barlake.functions.windows import lag_by_symbol, preceding_window, trailing_window
from barlake.schemas import ROLLING_INPUT, ROLLING_MART

# Annual risk-free rate, annualised volatility thresholds for the regimes, and the 20-bar percent
# change threshold for a trend.
RISK_FREE_RATE = 0.05
HIGH_VOL_THRESHOLD = 0.35
MEDIUM_VOL_THRESHOLD = 0.18
TREND_THRESHOLD = 5

VOL_REGIMES = ("low_vol", "medium_vol", "high_vol")

# Volatility at or below this value indicates stale quotes.
MIN_VOLATILITY = 0.000001

# Maximum lookback of any metric, in rows.
LOOKBACK_ROWS = 20

# Calendar days that usually cover LOOKBACK_ROWS. Incremental jobs read these first and older ones if needed.
LOOKBACK_DAYS = 45


def vol_regime(daily_vol: Column) -> Column:
    """Classify a daily volatility into a regime. Null is treated as low."""
    low, medium, high = VOL_REGIMES
    annual_vol = annualise(daily_vol)
    return (
        F.when(annual_vol > HIGH_VOL_THRESHOLD, high)
        .when(annual_vol > MEDIUM_VOL_THRESHOLD, medium)
        .otherwise(low)
    )


def trend_label(pct_change: Column) -> Column:
    """Classify a percent change into a trend. Null is treated as sideways."""
    return (
        F.when(pct_change > TREND_THRESHOLD, "uptrend")
        .when(pct_change < -TREND_THRESHOLD, "downtrend")
        .otherwise("sideways")
    )


def _with_window_statistics(staged_df: DataFrame) -> DataFrame:
    """Add the rolling aggregates and lagged closes from which the remaining metrics are derived row by row."""
    window_20d = trailing_window(20)
    return staged_df.withColumns(
        {
            "return_5d_avg": F.avg("daily_return").over(trailing_window(5)),
            "return_20d_avg": F.avg("daily_return").over(window_20d),
            "vol_10d": F.stddev_samp("daily_return").over(trailing_window(10)),
            "vol_20d": F.stddev_samp("daily_return").over(window_20d),
            "avg_volume_20d": F.avg("volume").over(window_20d),
            "usual_volume": F.avg("volume").over(preceding_window(20)),
            "peak": F.max("close_price").over(window_20d),
            "close_5_ago": lag_by_symbol("close_price", 5),
            "close_20_ago": lag_by_symbol("close_price", 20),
        }
    )


def rolling_metrics(staged_df: DataFrame) -> DataFrame:
    """Compute one row of metrics per staged bar, using a single shuffle and sort.

    Windows are row-based and may be partial at the start of a history. A bar with a null return counts
    towards the window size but is excluded from the mean and standard deviation.
    """
    windowed_df = _with_window_statistics(staged_df.selectExpr(*ROLLING_INPUT.names))
    close = F.col("close_price")
    volatility = F.col("vol_20d")
    momentum = percent_change(close, F.col("close_20_ago"))
    excess_return = F.col("return_20d_avg") - RISK_FREE_RATE / TRADING_DAYS_PER_YEAR
    return windowed_df.withColumns(
        {
            "volume_ratio_20d": F.try_divide("volume", "usual_volume"),
            "roc_5d": percent_change(close, F.col("close_5_ago")),
            "roc_20d": momentum,
            "drawdown_from_20d_high": percent_change(close, F.col("peak")),
            "sharpe_20d": annualise(F.try_divide(excess_return, volatility)),
            "vol_regime": vol_regime(volatility),
            "trend_label": trend_label(momentum),
        }
    ).selectExpr(*ROLLING_MART.names)


def latest_per_symbol(df: DataFrame, n_rows: int) -> DataFrame:
    """Return the latest ``n_rows`` rows for each symbol by ``trade_date``."""
    row_number = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    )
    return df.withColumn("age", row_number).where(f"age <= {n_rows}").drop("age")


def latest_metrics(staged_df: DataFrame) -> DataFrame:
    """Return the latest ``rolling_metrics`` row for each symbol, computed from only the bars it needs."""
    return latest_per_symbol(
        rolling_metrics(latest_per_symbol(staged_df, LOOKBACK_ROWS + 1)), 1
    )
