"""Per-symbol time series analytics: forward filling, resampling, smoothing and summary statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.bars import annualise
from barlake.functions.dates import explode_date_range, truncate_to_month
from barlake.functions.windows import (
    lag_by_symbol,
    lead_by_symbol,
    expanding_window,
    trailing_window,
)
from barlake.operators.calendar import filter_trading_days
from barlake.operators.features import with_bar_return
from barlake.operators.series import map_series, to_padded_matrix, series_by_symbol

# Exponential smoothing factors (alpha): the weight given to the latest value.
EMA_WEIGHTS = {"ema_12": 2 / 13, "ema_26": 2 / 27}
VARIANCE_WEIGHT = 0.06
RSI_WEIGHT = 1 / 14


def forward_fill_closes(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Forward-fill closes over missing trading days between each symbol's first and last bar."""
    date_ranges = bars.withColumn(
        "last_day", F.coalesce(lead_by_symbol("trade_date") - 1, "trade_date")
    )
    daily_closes = date_ranges.select(
        "symbol",
        "close",
        "volume",
        F.col("trade_date").alias("close_date"),
        explode_date_range(F.col("trade_date"), F.col("last_day")).alias("day"),
    )
    return filter_trading_days(daily_closes, holidays, "day").selectExpr(
        "symbol",
        "day AS trade_date",
        "close",
        "close_date",
        "close_date < day AS is_filled",
        "IF(close_date < day, 0, volume) AS volume",
    )


def resample_bars(
    bars: DataFrame, periods: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to ``week``, ``month``, ``quarter`` or ``year`` bars with a volume-weighted price."""
    period_starts = (
        F.expr(
            f"struct('{name}' AS period, trunc(trade_date, '{name}') AS period_start)"
        )
        for name in periods
    )
    return (
        bars.select("*", F.inline(F.array(*period_starts)))
        .groupBy("symbol", "period", "period_start")
        .agg(
            F.expr("min_by(open, trade_date) AS open"),
            F.expr("max(high) AS high"),
            F.expr("min(low) AS low"),
            F.expr("max_by(close, trade_date) AS close"),
            F.expr("sum(volume) AS volume"),
            F.expr("count(*) AS n_bars"),
            F.expr(
                "sum((high + low + close) / 3 * volume) / sum(volume) AS weighted_price"
            ),
        )
    )


def compute_risk_profiles(bars: DataFrame, tail_percent: int = 5) -> DataFrame:
    """Compute each symbol's total return, volatility, maximum drawdown, value at risk and expected shortfall."""
    drawdowns = with_bar_return(bars).withColumn(
        "drawdown", F.col("close") / F.max("close").over(expanding_window()) - 1
    )
    symbol_stats = drawdowns.groupBy("symbol").agg(
        F.expr("count(*) AS n_bars"),
        F.expr(
            "max_by(close, trade_date) / min_by(close, trade_date) - 1 AS total_return"
        ),
        annualise(F.stddev_samp("bar_return")).alias("annual_vol"),
        F.expr("min(struct(drawdown, trade_date)) AS trough"),
        F.expr("sort_array(collect_list(bar_return)) AS returns"),
    )
    tail_returns = F.expr(
        f"slice(returns, 1, CAST((array_size(returns) * {tail_percent} + 99) DIV 100 AS INT))"
    )
    return symbol_stats.withColumn("tail", tail_returns).selectExpr(
        "symbol",
        "n_bars",
        "total_return",
        "annual_vol",
        "trough.drawdown AS max_drawdown",
        "trough.trade_date AS trough_date",
        "array_max(tail) AS value_at_risk",
        "try_divide(aggregate(tail, 0D, (total, loss) -> total + loss), array_size(tail)) AS expected_shortfall",
    )


def compute_range_volatilities(repaired_bars: DataFrame) -> DataFrame:
    """Compute range-based daily volatility over the last 20 bars and the average true range over the last 14.

    The Parkinson (1980) and Garman-Klass (1980) estimators use only prices within a bar, so weekend gaps and
    splits do not affect them. A bar with inconsistent prices counts towards the window size but not the average.

    True range depends on the previous close, so the input comes from ``repair_closes``. Splits therefore do not
    inflate the range, repaired bars are skipped, and ``atr_14`` is expressed in each day's unadjusted prices.
    """
    squared_log_range = "IF(low > 0, pow(ln(high / low), 2), NULL)"
    is_consistent = (
        "low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high"
    )
    terms = repaired_bars.withColumns(
        {"factor": F.expr("adj_close / close"), "before": lag_by_symbol("adj_close")}
    ).selectExpr(
        "symbol",
        "trade_date",
        "factor",
        "IF(is_repaired, NULL, greatest(high * factor, before) - least(low * factor, before)) AS true_range",
        f"{squared_log_range} / (4 * ln(2)) AS parkinson",
        f"IF({is_consistent}, {squared_log_range} / 2 - (2 * ln(2) - 1) * pow(ln(close / open), 2), NULL) AS garman_klass",
    )
    estimates = (
        F.sqrt(F.avg(name).over(trailing_window(20))).alias(f"{name}_20d")
        for name in ("parkinson", "garman_klass")
    )
    avg_true_range = F.avg("true_range").over(trailing_window(14)) / F.col("factor")
    return terms.select(
        "symbol", "trade_date", avg_true_range.alias("atr_14"), *estimates
    )


def compute_monthly_liquidity(repaired_bars: DataFrame) -> DataFrame:
    """Compute monthly liquidity metrics per symbol: bars without volume, median turnover and price impact.

    ``price_impact`` is the Amihud (2002) illiquidity measure: the mean absolute return per million of turnover. The
    input comes from ``repair_closes``, so splits and decimal-point errors do not count as price impact.
    """
    return (
        repaired_bars.withColumns(
            {
                "bar_return": F.col("adj_close") / lag_by_symbol("adj_close") - 1,
                "before": lag_by_symbol("close"),
            }
        )
        .withColumn("turnover", F.expr("IF(volume > 0, close * volume, NULL)"))
        .groupBy("symbol", truncate_to_month("trade_date").alias("month"))
        .agg(
            F.expr("count(*) AS n_bars"),
            F.expr("count_if(turnover IS NULL) AS n_idle"),
            F.expr("count_if(close = before) AS n_unchanged"),
            F.expr("median(turnover) AS median_turnover"),
            F.expr("avg(abs(bar_return) / turnover * 1e6) AS price_impact"),
        )
    )


def compute_ewma_indicators(bars: DataFrame) -> DataFrame:
    """Compute exponential moving averages, EWMA volatility and RSI over each symbol's full history."""
    schema = "symbol string, trade_date date, ema_12 double, ema_26 double, ewma_vol double, rsi_14 double"
    return map_series(series_by_symbol(bars, "close"), _smooth_batches, schema)


def _compute_ewma(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the EWMA of each row, seeded with its first value. Each time step is vectorised across rows."""
    smoothed = values.T.copy()
    for step in range(1, len(smoothed)):
        smoothed[step] = smoothed[step - 1] + alpha * (
            smoothed[step] - smoothed[step - 1]
        )
    return smoothed.T


def _smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        close, is_present = to_padded_matrix(batch["close"])
        current, previous = close[:, 1:], close[:, :-1]
        with np.errstate(divide="ignore", invalid="ignore"):
            gains, losses = (
                _compute_ewma(np.maximum(delta, 0), RSI_WEIGHT)
                for delta in (current - previous, previous - current)
            )
            change_indicators = {
                "ewma_vol": np.sqrt(
                    _compute_ewma((current / previous - 1) ** 2, VARIANCE_WEIGHT)
                ),
                "rsi_14": 100 * gains / (gains + losses),
            }
        indicators = {
            name: _compute_ewma(close, alpha) for name, alpha in EMA_WEIGHTS.items()
        }
        indicators |= {
            name: np.insert(values, 0, np.nan, axis=1)
            for name, values in change_indicators.items()
        }
        yield pa.record_batch(
            {
                "symbol": batch["symbol"].take(pc.list_parent_indices(batch["close"])),
                "trade_date": batch["trade_date"].flatten(),
                **{
                    name: pa.array(values[is_present], from_pandas=True)
                    for name, values in indicators.items()
                },
            }
        )
