"""Backtests of the mart's volatility and trend label against forward returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.analytics.backtests import backtest_trend_following, backtest_value_at_risk
from barlake.audits.prices import repair_closes
from barlake.operators.features import with_daily_features
from barlake.operators.landings import traded_bars
from barlake.operators.rolling import rolling_metrics
from barlake.operators.staging import stage_processed
from barlake.queries.shared_sql import with_repaired_bars
from barlake.sources.tables import Tables


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest value at risk based on 20-bar volatility, comparing observed and expected breach rates per sector."""
    tables = Tables(spark, data_dir)
    repaired_bars = repair_closes(
        traded_bars(tables.raw_bars), tables.corporate_actions
    )
    bars = repaired_bars.withColumns(
        {"close": F.col("adj_close"), "ingested_at": F.lit(None)}
    )
    rolling = rolling_metrics(
        stage_processed(with_daily_features(bars, across_gaps=True))
    )
    return backtest_value_at_risk(rolling, tables.symbol_metadata)


VALUE_AT_RISK_BACKTEST_SQL = f"""{with_repaired_bars("volume > 0")}, moves AS (
    SELECT *, adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS move FROM mended
), forecasts AS (
    SELECT symbol, list_stddev_samp(list(move) OVER (w ROWS 19 PRECEDING)) AS vol_20d, lead(move) OVER w AS outcome
    FROM moves WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY row_number() OVER w > 20 AND vol_20d > 1e-6 AND outcome IS NOT NULL
), rates AS (
    SELECT sector, confidence, count(*) AS n, count(*) FILTER (outcome < -z * vol_20d) AS x
    FROM (SELECT *, unnest([95, 99]) AS confidence, unnest([1.645, 2.326]) AS z FROM forecasts)
    LEFT JOIN sectors USING (symbol) GROUP BY ALL
)
SELECT sector, confidence, n AS n_forecasts, x AS n_breaches, x / n AS breach_rate,
       2 * (x * ln(greatest(x, 1) / n) + (n - x) * ln(greatest(n - x, 1) / n)
            - x * ln(1 - confidence / 100) - (n - x) * ln(confidence / 100)) AS kupiec_ratio,
       kupiec_ratio > 3.841 AS is_rejected
FROM rates
"""


def trend_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily returns of a trend-following strategy with the market, before transaction costs."""
    tables = Tables(spark, data_dir)
    return backtest_trend_following(
        repair_closes(traded_bars(tables.raw_bars), tables.corporate_actions)
    )


TREND_SIGNAL_BACKTEST_SQL = f"""{with_repaired_bars("volume > 0")}, momentum AS (
    SELECT *, (adj_close - lag(adj_close, 20) OVER w) / lag(adj_close, 20) OVER w * 100 AS roc,
           if(abs(roc) > 5, sign(roc), 0) AS side
    FROM mended WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), positions AS (
    SELECT side, side <> lag(side, 1, 0) OVER w AS traded, lead(trade_date) OVER w AS day,
           lead(adj_close) OVER w / adj_close - 1 AS outcome, lead(is_repaired) OVER w AS repaired
    FROM momentum WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), days AS (
    SELECT day AS trade_date, count(*) FILTER (side > 0) AS n_long, count(*) FILTER (side < 0) AS n_short,
           count(*) FILTER (traded) AS n_trades, count(*) FILTER (repaired) AS n_repaired,
           avg(outcome) AS market_return,
           sum(side * outcome) / greatest(n_long + n_short, 1) AS strategy_return
    FROM positions WHERE day IS NOT NULL GROUP BY day
)
SELECT *, sum(strategy_return) OVER (ORDER BY trade_date) AS summed_return FROM days
"""
