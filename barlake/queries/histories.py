"""Per-symbol time series analytics."""

from pyspark.sql import DataFrame, SparkSession

from barlake.analytics.regimes import (
    find_trend_streaks,
    compute_volume_spike_returns,
    compute_regime_transitions,
)
from barlake.analytics.symbols import (
    forward_fill_closes,
    compute_monthly_liquidity,
    resample_bars,
    compute_range_volatilities,
    compute_risk_profiles,
    compute_ewma_indicators,
)
from barlake.audits.prices import repair_closes
from barlake.operators.corporate_actions import (
    adjust_prices,
    build_company_prices,
    resolve_renames,
)
from barlake.operators.landings import clean_bars, traded_bars
from barlake.operators.rolling import rolling_metrics
from barlake.operators.staging import staged_bars
from barlake.queries.shared_sql import WITH_LAYERS, with_repaired_bars
from barlake.sources.tables import Tables


def adjusted_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust historical prices and volumes for subsequent splits and dividends."""
    tables = Tables(spark, data_dir)
    return adjust_prices(traded_bars(tables.raw_bars), tables.corporate_actions)


ADJUSTED_PRICE_HISTORY_SQL = f"""{WITH_LAYERS}, factors AS (
    SELECT b.*, coalesce(product(price_factor), 1) AS factor,
           coalesce(product(price_factor) FILTER (kind = 'split'), 1) AS splits
    FROM bars b LEFT JOIN price_actions a ON a.symbol = b.symbol AND ex_date > trade_date GROUP BY ALL
)
SELECT symbol, trade_date, factor, open * factor AS adj_open, high * factor AS adj_high,
       low * factor AS adj_low, close * factor AS adj_close, volume / splits AS adj_volume
FROM factors
"""


def resolve_symbol_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each symbol's rename chain to its current symbol and count the days of combined history."""
    tables = Tables(spark, data_dir)
    return resolve_renames(tables.raw_bars, tables.corporate_actions)


RESOLVE_SYMBOL_RENAMES_SQL = """
WITH RECURSIVE renames AS (
    SELECT * FROM corporate_actions WHERE kind = 'rename' AND ex_date IS NOT NULL AND new_symbol <> symbol
), successors AS (
    SELECT symbol AS name, new_symbol FROM renames
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ex_date DESC, action_id DESC) = 1
), symbols AS (
    SELECT symbol FROM raw_bars UNION SELECT symbol FROM renames UNION SELECT new_symbol FROM renames
), walk AS (
    SELECT symbol, symbol AS name, 0 AS hops FROM symbols
    UNION ALL
    SELECT symbol, new_symbol, hops + 1 FROM walk JOIN successors USING (name)
    WHERE hops < (SELECT count(*) FROM successors)
), ends AS (
    SELECT symbol, name AS final_symbol, hops FROM walk ANTI JOIN successors USING (name)
), histories AS (
    SELECT final_symbol, count(DISTINCT run_date) AS history_days
    FROM ends LEFT JOIN raw_bars USING (symbol) GROUP BY ALL
)
SELECT symbol, final_symbol, hops, history_days
FROM symbols LEFT JOIN ends USING (symbol) LEFT JOIN histories USING (final_symbol)
"""


def company_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous adjusted price history for each company under its current symbol."""
    tables = Tables(spark, data_dir)
    return build_company_prices(traded_bars(tables.raw_bars), tables.corporate_actions)


COMPANY_PRICE_HISTORY_SQL = f"""{WITH_LAYERS}, names AS ({RESOLVE_SYMBOL_RENAMES_SQL}), notices AS (
    SELECT DISTINCT coalesce(final_symbol, symbol) AS company, ex_date, kind, price_factor
    FROM price_actions LEFT JOIN names USING (symbol)
), chosen AS (
    SELECT *, coalesce(final_symbol, symbol) AS company FROM bars JOIN names USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY company, trade_date ORDER BY hops, symbol DESC) = 1
)
SELECT c.company AS symbol, trade_date, c.symbol AS listed_as, coalesce(product(price_factor), 1) AS factor,
       open * factor AS adj_open, high * factor AS adj_high, low * factor AS adj_low, close * factor AS adj_close,
       volume / coalesce(product(price_factor) FILTER (kind = 'split'), 1) AS adj_volume
FROM chosen c LEFT JOIN notices n ON n.company = c.company AND ex_date > trade_date
GROUP BY c.company, trade_date, c.symbol, open, high, low, close, volume
"""


def calendar_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each symbol's close over every trading day between its first and last bar."""
    tables = Tables(spark, data_dir)
    return forward_fill_closes(traded_bars(tables.raw_bars), tables.market_holidays)


CALENDAR_FILLED_CLOSES_SQL = f"""{WITH_LAYERS}, grid AS (
    SELECT symbol, day FROM (SELECT symbol, min(trade_date) AS a, max(trade_date) AS b FROM bars GROUP BY ALL)
    JOIN trading_days ON day BETWEEN a AND b
)
SELECT g.symbol, day AS trade_date, close, b.trade_date AS close_date, b.trade_date < day AS is_filled,
       if(b.trade_date < day, 0, volume) AS volume
FROM grid g ASOF JOIN bars b ON b.symbol = g.symbol AND b.trade_date <= day
"""


def weekly_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars with a volume-weighted price."""
    return resample_bars(traded_bars(Tables(spark, data_dir).raw_bars))


WEEKLY_MONTHLY_BARS_SQL = f"""{WITH_LAYERS}
SELECT symbol, period, CAST(date_trunc(period, trade_date) AS DATE) AS period_start,
       first(open ORDER BY trade_date) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY trade_date) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars,
       sum((high + low + close) / 3 * volume) / sum(volume) AS weighted_price
FROM (SELECT *, unnest(['week', 'month']) AS period FROM bars) GROUP BY ALL
"""


def symbol_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volatility, maximum drawdown, historical value at risk and expected shortfall."""
    return compute_risk_profiles(traded_bars(Tables(spark, data_dir).raw_bars))


SYMBOL_RISK_PROFILE_SQL = f"""{WITH_LAYERS}, marked AS (
    SELECT *, close / max(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS drawdown,
           row_number() OVER (PARTITION BY symbol ORDER BY bar_return NULLS LAST)
               <= ceil(count(bar_return) OVER (PARTITION BY symbol) / 20) AS in_tail
    FROM bars
)
SELECT symbol, count(*) AS n_bars,
       last(close ORDER BY trade_date) / first(close ORDER BY trade_date) - 1 AS total_return,
       stddev_samp(bar_return) * sqrt(252) AS annual_vol, min(drawdown) AS max_drawdown,
       first(trade_date ORDER BY drawdown, trade_date) AS trough_date,
       max(bar_return) FILTER (in_tail) AS value_at_risk, avg(bar_return) FILTER (in_tail) AS expected_shortfall
FROM marked GROUP BY ALL
"""


def range_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute high-low range volatility, which needs no previous close, and the average true range."""
    tables = Tables(spark, data_dir)
    return compute_range_volatilities(
        repair_closes(traded_bars(tables.raw_bars), tables.corporate_actions)
    )


RANGE_VOLATILITY_SQL = f"""{with_repaired_bars("volume > 0")}, logs AS (
    SELECT *, ln(if(low > 0, high / low, NULL)) AS span,
           lag(adj_close) OVER (PARTITION BY symbol ORDER BY trade_date) / factor AS prev_close,
           greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS true_range,
           ln(if(low > 0 AND least(open, price) >= low AND greatest(open, price) <= high, price / open, NULL)) AS body
    FROM mended
)
SELECT symbol, trade_date,
       avg(true_range * factor) FILTER (NOT is_repaired) OVER (w ROWS 13 PRECEDING) / factor AS atr_14,
       sqrt(avg(span * span) OVER (w ROWS 19 PRECEDING) / ln(16)) AS parkinson_20d,
       sqrt(avg(span * span / 2 - (ln(4) - 1) * body * body) OVER (w ROWS 19 PRECEDING)) AS garman_klass_20d
FROM logs WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
"""


def symbol_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly zero-volume bar counts, median turnover and price impact to screen out illiquid symbols."""
    tables = Tables(spark, data_dir)
    return compute_monthly_liquidity(
        repair_closes(clean_bars(tables.raw_bars), tables.corporate_actions)
    )


SYMBOL_LIQUIDITY_SQL = f"""{with_repaired_bars("true")}, moves AS (
    SELECT *, price * volume AS turnover, price = lag(price) OVER w AS same, adj_close / lag(adj_close) OVER w AS ratio
    FROM mended WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month, count(*) AS n_bars,
       count(*) FILTER (volume <= 0) AS n_idle, count(*) FILTER (same) AS n_unchanged,
       median(turnover) FILTER (volume > 0) AS median_turnover,
       1e6 * avg(abs(ratio - 1) / turnover) FILTER (volume > 0) AS price_impact
FROM moves GROUP BY ALL
"""


def smoothed_trend_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, EWMA volatility and the relative strength index for each bar."""
    return compute_ewma_indicators(traded_bars(Tables(spark, data_dir).raw_bars))


SMOOTHED_TREND_AND_VOLATILITY_SQL = f"""{WITH_LAYERS}, pasts AS (
    SELECT symbol, trade_date, list(close) OVER w AS closes,
           list(bar_return * bar_return) FILTER (prev_close > 0) OVER w AS squares,
           list(greatest(close - prev_close, 0)) FILTER (prev_close > 0) OVER w AS gains,
           list(greatest(prev_close - close, 0)) FILTER (prev_close > 0) OVER w AS losses
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), levels AS (
    SELECT symbol, trade_date,
           list_reduce(closes, lambda s, x: s + 2 / 13 * (x - s)) AS ema_12,
           list_reduce(closes, lambda s, x: s + 2 / 27 * (x - s)) AS ema_26,
           sqrt(list_reduce(squares, lambda s, x: s + 0.06 * (x - s))) AS ewma_vol,
           list_reduce(gains, lambda s, x: s + 1 / 14 * (x - s)) AS up,
           list_reduce(losses, lambda s, x: s + 1 / 14 * (x - s)) AS down
    FROM pasts
)
SELECT * EXCLUDE (up, down), 100 * up / nullif(up + down, 0) AS rsi_14 FROM levels
"""


def trend_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each symbol's history into uptrend, downtrend and sideways streaks."""
    return find_trend_streaks(
        rolling_metrics(staged_bars(Tables(spark, data_dir).raw_bars))
    )


TREND_SPELLS_SQL = f"""{WITH_LAYERS}, islands AS (
    SELECT *, max(trade_date) OVER (PARTITION BY symbol) AS newest,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
           - row_number() OVER (PARTITION BY symbol, trend_label ORDER BY trade_date) AS island
    FROM rolling_mart
)
SELECT symbol, min(trade_date) AS start_date, max(trade_date) AS end_date, trend_label, count(*) AS n_bars,
       last(close_price ORDER BY trade_date) / first(close_price ORDER BY trade_date) - 1 AS spell_return,
       max(trade_date) = newest AS is_latest
FROM islands GROUP BY symbol, trend_label, island, newest
"""


def volume_spike_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise five-bar forward returns after volume spikes (at least 3x average), by volatility regime and trend."""
    return compute_volume_spike_returns(
        rolling_metrics(staged_bars(Tables(spark, data_dir).raw_bars))
    )


VOLUME_SPIKE_OUTCOMES_SQL = f"""{WITH_LAYERS}, followed AS (
    SELECT *, lead(close_price, 5) OVER (PARTITION BY symbol ORDER BY trade_date) / close_price - 1 AS outcome
    FROM rolling_mart
)
SELECT vol_regime, trend_label, count(*) AS n_spikes, count(DISTINCT symbol) AS n_symbols,
       avg(outcome) AS mean_outcome, median(outcome) AS median_outcome, avg(if(outcome > 0, 1, 0)) AS share_up
FROM followed WHERE volume_ratio_20d >= 3 AND outcome IS NOT NULL GROUP BY ALL
"""


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility regime transition counts and probabilities per sector."""
    tables = Tables(spark, data_dir)
    return compute_regime_transitions(
        rolling_metrics(staged_bars(tables.raw_bars)), tables.symbol_metadata
    )


REGIME_TRANSITIONS_SQL = f"""{WITH_LAYERS}, steps AS (
    SELECT symbol, lag(vol_regime) OVER w AS from_regime, vol_regime AS to_regime FROM rolling_mart
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date) QUALIFY vol_20d + lag(vol_20d) OVER w IS NOT NULL
)
SELECT sector, from_regime, to_regime, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY sector, from_regime) AS probability
FROM steps LEFT JOIN sectors USING (symbol) GROUP BY sector, from_regime, to_regime
"""
