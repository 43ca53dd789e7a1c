"""Cross-sectional analytics at the market, sector and watchlist levels."""

from pyspark.sql import DataFrame, SparkSession

from barlake.analytics.factors import compute_factor_loadings
from barlake.analytics.market import (
    compute_market_breadth,
    compute_market_beta,
    compute_momentum_quintiles,
    get_top_movers,
)
from barlake.analytics.sectors import (
    compute_sector_indices,
    compute_quarterly_correlations,
    compute_relative_strength,
    compute_turnover_rollup,
)
from barlake.analytics.watchlists import (
    cluster_correlated_symbols,
    compute_daily_performance,
    compute_pair_correlations,
)
from barlake.operators.landings import traded_bars
from barlake.operators.sectors import sector_days
from barlake.operators.staging import staged_bars
from barlake.queries.shared_sql import WITH_LAYERS
from barlake.sources.tables import Tables


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers with their sectors."""
    tables = Tables(spark, data_dir)
    return get_top_movers(traded_bars(tables.raw_bars), tables.symbol_metadata)


DAILY_TOP_MOVERS_SQL = f"""{WITH_LAYERS}
SELECT trade_date, if(bar_return > 0, 'gainer', 'loser') AS side,
       CAST(row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(bar_return) DESC, symbol) AS INTEGER)
           AS position,
       symbol, sector, bar_return
FROM bars LEFT JOIN sectors USING (symbol) WHERE bar_return <> 0 QUALIFY position <= 10
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancers and decliners, the advance-decline line, and new one-year highs and lows."""
    return compute_market_breadth(traded_bars(Tables(spark, data_dir).raw_bars))


MARKET_BREADTH_SQL = f"""{WITH_LAYERS}, marked AS (
    SELECT *, max(close) OVER w AS highest, min(close) OVER w AS lowest FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 251 PRECEDING AND 1 PRECEDING)
), days AS (
    SELECT trade_date, count(*) AS n_symbols, count(*) FILTER (close > prev_close) AS advancers,
           count(*) FILTER (close < prev_close) AS decliners, count(*) FILTER (close = prev_close) AS unchanged,
           count(*) FILTER (close > highest) AS new_highs, count(*) FILTER (close < lowest) AS new_lows
    FROM marked GROUP BY ALL
)
SELECT *, CAST(sum(advancers - decliners) OVER (ORDER BY trade_date) AS BIGINT) AS ad_line FROM days
"""


def rolling_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta to the equal-weight market over a rolling window of 60 returns."""
    return compute_market_beta(traded_bars(Tables(spark, data_dir).raw_bars))


ROLLING_MARKET_BETA_SQL = f"""{WITH_LAYERS}
SELECT symbol, trade_date, market_return, count(*) OVER w AS n_returns,
       CASE WHEN count(*) OVER w >= 20 AND min(market_return) OVER w < max(market_return) OVER w
            THEN covar_samp(bar_return, market_return) OVER w / var_samp(market_return) OVER w END AS beta
FROM (SELECT *, avg(bar_return) OVER (PARTITION BY trade_date) AS market_return FROM bar_returns)
WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 59 PRECEDING)
"""


def momentum_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols into quintiles by monthly return and compute each quintile's mean return in the next month."""
    return compute_momentum_quintiles(traded_bars(Tables(spark, data_dir).raw_bars))


MOMENTUM_QUINTILE_RETURNS_SQL = f"""{WITH_LAYERS}, closes AS (
    SELECT symbol, month, last(close ORDER BY trade_date) AS close FROM bars GROUP BY ALL
), monthly AS (
    SELECT t.symbol, t.month, t.close / p.close - 1 AS r
    FROM closes t JOIN closes p ON p.symbol = t.symbol AND p.month + INTERVAL 1 MONTH = t.month
), placed AS (
    SELECT *, 5 * (row_number() OVER (PARTITION BY month ORDER BY r, symbol) - 1)
              // count(*) OVER (PARTITION BY month) + 1 AS fifth
    FROM monthly
)
SELECT p.month, CAST(fifth AS INTEGER) AS quintile, count(*) AS n_symbols, avg(p.r) AS mean_return,
       count(n.r) AS n_followed, avg(n.r) AS mean_next_return
FROM placed p LEFT JOIN monthly n ON n.symbol = p.symbol AND n.month = p.month + INTERVAL 1 MONTH GROUP BY ALL
"""


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the dominant common return factor, and the share of variance explained."""
    return compute_factor_loadings(traded_bars(Tables(spark, data_dir).raw_bars))


def sector_cap_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly turnover by sector and market-cap bucket, with sector subtotals and market totals."""
    tables = Tables(spark, data_dir)
    return compute_turnover_rollup(traded_bars(tables.raw_bars), tables.symbol_metadata)


SECTOR_CAP_ROLLUP_SQL = f"""{WITH_LAYERS}, totals AS (
    SELECT month, if(grouping(sector) = 1, 'market', if(grouping(market_cap_bucket) = 1, 'sector', 'bucket')) AS level,
           sector, market_cap_bucket, count(DISTINCT symbol) AS n_symbols, count(*) AS n_bars,
           sum(close * volume) AS turnover
    FROM bars LEFT JOIN sectors USING (symbol) GROUP BY month, ROLLUP (sector, market_cap_bucket)
)
SELECT *, turnover / max(turnover) FILTER (level = 'market') OVER (PARTITION BY month) AS turnover_share
FROM totals
"""


def sector_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-weight sector indices (base 100) and each level's ratio to its running peak."""
    tables = Tables(spark, data_dir)
    return compute_sector_indices(traded_bars(tables.raw_bars), tables.symbol_metadata)


SECTOR_INDEX_LEVELS_SQL = f"""{WITH_LAYERS}, levels AS (
    SELECT sector, trade_date, count(*) AS n_symbols, avg(bar_return) AS mean_return,
           100 * product(1 + avg(bar_return)) OVER (PARTITION BY sector ORDER BY trade_date) AS index_level
    FROM bar_returns LEFT JOIN sectors USING (symbol) GROUP BY sector, trade_date
)
SELECT *, index_level / greatest(100, max(index_level) OVER (PARTITION BY sector ORDER BY trade_date))
          AS peak_ratio
FROM levels
"""


def sector_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily sector returns per quarter."""
    tables = Tables(spark, data_dir)
    return compute_quarterly_correlations(
        sector_days(staged_bars(tables.raw_bars), tables.symbol_metadata)
    )


SECTOR_CORRELATIONS_SQL = f"""{WITH_LAYERS}
SELECT CAST(date_trunc('quarter', a.trade_date) AS DATE) AS quarter, a.sector AS sector_a, b.sector AS sector_b,
       count(*) AS n_days, nullif(corr(a.sector_return, b.sector_return), 'NaN') AS correlation,
       covar_samp(a.sector_return, b.sector_return) AS covariance
FROM sector_mart a JOIN sector_mart b ON a.trade_date = b.trade_date AND a.sector < b.sector
WHERE a.sector_return + b.sector_return IS NOT NULL GROUP BY ALL HAVING count(*) >= 10
"""


def strength_within_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each symbol's 20-bar momentum within its sector on each trade date."""
    tables = Tables(spark, data_dir)
    return compute_relative_strength(
        traded_bars(tables.raw_bars), tables.symbol_metadata
    )


STRENGTH_WITHIN_SECTOR_SQL = f"""{WITH_LAYERS}, momentum AS (
    SELECT symbol, trade_date, sector, (close - c) / c * 100 AS roc_20d
    FROM (SELECT *, lag(close, 20) OVER (PARTITION BY symbol ORDER BY trade_date) AS c FROM bars)
    LEFT JOIN sectors USING (symbol) WHERE c IS NOT NULL
)
SELECT *, count(*) OVER peers AS n_peers, median(roc_20d) OVER peers AS sector_median,
       percent_rank() OVER (peers ORDER BY roc_20d) AS strength
FROM momentum WINDOW peers AS (PARTITION BY trade_date, sector)
"""


def watchlist_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's equal-weight daily return, turnover and best-performing symbol."""
    tables = Tables(spark, data_dir)
    return compute_daily_performance(traded_bars(tables.raw_bars), tables.watchlists)


WATCHLIST_DAILY_PERFORMANCE_SQL = f"""{WITH_LAYERS}
SELECT list_id, trade_date, count(*) AS n_members, avg(bar_return) AS mean_return,
       sum(close * volume) AS turnover, first(symbol ORDER BY bar_return DESC, symbol) AS best_symbol
FROM bar_returns JOIN members USING (symbol) GROUP BY ALL
"""


def watchlist_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation for each pair of symbols that share a watchlist."""
    tables = Tables(spark, data_dir)
    return compute_pair_correlations(traded_bars(tables.raw_bars), tables.watchlists)


WATCHLIST_PAIR_CORRELATIONS_SQL = f"""{WITH_LAYERS}, together AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_lists
    FROM members a JOIN members b ON a.list_id = b.list_id AND a.symbol < b.symbol GROUP BY ALL
)
SELECT together.*, count(*) AS n_days, nullif(corr(a.bar_return, b.bar_return), 'NaN') AS correlation
FROM together JOIN bar_returns a ON a.symbol = symbol_a
JOIN bar_returns b ON b.symbol = symbol_b AND b.trade_date = a.trade_date
GROUP BY ALL HAVING count(*) >= 60
"""


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster watchlist symbols into connected components linked by return correlations of at least 0.6."""
    return cluster_correlated_symbols(watchlist_pair_correlations(spark, data_dir))


COMOVEMENT_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS ({WATCHLIST_PAIR_CORRELATIONS_SQL}), sides AS (
    SELECT symbol_a AS symbol, symbol_b AS other, correlation >= 0.6 AS linked FROM pairs
    UNION ALL SELECT symbol_b, symbol_a, correlation >= 0.6 FROM pairs
), reach AS (
    SELECT symbol, symbol AS other FROM sides
    UNION SELECT r.symbol, s.other FROM reach r JOIN sides s ON s.symbol = r.other AND s.linked
)
SELECT symbol, group_symbol, count(*) OVER (PARTITION BY group_symbol) AS group_size, n_links
FROM (SELECT symbol, min(other) AS group_symbol FROM reach GROUP BY ALL)
JOIN (SELECT symbol, count(*) FILTER (linked) AS n_links FROM sides GROUP BY ALL) USING (symbol)
"""
