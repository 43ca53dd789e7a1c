"""DuckDB CTEs for the lake layers, shared by the reference SQL that the queries are tested against."""

WITH_LAYERS = r"""
WITH landings AS (
    SELECT DISTINCT *, CAST(ingested_at AS TIMESTAMP) AS landed_at FROM raw_bars
), current_rows AS (
    SELECT *, coalesce(CAST(bar_ts AS DATE) = run_date AND close > 0 AND high >= low AND volume IS NOT NULL,
                       false) AS clean
    FROM landings
    QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY symbol, run_date)
), issues AS (
    SELECT run_date, symbol, 'null_ohlcv' AS rule, 5 - list_count([open, high, low, close, volume]) AS n
    FROM current_rows WHERE n > 0
    UNION ALL SELECT run_date, symbol, 'high_below_low', 1 FROM current_rows WHERE high < low
    UNION ALL SELECT run_date, symbol, 'non_positive_close', 1 FROM current_rows WHERE close <= 0
), processed AS (
    SELECT t.symbol, t.run_date AS trade_date, t.open, t.high, t.low, t.close, t.volume,
           y.close AS prev_close,
           (t.close - y.close) / y.close AS daily_return,
           (t.high + t.low + t.close) / 3 AS vwap,
           t.close * t.volume AS dollar_volume,
           (t.high - t.low) / nullif(t.open, 0) * 100 AS intraday_range_pct,
           (t.open - y.close) / y.close * 100 AS gap_pct,
           t.close >= t.open AS is_green,
           t.ingested_at
    FROM current_rows t
    LEFT JOIN current_rows y ON y.clean AND y.symbol = t.symbol AND y.run_date = t.run_date - 1
    WHERE t.clean
), staged AS (
    SELECT * REPLACE (CAST(ingested_at AS TIMESTAMP) AS ingested_at)
             RENAME (open AS open_price, high AS high_price, low AS low_price, close AS close_price)
    FROM processed WHERE volume > 0
), recent_bars AS (
    SELECT * EXCLUDE (prev_close, ingested_at),
           list_reverse(list(daily_return) OVER w) AS r,
           list_reverse(list(close_price) OVER w) AS c,
           list_reverse(list(volume) OVER w) AS v
    FROM staged WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS 20 PRECEDING)
), rolling_mart AS (
    SELECT * EXCLUDE (r, c, v),
           list_avg(r[:5]) AS return_5d_avg,
           list_avg(r[:20]) AS return_20d_avg,
           list_stddev_samp(r[:10]) AS vol_10d,
           list_stddev_samp(r[:20]) AS vol_20d,
           list_avg(v[:20]) AS avg_volume_20d,
           v[1] / list_avg(v[2:]) AS volume_ratio_20d,
           (c[1] - c[6]) / c[6] * 100 AS roc_5d,
           (c[1] - c[21]) / c[21] * 100 AS roc_20d,
           (c[1] - list_max(c[:20])) / list_max(c[:20]) * 100 AS drawdown_from_20d_high,
           (return_20d_avg - 5e-2 / 252) / nullif(vol_20d, 0) * sqrt(252) AS sharpe_20d,
           if(vol_20d * sqrt(252) > 0.35, 'high_vol', if(vol_20d * sqrt(252) > 0.18, 'medium_vol', 'low_vol'))
               AS vol_regime,
           if(roc_20d > 5, 'uptrend', if(roc_20d < -5, 'downtrend', 'sideways')) AS trend_label
    FROM recent_bars
), sector_days AS (
    SELECT trade_date, sector, count(DISTINCT symbol) AS num_stocks,
           avg(daily_return) AS sector_return, stddev_samp(daily_return) AS sector_vol,
           sum(dollar_volume) AS sector_dollar_volume,
           count(*) FILTER (daily_return > 0) AS gainers, count(*) FILTER (daily_return < 0) AS losers,
           max(daily_return) AS best_stock_return, min(daily_return) AS worst_stock_return
    FROM staged LEFT JOIN symbol_metadata USING (symbol) GROUP BY ALL
), sector_mart AS (
    SELECT *,
           avg(sector_return) OVER (PARTITION BY sector ORDER BY trade_date ROWS 4 PRECEDING)
               AS sector_return_5d_avg,
           CAST(round(CAST(CAST(gainers / num_stocks * 100 AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE)
               AS breadth_pct,
           rank() OVER (PARTITION BY trade_date ORDER BY sector_return DESC NULLS LAST) AS daily_rank
    FROM sector_days
), bars AS (
    SELECT symbol, run_date AS trade_date, open, high, low, close, volume,
           CAST(date_trunc('month', run_date) AS DATE) AS month,
           lag(run_date) OVER w AS prev_date, lag(close) OVER w AS prev_close,
           close / prev_close - 1 AS bar_return
    FROM current_rows WHERE clean AND volume > 0
    WINDOW w AS (PARTITION BY symbol ORDER BY run_date)
), bar_returns AS (
    SELECT * FROM bars WHERE bar_return IS NOT NULL
), sectors AS (
    SELECT symbol, min(sector) AS sector, min(market_cap_bucket) AS market_cap_bucket
    FROM symbol_metadata GROUP BY ALL
), members AS (
    SELECT DISTINCT list_id, trim(entry, E' \t\r\n') AS symbol
    FROM (SELECT list_id, unnest(string_split(symbols, ',')) AS entry FROM watchlists) WHERE symbol <> ''
), price_actions AS (
    SELECT DISTINCT symbol, ex_date, kind, price_factor FROM corporate_actions
    WHERE kind IN ('split', 'dividend') AND ex_date IS NOT NULL AND price_factor > 0
), trading_days AS (
    SELECT CAST(range AS DATE) AS day FROM range(DATE '2000-01-01', DATE '2050-01-01', INTERVAL 1 DAY)
    WHERE isodow(range) <= 5 AND CAST(range AS DATE) NOT IN (SELECT holiday_date FROM market_holidays)
), last_runs AS (
    SELECT * FROM job_runs
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY started_at DESC, run_id DESC) = 1
), split_files AS (
    SELECT *, [line FOR line IN regexp_split_to_array(body, '\r?\n') IF trim(line, ' ') <> ''] AS lines
    FROM (SELECT DISTINCT * FROM vendor_files)
), files AS (
    SELECT *, list_unique(names) = len(names) AND list_contains(names, 'trade_date') AS readable
    FROM (SELECT *, [regexp_replace(replace(lower(trim(name, ' ')), ' ', '_'), '^date$', 'trade_date')
                     FOR name IN string_split(lines[1], ',')] AS names FROM split_files)
), file_cells AS (
    SELECT *, [trim(string_split(lines[line_no + 1], ',')[list_position(names, name)], ' ')
               FOR name IN ['trade_date', 'open', 'high', 'low', 'close', 'volume']] AS cell
    FROM (SELECT *, unnest(range(1, len(lines))) AS line_no FROM files WHERE readable)
), file_prices AS (
    SELECT *, [try_cast(regexp_extract(text, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) FOR text IN cell] AS price
    FROM file_cells
), parsed AS (
    SELECT file_id, CAST(line_no AS INTEGER) AS line_no, if(suffix(ticker, '.NS'), ticker[:-4], NULL) AS symbol,
           run_date, try_cast(regexp_extract(cell[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS trade_date,
           price[2] AS open, price[3] AS high, price[4] AS low, price[5] AS close,
           try_cast(regexp_extract(cell[6], '^-?[0-9]+$') AS BIGINT) AS volume, fetched_at, source
    FROM file_prices
), landed AS (
    SELECT symbol, run_date, open, high, low, close, volume, file_id, fetched_at AS ingested_at, source
    FROM parsed WHERE trade_date = run_date AND symbol IN (SELECT symbol FROM members)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, run_date ORDER BY fetched_at DESC, file_id DESC, line_no DESC) = 1
)"""


def with_layers_over(raw_sql: str) -> str:
    """Return ``WITH_LAYERS`` reading from the subquery ``raw_sql`` instead of ``raw_bars``."""
    return WITH_LAYERS.replace("FROM raw_bars", f"FROM ({raw_sql})")


def with_layers_across_gaps() -> str:
    """Return ``WITH_LAYERS`` with ``prev_close`` from an as-of join to the previous clean bar, regardless of age."""
    return WITH_LAYERS.replace(
        "LEFT JOIN current_rows y ON y.clean AND y.symbol = t.symbol AND y.run_date = t.run_date - 1",
        "ASOF LEFT JOIN (FROM current_rows WHERE clean) y ON y.symbol = t.symbol AND y.run_date < t.run_date",
    )


def with_marts_over(warehouse_sql: str) -> str:
    """Return ``WITH_LAYERS`` with staging and the marts built from the subquery ``warehouse_sql``."""
    return WITH_LAYERS.replace(
        "FROM processed WHERE volume > 0", f"FROM ({warehouse_sql}) WHERE volume > 0"
    )


def raw_rows_after_landing(condition: str) -> str:
    """Return SQL for the raw layer after upserting the vendor bars that match ``condition``."""
    return f"""{WITH_LAYERS}, chosen AS (SELECT * FROM landed WHERE {condition})
SELECT * FROM raw_bars ANTI JOIN chosen USING (symbol, run_date)
UNION ALL
SELECT symbol, run_date, run_date, open, high, low, close, volume, CAST(ingested_at AS VARCHAR), source FROM chosen
"""


def with_repaired_bars(condition: str) -> str:
    """Extend ``WITH_LAYERS`` with a ``mended`` CTE of the clean bars that match ``condition``.

    The CTE corrects decimal-shift errors in the close price and adds ``adj_close``.
    """
    return f"""{WITH_LAYERS}, factored AS (
    SELECT b.symbol, run_date AS trade_date, open, high, low, close, volume,
           coalesce(product(price_factor), 1) AS factor
    FROM current_rows b LEFT JOIN price_actions a ON a.symbol = b.symbol AND ex_date > run_date
    WHERE clean AND {condition} GROUP BY ALL
), steps AS (
    SELECT *, close * factor / lag(close * factor) OVER w AS step, pow(10, round(log10(step))) AS tens,
           lead(close * factor) OVER w / lag(close * factor) OVER w AS across
    FROM factored WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
), mended AS (
    SELECT symbol, trade_date, open, high, low, volume, factor,
           (tens <> 1 AND step / tens BETWEEN 0.75 AND 1.25 AND across BETWEEN 0.75 AND 1.25) IS TRUE AS is_repaired,
           close / if(is_repaired, tens, 1) AS price, price * factor AS adj_close
    FROM steps
)"""
