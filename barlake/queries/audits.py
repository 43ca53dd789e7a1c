"""Data quality audits for the raw layer, symbol coverage and prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.audits.coverage import (
    find_gap_ranges,
    find_missing_deliveries,
    find_session_mismatches,
    audit_metadata_coverage,
)
from barlake.audits.drift import compute_monthly_drift
from barlake.audits.landings import (
    find_duplicate_keys,
    summarise_feed_conflicts,
    summarise_landing_delays,
    reconcile_row_counts,
)
from barlake.audits.prices import (
    classify_jumps,
    find_stale_quotes,
    find_unexplained_jumps,
)
from barlake.functions.dates import truncate_to_month
from barlake.operators.landings import clean_bars, traded_bars
from barlake.operators.rolling import rolling_metrics
from barlake.operators.staging import staged_bars
from barlake.operators.watchlists import watched
from barlake.plans.compaction import compact, write_bar_versions
from barlake.queries.shared_sql import WITH_LAYERS
from barlake.sources.lake import Lake
from barlake.sources.tables import Tables


def compact_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw layer into monthly partitions of current rows and compare row counts before and after."""
    raw_bars = Tables(spark, data_dir).raw_bars
    lake = Lake.scratch(spark)
    compact(lake, raw_bars)
    month = truncate_to_month("run_date").alias("month")
    raw_counts = raw_bars.groupBy(month).agg(F.expr("count(*) AS rows_before"))
    compacted_stats = (
        lake.compacted.read()
        .groupBy(month)
        .agg(
            F.expr("count(*) AS rows_after"),
            F.expr("count(DISTINCT symbol) AS n_symbols"),
            F.expr(
                "CAST(bit_count(bit_or(shiftleft(1L, day(run_date)))) AS BIGINT) AS n_dates"
            ),
            F.expr("sum(volume) AS total_volume"),
        )
    )
    return raw_counts.join(compacted_stats, "month")


COMPACT_RAW_LAYER_SQL = f"""{WITH_LAYERS}
SELECT CAST(date_trunc('month', run_date) AS DATE) AS month, CAST(sum(n) AS BIGINT) AS rows_before,
       count(*) AS rows_after, count(DISTINCT symbol) AS n_symbols, count(DISTINCT run_date) AS n_dates,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM current_rows JOIN (SELECT symbol, run_date, count(*) AS n FROM raw_bars GROUP BY ALL) USING (symbol, run_date)
GROUP BY ALL
"""


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw and staging layers, per date and feed."""
    return reconcile_row_counts(Tables(spark, data_dir).raw_bars)


RECONCILE_LAYERS_SQL = f"""{WITH_LAYERS}, copies AS (
    SELECT symbol, run_date, ingested_at, source, count(*) AS n FROM raw_bars GROUP BY ALL
)
SELECT run_date, source, CAST(sum(n) AS BIGINT) AS landed, CAST(sum(n - 1) AS BIGINT) AS repeats,
       count(*) FILTER (clean IS NULL) AS superseded, count(*) FILTER (NOT clean) AS quarantined,
       count(*) FILTER (clean AND volume <= 0) AS no_volume, count(*) FILTER (clean AND volume > 0) AS staged
FROM copies LEFT JOIN current_rows USING (symbol, run_date, ingested_at, source) GROUP BY ALL
"""


def duplicate_bar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (symbol, run_date) keys in the raw layer, distinguishing identical from conflicting bars."""
    return find_duplicate_keys(Tables(spark, data_dir).raw_bars)


DUPLICATE_BAR_KEYS_SQL = """
SELECT symbol, run_date, count(*) AS n_rows, count(DISTINCT ingested_at) AS n_landings,
       count(DISTINCT row(open, high, low, close, volume)) AS n_variants,
       first(close ORDER BY ingested_at) AS first_close, last(close ORDER BY ingested_at) AS last_close
FROM raw_bars GROUP BY ALL HAVING count(*) > 1
"""


def feed_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess feed reliability by how often and by how much each feed's closes are overridden by another feed."""
    return summarise_feed_conflicts(Tables(spark, data_dir).raw_bars)


FEED_DISAGREEMENTS_SQL = f"""{WITH_LAYERS}, last_words AS (
    SELECT * FROM landings QUALIFY landed_at = max(landed_at) OVER (PARTITION BY symbol, run_date, source)
), compared AS (
    SELECT CAST(date_trunc('month', run_date) AS DATE) AS month, w.source, w.source <> c.source AS overruled,
           w.close IS DISTINCT FROM c.close AS differs,
           if(overruled AND w.close > 0 AND c.close > 0, abs(w.close / c.close - 1), NULL) AS gap
    FROM last_words w JOIN current_rows c USING (symbol, run_date)
)
SELECT month, source, count(*) AS n_bars, count(*) FILTER (overruled) AS n_overruled,
       count(*) FILTER (differs) AS n_different, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM compared GROUP BY ALL
"""


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every bar version with its validity interval (SCD Type 2) and return the resulting table."""
    return write_bar_versions(Lake.scratch(spark), Tables(spark, data_dir).raw_bars)


BAR_VERSION_HISTORY_SQL = f"""{WITH_LAYERS}, marked AS (
    SELECT *, row(open, high, low, close, volume) IS DISTINCT FROM lag(row(open, high, low, close, volume))
              OVER (PARTITION BY symbol, run_date ORDER BY landed_at) AS starts
    FROM landings
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol, run_date ORDER BY landed_at) AS version_no
    FROM marked
)
SELECT symbol, run_date, version_no, close, volume, min(landed_at) AS valid_from,
       lead(min(landed_at)) OVER (PARTITION BY symbol, run_date ORDER BY version_no) AS valid_to,
       count(*) AS n_landings
FROM numbered GROUP BY symbol, run_date, version_no, close, volume
"""


def landing_delay_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each symbol's ingestion delay relative to the daily schedule, with exact percentiles."""
    return summarise_landing_delays(Tables(spark, data_dir).raw_bars)


LANDING_DELAY_BY_SYMBOL_SQL = f"""{WITH_LAYERS}, delays AS (
    SELECT symbol, count(*) AS n, count(*) FILTER (CAST(landed_at AS DATE) > run_date) AS n_late,
           list_sort(list((epoch_us(landed_at) - epoch_us(run_date + TIME '13:30:00')) / 1e6)) AS delay
    FROM landings GROUP BY ALL
)
SELECT symbol, n AS n_landings, n_late, delay[(n + 1) // 2] AS median_delay,
       delay[(19 * n + 19) // 20] AS p95_delay, delay[n] AS max_delay
FROM delays
"""


def missing_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the watchlist symbols missing on each trading day, with their last delivery date."""
    tables = Tables(spark, data_dir)
    return find_missing_deliveries(
        tables.raw_bars, watched(tables.watchlists), tables.market_holidays
    )


MISSING_SYMBOLS_SQL = f"""{WITH_LAYERS}, expected AS (
    SELECT day, unnest((SELECT list(DISTINCT symbol) FROM members)) AS symbol FROM trading_days
    WHERE day BETWEEN (SELECT min(run_date) FROM raw_bars) AND (SELECT max(run_date) FROM raw_bars)
)
SELECT day AS run_date, e.symbol, c.run_date AS last_delivered
FROM expected e ASOF LEFT JOIN current_rows c ON c.symbol = e.symbol AND c.run_date <= day
WHERE c.run_date IS DISTINCT FROM day
"""


def symbol_gap_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days on which a symbol has no usable bar."""
    tables = Tables(spark, data_dir)
    return find_gap_ranges(tables.raw_bars, tables.market_holidays)


SYMBOL_GAP_SPANS_SQL = f"""{WITH_LAYERS}, steps AS (
    SELECT symbol, trade_date, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS since
    FROM bars WHERE trade_date IN (SELECT day FROM trading_days)
)
SELECT s.symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS n_days, count(c.symbol) AS n_days_landed
FROM steps s JOIN trading_days ON day > since AND day < trade_date
LEFT JOIN current_rows c ON c.symbol = s.symbol AND c.run_date = day
GROUP BY s.symbol, trade_date
"""


def calendar_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holiday calendar or delivery errors: trading days with few or no bars, and non-trading days with bars."""
    tables = Tables(spark, data_dir)
    return find_session_mismatches(traded_bars(tables.raw_bars), tables.market_holidays)


CALENDAR_MISMATCHES_SQL = f"""{WITH_LAYERS}, days AS (
    SELECT CAST(unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY)) AS DATE) AS calendar_date
    FROM bars
), counts AS (
    SELECT calendar_date, count(symbol) AS n_bars, calendar_date IN (SELECT day FROM trading_days) AS is_open,
           2 * count(symbol) >= max(count(symbol)) OVER (PARTITION BY date_trunc('month', calendar_date)) AS is_full
    FROM days LEFT JOIN bars ON trade_date = calendar_date GROUP BY calendar_date
)
SELECT calendar_date, n_bars,
       if(is_open, if(n_bars = 0, 'no_session', 'thin_session'), if(is_full, 'unlisted_session', 'stray_bars'))
           AS finding
FROM counts WHERE if(is_open, n_bars = 0 OR NOT is_full, n_bars > 0)
"""


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit symbol metadata for missing, unused, duplicate and conflicting entries, which distort the sector mart."""
    tables = Tables(spark, data_dir)
    return audit_metadata_coverage(tables.raw_bars, tables.symbol_metadata)


METADATA_COVERAGE_SQL = """
WITH counts AS (
    SELECT symbol,
           translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS spelling,
           (SELECT count(DISTINCT run_date) FROM raw_bars r WHERE r.symbol = s.symbol) AS n_days,
           (SELECT count(*) FROM symbol_metadata m WHERE m.symbol = s.symbol) AS n_entries,
           (SELECT count(DISTINCT sector) FROM symbol_metadata m WHERE m.symbol = s.symbol) AS n_sectors
    FROM (SELECT symbol FROM raw_bars UNION SELECT symbol FROM symbol_metadata) s WHERE symbol IS NOT NULL
)
SELECT symbol, n_days, n_entries, n_sectors,
       CASE WHEN n_entries = 0 THEN 'no_metadata' WHEN n_days = 0 THEN 'no_bars' WHEN n_sectors = 0 THEN 'no_sector'
            WHEN n_sectors > 1 THEN 'conflicting' WHEN n_entries > 1 THEN 'repeated' ELSE 'ok' END AS status,
       (SELECT min(o.symbol) FROM counts o WHERE c.n_entries = 0 AND o.n_entries > 0 AND o.spelling = c.spelling)
           AS near_match
FROM counts c
"""


def stale_price_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale quotes: runs of five or more consecutive bars in which a symbol's close is unchanged."""
    return find_stale_quotes(clean_bars(Tables(spark, data_dir).raw_bars))


STALE_PRICE_SPANS_SQL = f"""{WITH_LAYERS}, islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
              - row_number() OVER (PARTITION BY symbol, close ORDER BY trade_date) AS island
    FROM processed
)
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, close, count(*) AS n_bars,
       count(*) FILTER (volume > 0) AS n_traded
FROM islands GROUP BY symbol, close, island HAVING count(*) >= 5
"""


def unexplained_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price moves of more than 25% that pass validation and are not explained by a split or dividend."""
    tables = Tables(spark, data_dir)
    return find_unexplained_jumps(
        traded_bars(tables.raw_bars), tables.corporate_actions
    )


_WITH_MOVES = f"""{WITH_LAYERS}, moves AS (
    SELECT b.symbol, trade_date, prev_date, prev_close, close, coalesce(product(price_factor), 1) AS factor
    FROM bars b LEFT JOIN price_actions a ON a.symbol = b.symbol AND ex_date > prev_date AND ex_date <= trade_date
    GROUP BY ALL
)"""

UNEXPLAINED_PRICE_JUMPS_SQL = f"""{_WITH_MOVES}
SELECT *, close / (prev_close * factor) - 1 AS adjusted_return FROM moves WHERE abs(adjusted_return) > 0.25
"""


def price_jump_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unexplained jumps for triage, e.g. as decimal point errors, spikes or missing corporate actions."""
    tables = Tables(spark, data_dir)
    return classify_jumps(traded_bars(tables.raw_bars), tables.corporate_actions)


PRICE_JUMP_CAUSES_SQL = f"""{_WITH_MOVES}, ratios AS (
    SELECT *, close / (prev_close * factor) AS r, lag(r) OVER w AS r_before, lead(r) OVER w AS r_after,
           pow(10, round(log10(r))) AS tens, if(r > 1, r, 1 / r) AS size
    FROM moves WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, close, r - 1 AS adjusted_return,
       CASE WHEN r_before NOT BETWEEN 0.75 AND 1.25 AND r * r_before BETWEEN 0.75 AND 1.25 THEN 'rebound'
            WHEN r * r_after BETWEEN 0.75 AND 1.25 THEN if(r / tens BETWEEN 0.75 AND 1.25, 'decimal_slip', 'spike')
            WHEN close / prev_close BETWEEN 0.75 AND 1.25 THEN 'notice_not_followed'
            WHEN abs(size / round(size) - 1) <= 0.05 THEN 'unannounced_split' ELSE 'large_move' END AS cause,
       if(cause = 'decimal_slip', close / tens, NULL) AS suggested_close
FROM ratios WHERE abs(r - 1) > 0.25
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each month's rolling features against all earlier months, as a signal to retrain."""
    return compute_monthly_drift(
        rolling_metrics(staged_bars(Tables(spark, data_dir).raw_bars))
    )


FEATURE_DRIFT_SQL = f"""{WITH_LAYERS}, scaled AS (
    SELECT CAST(date_trunc('month', trade_date) AS DATE) AS month, (daily_return + 0.04) / 0.08 AS daily_return,
           intraday_range_pct / 8 AS intraday_range_pct, vol_20d / 0.04 AS vol_20d,
           volume_ratio_20d / 2 AS volume_ratio_20d, (roc_20d + 16) / 32 AS roc_20d,
           (drawdown_from_20d_high + 16) / 16 AS drawdown_from_20d_high, roc_20d IS NOT NULL AS is_warm
    FROM rolling_mart
), binned AS (
    SELECT month, feature, count(*) AS n_rows, 1 - count(x) / count(*) AS null_share,
           histogram(CAST(CASE WHEN x < 0 THEN -1 WHEN x >= 1 THEN 8 ELSE floor(8 * x) END AS BIGINT))
               FILTER (is_warm OR feature IN ('daily_return', 'intraday_range_pct')) AS bins
    FROM scaled UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (month, is_warm)))) GROUP BY ALL
), shares AS (
    SELECT month, feature, n_rows, null_share, coalesce(bins[bin], 0) AS n, (n + 0.5) / (total + 5) AS p,
           (sum(n) OVER w + 0.5) / (sum(total) OVER w + 5) AS q
    FROM (SELECT *, list_sum(map_values(bins)) AS total, unnest(range(-1, 9)) AS bin FROM binned)
    WINDOW w AS (PARTITION BY feature, bin ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT month, feature, n_rows, null_share, sum((p - q) * ln(p / q)) AS stability_index,
       stability_index > 0.25 AS has_shifted
FROM shares GROUP BY month, feature, n_rows, null_share
"""
