"""Queries for vendor file ingestion and raw layer validation."""

from pyspark.sql import DataFrame, SparkSession

from barlake.audits.vendor import (
    get_failure_reasons,
    count_fetch_outcomes,
    summarise_header_layouts,
)
from barlake.functions.bars import landing_time
from barlake.operators.calendar import calendar
from barlake.operators.landings import BAR_KEY
from barlake.operators.vendor import parse_files
from barlake.operators.watchlists import watched
from barlake.plans.ingest import import_current_rows, ingest, validate
from barlake.queries.shared_sql import WITH_LAYERS
from barlake.schemas import QUOTE
from barlake.sources.lake import Lake
from barlake.sources.tables import Tables


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily calendar for the holiday table's years, with a trading-day flag and adjacent trading days."""
    return calendar(Tables(spark, data_dir).market_holidays)


TRADING_CALENDAR_SQL = """
WITH years AS (
    SELECT make_date(year(min(holiday_date)), 1, 1) AS a, make_date(year(max(holiday_date)), 12, 31) AS b
    FROM market_holidays
), days AS (
    SELECT calendar_date, isodow(calendar_date) > 5 AS is_weekend,
           calendar_date IN (SELECT holiday_date FROM market_holidays) AS is_holiday
    FROM (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM years)
), open_days AS (
    SELECT calendar_date AS day FROM days WHERE NOT is_weekend AND NOT is_holiday
)
SELECT *, NOT is_weekend AND NOT is_holiday AS is_trading_day,
       (SELECT max(day) FROM open_days WHERE day < calendar_date) AS previous_trading_day,
       (SELECT min(day) FROM open_days WHERE day > calendar_date) AS next_trading_day,
       (SELECT count(*) FROM open_days WHERE day <= calendar_date) AS trading_day_no
FROM days
"""


def watched_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct watchlist symbols and their vendor tickers."""
    return watched(Tables(spark, data_dir).watchlists)


WATCHED_SYMBOLS_SQL = f"""{WITH_LAYERS}
SELECT symbol, symbol || '.NS' AS ticker, count(*) AS n_lists FROM members GROUP BY ALL
"""


def parse_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate vendor files and parse each data line into a typed row, regardless of column layout."""
    parsed_rows = parse_files(Tables(spark, data_dir).vendor_files.distinct())
    return parsed_rows.select(
        "file_id", "line_no", *BAR_KEY, "trade_date", *QUOTE.names
    )


PARSE_VENDOR_FILES_SQL = (
    f"{WITH_LAYERS} SELECT * EXCLUDE (fetched_at, source) FROM parsed"
)


def vendor_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vendor files per date, feed and fetch outcome (failed, unreadable, empty, wrong date or ok)."""
    return count_fetch_outcomes(Tables(spark, data_dir).vendor_files)


_WITH_OUTCOMES = f"""{WITH_LAYERS}, outcomes AS (
    SELECT *, CASE WHEN lines[1] IS NULL THEN 'failed' WHEN NOT readable THEN 'unreadable'
                   WHEN len(lines) = 1 THEN 'empty'
                   WHEN file_id IN (SELECT file_id FROM parsed WHERE trade_date = run_date) THEN 'ok'
                   ELSE 'wrong_date' END AS outcome
    FROM files
)"""

VENDOR_FETCH_OUTCOMES_SQL = f"""{_WITH_OUTCOMES}
SELECT run_date, source, outcome, count(*) AS n_files, count(DISTINCT ticker) AS n_tickers
FROM outcomes GROUP BY ALL
"""


def ingest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List watchlist symbols with no ingested bar per fetched date, with the reason, for retry or escalation."""
    tables = Tables(spark, data_dir)
    return get_failure_reasons(tables.vendor_files, watched(tables.watchlists))


INGEST_FAILURES_SQL = f"""{_WITH_OUTCOMES}, expected AS (
    SELECT run_date, unnest((SELECT list(DISTINCT symbol) FROM members)) AS symbol
    FROM (SELECT DISTINCT run_date FROM vendor_files)
), failed AS (
    SELECT *, symbol || '.NS' AS ticker FROM expected ANTI JOIN landed USING (symbol, run_date)
)
SELECT run_date, symbol,
       coalesce(arg_max(outcome, list_position(['failed', 'unreadable', 'empty', 'wrong_date'], outcome)),
                'not_fetched') AS reason,
       count(file_id) AS n_fetches
FROM failed LEFT JOIN outcomes USING (run_date, ticker) GROUP BY ALL
"""


def vendor_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each feed's column layouts, with missing columns and name collisions."""
    return summarise_header_layouts(Tables(spark, data_dir).vendor_files)


VENDOR_HEADER_LAYOUTS_SQL = f"""{WITH_LAYERS}
SELECT source, array_to_string(names, ',') AS layout, n_files, first_seen, last_seen,
       array_to_string([name FOR name IN ['trade_date', 'open', 'high', 'low', 'close', 'volume']
                        IF NOT list_contains(names, name)], ',') AS missing_columns,
       list_unique(names) < len(names) AS has_collision
FROM (SELECT source, names, count(*) AS n_files, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
      FROM files WHERE names IS NOT NULL GROUP BY ALL)
"""


def _read_stored_bars(lake: Lake) -> DataFrame:
    return lake.raw.read().select(
        *BAR_KEY, *QUOTE.names, landing_time().alias("ingested_at"), "source"
    )


def land_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered dates into an empty raw layer and return its contents."""
    tables = Tables(spark, data_dir)
    lake = Lake.scratch(spark)
    ingest(lake, tables.vendor_files, watched(tables.watchlists))
    return _read_stored_bars(lake)


LAND_VENDOR_BARS_SQL = f"{WITH_LAYERS} SELECT * EXCLUDE (file_id) FROM landed"


def upsert_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vendor bars into a raw layer seeded with the current bars and return each row with its merge action."""
    tables = Tables(spark, data_dir)
    lake = Lake.scratch(spark)
    import_current_rows(lake, tables.raw_bars)
    report = ingest(lake, tables.vendor_files, watched(tables.watchlists))
    return (
        _read_stored_bars(lake)
        .join(report.actions, BAR_KEY, "left")
        .fillna({"action": "kept"})
    )


UPSERT_RAW_LAYER_SQL = f"""{WITH_LAYERS}
SELECT landed.* EXCLUDE (file_id), if(clean IS NULL, 'inserted', 'replaced') AS action
FROM landed LEFT JOIN current_rows USING (symbol, run_date)
UNION ALL
SELECT symbol, run_date, open, high, low, close, volume, landed_at, source, 'kept'
FROM current_rows ANTI JOIN landed USING (symbol, run_date)
"""


def validate_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all current bars and return the published report of issues per date, symbol and rule."""
    lake = Lake.scratch(spark)
    validate(lake, Tables(spark, data_dir).raw_bars)
    return lake.issues.read()


VALIDATE_RAW_BARS_SQL = f"{WITH_LAYERS} SELECT * FROM issues"
