"""Queries that run each streaming job by replaying a stored table in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from barlake.functions.bars import landing_time
from barlake.operators.landings import BAR_KEY
from barlake.operators.watchlists import watched
from barlake.queries.shared_sql import WITH_LAYERS
from barlake.schemas import QUOTE
from barlake.sources.lake import Lake
from barlake.sources.scratch import scratch_path
from barlake.sources.tables import Tables
from barlake.streaming.ingest import VendorLanding
from barlake.streaming.job import replay
from barlake.streaming.monitors import FeedSessionMonitor, FeedQualityMonitor
from barlake.streaming.tables import (
    RollingMetricsSnapshot,
    SectorTurnover,
    WarehouseUpsert,
)


def stream_land_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest vendor files in micro-batches and return the raw layer."""
    tables = Tables(spark, data_dir)
    job = VendorLanding(
        spark, scratch_path(spark, "stream"), watched(tables.watchlists)
    )
    raw_bars = job.catch_up(replay(tables, "vendor_files"))
    return raw_bars.select(
        *BAR_KEY, *QUOTE.names, "file_id", landing_time().alias("ingested_at")
    )


STREAM_LAND_VENDOR_FILES_SQL = f"{WITH_LAYERS} SELECT * EXCLUDE (source) FROM landed"


def stream_warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply new bars, corrections and retractions in micro-batches and return the warehouse table."""
    job = WarehouseUpsert(Lake.scratch(spark))
    return job.catch_up(replay(Tables(spark, data_dir), "raw_bars")).select(
        "symbol",
        "trade_date",
        "close",
        "volume",
        "prev_close",
        "daily_return",
        "dollar_volume",
        "ingested_at",
    )


STREAM_WAREHOUSE_UPSERT_SQL = f"""{WITH_LAYERS}
SELECT symbol, trade_date, close, volume, prev_close, daily_return, dollar_volume,
       CAST(ingested_at AS TIMESTAMP) AS ingested_at
FROM processed
"""


def stream_rolling_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each symbol's latest rolling metrics in micro-batches and return the final snapshot."""
    job = RollingMetricsSnapshot(spark, scratch_path(spark, "stream"))
    return job.catch_up(replay(Tables(spark, data_dir), "raw_bars")).select(
        "symbol",
        "trade_date",
        "close_price",
        "return_5d_avg",
        "vol_20d",
        "volume_ratio_20d",
        "roc_20d",
        "drawdown_from_20d_high",
        "sharpe_20d",
        "vol_regime",
        "trend_label",
    )


STREAM_ROLLING_SNAPSHOT_SQL = f"""{WITH_LAYERS}
SELECT symbol, trade_date, close_price, return_5d_avg, vol_20d, volume_ratio_20d, roc_20d,
       drawdown_from_20d_high, sharpe_20d, vol_regime, trend_label
FROM rolling_mart QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)
"""


def stream_sector_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily sector turnover and green-bar counts in micro-batches and return the totals."""
    tables = Tables(spark, data_dir)
    job = SectorTurnover(spark, scratch_path(spark, "stream"), tables.symbol_metadata)
    return job.catch_up(replay(tables, "raw_bars"))


STREAM_SECTOR_TURNOVER_SQL = f"""{WITH_LAYERS}
SELECT trade_date, sector, count(*) AS n_symbols, count(*) FILTER (close >= open) AS n_green,
       sum(close * volume) AS turnover
FROM bars LEFT JOIN sectors USING (symbol) GROUP BY ALL
"""


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count each feed's invalid and late records in 15-minute tumbling windows."""
    job = FeedQualityMonitor(spark, scratch_path(spark, "stream"))
    return job.catch_up(replay(Tables(spark, data_dir), "raw_bars"))


STREAM_QUALITY_WINDOWS_SQL = f"""{WITH_LAYERS}
SELECT source, time_bucket(INTERVAL 15 MINUTE, landed_at) AS window_start, count(*) AS n_rows,
       count(*) FILTER (open + high + low + close + volume IS NULL) AS n_null,
       count(*) FILTER (high < low) AS n_high_below_low, count(*) FILTER (close <= 0) AS n_non_positive,
       count(*) FILTER (CAST(landed_at AS DATE) > run_date) AS n_late
FROM landings GROUP BY ALL
"""


def stream_landing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally sessionize each feed's records by ingestion time; a late record may merge two sessions."""
    job = FeedSessionMonitor(spark, scratch_path(spark, "stream"))
    return job.catch_up(replay(Tables(spark, data_dir), "raw_bars"))


STREAM_LANDING_SESSIONS_SQL = f"""{WITH_LAYERS}, gaps AS (
    SELECT *, landed_at - lag(landed_at) OVER (PARTITION BY source ORDER BY landed_at) AS gap FROM landings
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE) OVER (PARTITION BY source ORDER BY landed_at) AS burst
    FROM gaps
)
SELECT source, min(landed_at) AS session_start, max(landed_at) AS session_end, count(*) AS n_rows,
       min(run_date) AS oldest_run_date, max(run_date) AS newest_run_date
FROM numbered GROUP BY source, burst
"""
