"""Tables updated incrementally from a stream of landings, in which a later landing replaces or retracts a bar.

Each job appends its micro-batch to a log and uses the batch operators to recompute only the affected bars or
symbols. Duplicate landings count once, so results do not depend on arrival order or redelivery.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.bars import is_clean
from barlake.functions.dates import (
    format_iso_timestamp,
    is_in_dates,
    with_next_days,
    with_prior_days,
)
from barlake.operators.features import with_daily_features
from barlake.operators.landings import (
    BAR_KEY,
    LANDING_KEY,
    current_rows,
    filter_clean,
    filter_traded,
    filter_landings_by_keys,
    latest_per_key,
    count_rows_per_date,
    split_hot_symbols,
)
from barlake.operators.quality import rejected
from barlake.operators.rolling import LOOKBACK_DAYS, LOOKBACK_ROWS, latest_metrics
from barlake.operators.sectors import with_sector
from barlake.operators.sieve import BarBitmapFilter
from barlake.operators.staging import stage_processed
from barlake.operators.weeks import WEEK_KEY, repartition_by_week, drop_overlap_rows
from barlake.plans.ingest import import_landings
from barlake.plans.load import stamp
from barlake.session import run_concurrently
from barlake.sources.lake import Lake
from barlake.sources.layers import Layer
from barlake.sources.scratch import materialize_with_count
from barlake.streaming.buckets import BUCKETS, SymbolBuckets
from barlake.streaming.job import StreamJob
from barlake.streaming.snapshots import DoubleBufferedSnapshot

_BAR_VALUES = {
    f.name: f.dataType.simpleString()
    for f in schemas.WAREHOUSE
    if f.name not in ("symbol", "trade_date")
}


class WarehouseUpsert(StreamJob):
    """Upserts landings into a lake's warehouse table and writes all invalid ones to ``quarantine``.

    The lake may already contain data. Its raw layer serves as the log, so a later reload includes the streamed bars.
    A batch recomputes its own bars and those of the following days; other symbols on those dates are copied unchanged.
    This takes one shuffle, which includes existing rows only if they are near the batch's bars.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake.spark, f"{lake.root}/streams/warehouse")
        self.lake = lake
        self.quarantine = Layer(
            self.spark,
            f"{self.root}/quarantine",
            schemas.QUARANTINE,
            "run_date",
            monthly=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        date_counts = count_rows_per_date(batch_df, "run_date")
        affected_dates = with_next_days(date_counts)
        log_df = self.lake.raw.read(with_prior_days(affected_dates))
        import_landings(self.lake, batch_df)
        rejected_df = (
            rejected(batch_df)
            .distinct()
            .join(self.quarantine.read(date_counts), LANDING_KEY, "left_anti")
        )
        run_concurrently(
            self.spark,
            lambda: self._merge(batch_df, log_df, batch_id, affected_dates),
            lambda: self.quarantine.append(rejected_df),
        )

    def _merge(
        self,
        batch_df: DataFrame,
        log_df: DataFrame,
        batch_id: int,
        affected_dates: set[date],
    ) -> None:
        warehouse = self.lake.warehouse
        columns = [*LANDING_KEY, "bar_ts", *schemas.QUOTE.names]
        # A missing partition is either new or was being overwritten when the job stopped. Recompute all its bars.
        history_df = log_df.select(
            *columns,
            is_in_dates("run_date", affected_dates - warehouse.folders()).alias(
                "is_due"
            ),
        )
        incoming_df = batch_df.select(*columns, F.lit(True).alias("is_due"))
        bitmap_filter = BarBitmapFilter(
            incoming_df.union(history_df.where("is_due")), reach=1
        )

        landings_df = incoming_df.union(bitmap_filter.near(history_df, "run_date"))
        stored = _warehouse_to_raw_bars(
            bitmap_filter.near(
                warehouse.read(with_prior_days(affected_dates)), "trade_date"
            )
        )
        merged_df = _recompute_stale_bars(
            _join_latest_with_stored(landings_df, stored), f"stream-{batch_id}"
        )
        unchanged_df = bitmap_filter.far(warehouse.read(affected_dates), "trade_date")
        output_df = merged_df.where(
            is_in_dates("trade_date", affected_dates)
        ).unionByName(unchanged_df)
        self.lake.changes.record(affected_dates)
        warehouse.replace_dates(output_df, affected_dates, regroup=False)

    def compact(self) -> None:
        self.lake.raw.replace_all(self.lake.raw.read().distinct())

    def result(self) -> DataFrame:
        return self.lake.warehouse.read()


def _warehouse_to_raw_bars(warehouse: DataFrame) -> DataFrame:
    """Convert warehouse rows back to landings, since the raw layer may no longer contain the originals."""
    timestamp_columns = F.expr(
        "CAST(trade_date AS TIMESTAMP_NTZ) AS bar_ts"
    ), format_iso_timestamp("ingested_at").alias("ingested_at")
    merge_columns = F.lit(False).alias("is_due"), F.struct(*_BAR_VALUES).alias("stored")
    return warehouse.select(
        "symbol",
        F.col("trade_date").alias("run_date"),
        *timestamp_columns,
        *schemas.QUOTE.names,
        *merge_columns,
    )


def _join_latest_with_stored(landings_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each bar's latest landing with its ``stored`` values, partitioned by week.

    The ``is_due`` flag, which marks a bar for recomputation, propagates to the following day.
    """
    regular_df, hot_df = split_hot_symbols(landings_df)
    reduced_df = regular_df.union(
        latest_per_key(hot_df, [*BAR_KEY, "is_due"], ["ingested_at"])
    )
    date_counts = count_rows_per_date(
        landings_df.select("run_date").union(stored.select("run_date")), "run_date"
    )
    partitioned_df = repartition_by_week(
        reduced_df.unionByName(stored, allowMissingColumns=True), date_counts
    )
    window_spec = f"PARTITION BY {', '.join(WEEK_KEY)}, symbol ORDER BY run_date"
    merge_columns = {
        "is_due": F.expr(f"max(is_due) OVER ({window_spec} RANGE 1 PRECEDING)"),
        "stored": F.expr(f"first(stored, true) OVER ({window_spec} RANGE CURRENT ROW)"),
    }
    # These windows and all downstream ones reuse a single sort.
    return current_rows(
        partitioned_df.sortWithinPartitions(
            *WEEK_KEY, *BAR_KEY, F.desc("ingested_at")
        ).withColumns(merge_columns)
    )


def _recompute_stale_bars(latest_df: DataFrame, run_id: str) -> DataFrame:
    """Build warehouse rows from the output of ``_join_latest_with_stored``.

    Bars flagged ``is_due`` are recomputed if valid and dropped otherwise. The rest keep their stored values.
    """
    # Null out an invalid bar's close instead of dropping the row, which may carry stored values that are not stale.
    bars_df = latest_df.withColumn(
        "close", F.when(is_clean(), F.col("close"))
    ).withColumnRenamed("run_date", "trade_date")
    recomputed_df = stamp(
        drop_overlap_rows(with_daily_features(bars_df)), run_id
    ).where("IF(is_due, close IS NOT NULL, stored IS NOT NULL)")
    value_exprs = (
        f"IF(is_due, CAST({name} AS {data_type}), stored.{name}) AS {name}"
        for name, data_type in _BAR_VALUES.items()
    )
    return recomputed_df.selectExpr("symbol", "trade_date", *value_exprs)


class SectorTurnover(StreamJob):
    """Maintains turnover and the count of green bars (close >= open) per date and sector.

    Each batch adds its bars to the totals and subtracts those they supersede. Turnover is stored as a decimal so
    that retractions leave no rounding error. ``metadata`` must not change during the job's lifetime.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        metadata: DataFrame,
        n_buckets: int = BUCKETS,
    ):
        super().__init__(spark, root)
        self.metadata = metadata
        self.log = SymbolBuckets(
            spark, f"{root}/landings", schemas.LOGGED_LANDINGS, "run_date", n_buckets
        )
        self.totals = DoubleBufferedSnapshot(
            spark, f"{root}/sector_turnover", schemas.SECTOR_TURNOVER
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.totals.last_batch():
            return
        buckets, dates = self.log.append(
            current_rows(batch_df).withColumn("batch_id", F.lit(batch_id))
        )
        # Bitmap filter false positives are both added and subtracted, so they cancel out. The log has one landing
        # per bar and batch, so repartitioning by symbol is safe from skew. The metadata join reuses that
        # partitioning when the sheet is too large to broadcast.
        log_df = self.log.read(buckets).where(is_in_dates("run_date", dates))
        affected_df = (
            BarBitmapFilter(batch_df).near(log_df, "run_date").repartition("symbol")
        )
        deltas_df = self._shares(affected_df, 1).union(
            self._shares(affected_df.where(f"batch_id < {batch_id}"), -1)
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("n_symbols", "n_green", "turnover")
        )
        totals_df = (
            self.totals.read(before=batch_id)
            .unionByName(deltas_df)
            .groupBy("trade_date", "sector")
            .agg(*sum_exprs)
        )
        self.totals.write(totals_df.where("n_symbols > 0"), batch_id)

    def _shares(self, landings_df: DataFrame, sign: int) -> DataFrame:
        return with_sector(
            filter_traded(current_rows(landings_df)), self.metadata
        ).select(
            "trade_date",
            "sector",
            F.lit(sign).alias("n_symbols"),
            F.expr(f"IF(close >= open, {sign}, 0) AS n_green"),
            F.expr(f"{sign} * close * volume")
            .cast(schemas.SUM_DECIMAL)
            .alias("turnover"),
        )

    def compact(self) -> None:
        # Deduplicate only committed batches: retrying an interrupted batch requires the landings it supersedes.
        log_df = self.log.read()
        is_committed = F.col("batch_id") <= self.totals.last_batch()
        self.log.rewrite(
            current_rows(log_df.where(is_committed)).union(log_df.where(~is_committed))
        )

    def result(self) -> DataFrame:
        return self.totals.read().withColumn(
            "turnover", F.col("turnover").cast("double")
        )


class RollingMetricsSnapshot(StreamJob):
    """Maintains the latest rolling metrics for each symbol.

    A batch's symbols are recomputed from the last few weeks of their log buckets. Older history is read only for
    symbols with too few rows to fill their windows (new, halted or affected by retractions). Results are appended
    as new versions, so nothing is rewritten. A null date is the tombstone for a symbol with no remaining bars.
    """

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = BUCKETS):
        super().__init__(spark, root)
        self.log = SymbolBuckets(
            spark, f"{root}/landings", schemas.RAW_BARS, "run_date", n_buckets
        )
        self.versions = SymbolBuckets(
            spark, f"{root}/versions", schemas.ROLLING_VERSIONS, "trade_date", n_buckets
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets, dates = self.log.append(current_rows(batch_df))
        symbols_df, n_symbols = materialize_with_count(
            batch_df.select("symbol").distinct()
        )
        log_df = self.log.read(buckets)
        is_recent = F.col("run_date") >= max(dates, default=date.max) - timedelta(
            days=LOOKBACK_DAYS
        )
        recent_df = filter_landings_by_keys(
            log_df.where(is_recent), symbols_df, n_symbols
        )
        full_lookback_df = (
            filter_traded(current_rows(recent_df))
            .groupBy("symbol")
            .count()
            .where(f"count > {LOOKBACK_ROWS}")
        )
        short_lookback_df, n_short_lookback = materialize_with_count(
            symbols_df.join(full_lookback_df, "symbol", "left_anti")
        )
        older_df = filter_landings_by_keys(
            log_df.where(~is_recent), short_lookback_df, n_short_lookback
        )

        clean_df = filter_clean(current_rows(recent_df.unionByName(older_df)))
        metrics_df = latest_metrics(stage_processed(with_daily_features(clean_df)))
        self.versions.append(
            symbols_df.join(metrics_df, "symbol", "left").withColumn(
                "batch_id", F.lit(batch_id)
            )
        )

    def compact(self) -> None:
        self.log.rewrite(current_rows(self.log.read()))
        self.versions.rewrite(self._last_versions())

    def result(self) -> DataFrame:
        return self._last_versions().where("trade_date IS NOT NULL").drop("batch_id")

    def _last_versions(self) -> DataFrame:
        return latest_per_key(self.versions.read(), ["symbol"], ["batch_id"])
