"""Streaming feed monitors that count each distinct landing exactly once."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.functions.bars import violates_rule, landing_time, null_quote_count
from barlake.schemas import conform_to_schema
from barlake.session import run_concurrently
from barlake.sources.layers import Layer
from barlake.streaming.job import StreamJob
from barlake.streaming.snapshots import DoubleBufferedSnapshot

QUALITY_WINDOW = "15 minutes"
SESSION_GAP = "10 minutes"


class _Monitor(StreamJob):
    """Deduplicates landings across batches and merges the new ones into a table with a few rows per feed and hour."""

    def __init__(self, spark: SparkSession, root: str, table: str, schema: StructType):
        super().__init__(spark, root)
        self.table = DoubleBufferedSnapshot(spark, f"{root}/{table}", schema)
        self._seen = Layer(
            spark, f"{root}/seen", schemas.SEEN_LANDINGS, "run_date", monthly=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        derived_columns = {
            "landed_at": landing_time(),
            "has_null": null_quote_count() > 0,
            "high_below_low": violates_rule("high_below_low"),
            "non_positive": violates_rule("non_positive_close"),
            "batch_id": F.lit(batch_id),
        }
        incoming_df = conform_to_schema(
            batch_df.withColumns(derived_columns), schemas.SEEN_LANDINGS
        )
        dates, min_ts, max_ts = batch_df.selectExpr(
            "collect_set(run_date)", "min(ingested_at)", "max(ingested_at)"
        ).first()
        # Duplicates share the same date and landing time, so filtering on both skips most stored rows at scan time.
        in_time_range = F.col("landed_at").between(
            *(F.lit(ts).cast(schemas.TIMESTAMP) for ts in (min_ts, max_ts))
        )
        deduplicated_df = _deduplicate_landings(
            incoming_df.unionByName(self._seen.read(dates).where(in_time_range))
        )
        new_df = deduplicated_df.where(F.col("batch_id") == batch_id)
        merged_df = self._merge(self.table.read(before=batch_id), new_df)
        run_concurrently(
            self.spark,
            lambda: self.table.write(merged_df, batch_id),
            lambda: self._seen.append(incoming_df, regroup=False),
        )

    def compact(self) -> None:
        self._seen.replace_all(_deduplicate_landings(self._seen.read()))

    @abstractmethod
    def _merge(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return ``existing_df`` updated with the landings in ``new_df``."""

    def result(self) -> DataFrame:
        return self.table.read()


def _deduplicate_landings(landings_df: DataFrame) -> DataFrame:
    """Deduplicate landings, keeping the earliest batch ID for each."""
    return landings_df.groupBy(*landings_df.drop("batch_id").columns).agg(
        F.min("batch_id").alias("batch_id")
    )


class FeedQualityMonitor(_Monitor):
    """Counts each feed's invalid and late landings in 15-minute tumbling windows."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "quality_windows", schemas.QUALITY_WINDOWS)

    def _merge(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        conditions = {
            "n_rows": "true",
            "n_null": "has_null",
            "n_high_below_low": "high_below_low",
            "n_non_positive": "non_positive",
            "n_late": "CAST(landed_at AS DATE) > run_date",
        }
        flags_df = new_df.select(
            "source",
            F.window("landed_at", QUALITY_WINDOW)["start"].alias("window_start"),
            *(
                F.expr(f"IF({condition}, 1, 0) AS {name}")
                for name, condition in conditions.items()
            ),
        )
        sum_exprs = (F.sum(name).alias(name) for name in conditions)
        return (
            existing_df.unionByName(flags_df)
            .groupBy("source", "window_start")
            .agg(*sum_exprs)
        )


class FeedSessionMonitor(_Monitor):
    """Sessionizes each feed's landings. A session ends after an inactivity gap longer than ``SESSION_GAP``.

    The data is skewed towards one feed, so landings are never sorted by feed. They are pre-aggregated into tumbling
    windows of the gap's length, which cannot span two sessions; only those windows and existing sessions are merged.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, "landing_sessions", schemas.LANDING_SESSIONS)

    def _merge(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        events_df = new_df.selectExpr(
            "source",
            "landed_at AS session_start",
            "landed_at AS session_end",
            "1L AS n_rows",
            "run_date AS oldest_run_date",
            "run_date AS newest_run_date",
        )
        windowed_df = _merge_sessions(
            events_df.withColumn(
                "part_of", F.window("session_start", SESSION_GAP)["start"]
            )
        )
        partial_sessions_df = existing_df.unionByName(windowed_df)
        feed_window = Window.partitionBy("source").orderBy(
            "session_start", "session_end"
        )
        previous_end = F.max("session_end").over(
            feed_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("session_start") > previous_end + F.expr(
            f"INTERVAL {SESSION_GAP}"
        )
        return _merge_sessions(
            partial_sessions_df.withColumn(
                "part_of", F.count_if(is_new_session).over(feed_window)
            )
        )


def _merge_sessions(partial_sessions_df: DataFrame) -> DataFrame:
    """Aggregate partial sessions into one session per feed and ``part_of`` value."""
    return (
        partial_sessions_df.groupBy("source", "part_of")
        .agg(
            F.expr("min(session_start) AS session_start"),
            F.expr("max(session_end) AS session_end"),
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("min(oldest_run_date) AS oldest_run_date"),
            F.expr("max(newest_run_date) AS newest_run_date"),
        )
        .drop("part_of")
    )
