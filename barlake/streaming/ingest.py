"""Streaming ingestion of vendor files."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators.landings import BAR_KEY, latest_per_key
from barlake.operators.vendor import defective_files, delivered_bars
from barlake.schemas import RAW_LAYER
from barlake.session import run_concurrently
from barlake.sources.lake import raw_layer
from barlake.sources.layers import Layer
from barlake.sources.scratch import broadcast_if_small, materialize
from barlake.streaming.job import StreamJob


class VendorLanding(StreamJob):
    """Upserts bars for watchlist symbols into the raw layer, keeping the latest fetch regardless of arrival order.

    Only the bars in a batch are compared with existing rows. Failed or unreadable files are quarantined
    under ``set_aside``, partitioned by batch ID.
    """

    def __init__(self, spark: SparkSession, root: str, watchlist_df: DataFrame):
        super().__init__(spark, root)
        self.watched = watchlist_df
        self.raw = raw_layer(spark, f"{root}/raw")
        self.set_aside_path = f"{root}/set_aside"
        self._deliveries = Layer(
            spark, f"{root}/deliveries", RAW_LAYER, "run_date", monthly=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        defective_df = defective_files(batch_df).distinct()
        run_concurrently(
            self.spark,
            lambda: self._upsert(batch_df),
            lambda: defective_df.write.parquet(
                f"{self.set_aside_path}/batch_id={batch_id}", mode="overwrite"
            ),
        )

    def _upsert(self, batch_df: DataFrame) -> None:
        incoming_df = materialize(delivered_bars(batch_df, self.watched))
        dates = self._deliveries.append(incoming_df).dates
        # A missing partition is either new or was being overwritten when the job stopped. Replay all its deliveries.
        updates_df = incoming_df.unionByName(
            self._deliveries.read(dates - self.raw.folders())
        )
        keys_df = broadcast_if_small(updates_df.select(*BAR_KEY).distinct())
        existing_df = self.raw.read(dates).join(keys_df, BAR_KEY)
        self.raw.replace_keys(
            _keep_latest_fetches(updates_df.unionByName(existing_df)), keys_df, dates
        )

    def compact(self) -> None:
        self._deliveries.replace_all(_keep_latest_fetches(self._deliveries.read()))

    def result(self) -> DataFrame:
        return self.raw.read()


def _keep_latest_fetches(bars_df: DataFrame) -> DataFrame:
    return latest_per_key(bars_df, BAR_KEY, ["ingested_at", "file_id"])
