"""A snapshot table that each micro-batch derives from the previous snapshot."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake.schemas import conform_to_schema
from barlake.sources.files import list_directory, empty_dataframe, touch

_BATCH_MARKER_PREFIX = "_batch-"


@dataclass(frozen=True)
class DoubleBufferedSnapshot:
    """Writes snapshots to two alternating directories, committing each with a batch ID marker file.

    A batch never overwrites the directory that it reads, so it can be safely retried after failing at any point.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{'odd' if batch_id % 2 else 'even'}"

    def last_batch(self, before: int | None = None) -> int:
        """Return the latest committed batch ID (less than ``before``, if given), or -1 if there is none."""
        names = [
            name
            for parity in (0, 1)
            for name in list_directory(self.spark, self._folder(parity))
        ]
        batch_ids = [
            int(name.removeprefix(_BATCH_MARKER_PREFIX))
            for name in names
            if name.startswith(_BATCH_MARKER_PREFIX)
        ]
        return max(
            (batch_id for batch_id in batch_ids if before is None or batch_id < before),
            default=-1,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the snapshot for ``last_batch(before)``, or return an empty DataFrame if there is none."""
        latest_batch_id = self.last_batch(before)
        if latest_batch_id < 0:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self._folder(latest_batch_id)
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        conform_to_schema(df, self.schema).write.parquet(
            self._folder(batch_id), mode="overwrite"
        )
        touch(self.spark, f"{self._folder(batch_id)}/{_BATCH_MARKER_PREFIX}{batch_id}")
