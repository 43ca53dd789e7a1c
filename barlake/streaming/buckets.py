"""A log bucketed by symbol for efficient reads of a few symbols at a time."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake.schemas import conform_to_schema
from barlake.sources.files import parquet_write_options, list_directory, empty_dataframe

# Enough for a few thousand symbols. For a larger market, use more buckets from the job's first run.
BUCKETS = 16


class SymbolBuckets:
    """A dataset hash-partitioned by symbol into a fixed number of buckets. Files are sorted by ``date_column``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        date_column: str,
        n_buckets: int,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._date_column = date_column
        self._n_buckets = n_buckets
        self._column = f"bucket_of_{n_buckets}"

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only those in ``buckets``. Other partitions are pruned."""
        partitions = {
            name for name in list_directory(self.spark, self.path) if "=" in name
        }
        if any(not name.startswith(f"{self._column}=") for name in partitions):
            raise ValueError(
                f"{self.path} was started with another number of buckets than {self._n_buckets}"
            )
        if buckets is not None:
            partitions &= {f"{self._column}={bucket}" for bucket in buckets}
        if not partitions:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in sorted(partitions))
        )

    def append(self, df: DataFrame) -> tuple[set[int], set]:
        """Append ``df`` and return the buckets and dates written."""
        return self._write(df, "append")

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the buckets for which ``df`` has rows."""
        self._write(df, "overwrite")

    def _write(self, df: DataFrame, mode: str) -> tuple[set[int], set]:
        observation = Observation()
        observed_columns = (self._column, self._date_column)
        (
            conform_to_schema(df, self.schema)
            .withColumn(
                self._column, F.pmod(F.xxhash64("symbol"), F.lit(self._n_buckets))
            )
            .hint("rebalance", self._column)
            .sortWithinPartitions(*observed_columns, "symbol")
            .observe(
                observation,
                *(F.collect_set(name).alias(name) for name in observed_columns),
            )
            .write.options(
                partitionOverwriteMode="dynamic", **parquet_write_options(self.schema)
            )
            .parquet(self.path, mode=mode, partitionBy=self._column)
        )
        return set(observation.get[self._column]), set(
            observation.get[self._date_column]
        )
