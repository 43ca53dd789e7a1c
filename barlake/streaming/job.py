"""Base class, stream sources and checkpointing shared by all streaming jobs."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barlake.sources.files import (
    set_ascending_mtimes,
    parquet_write_options,
    list_directory,
)
from barlake.sources.scratch import scratch_path
from barlake.sources.tables import Tables

# Multiple files per batch let tasks read it in parallel.
_FILES_PER_BATCH = 6


class StreamJob(ABC):
    """A job that merges micro-batches into tables under ``root``, which also holds its checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the tables. Must be idempotent, as the last batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def compact(self) -> None:
        """Compact the small files that each batch adds to the job's log. The job must be stopped."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume from the checkpoint. Without an interval such as ``"1 minute"``, stop once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(self.apply).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.root}/_progress").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay(tables: Tables, table_name: str, n_batches: int = 3) -> DataFrame:
    """Replay a table as a stream of about ``n_batches`` micro-batches, to test a job on historical data.

    The file source cannot split a file across batches, so the table is copied to smaller files that arrive in row order.
    """
    spark = tables.spark
    df = tables.read(table_name)
    path = scratch_path(tables.spark, "replay")
    rows_per_file = math.ceil(df.count() / (n_batches * _FILES_PER_BATCH))
    df.write.options(
        maxRecordsPerFile=rows_per_file, **parquet_write_options(df.schema)
    ).parquet(path)
    files = sorted(
        f"{path}/{entry}"
        for entry in list_directory(spark, path)
        if entry.endswith(".parquet")
    )
    set_ascending_mtimes(spark, files)
    return read_parquet_stream(
        spark, path, df.schema, math.ceil(len(files) / n_batches)
    )
