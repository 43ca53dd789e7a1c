"""Parquet layers partitioned by day or month, with idempotent partition overwrites."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from barlake.functions.dates import truncate_to_month, is_in_dates
from barlake.schemas import DATE, conform_to_schema
from barlake.sources.files import (
    parquet_write_options,
    list_directory,
    configure_listing_parallelism,
    empty_dataframe,
    configure_write_parallelism,
)


@dataclass(frozen=True)
class WriteMetrics:
    """The row count and distinct dates observed during a write."""

    rows: int
    dates: frozenset[date]


@dataclass(frozen=True)
class Layer:
    """A Parquet dataset with a fixed schema, partitioned by ``date_column``, or by its month if ``monthly``.

    Partitioning by symbol would produce one file per bar. Files are sorted by date and symbol instead,
    so that filters on either can skip row groups. Replacements use Spark's dynamic partition overwrite:
    existing partitions stay in place until the whole job has succeeded.

    Writes rebalance by the partition column first. ``regroup=False`` skips that shuffle and sort at the cost
    of one file per task and partition; use it when the data is already clustered or spans few partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str
    monthly: bool = False

    @property
    def folder_column(self) -> str:
        return "month" if self.monthly else self.date_column

    def folders(self) -> set[date]:
        """List the existing partition dates. A monthly partition is identified by its first day."""
        prefix = f"{self.folder_column}="
        names = list_directory(self.spark, self.path)
        return {
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        }

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only those on ``dates``. Other partitions are pruned and missing ones are skipped."""
        if dates is None:
            return self._scan([self.path] if self.folders() else [])
        df = self._read_folders(self._folders_of(dates) & self.folders())
        return df.where(is_in_dates(self.date_column, dates)) if self.monthly else df

    def read_between(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read the rows dated from ``first`` to ``last``, inclusive."""
        partitions = {
            partition
            for partition in self.folders()
            if self._folder_of(first) <= partition <= last
        }
        return self._read_folders(partitions).where(
            f"{self.date_column} BETWEEN DATE '{first}' AND DATE '{last}'"
        )

    def append(self, df: DataFrame, *, regroup: bool = True) -> WriteMetrics:
        """Append ``df`` to the layer."""
        metrics = self._write(df, "append", regroup)
        self._publish(self._folders_of(metrics.dates))
        return metrics

    def replace_dates(
        self, df: DataFrame, dates: Collection[date] = (), *, regroup: bool = True
    ) -> WriteMetrics:
        """Overwrite the dates present in ``df``, and clear any of ``dates`` for which it has no rows.

        A monthly layer must preserve the other days of each month, so it overwrites exactly ``dates``
        and ignores input rows on other days.
        """
        existing_partitions = (
            self._folders_of(dates) & self.folders() if dates else set()
        )
        if not self.monthly:
            return self._replace_folders(df, existing_partitions, regroup)
        is_replaced = is_in_dates(self.date_column, dates)
        merged_df = (
            conform_to_schema(df, self.schema)
            .where(is_replaced)
            .unionByName(self._read_folders(existing_partitions).where(~is_replaced))
        )
        metrics = self._replace_folders(
            merged_df, existing_partitions, regroup, counted=is_replaced
        )
        return WriteMetrics(metrics.rows, metrics.dates.intersection(dates))

    def replace_keys(
        self, df: DataFrame, keys_df: DataFrame, dates: Collection[date]
    ) -> WriteMetrics:
        """Delete the rows matching ``keys_df`` and insert ``df``. All keys must fall on ``dates``.

        The other rows on those dates are copied file by file, without a shuffle if ``keys_df`` is broadcast.
        """
        unchanged_df = self.read(dates).join(keys_df, keys_df.columns, "left_anti")
        updates_df = conform_to_schema(df, self.schema).hint(
            "rebalance", self.date_column
        )
        return self.replace_dates(
            updates_df.unionByName(unchanged_df), dates, regroup=False
        )

    def clear_dates(self, dates: Collection[date]) -> None:
        """Delete all rows on ``dates``."""
        if self._folders_of(dates) & self.folders():
            self.replace_dates(empty_dataframe(self.spark, self.schema), dates)

    def replace_all(self, df: DataFrame, *, regroup: bool = True) -> WriteMetrics:
        """Overwrite the entire layer with ``df``."""
        return self._replace_folders(df, self.folders(), regroup)

    @property
    def _stored_schema(self) -> StructType:
        return (
            StructType([*self.schema, StructField("month", DATE)])
            if self.monthly
            else self.schema
        )

    def _folder_of(self, day: date) -> date:
        return day.replace(day=1) if self.monthly else day

    def _folders_of(self, dates: Iterable[date]) -> set[date]:
        return {self._folder_of(day) for day in dates}

    def _folder_path(self, partition: date) -> str:
        return f"{self.path}/{self.folder_column}={partition}"

    def _read_folders(self, partitions: set[date]) -> DataFrame:
        return self._scan(
            [self._folder_path(partition) for partition in sorted(partitions)]
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        configure_listing_parallelism(self.spark)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def _replace_folders(
        self,
        df: DataFrame,
        existing_partitions: set[date],
        regroup: bool,
        counted: Column | None = None,
    ) -> WriteMetrics:
        """Overwrite the partitions present in ``df``, then truncate the remaining ``existing_partitions``."""
        metrics = self._write(df, "overwrite", regroup, counted)
        for partition in existing_partitions - self._folders_of(metrics.dates):
            empty_df = empty_dataframe(self.spark, self.schema).drop(self.folder_column)
            empty_df.write.mode("overwrite").parquet(self._folder_path(partition))
        self._publish(self._folders_of(metrics.dates))
        return metrics

    def _write(
        self, df: DataFrame, mode: str, regroup: bool, counted: Column | None = None
    ) -> WriteMetrics:
        df = conform_to_schema(df, self.schema)
        if self.monthly:
            df = df.withColumn("month", truncate_to_month(self.date_column))
        if regroup:
            # Unlike a plain repartition, a rebalance splits a large partition across multiple tasks.
            sort_columns = [
                name
                for name in ("month", self.date_column, "symbol")
                if name in df.columns
            ]
            df = df.hint("rebalance", self.folder_column).sortWithinPartitions(
                *sort_columns
            )

        observation = Observation()
        row_count = F.count("*") if counted is None else F.count_if(counted)
        writer = df.observe(
            observation,
            row_count.alias("n"),
            F.collect_set(self.date_column).alias("dates"),
        ).write
        configure_write_parallelism(df.sparkSession)
        writer.options(
            partitionOverwriteMode="dynamic", **parquet_write_options(self.schema)
        ).parquet(self.path, mode=mode, partitionBy=self.folder_column)
        metrics = observation.get
        return WriteMetrics(metrics["n"], frozenset(metrics["dates"]))

    def _publish(self, partitions: set[date]) -> None:
        """Hook called with the written partitions after every write. A no-op for layers without a catalog table."""
