"""Register Parquet directories as catalog tables so they can be queried by name in SQL."""

from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake.sources.files import parquet_write_options, configure_listing_parallelism
from barlake.sources.layers import Layer


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Database:
    """A catalog database whose tables are stored in directories under ``path``."""

    spark: SparkSession
    name: str
    path: str

    def create(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_quote_sql_literal(self.path)}"
        )

    def qualified(self, table: str) -> str:
        return f"`{self.name}`.`{table}`"

    def location(self, table: str) -> str:
        return f"{self.path}/{table}"

    def replace_table(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table and read it back."""
        self.create()
        writer = df.write.options(**parquet_write_options(df.schema))
        writer.saveAsTable(
            self.qualified(table), "parquet", "overwrite", path=self.location(table)
        )
        return self.spark.table(self.qualified(table))

    def read_table(self, table: str, schema: StructType) -> DataFrame:
        """Read an unpartitioned table, registering it first if it is not in the catalog."""
        self.create_table(table, schema)
        return self.spark.table(self.qualified(table))

    def create_table(
        self,
        table: str,
        schema: StructType,
        partition_column: str | None = None,
        location: str | None = None,
    ) -> bool:
        """Create an external table at ``location`` or its default path if missing; return whether it was created."""
        if self.spark.catalog.tableExists(self.qualified(table)):
            return False
        self.create()
        columns = ", ".join(
            f"`{column.name}` {column.dataType.simpleString()}" for column in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({columns}) USING parquet "
            f"{partition_clause} LOCATION {_quote_sql_literal(location or self.location(table))}"
        )
        return True


@dataclass(frozen=True)
class CatalogLayer(Layer):
    """A layer registered as an external table on first use, with partition metadata kept in sync with storage."""

    database: Database = field(kw_only=True)
    table: str = field(kw_only=True)

    @property
    def name(self) -> str:
        return self.database.qualified(self.table)

    def register(self) -> None:
        """If the table is not in the catalog, create it and register its existing partitions."""
        if self._create_if_missing():
            self._add_partitions(self.folders())

    def refresh(self) -> None:
        """Register all partitions in the catalog, including those written directly to storage."""
        self._publish(self.folders())

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        if dates is not None:
            return super().read(dates)
        self.register()
        return self.spark.table(self.name).selectExpr(*self.schema.names)

    def _publish(self, partitions: set[date]) -> None:
        self._add_partitions(
            self.folders() if self._create_if_missing() else partitions
        )
        self.spark.catalog.refreshTable(self.name)

    def _create_if_missing(self) -> bool:
        configure_listing_parallelism(self.spark)
        return self.database.create_table(
            self.table, self._stored_schema, self.folder_column, self.path
        )

    def _add_partitions(self, partitions: set[date]) -> None:
        """Add partitions explicitly, as ``MSCK REPAIR TABLE`` would list every file in the table after each write."""
        if partitions:
            partition_specs = " ".join(
                f"PARTITION ({self.folder_column} = '{value}')"
                for value in sorted(partitions)
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )


def publish_layer(database: Database, table: str, layer: Layer) -> None:
    """Expose a layer's current partitions as an external table without copying data."""
    layer_args = layer.spark, layer.path, layer.schema, layer.date_column, layer.monthly
    CatalogLayer(*layer_args, database=database, table=table).refresh()
