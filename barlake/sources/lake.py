"""Storage layout of the data lake: its Parquet layers and catalog tables."""

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.sources.catalog import CatalogLayer, Database
from barlake.sources.changes import ChangeJournal
from barlake.sources.files import qualify_path
from barlake.sources.layers import Layer
from barlake.sources.scratch import scratch_path


def raw_layer(spark: SparkSession, path: str) -> Layer:
    return Layer(spark, path, schemas.RAW_LAYER, "run_date")


def processed_layer(spark: SparkSession, path: str) -> Layer:
    return Layer(spark, path, schemas.PROCESSED, "trade_date")


def quarantine_layer(processed: Layer) -> Layer:
    """Return the layer of rejected bars, nested in the processed layer and hidden from its readers by a ``_`` prefix."""
    return Layer(
        processed.spark, f"{processed.path}/_quarantine", schemas.QUARANTINE, "run_date"
    )


class Lake:
    """The layers under one root directory and the catalog database in which its tables are registered.

    Layers that are overwritten one day at a time are partitioned by day. Marts and reports are partitioned
    by month, because they are queried across a symbol's history or have few rows per day.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "barlake"):
        self.spark = spark
        self.root = qualify_path(spark, root)
        self.database = Database(spark, database, f"{self.root}/warehouse")

        self.raw = raw_layer(spark, f"{self.root}/raw")
        self.imported = Layer(
            spark, f"{self.root}/imported", schemas.IMPORTED_BARS, "run_date"
        )
        self.compacted = Layer(
            spark, f"{self.root}/compacted", schemas.RAW_BARS, "run_date", monthly=True
        )
        self.processed = processed_layer(spark, f"{self.root}/processed")
        self.quarantine = quarantine_layer(self.processed)

        self.warehouse = self._table("daily_bars", schemas.WAREHOUSE, monthly=False)
        self.rolling_mart = self._table(
            "rolling_metrics", schemas.ROLLING_MART, monthly=True
        )
        self.sector_mart = self._table(
            "sector_performance", schemas.SECTOR_MART, monthly=True
        )
        self.changes = ChangeJournal(spark, f"{self.root}/changes")

        self.failed_symbols = self._report("failed_symbols", schemas.FAILED_SYMBOLS)
        self.issues = self._report("issues", schemas.ISSUES)
        self.file_issues = self._report("file_issues", schemas.ISSUES)
        self.summaries = self._report("summaries", schemas.RUN_SUMMARIES)
        self.finished_runs = self._report("finished_runs", schemas.JOB_RUNS)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake with its own database in the shared scratch directory."""
        return cls(spark, scratch_path(spark, "lake"), f"barlake_{uuid.uuid4().hex}")

    def _table(
        self, table_name: str, schema: StructType, monthly: bool
    ) -> CatalogLayer:
        path = self.database.location(table_name)
        return CatalogLayer(
            self.spark,
            path,
            schema,
            "trade_date",
            monthly,
            database=self.database,
            table=table_name,
        )

    def _report(self, name: str, schema: StructType) -> Layer:
        return Layer(
            self.spark, f"{self.root}/reports/{name}", schema, "run_date", monthly=True
        )
