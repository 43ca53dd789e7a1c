"""The input tables, each a Parquet file or directory named ``<table>.parquet`` in one data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.sources.files import list_directory

TABLE_SCHEMAS = {
    "raw_bars": schemas.RAW_BARS,
    "vendor_files": schemas.VENDOR_FILES,
    "symbol_metadata": schemas.SYMBOL_METADATA,
    "watchlists": schemas.WATCHLISTS,
    "corporate_actions": schemas.CORPORATE_ACTIONS,
    "market_holidays": schemas.MARKET_HOLIDAYS,
    "job_runs": schemas.JOB_RUNS,
}


@dataclass(frozen=True)
class Tables:
    """Reads the tables in a data directory with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return f"{name}.parquet" in list_directory(self.spark, self.folder)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    @property
    def raw_bars(self) -> DataFrame:
        """All landings (ingested versions) of each bar; the latest per symbol and date supersedes earlier ones."""
        return self.read("raw_bars")

    @property
    def vendor_files(self) -> DataFrame:
        """Vendor responses as CSV text, one row per fetch."""
        return self.read("vendor_files")

    @property
    def symbol_metadata(self) -> DataFrame:
        """The manually maintained sheet of sectors and size buckets. May contain duplicate symbols."""
        return self.read("symbol_metadata")

    @property
    def watchlists(self) -> DataFrame:
        """Comma-separated lists of the symbols to fetch."""
        return self.read("watchlists")

    @property
    def corporate_actions(self) -> DataFrame:
        """Notices of splits, dividends and symbol changes."""
        return self.read("corporate_actions")

    @property
    def market_holidays(self) -> DataFrame:
        """The days on which the market is closed."""
        return self.read("market_holidays")

    @property
    def job_runs(self) -> DataFrame:
        """The scheduler's log of daily runs."""
        return self.read("job_runs")
