"""File utilities built on the session's Hadoop FileSystem, so any URI that Spark supports works."""

import time
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake.schemas import LONG, DOUBLE
from barlake.session import set_default_conf

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 8


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI, as the catalog would resolve a relative path against its own directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    write_text(spark, location, "")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small file without a Spark job."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def set_ascending_mtimes(spark: SparkSession, locations: list[str]) -> None:
    """Set ascending modification times so a file stream source processes the files in the given order."""
    now_ms = time.time_ns() // 1_000_000
    for age_seconds, location in enumerate(reversed(locations)):
        file_system, path = _resolve_hadoop_path(spark, location)
        file_system.setTimes(path, now_ms - 1000 * age_seconds, -1)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from joins and unions."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def parquet_write_options(schema: StructType) -> dict[str, bool | str]:
    """Return Parquet options disabling dictionary encoding for high-cardinality columns, where it doubles write time.

    Zstandard is used because Snappy compresses plain-encoded numbers and timestamps poorly.
    """
    plain_columns = (
        field.name
        for field in schema
        if field.dataType in (DOUBLE, LONG) or field.name == "ingested_at"
    )
    return {"compression": "zstd"} | {
        f"parquet.enable.dictionary#{name}": False for name in plain_columns
    }


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Run partition discovery with one task per core instead of one per directory, unless already configured."""
    set_default_conf(
        spark,
        _LISTING_TASKS,
        max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS),
    )


def configure_write_parallelism(spark: SparkSession) -> None:
    """Limit AQE partition coalescing, since file-open overhead dominates when writing hundreds of small files."""
    set_default_conf(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "32KB"
    )
