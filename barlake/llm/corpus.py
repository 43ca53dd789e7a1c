"""Helpers for reading corpus tables and filtering documents without shuffling their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.sources.scratch import broadcast_if_small


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def select_texts_with_row_keys(docs: DataFrame) -> DataFrame:
    """Select ``text`` with a hash of ID and text as ``doc_id``, to distinguish rows with null or duplicate IDs."""
    return docs.select(_row_key(docs).alias("doc_id"), "text")


def drop_by_row_keys(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose row key (see ``select_texts_with_row_keys``) appears as a ``doc_id`` in ``rejected``."""
    rejected_keys = broadcast_if_small(
        rejected.selectExpr("doc_id AS rejected").distinct()
    )
    return docs.join(
        rejected_keys, _row_key(docs) == rejected_keys["rejected"], "left_anti"
    )


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])
