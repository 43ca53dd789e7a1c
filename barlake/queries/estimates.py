"""Approximate queries for cases where an exact result does not justify the shuffle cost."""

from pyspark.sql import DataFrame, SparkSession

from barlake.analytics.similarity import find_similar_symbols
from barlake.analytics.sketches import (
    estimate_active_symbols,
    assign_liquidity_deciles,
    find_heavy_hitters,
    estimate_return_quantiles,
)
from barlake.operators.landings import traded_bars
from barlake.sources.tables import Tables


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate return quantiles per month and sector, including the tails."""
    tables = Tables(spark, data_dir)
    return estimate_return_quantiles(
        traded_bars(tables.raw_bars), tables.symbol_metadata
    )


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's daily, trailing 30-day and cumulative distinct symbol counts."""
    return estimate_active_symbols(Tables(spark, data_dir).raw_bars)


def approx_most_landed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most frequent symbols (heavy hitters) in the raw layer."""
    return find_heavy_hitters(Tables(spark, data_dir).raw_bars)


def approx_liquidity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bar an approximate turnover decile within its trade date, for liquidity screening."""
    return assign_liquidity_deciles(traded_bars(Tables(spark, data_dir).raw_bars))


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours by return similarity."""
    return find_similar_symbols(traded_bars(Tables(spark, data_dir).raw_bars))
