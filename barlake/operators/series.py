"""Per-symbol time series as arrays, for the recurrences and linear algebra that SQL cannot express.

A series has at most one element per date, so its length is bounded by the number of dates. Spark partitions
the symbols, and NumPy processes a few hundred of them at a time.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import barlake
from barlake.operators.features import bar_returns

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Minimum number of returns required to estimate a symbol's co-movement with others.
MIN_RETURNS = 60

# Approximate number of array elements per chunk passed to NumPy, including padding.
MAX_CHUNK_ELEMENTS = 1 << 17


def register_pickle_by_value() -> None:
    """Serialise this package's code with the tasks that use it, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(barlake)


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, pickling this package's code by value."""
    register_pickle_by_value()
    return df.mapInArrow(func, schema)


def map_series(series_df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``map_batches`` to array rows in smaller chunks, since a Spark batch holds thousands of series."""
    return map_batches(
        series_df,
        lambda batches: func(_split_batches(batches, MAX_CHUNK_ELEMENTS)),
        schema,
    )


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_elements: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        max_lengths = (
            pc.max(column.value_lengths()).as_py()
            for column in batch.columns
            if pa.types.is_list(column.type)
        )
        rows_per_chunk = max(
            max_elements // max(filter(None, max_lengths), default=1), 1
        )
        for start in range(0, len(batch), rows_per_chunk):
            yield batch.slice(start, rows_per_chunk)


def series_by_symbol(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per symbol, with ``trade_date`` and each of ``columns`` as arrays in date order."""
    fields = ["trade_date", *columns]
    entries = F.sort_array(F.collect_list(F.struct(*fields))).alias("entries")
    return (
        df.groupBy("symbol")
        .agg(entries)
        .selectExpr("symbol", *(f"entries.{name} AS {name}" for name in fields))
    )


def return_series(bars_df: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Build the ``bar_return`` series for each symbol with at least ``min_returns`` returns."""
    return series_by_symbol(bar_returns(bars_df), "bar_return").where(
        f"array_size(bar_return) >= {min_returns}"
    )


def drop_constant_series(series_df: DataFrame) -> DataFrame:
    """Drop series whose returns are all equal."""
    return series_df.where("array_min(bar_return) < array_max(bar_return)")


def collect_series_dates(series_df: DataFrame) -> np.ndarray:
    """Collect the sorted distinct dates across all series."""
    date_rows = series_df.select(F.explode("trade_date")).distinct().collect()
    return np.array(sorted(row[0] for row in date_rows), dtype="datetime64[D]")


def flatten_to_numpy(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy(zero_copy_only=False)


def to_padded_matrix(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one row per list, right-padded with zeros, and a mask of its non-padding elements."""
    lengths = list_array.value_lengths().to_numpy()
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    values = np.zeros(mask.shape)
    values[mask] = flatten_to_numpy(list_array)
    return values, mask


def align_to_calendar(
    dates: pa.ListArray, list_array: pa.ListArray, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix and mask like ``to_padded_matrix``, but with one column per date in ``calendar``."""
    row_indices = np.repeat(np.arange(len(dates)), dates.value_lengths().to_numpy())
    indices = row_indices, np.searchsorted(calendar, flatten_to_numpy(dates))
    values = np.zeros((len(dates), len(calendar)))
    mask = np.zeros(values.shape, dtype=bool)
    values[indices], mask[indices] = flatten_to_numpy(list_array), True
    return values, mask


def centre_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Subtract from each row the mean of its non-padding elements. Padding stays zero."""
    return (
        values - values.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True)
    ) * mask


def unit_vectors(batch: pa.RecordBatch, calendar: np.ndarray) -> np.ndarray:
    """Centre and L2-normalise non-constant return series, so their dot products are cosine similarities."""
    vectors = centre_rows(
        *align_to_calendar(batch["trade_date"], batch["bar_return"], calendar)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sum_over_batches(
    df: DataFrame, statistic: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum a ``statistic`` of ``size`` elements over all batches, first per partition and then via a shuffle."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (statistic(batch).ravel() for batch in batches), np.zeros(size)
        )
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": partial_sum[nonzero_indices]}
        )

    sums = (
        map_series(df, sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total
