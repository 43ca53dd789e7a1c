"""Utilities for counting integer keys extracted from texts and scoring texts with per-key weight tables.

Both operations are exact at any key cardinality, and neither shuffles one row per occurrence of a hot key.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.texts import (
    Ragged,
    map_texts,
    map_text_column,
    slice_batches,
    use_small_batches,
)
from barlake.operators.series import map_batches
from barlake.sources.scratch import materialize

KeyExtractor = Callable[[pa.Array], Ragged]

# Maximum number of keys per table that a task holds in memory (tens of megabytes).
MAX_KEYS_IN_MEMORY = 1_000_000


class WeightTable(NamedTuple):
    """A key extractor and a ``table`` holding each ``key``, its occurrence count (``uses``) and its weights."""

    keys_of: KeyExtractor
    table: DataFrame

    @property
    def names(self) -> list[str]:
        return [name for name in self.table.columns if name not in ("key", "uses")]


def count_keys(
    rows: DataFrame, extract_keys: KeyExtractor, **increments: Column
) -> DataFrame:
    """Return one row per ``key``, adding the source row's ``increments`` for each occurrence in its ``text``."""
    names = list(increments)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[list[np.ndarray]] = []
        for batch in slice_batches(batches):
            keys = extract_keys(batch["text"])
            buffer.append(
                _sum_by_key(
                    keys.values,
                    *(
                        np.repeat(batch[name].to_numpy(), keys.lengths)
                        for name in names
                    ),
                )
            )
            if sum(len(partial[0]) for partial in buffer) > MAX_KEYS_IN_MEMORY:
                buffer = [_merge(buffer)]
                if len(buffer[0][0]) > MAX_KEYS_IN_MEMORY // 2:
                    yield pa.record_batch(buffer.pop(), ["key", *names])
        if buffer:
            yield pa.record_batch(_merge(buffer), ["key", *names])

    use_small_batches(rows.sparkSession)
    with_increments = rows.select(
        "text",
        *(value.cast("double").alias(name) for name, value in increments.items()),
    )
    partial_sums = map_batches(
        with_increments,
        aggregate_partition,
        ", ".join(["key bigint", *(f"{name} double" for name in names)]),
    )
    return partial_sums.groupBy("key").agg(*(F.sum(name).alias(name) for name in names))


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    codes, unique_keys = pd.factorize(keys)
    return [
        unique_keys,
        *(np.bincount(codes, column).astype(float, copy=False) for column in columns),
    ]


def _merge(partial_sums: list[list[np.ndarray]]) -> list[np.ndarray]:
    return _sum_by_key(*map(np.concatenate, zip(*partial_sums)))


def sum_weights(
    rows: DataFrame, *weight_tables: WeightTable, max_keys: int = MAX_KEYS_IN_MEMORY
) -> DataFrame:
    """Replace ``text`` with the sum of each weight over its keys. Keys missing from a table contribute zero.

    Up to ``max_keys`` of each table's most frequent keys are broadcast and summed map-side.
    The remaining keys are joined; because they are rare, that join is small and not skewed.
    """
    broadcasts, tails = zip(
        *(_split_hot_keys(table, max_keys) for table in weight_tables)
    )
    lookups = [
        (table.keys_of, broadcast, tail is not None)
        for table, broadcast, tail in zip(weight_tables, broadcasts, tails)
    ]
    passthrough_schema = rows.drop("text").schema
    passthrough_columns = passthrough_schema.names

    def sum_hot_key_weights(batch: pa.RecordBatch) -> Iterator:
        yield from batch.select(passthrough_columns).columns
        for extract_keys, broadcast, has_tail in lookups:
            keys = extract_keys(batch["text"])
            sums, is_missing = _sum_broadcast_weights(broadcast, keys)
            yield from sums
            yield keys.where(is_missing & has_tail).to_arrow()

    fields = [passthrough_schema.toDDL()]
    for index, table in enumerate(weight_tables):
        fields += [
            *(f"{name} double" for name in table.names),
            f"rare_{index} array<bigint>",
        ]
    sums = map_texts(rows, sum_hot_key_weights, ", ".join(fields))
    weight_columns = [name for table in weight_tables for name in table.names]
    if any(tail is not None for tail in tails):
        sums = _add_tail_weights(
            sums,
            {
                f"rare_{index}": tail
                for index, tail in enumerate(tails)
                if tail is not None
            },
        )
    return sums.select(*passthrough_columns, *weight_columns)


def build_weight_sums_column(
    weights: WeightTable, max_keys: int = MAX_KEYS_IN_MEMORY
) -> Column | None:
    """Return the ``sum_weights`` sums as a join-free struct column, or ``None`` if the table exceeds ``max_keys``."""
    if weights.table.count() > max_keys:
        return None
    extract_keys, (broadcast, _) = weights.keys_of, _split_hot_keys(weights, max_keys)
    schema = ", ".join(f"{name} double" for name in weights.names)
    return map_text_column(
        weights.table.sparkSession,
        lambda texts: _sum_broadcast_weights(broadcast, extract_keys(texts))[0],
        schema,
    )


def _sum_broadcast_weights(
    broadcast: Broadcast, keys: Ragged
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the per-row sums of each weight and a mask of the keys missing from the broadcast table."""
    key_index, columns = broadcast.value
    indices = key_index.get_indexer(keys.values)
    return [keys.reduce(np.add, column[indices]) for column in columns], indices < 0


def _split_hot_keys(
    weights: WeightTable, max_keys: int
) -> tuple[Broadcast, DataFrame | None]:
    """Split a weight table into a broadcast of its hot keys and the long tail (``None`` if all keys fit).

    Each broadcast weight array ends with a zero, which is the weight for missing keys.
    """
    frequency_bucket = F.expr("floor(4 * log2(1 + uses))")
    remaining_capacity, cutoff_bucket = max_keys, None
    for bucket, n_keys in sorted(
        weights.table.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if n_keys > remaining_capacity:
            cutoff_bucket = bucket
            break
        remaining_capacity -= n_keys
    is_hot = F.lit(True) if cutoff_bucket is None else frequency_bucket > cutoff_bucket
    hot_weights = weights.table.where(is_hot).drop("uses").toArrow()
    columns = [np.append(hot_weights[name].to_numpy(), 0.0) for name in weights.names]
    broadcast = weights.table.sparkSession.sparkContext.broadcast(
        (pd.Index(hot_weights["key"].to_numpy()), columns)
    )
    return broadcast, (
        None if cutoff_bucket is None else weights.table.where(~is_hot).drop("uses")
    )


def _add_tail_weights(sums: DataFrame, tails: dict[str, DataFrame]) -> DataFrame:
    with_row_ids = materialize(sums.withColumn("row", F.monotonically_increasing_id()))
    matches = (
        with_row_ids.select("row", F.explode(keys_column).alias("key")).join(
            tail, "key"
        )
        for keys_column, tail in tails.items()
    )
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), matches)
    weight_columns = combined.drop("row", "key").columns
    tail_sums = combined.groupBy("row").agg(
        *(F.sum(name).alias(f"rest_{name}") for name in weight_columns)
    )
    return with_row_ids.join(tail_sums, "row", "left").withColumns(
        {name: F.expr(f"{name} + coalesce(rest_{name}, 0)") for name in weight_columns}
    )
