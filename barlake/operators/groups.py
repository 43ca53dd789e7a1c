"""Apply NumPy functions to a large number of groups. The caller must bound the size of each group."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.operators.series import map_batches

_OUTPUT_BATCH_BYTES = 1 << 18


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Iterable], schema: str
) -> DataFrame:
    """Group by the integer ``key`` and apply ``func``, which must return the columns of ``schema`` in order.

    Unlike ``applyInArrow``, this transfers many groups per Arrow batch, keeping overhead low for small groups.
    """
    output_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for _, slices in groupby(
            _split_batches_by_key(batches, key), lambda batch: batch[key][0].as_py()
        ):
            buffer.append(
                pa.record_batch(
                    list(func(pa.concat_batches(list(slices)))), schema=output_schema
                )
            )
            buffered_bytes += buffer[-1].nbytes + 64
            if buffered_bytes >= _OUTPUT_BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), apply_to_groups, schema
    )


def run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(values)] if len(values) else [])


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in run_bounds(batch[key].to_numpy()):
            yield batch.slice(start, end - start)
