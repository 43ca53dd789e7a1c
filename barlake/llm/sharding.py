"""Contiguous, size-balanced sharding based on global prefix sums.

Rows are range-partitioned and sorted. Only per-partition totals are collected to the driver, which accumulates
them to compute each partition's starting offset.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.joins import join_lookup
from barlake.sources.scratch import broadcast_if_small, materialize


def text_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null), plus one byte for a separator."""
    return F.expr("CAST(coalesce(octet_length(text), 0) AS BIGINT) + 1")


def assign_balanced_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    order_by: list[str],
    group_key: Column | None = None,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (position within the shard) columns, replacing any existing ones.

    Read by shard and slot, rows are in ascending ``order_by`` order, with nulls first and ties adjacent. Each row
    goes to the shard containing its midpoint, so no shard deviates from the mean size by more than the size of the
    largest row. Shards can be empty if there are too few rows. A null or negative ``size`` counts as 0.

    If ``group_key`` is given, rows are ordered by its hash first. A group is never split across shards unless it
    is larger than the largest row, in which case keeping it together could break the balance guarantee.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    packed = df.select(
        F.struct(df.drop("shard", "slot")["*"]).alias("row"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
        (F.lit(0) if group_key is None else F.xxhash64(group_key)).alias("group"),
        F.struct(*order_by).alias("rank"),
    )
    with_offsets, total_size, max_row_size = _with_prefix_sums(packed)
    if group_key is not None:
        group_stats = with_offsets.groupBy("group").agg(
            F.min("start").alias("first"),
            F.sum("size").alias("whole"),
            F.count("*").alias("n_rows"),
        )
        small_groups = group_stats.where(f"n_rows > 1 AND whole <= {max_row_size}")
        with_offsets = join_lookup(
            with_offsets, small_groups, ["group"], "left"
        ).withColumns(
            {"start": F.coalesce("first", "start"), "size": F.coalesce("whole", "size")}
        )
    shard_expr = f"CAST(2 * start + size AS DECIMAL(25)) * {n_shards} DIV {2 * max(total_size, 1)}"
    sharded = materialize(
        with_offsets.selectExpr(
            "row",
            "position",
            f"CAST(least({shard_expr}, {n_shards - 1}) AS INT) AS shard",
        )
    )
    shard_starts = broadcast_if_small(
        sharded.groupBy("shard").agg(F.min("position").alias("first"))
    )
    return sharded.join(shard_starts, "shard").selectExpr(
        "row.*", "shard", "position - first AS slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files by name gives slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _with_prefix_sums(packed: DataFrame) -> tuple[DataFrame, int, int]:
    """Add the cumulative size (``start``) and count (``position``) of all preceding rows.

    Return the resulting DataFrame, the total size and the maximum row size.
    """
    partitioned = materialize(
        packed.repartitionByRange("group", "rank").withColumn(
            "part", F.spark_partition_id()
        )
    )
    partition_stats = (
        partitioned.groupBy("part")
        .agg(F.sum("size"), F.count("*"), F.max("size"))
        .collect()
    )
    n_partitions = max((row.part for row in partition_stats), default=0) + 1
    sizes = [0] * n_partitions
    counts = [0] * n_partitions
    max_sizes = [0] * n_partitions
    for partition_id, *stats in partition_stats:
        sizes[partition_id], counts[partition_id], max_sizes[partition_id] = stats

    def compute_prefix_sum(value: Column, partition_totals: list[int]) -> Column:
        partition_offset = F.from_json(
            F.lit(str([0, *accumulate(partition_totals)])), "array<bigint>"
        )[F.col("part")]
        window = (
            Window.partitionBy("part")
            .orderBy("group", "rank")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return partition_offset + F.sum(value).over(window) - value

    with_offsets = partitioned.repartitionById(n_partitions, "part").withColumns(
        {
            "start": compute_prefix_sum(F.col("size"), sizes),
            "position": compute_prefix_sum(F.lit(1), counts),
        }
    )
    return with_offsets, sum(sizes), max(max_sizes)
