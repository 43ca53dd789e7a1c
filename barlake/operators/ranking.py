"""Exact row numbering within groups of any size.

A window function sorts each group in one task, which fails when a group holds a large share of the data.
This module distributes the sort with range partitioning and combines only row counts per group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.joins import join_null_safe
from barlake.sources.scratch import broadcast_if_small, materialize


def with_position(
    df: DataFrame, group_columns: list[str], order_columns: list[str]
) -> DataFrame:
    """Add ``group_size`` and each row's 1-based ``position`` in its group, by ascending ``order_columns``.

    Tied rows get consecutive positions in arbitrary order.
    """
    numbered_df = materialize(
        df.repartitionByRange(*group_columns, *order_columns)
        .sortWithinPartitions(*group_columns, *order_columns)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _row",
        )
    )
    partition_stats_df = numbered_df.groupBy(*group_columns, "_slice").agg(
        F.expr("count(*) AS _rows"), F.expr("max(_row) AS _last")
    )
    group_window = Window.partitionBy(*group_columns)
    offsets_df = partition_stats_df.select(
        *group_columns,
        "_slice",
        (F.sum("_rows").over(group_window.orderBy("_slice")) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    joined_df = join_null_safe(
        numbered_df, broadcast_if_small(offsets_df), [*group_columns, "_slice"]
    )
    return joined_df.withColumn("position", F.expr("_row + _shift")).drop(
        "_slice", "_row", "_shift"
    )


def with_position_by_window(
    df: DataFrame, group_columns: list[str], order_columns: list[str]
) -> DataFrame:
    """Add the same columns as ``with_position`` using a plain window, for groups known to be small."""
    ordered_window = Window.partitionBy(*group_columns).orderBy(*order_columns)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "group_size": F.count("*").over(group_window),
            "position": F.row_number().over(ordered_window).cast("bigint"),
        }
    )


def is_median_row() -> Column:
    """Return a predicate matching the middle one or two rows of each group by ``position``."""
    return F.expr("position BETWEEN (group_size + 1) DIV 2 AND (group_size + 2) DIV 2")


def exact_median(column: str) -> Column:
    """Return an aggregate for the exact median. Requires the columns added by ``with_position``."""
    return F.avg(F.when(is_median_row(), F.col(column)))


def nearest_rank_percentile(column: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile of ``with_position`` output, without interpolation."""
    return F.expr(
        f"max(IF(position = (group_size * {percent} + 99) DIV 100, {column}, NULL))"
    )
