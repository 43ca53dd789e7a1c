"""Weekly partitioning, for transformations that look back one calendar day and write output by date.

Each task holds whole weeks for a hash bucket of symbols. The per-symbol windows and the date-partitioned
write therefore share one shuffle, and each date gets at most one file per bucket.
"""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame

WEEK_KEY = ["_week", "_slice"]

# Approximate maximum number of rows per hash bucket in the largest week.
ROWS_PER_SLICE = 250_000


def repartition_by_week(
    raw_df: DataFrame, counts_by_date: dict[date, int]
) -> DataFrame:
    """Repartition by week and symbol bucket, deriving the number of buckets from ``counts_by_date``.

    Sunday rows are also copied into the following week as overlap rows.
    """
    counts_by_week = Counter()
    for day, count in counts_by_date.items():
        counts_by_week[day.isocalendar()[:2]] += count
    n_buckets = max(counts_by_week.values(), default=0) // ROWS_PER_SLICE + 1
    week_start_expr = "run_date - weekday(run_date)"
    return raw_df.selectExpr(
        "*",
        f"explode(IF(weekday(run_date) = 6, array({week_start_expr}, run_date + 1), array({week_start_expr}))) AS _week",
        f"pmod(xxhash64(symbol), {n_buckets}) AS _slice",
    ).repartition(*WEEK_KEY)


def week_partition_columns(df: DataFrame) -> list[str]:
    """Return the columns added by ``repartition_by_week``, if any. Per-symbol windows must also partition by them."""
    return [name for name in WEEK_KEY if name in df.columns]


def drop_overlap_rows(bars_df: DataFrame) -> DataFrame:
    """Drop the overlap rows and helper columns added by ``repartition_by_week``, without a shuffle."""
    return bars_df.where("trade_date >= _week").drop(*WEEK_KEY)
