"""Window specs and window functions over each symbol's history.

These are only applied to tables with one row per symbol and date, so partition size is bounded by the
number of days, regardless of how many times a symbol was ingested.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def history_window(partition_col: str = "symbol") -> WindowSpec:
    """Return a window partitioned by ``partition_col`` and ordered by trade date."""
    return Window.partitionBy(partition_col).orderBy("trade_date")


def trailing_window(n_rows: int, partition_col: str = "symbol") -> WindowSpec:
    """Return a window over the last ``n_rows`` rows (not days), including the current row."""
    return history_window(partition_col).rowsBetween(1 - n_rows, Window.currentRow)


def preceding_window(n_rows: int) -> WindowSpec:
    """Return a window over the symbol's previous ``n_rows`` rows, excluding the current row."""
    return history_window().rowsBetween(-n_rows, -1)


def expanding_window(partition_col: str = "symbol") -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    return history_window(partition_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def unbounded_window() -> WindowSpec:
    """Return a window over all of a symbol's rows, ordered by date so it shares a pass with the other windows."""
    return history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def lag_by_symbol(column: str, offset: int = 1) -> Column:
    """Lag ``column`` by ``offset`` rows within each symbol."""
    return F.lag(column, offset).over(history_window())


def lead_by_symbol(column: str, offset: int = 1) -> Column:
    """Lead ``column`` by ``offset`` rows within each symbol."""
    return F.lead(column, offset).over(history_window())


def streak_id(column: str) -> Column:
    """Assign a per-symbol ID to each run of consecutive rows with the same ``column`` value."""
    return F.count_if(~F.col(column).eqNullSafe(lag_by_symbol(column))).over(
        expanding_window()
    )


def with_preceding_min_max(df: DataFrame, column: str, n_rows: int) -> DataFrame:
    """Add ``highest`` and ``lowest``: the max and min of ``column`` over the symbol's previous ``n_rows`` rows.

    Spark recomputes a sliding frame's aggregate for every row. To reduce that cost, the long frame is split into
    short, possibly overlapping subframes, each aggregated once and then retrieved with a lag.
    """
    subframe_size = math.isqrt(n_rows)
    max_lag = n_rows - subframe_size + 1
    lags = [*range(1, max_lag, subframe_size), max_lag]
    window_sql = "PARTITION BY symbol ORDER BY trade_date"
    subframe = f"OVER ({window_sql} ROWS {subframe_size - 1} PRECEDING)"
    highs, lows = (
        ", ".join(f"lag({name}, {lag}) OVER ({window_sql})" for lag in lags)
        for name in ("_high", "_low")
    )
    return df.selectExpr(
        "*", f"max({column}) {subframe} AS _high", f"min({column}) {subframe} AS _low"
    ).selectExpr(
        *df.columns,
        f"greatest(NULL, {highs}) AS highest",
        f"least(NULL, {lows}) AS lowest",
    )
