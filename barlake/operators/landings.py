"""Deduplicate raw bars to the latest ingested record per symbol and date.

A frequently polled symbol can account for a large share of the raw layer, so its records are always
reduced map-side, before the shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.bars import is_clean, is_tradable, landing_time
from barlake.functions.dates import format_iso_timestamp
from barlake.operators.joins import join_null_safe
from barlake.operators.weeks import repartition_by_week, week_partition_columns
from barlake.schemas import QUOTE
from barlake.sources.scratch import (
    broadcast_if_small,
    can_broadcast,
    materialize_with_count,
    with_join_hint,
)

BAR_KEY = ["symbol", "run_date"]

# Rows that match on these columns are duplicates of the same ingested record.
LANDING_KEY = [*BAR_KEY, "ingested_at"]

# Record count above which a symbol is treated as a hot key. Equivalent to forty years of daily bars.
POLLED_ABOVE = 10_000

# Maximum number of hot symbols in an IN filter. Above this, a join is used instead.
MAX_NAMED_SYMBOLS = 1000


def latest_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Return the latest row for each key, as ordered by the ``order`` columns.

    Spark plans a filter on ``row_number() = 1`` as a window group limit on both sides of the shuffle, so
    each task shuffles only one row per key.
    """
    latest_first_window = Window.partitionBy(*key).orderBy(*map(F.desc, order))
    return (
        rows.withColumn("_age", F.row_number().over(latest_first_window))
        .where("_age = 1")
        .drop("_age")
    )


def current_rows(raw_df: DataFrame) -> DataFrame:
    """Return the latest record for each symbol and date with all its columns, even if it is invalid."""
    return latest_per_key(
        raw_df, [*week_partition_columns(raw_df), *BAR_KEY], ["ingested_at"]
    )


def split_hot_symbols(
    raw_df: DataFrame, above: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split records into regular symbols, which fit in one task, and hot symbols with more than ``above`` rows.

    Triggers a job that counts the records per symbol, reading only the ``symbol`` column.
    """
    threshold = POLLED_ABOVE if above is None else above
    hot_keys_df = (
        raw_df.groupBy("symbol").count().where(f"count > {threshold}").select("symbol")
    )
    hot_symbols = [row.symbol for row in hot_keys_df.take(MAX_NAMED_SYMBOLS + 1)]
    if len(hot_symbols) > MAX_NAMED_SYMBOLS:
        hot_keys_df = broadcast_if_small(hot_keys_df)
        return join_null_safe(raw_df, hot_keys_df, ["symbol"], "anti"), join_null_safe(
            raw_df, hot_keys_df, ["symbol"], "semi"
        )
    is_hot = F.col("symbol").isin(hot_symbols)
    return raw_df.where(~is_hot.eqNullSafe(True)), raw_df.where(is_hot)


def current_histories(raw_df: DataFrame, *, weekly: bool = False) -> DataFrame:
    """Return the same rows as ``current_rows``, partitioned by symbol and sorted by date.

    Downstream windows, joins and aggregations by symbol reuse the single shuffle and sort done for
    deduplication. Only hot symbols are pre-aggregated.
    If ``weekly`` is set, the rows are partitioned with ``repartition_by_week`` instead.
    """
    regular_df, hot_df = split_hot_symbols(
        raw_df.withColumn("landed_at", landing_time())
    )
    combined_df = regular_df.unionByName(_latest_per_bar_and_source(hot_df))
    if weekly:
        combined_df = repartition_by_week(
            combined_df, count_rows_per_date(raw_df, "run_date")
        )
    week_columns = week_partition_columns(combined_df)
    next_date_expr = f"lead(run_date) OVER (PARTITION BY {', '.join([*week_columns, 'symbol'])} ORDER BY run_date, landed_at)"
    return (
        combined_df.selectExpr(
            *raw_df.columns, *week_columns, f"{next_date_expr} AS next_date"
        )
        .where("next_date IS DISTINCT FROM run_date")
        .drop("next_date")
    )


def _latest_per_bar_and_source(hot_df: DataFrame) -> DataFrame:
    """Return the latest record per bar and source. Groups by string columns, as aggregating them forces a sort."""
    key = [name for name in (*BAR_KEY, "source") if name in hot_df.columns]
    value_columns = (
        name for name in hot_df.columns if name not in (*key, "ingested_at")
    )
    latest_values = (
        F.expr(f"max_by({name}, landed_at) AS {name}") for name in value_columns
    )
    return hot_df.groupBy(*key).agg(
        *latest_values, format_iso_timestamp("max(landed_at)").alias("ingested_at")
    )


def filter_landings_by_keys(
    raw_df: DataFrame, keys_df: DataFrame, n_keys: int
) -> DataFrame:
    """Filter to ``n_keys`` distinct symbols or symbol-date pairs, keeping at least the latest record per bar.

    A small key set is broadcast to filter the scan. A large one needs a shuffle join, so deduplicate first.
    """
    candidates_df = raw_df if can_broadcast(n_keys) else current_rows(raw_df)
    return candidates_df.join(with_join_hint(keys_df, n_keys), keys_df.columns)


def _as_bars(current_df: DataFrame) -> DataFrame:
    return current_df.selectExpr(
        "symbol",
        "run_date AS trade_date",
        *QUOTE.names,
        "ingested_at",
        *week_partition_columns(current_df),
    )


def filter_clean(current_df: DataFrame) -> DataFrame:
    """Return the current rows that pass all quality rules, with ``run_date`` renamed to ``trade_date``."""
    return _as_bars(current_df.where(is_clean()))


def filter_traded(current_df: DataFrame) -> DataFrame:
    """Return the clean current rows that have positive volume, with ``run_date`` renamed to ``trade_date``."""
    return _as_bars(current_df.where(is_tradable())).drop("ingested_at")


def _filter_histories(
    raw_df: DataFrame, is_valid: Column, weekly: bool = False
) -> DataFrame:
    """Return valid current bars. Invalid rows get a null close first, to avoid shuffling validation columns."""
    masked_df = raw_df.withColumn("close", F.when(is_valid, F.col("close"))).select(
        *LANDING_KEY, *QUOTE.names
    )
    return _as_bars(
        current_histories(masked_df, weekly=weekly).where("close IS NOT NULL")
    )


def clean_bars(raw_df: DataFrame, *, weekly: bool = False) -> DataFrame:
    """Return one clean bar per symbol and date, with no fallback to earlier records if the latest is invalid.

    If ``weekly`` is set, the result is partitioned with ``repartition_by_week`` and includes overlap rows.
    """
    return _filter_histories(raw_df, is_clean(), weekly)


def traded_bars(raw_df: DataFrame) -> DataFrame:
    """Return the clean bars with positive volume, the base dataset for all research."""
    return _filter_histories(raw_df, is_tradable()).drop("ingested_at")


def latest_bars(raw_df: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` traded bars, ordered by date descending and then by symbol.

    The latest date usually has enough bars, so older dates are shuffled only when more are needed.
    """
    dates = sorted(count_rows_per_date(raw_df, "run_date"))
    n_dates = 1
    while True:
        recent_df = raw_df.where(
            F.col("run_date") >= min(dates[-n_dates:], default=date.max)
        )
        latest_df = (
            filter_traded(current_rows(recent_df))
            .orderBy(F.desc("trade_date"), "symbol")
            .limit(count)
        )
        materialized_df, n_found = materialize_with_count(latest_df)
        if n_dates >= len(dates) or n_found == count:
            return materialized_df
        n_dates *= 8


def count_rows_per_date(rows: DataFrame, date_column: str) -> dict[date, int]:
    """Collect the row count per date. The result size depends on the number of dates, not on data volume."""
    return dict(sorted(rows.groupBy(date_column).count().collect()))
