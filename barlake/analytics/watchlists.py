"""Watchlist analytics: daily returns, pairwise correlations and clusters of correlated symbols."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.features import bar_returns
from barlake.operators.graphs import connected_components
from barlake.operators.joins import join_salted
from barlake.operators.series import (
    MIN_RETURNS,
    flatten_to_numpy,
    map_batches,
    align_to_calendar,
    return_series,
)
from barlake.operators.watchlists import members
from barlake.sources.scratch import materialize

# Joins replicate a symbol's history for each watchlist that contains it. This is the target number of copies per task.
SEATS_PER_TASK = 1000

# Members per watchlist block. A task correlates two blocks at a time, regardless of watchlist size.
BLOCK_SIZE = 256

# A variance below this fraction of the sum of squares is unreliable due to catastrophic cancellation.
_CANCELLATION = 1e-6


def compute_daily_performance(bars: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute each watchlist's daily equal-weight return, turnover and best-performing member.

    Selecting the best member requires a sort. Rows are repartitioned first to avoid skew: the join fans out a
    symbol's bars to all its watchlists, and the task holding a hot symbol would otherwise have to sort them all.
    """
    return (
        join_salted(bar_returns(bars), members(watchlists), "symbol", SEATS_PER_TASK)
        .selectExpr(
            "list_id",
            "trade_date",
            "symbol",
            "bar_return",
            "close * volume AS turnover",
        )
        .repartition("list_id", "trade_date")
        .groupBy("list_id", "trade_date")
        .agg(
            F.expr("count(*) AS n_members"),
            F.expr("avg(bar_return) AS mean_return"),
            F.expr("sum(turnover) AS turnover"),
            F.expr("min(struct(-bar_return, symbol)).symbol AS best_symbol"),
        )
    )


def compute_pair_correlations(
    bars: DataFrame,
    watchlists: DataFrame,
    min_days: int = MIN_RETURNS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the return correlation of each pair of symbols that share a watchlist, over their overlapping dates.

    To avoid generating a row per pair and date, each watchlist is split into blocks. Each pair of blocks forms
    a tile of bounded size, whose correlations are computed with a few matrix products. This distributes a large
    watchlist across many tasks and shuffles only one result row per pair.
    """
    block_assignments = members(watchlists).selectExpr(
        "list_id",
        "symbol",
        f"place DIV {block_size} AS block",
        f"explode(sequence(0, (list_size - 1) DIV {block_size})) AS other_block",
    )
    tiles = (
        join_salted(
            return_series(bars, min_days), block_assignments, "symbol", SEATS_PER_TASK
        )
        .groupBy(
            "list_id",
            F.expr("least(block, other_block) AS low"),
            F.expr("greatest(block, other_block) AS high"),
        )
        .agg(
            F.expr(
                "collect_list(struct(symbol, block, trade_date, bar_return)) AS series"
            )
        )
    )
    schema = "a string, b string, n_days bigint, correlation double"
    return (
        map_batches(tiles, partial(_correlate_tiles, min_days=min_days), schema)
        .groupBy(
            F.expr("least(a, b) AS symbol_a"), F.expr("greatest(a, b) AS symbol_b")
        )
        .agg(
            F.expr("count(*) AS n_lists"),
            F.expr("max(n_days) AS n_days"),
            F.expr("max(correlation) AS correlation"),
        )
    )


def _correlate_tiles(
    batches: Iterator[pa.RecordBatch], min_days: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low_block, high_block, tile in zip(
            batch["low"].to_pylist(), batch["high"].to_pylist(), batch["series"]
        ):
            symbols, blocks, dates, returns = tile.values.flatten()
            values, is_present = align_to_calendar(
                dates, returns, np.unique(flatten_to_numpy(dates))
            )
            order = (
                np.arange(len(symbols))
                if low_block == high_block
                else blocks.to_numpy()
            )
            a, b, n_days, correlation = _compute_pairwise_pearson(
                values, is_present, order[:, None] < order, min_days
            )
            yield pa.record_batch(
                {
                    "a": symbols.take(a),
                    "b": symbols.take(b),
                    "n_days": n_days.astype(np.int64),
                    "correlation": pa.array(correlation, from_pandas=True),
                }
            )


def _compute_pairwise_pearson(
    values: np.ndarray, is_present: np.ndarray, pair_mask: np.ndarray, min_days: int
) -> tuple[np.ndarray, ...]:
    """Return row indices, overlap counts and Pearson correlations of selected pairs sharing at least ``min_days`` days."""
    mask = is_present.astype(float)
    n_days = mask @ mask.T
    sums = values @ mask.T
    squares = values**2 @ mask.T
    products = values @ values.T
    a, b = np.nonzero(pair_mask & (n_days >= min_days))
    with np.errstate(divide="ignore", invalid="ignore"):
        squared_deviations = squares - sums**2 / n_days
        correlation = (
            (products - sums * sums.T / n_days)
            / np.sqrt(squared_deviations * squared_deviations.T)
        )[a, b]
    is_unstable = squared_deviations <= _CANCELLATION * squares
    for pair in np.flatnonzero(is_unstable[a, b] | is_unstable[b, a]):
        x, y = values[[a[pair], b[pair]]][:, is_present[a[pair]] & is_present[b[pair]]]
        correlation[pair] = (
            np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else np.nan
        )
    return a, b, n_days[a, b], np.clip(correlation, -1, 1)


def cluster_correlated_symbols(
    pairs: DataFrame, min_correlation: float = 0.6
) -> DataFrame:
    """Cluster the symbols from ``compute_pair_correlations`` into connected components of correlated pairs.

    Only pairs that meet ``min_correlation`` are stored as edges. Other pairs become self-loops to retain their symbols.
    """
    edge = "array(struct(symbol_a AS a, symbol_b AS b))"
    self_loops = "array(struct(symbol_a AS a, symbol_a AS b), struct(symbol_b AS a, symbol_b AS b))"
    edges = materialize(
        pairs.selectExpr(
            f"inline(IF(correlation >= {min_correlation}, {edge}, {self_loops}))"
        ).distinct()
    )
    components = connected_components(edges.where("a <> b")).withColumnRenamed(
        "node", "symbol"
    )
    component_counts = components.groupBy(F.col("root").alias("group_symbol")).agg(
        F.expr("count(*) AS followers")
    )
    return (
        edges.selectExpr("explode(array(a, b)) AS symbol", "a <> b AS linked")
        .groupBy("symbol")
        .agg(F.expr("count_if(linked) AS n_links"))
        .join(components, "symbol", "left")
        .withColumn("group_symbol", F.coalesce("root", "symbol"))
        .join(component_counts, "group_symbol", "left")
        .selectExpr(
            "symbol",
            "group_symbol",
            "coalesce(followers, 0) + 1 AS group_size",
            "n_links",
        )
    )
