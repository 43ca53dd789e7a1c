"""Approximate nearest neighbour search over the return series of all symbols.

An all-pairs comparison is quadratic. Instead, each tree in a random projection forest partitions the symbols into
fixed-size cells, and symbols are only compared within a cell, so a forest has a constant cost per symbol.
Recall drops as the number of symbols grows, so results are validated against an exact search on a sample,
and forests are added until the similarity gap is within tolerance.

Each tree level splits the return vectors with a hyperplane through their mean. Its normal is a random linear
combination of all vectors, so splits follow common factors rather than idiosyncratic noise.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.groups import map_groups
from barlake.operators.ranking import with_position
from barlake.operators.series import (
    collect_series_dates,
    map_series,
    return_series,
    sum_over_batches,
    unit_vectors,
    drop_constant_series,
)
from barlake.sources.scratch import materialize, materialize_with_count

TREES = 6
CELL_SIZE = 512
MAX_SHORTFALL = 0.03

# Tree depth, enough for about a trillion distinct leaves.
_LEVELS = 40
# Size of the validation sample (selected by symbol hash) and the margin for sampling error, in standard errors.
_AUDITED_SYMBOLS = 1024
_STANDARD_ERRORS = 4
# Approximate number of series per block in the exact search.
_BLOCK_SIZE = 1024
_MATCHES = "shape bigint, other bigint, similarity double"


def find_similar_symbols(
    bars: DataFrame,
    count: int = 5,
    trees: int = TREES,
    cell_size: int = CELL_SIZE,
    max_shortfall: float = MAX_SHORTFALL,
) -> DataFrame:
    """Find each symbol's ``count`` nearest neighbours by the cosine similarity of their centred returns.

    Similarity scores are exact. Forests of ``trees`` trees are searched until validation shows the mean similarity
    is within ``max_shortfall`` of the optimum. Falls back to an exact search if that would take more comparisons
    than there are pairs. Identical series are deduplicated for the search, and their symbols ranked alphabetically.
    """
    if cell_size < 2 * (count + 1):
        raise ValueError(
            f"Cells of {cell_size} symbols may hold too few to name {count} neighbours."
        )
    series, n_symbols = materialize_with_count(
        drop_constant_series(return_series(bars)).withColumn(
            "shape", F.xxhash64("trade_date", "bar_return")
        )
    )
    # Keep one extra match, because a symbol's top matches may include itself.
    top_k = count + 1
    shape_members, n_shapes = materialize_with_count(
        _get_top_n_per_key(series, "shape", top_k, F.col("symbol")), "position = 1"
    )
    shapes = shape_members.where("position = 1").drop("symbol", "position")
    calendar = collect_series_dates(shape_members)
    sort_order = F.desc("similarity"), F.col("neighbour")

    def search_cell(cell: pa.RecordBatch) -> Iterable:
        return _find_top_k_matches(cell, slice(None), slice(None), calendar, top_k)

    def select_top_neighbours(matches: DataFrame) -> DataFrame:
        candidates = (
            matches.groupBy("shape", "other")
            .agg(F.max("similarity").alias("similarity"))
            .join(
                shape_members.selectExpr("shape AS other", "symbol AS neighbour"),
                "other",
            )
        )
        return materialize(_get_top_n_per_key(candidates, "shape", top_k, *sort_order))

    sorted_by_hash = series.select("symbol", "shape").orderBy(
        F.xxhash64("symbol"), "symbol"
    )
    sample = materialize(sorted_by_hash.limit(_AUDITED_SYMBOLS))
    sample_shapes = shapes.join(F.broadcast(sample), "shape", "left_semi")
    ground_truth = select_top_neighbours(
        _find_exact_neighbours(
            sample_shapes, _AUDITED_SYMBOLS, shapes, n_shapes, calendar, top_k
        )
    )

    n_cells = math.ceil(n_shapes / cell_size)
    neighbours = None
    for forest in range(max(1, n_cells // trees)):
        cell_members = cells_of(shapes, calendar, trees, n_cells, forest).join(
            shapes, "shape"
        )
        matches = map_groups(cell_members, "cell", search_cell, _MATCHES)
        neighbours = select_top_neighbours(
            matches
            if neighbours is None
            else matches.union(neighbours.select(*matches.columns))
        )
        if (
            _estimate_similarity_gap(neighbours, ground_truth, sample, n_symbols)
            <= max_shortfall
        ):
            break
    else:
        neighbours = select_top_neighbours(
            _find_exact_neighbours(shapes, n_shapes, shapes, n_shapes, calendar, top_k)
        )
    symbol_pairs = (
        series.select("symbol", "shape")
        .join(neighbours, "shape")
        .where("symbol <> neighbour")
    )
    return _get_top_n_per_key(symbol_pairs, "symbol", count, *sort_order).select(
        "symbol", "position", "neighbour", "similarity"
    )


def _find_top_k_matches(
    rows: pa.RecordBatch,
    queries: slice,
    candidates: slice,
    calendar: np.ndarray,
    count: int,
) -> Iterable:
    """Return the ``count`` most similar rows in the ``candidates`` slice for each row in the ``queries`` slice."""
    vectors = unit_vectors(rows, calendar)
    shapes = rows["shape"].to_numpy()
    similarity = vectors[queries] @ vectors[candidates].T
    count = min(count, similarity.shape[1])
    query_idx = np.repeat(np.arange(len(similarity)), count)
    candidate_idx = np.argpartition(similarity, -count, axis=1)[:, -count:].ravel()
    return (
        shapes[queries][query_idx],
        shapes[candidates][candidate_idx],
        similarity[query_idx, candidate_idx],
    )


def _find_exact_neighbours(
    queries: DataFrame,
    n_queries: int,
    shapes: DataFrame,
    n_shapes: int,
    calendar: np.ndarray,
    count: int,
) -> DataFrame:
    """Find each query's top ``count`` matches in every block of ``shapes``. A tile pairs one block from each side."""
    height, width = (max(1, math.ceil(n / _BLOCK_SIZE)) for n in (n_queries, n_shapes))
    query_rows = queries.selectExpr(
        "*", f"pmod(shape, {height}) AS y", f"explode(sequence(0, {width - 1})) AS x"
    )
    candidate_rows = shapes.selectExpr(
        "*", f"explode(sequence(0, {height - 1})) AS y", f"pmod(shape, {width}) AS x"
    )
    tile_rows = query_rows.withColumn("offered", F.lit(False)).unionByName(
        candidate_rows.withColumn("offered", F.lit(True))
    )

    def search_tile(tile: pa.RecordBatch) -> Iterable:
        split_idx = tile["offered"].false_count
        return _find_top_k_matches(
            tile.sort_by("offered"),
            slice(split_idx),
            slice(split_idx, None),
            calendar,
            count,
        )

    return map_groups(
        tile_rows.withColumn("tile", F.expr(f"y * {width} + x")),
        "tile",
        search_tile,
        _MATCHES,
    )


def _estimate_similarity_gap(
    neighbours: DataFrame, ground_truth: DataFrame, sample: DataFrame, n_symbols: int
) -> float:
    """Return an upper confidence bound on the mean similarity gap to the exact neighbours, across all symbols."""
    # Both sums include a symbol's match with itself or an identical series, which cancels out.
    exact_totals = ground_truth.groupBy("shape").agg(
        F.expr("sum(similarity) AS wanted"), F.expr("count(*) - 1 AS n_others")
    )
    gaps = (
        neighbours.join(
            F.broadcast(sample.join(F.broadcast(exact_totals), "shape")), "shape"
        )
        .groupBy("symbol")
        .agg(F.expr("try_divide(max(wanted) - sum(similarity), max(n_others)) AS gap"))
    )
    sample_size, mean, variance = gaps.selectExpr(
        "count(gap)", "avg(gap)", "var_samp(gap)"
    ).first()
    if not sample_size:
        return 0.0
    return mean + _STANDARD_ERRORS * math.sqrt(
        variance * (1 / sample_size - 1 / n_symbols)
    )


def cells_of(
    shapes: DataFrame, calendar: np.ndarray, trees: int, n_cells: int, forest: int = 0
) -> DataFrame:
    """Assign each ``shape`` to one ``cell`` per tree by sorting on leaf ID and splitting into equal-sized cells."""
    mean, normals = _sample_hyperplanes(shapes, calendar, trees * _LEVELS, forest)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path_bits = (unit_vectors(batch, calendar) - mean) @ normals > 0
            leaves = path_bits.reshape(-1, trees, _LEVELS) @ (1 << np.arange(_LEVELS))
            for tree, leaf in enumerate(leaves.T):
                yield pa.record_batch(
                    {
                        "tree": np.full(len(batch), tree),
                        "leaf": leaf,
                        "shape": batch["shape"],
                    }
                )

    leaves = materialize(
        map_series(shapes, assign_leaves, "tree bigint, leaf bigint, shape bigint")
    )
    cell_expr = f"tree * {n_cells} + (position - 1) * {n_cells} DIV group_size"
    return with_position(leaves, ["tree"], ["leaf", "shape"]).selectExpr(
        "shape", f"{cell_expr} AS cell"
    )


def _sample_hyperplanes(
    shapes: DataFrame, calendar: np.ndarray, n_planes: int, forest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and ``n_planes`` normals as columns, each a randomly weighted sum of centred vectors."""

    def compute_weighted_sums(batch: pa.RecordBatch) -> np.ndarray:
        seeds = batch["shape"].to_numpy().view(np.uint64)
        weights = np.array(
            [
                np.random.default_rng([seed, forest]).standard_normal(n_planes)
                for seed in seeds
            ]
        )
        ones = np.ones((len(batch), 1))
        return np.hstack([unit_vectors(batch, calendar), ones]).T @ np.hstack(
            [weights, ones]
        )

    sums = sum_over_batches(
        shapes, compute_weighted_sums, (len(calendar) + 1) * (n_planes + 1)
    ).reshape(-1, n_planes + 1)
    mean = sums[:-1, -1] / max(sums[-1, -1], 1)
    return mean, sums[:-1, :-1] - np.outer(mean, sums[-1, :-1])


def _get_top_n_per_key(
    rows: DataFrame, key: str, count: int, *order: Column
) -> DataFrame:
    """Return the top ``count`` rows per key with their ``position``. Each task applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("position", position).where(f"position <= {count}")
