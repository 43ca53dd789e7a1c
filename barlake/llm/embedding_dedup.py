"""Near-duplicate detection for embeddings using sorted random-projection signatures (SimHash; Charikar, 2002).

Each pass packs the signs of random projections into an integer signature, sorts the vectors by it, and compares
each vector with the next ``window`` vectors. The final links are the union of the pairs verified in all passes.

The pass count assumes that all vectors with the same signature prefix are compared. In dense regions a prefix
bucket can exceed the window, so it is compared exhaustively in tiles. Recall therefore holds for any distribution.

A dense cluster of near-duplicates has too many links to enumerate. The passes only record enough edges to connect
its members, and the links within the cluster are counted exactly afterwards.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.texts import use_small_batches
from barlake.llm.tiles import deal_tiles, get_side_indices
from barlake.operators.graphs import connected_components, local_connected_components
from barlake.operators.groups import map_groups
from barlake.operators.joins import join_skewed, join_lookup
from barlake.operators.ranking import with_position
from barlake.operators.series import flatten_to_numpy, map_batches
from barlake.session import run_concurrently
from barlake.sources.scratch import materialize, materialize_with_count

_SIGNATURE_BITS = 62
# Real embeddings are not uniform on the unit sphere, so require a few more matching bits than uniform data needs.
_SPARE_BITS = 2
_WINDOWS_PER_BLOCK = 8
_WINDOWS_PER_TILE_SIDE = 4
# A vector belongs to a dense cluster once its degree exceeds this fraction of the window size.
_CROWDED_SHARE = 1 / 16
# Passes are batched into one job while their copies of the vectors fit in this size. Otherwise they run one at a time.
_JOB_BYTES = 8 << 30
_EDGES = "a bigint, b bigint, in_crowd boolean"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    window: int = 256,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (minimum ID in the connected component) and ``kept`` per row.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``. Enough passes run
    to find a pair exactly at the threshold with probability ``recall``; more similar pairs have higher recall.

    An ``embedding`` that is null, empty or all zeros, or contains a null, NaN or infinity, has no links. Vectors of
    different dimensions are never linked. Rows with the same ID are represented by their minimum valid vector. A row
    with a null ID has no links, gets a null component and is kept. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    use_small_batches(spark)
    rows = embeddings.selectExpr("CAST(vec_id AS BIGINT) AS id", "embedding AS vector")
    vectors = materialize(_get_valid_vectors(rows))
    n_vectors, n_elements = vectors.selectExpr(
        "count(*)", "coalesce(sum(size(vector)), 1)"
    ).first()
    passes = range(estimate_num_passes(n_vectors, min_cosine, window, recall))
    passes_per_job = max(1, _JOB_BYTES // (8 * n_elements))
    prefix_bits = math.floor(_compute_prefix_bits(n_vectors, window))
    edge_dfs = (
        materialize(
            _find_pass_edges(
                vectors,
                passes[i : i + passes_per_job],
                min_cosine,
                window,
                prefix_bits,
                seed,
            )
        )
        for i in passes[::passes_per_job]
    )
    edges = reduce(lambda acc, df: materialize(acc.union(df).distinct()), edge_dfs)
    components, degrees = run_concurrently(
        spark,
        lambda: connected_components(edges),
        lambda: _compute_degrees(edges, vectors, min_cosine, window),
    )
    return (
        rows.join(degrees, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, id) AS component_id",
            "root IS NULL AS kept",
        )
    )


def estimate_num_passes(
    n_vectors: int, min_cosine: float, window: int, recall: float
) -> int:
    """Estimate the passes needed for ``recall``, assuming a pass finds pairs that share a window-sized prefix bucket."""
    if n_vectors <= window + 1 or min_cosine >= 1:
        return 1
    collision_prob = (1 - math.acos(min_cosine) / math.pi) ** _compute_prefix_bits(
        n_vectors, window
    )
    return math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))


def _compute_prefix_bits(n_vectors: int, window: int) -> float:
    return math.log2(max(n_vectors / window, 1)) + _SPARE_BITS


def _get_valid_vectors(rows: DataFrame) -> DataFrame:
    with_norms = rows.withColumn(
        "norm", F.expr("aggregate(vector, 0D, (norm, x) -> hypot(norm, x))")
    )
    valid_vectors = with_norms.where(
        "id IS NOT NULL AND norm > 0 AND norm < double('inf')"
    )
    return (
        valid_vectors.groupBy("id")
        .agg(F.min(F.struct("vector", "norm")).alias("least"))
        .select("id", "least.*")
    )


def _normalise_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return (
        flatten_to_numpy(batch["vector"]).astype(float).reshape(len(batch), -1)
        / batch["norm"].to_numpy()[:, None]
    )


def _find_pass_edges(
    vectors: DataFrame,
    passes: range,
    min_cosine: float,
    window: int,
    prefix_bits: int,
    seed: int,
) -> DataFrame:
    """Return the distinct edges found by ``passes``. ``in_crowd`` edges record connectivity and may not be links."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims).tolist():
                dim_batch = batch.filter(dims == dim)
                unit_vecs = _normalise_vectors(dim_batch)
                for pass_id in passes:
                    hyperplanes = np.random.default_rng(
                        [seed, pass_id]
                    ).standard_normal((dim, _SIGNATURE_BITS))
                    signature = (unit_vecs @ hyperplanes > 0) @ (
                        1 << np.arange(_SIGNATURE_BITS)
                    )
                    ordering = np.full(len(dim_batch), pass_id << 32 | dim)
                    yield pa.record_batch(
                        {
                            "ordering": ordering,
                            "signature": signature,
                            "id": dim_batch["id"],
                        }
                    )

    signatures = materialize(
        map_batches(
            vectors, compute_signatures, "ordering bigint, signature bigint, id bigint"
        )
    )
    block_rows = _WINDOWS_PER_BLOCK * window
    # Replicate each block's first window into the previous block so neighbours across the boundary are compared.
    assignments = with_position(
        signatures, ["ordering"], ["signature", "id"]
    ).selectExpr(
        "*",
        f"explode(sequence(greatest(position - {window}, 0) DIV {block_rows}, position DIV {block_rows})) AS block",
    )
    blocks = assignments.selectExpr(
        "id", "position", "xxhash64(ordering, block) AS block"
    ).join(vectors, "id")
    edges = map_groups(
        blocks,
        "block",
        lambda block: _compare_windows(block, min_cosine, window),
        _EDGES,
    )

    buckets = signatures.selectExpr(
        "id",
        f"xxhash64(ordering, signature >> {_SIGNATURE_BITS - prefix_bits}) AS `group`",
    )
    oversized_buckets = buckets.groupBy("group").count().where(f"count > {window + 1}")
    oversized_members = join_lookup(
        buckets, oversized_buckets, ["group"], counted_in="count"
    ).drop("count")
    members, n_members = materialize_with_count(oversized_members)
    if n_members:
        edges = edges.union(
            _find_group_edges(
                materialize(members.join(vectors, "id")), min_cosine, window
            )
        )
    return edges.distinct()


def _find_group_edges(members: DataFrame, min_cosine: float, window: int) -> DataFrame:
    """Build edges covering all links in each ``group``: core vectors form a star, probes are compared exhaustively."""
    flagged_members = _assign_probes(members, min_cosine, window)
    core = flagged_members.where("NOT probe").select("group", "id")
    roots = core.groupBy("group").agg(
        F.expr("min(id) AS root"), F.expr("count(*) AS count")
    )
    star_edges = join_lookup(core, roots, ["group"], counted_in="count").where(
        "id <> root"
    )

    def compare_tile(tile: pa.RecordBatch) -> Iterable:
        left, right, adjacency = _compute_tile_adjacency(tile, min_cosine)
        first, second = np.nonzero(adjacency)
        return _build_edges(tile["id"].to_numpy(), left[first], right[second], window)

    probe_edges = map_groups(deal_tiles(flagged_members), "tile", compare_tile, _EDGES)
    return probe_edges.union(
        star_edges.selectExpr("id AS a", "root AS b", "true AS in_crowd")
    )


def _compute_tile_adjacency(
    tile: pa.RecordBatch, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and an adjacency matrix that marks each link between them once."""
    left, right = get_side_indices(tile)
    unit_vecs = _normalise_vectors(tile)
    adjacency = unit_vecs[left] @ unit_vecs[right].T >= min_cosine
    return (
        left,
        right,
        np.triu(adjacency, 1) if np.array_equal(left, right) else adjacency,
    )


def _compare_windows(block: pa.RecordBatch, min_cosine: float, window: int) -> Iterable:
    block = block.sort_by("position")
    unit_vecs = _normalise_vectors(block)
    ids = block["id"].to_numpy()
    pairs = [
        start
        + np.argwhere(
            unit_vecs[start : start + window] @ unit_vecs[start : start + 2 * window].T
            >= min_cosine
        )
        for start in range(0, len(unit_vecs), window)
    ]
    first, second = np.concatenate(pairs).T
    in_window = (first < second) & (second <= first + window)
    return _build_edges(ids, first[in_window], second[in_window], window)


def _build_edges(
    ids: np.ndarray, first: np.ndarray, second: np.ndarray, window: int
) -> Iterable:
    """Build an edge list from row indices ``first`` and ``second``, collapsing dense clusters into star graphs."""
    is_dense = (
        np.bincount(np.concatenate([first, second]), minlength=len(ids))
        > _CROWDED_SHARE * window
    )
    has_dense_endpoint = is_dense[first] | is_dense[second]
    is_dense[first[has_dense_endpoint]] = is_dense[second[has_dense_endpoint]] = True
    in_cluster = is_dense[first] & is_dense[second]
    a = np.maximum(ids[first], ids[second])
    b = np.minimum(ids[first], ids[second])
    members, roots = local_connected_components(a[in_cluster], b[in_cluster])
    a = np.concatenate([members, a[~in_cluster]])
    b = np.concatenate([roots, b[~in_cluster]])
    return a, b, np.arange(len(a)) < len(members)


def _compute_degrees(
    edges: DataFrame, vectors: DataFrame, min_cosine: float, window: int
) -> DataFrame:
    """Compute ``n_links`` per ``id``: all links within its dense cluster, plus the other links the passes found."""
    components = connected_components(edges.where("in_crowd"))
    clusters = materialize(
        components.selectExpr(
            "explode(array(node, root)) AS id", "root AS `group`"
        ).distinct()
    )
    sparse_counts = (
        edges.where("NOT in_crowd")
        .join(clusters.toDF("a", "crowd_a"), "a", "left")
        .join(clusters.toDF("b", "crowd_b"), "b", "left")
        .where("(crowd_a = crowd_b) IS NOT TRUE")
        .selectExpr("explode(array(a, b)) AS id", "1L AS n_links")
    )
    dense_counts = _count_dense_cluster_edges(
        clusters.join(vectors, "id"), min_cosine, window
    )
    return materialize(
        sparse_counts.union(dense_counts)
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _assign_probes(members: DataFrame, min_cosine: float, window: int) -> DataFrame:
    """Flag vectors beyond half the threshold angle from their group's centroid as ``probe``.

    The remaining (core) vectors are guaranteed to be linked to each other, so only probes need comparing.
    """
    block_rows = _WINDOWS_PER_TILE_SIDE * window
    centroids = (
        members.selectExpr("`group`", "norm", "posexplode(vector) AS (axis, x)")
        .groupBy("group", "axis")
        .agg(F.expr("sum(x / norm) AS x"))
        .groupBy("group")
        .agg(
            F.expr("sort_array(collect_list(struct(axis, x))).x AS centre"),
            F.expr("sqrt(sum(x * x)) AS reach"),
        )
    )
    dot_product = "aggregate(zip_with(vector, centre, (x, y) -> x / norm * y), 0D, (total, term) -> total + term)"
    near_centroid = (
        f"{dot_product} > reach * {math.cos(math.acos(min_cosine) / 2) + 1e-9}D"
    )
    return materialize(
        join_skewed(members, materialize(centroids), ["group"]).selectExpr(
            "`group`",
            "id",
            "vector",
            "norm",
            f"NOT {near_centroid} AS probe",
            f"1D / {block_rows} AS load",
        )
    )


def _count_dense_cluster_edges(
    members: DataFrame, min_cosine: float, window: int
) -> DataFrame:
    flagged_members = _assign_probes(members, min_cosine, window)
    core = flagged_members.where("NOT probe").select("group", "id")
    core_sizes = core.groupBy("group").count()
    core_degrees = join_lookup(
        core, core_sizes, ["group"], counted_in="count"
    ).selectExpr("id", "count - 1 AS n_links")

    def count_tile_links(tile: pa.RecordBatch) -> Iterable:
        left, right, adjacency = _compute_tile_adjacency(tile, min_cosine)
        counts = np.zeros(len(tile), np.int64)
        counts[left] += adjacency.sum(axis=1)
        counts[right] += adjacency.sum(axis=0)
        return tile["id"], counts

    return core_degrees.union(
        map_groups(
            deal_tiles(flagged_members),
            "tile",
            count_tile_links,
            "id bigint, n_links bigint",
        )
    )
