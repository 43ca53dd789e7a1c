"""Near-duplicate detection using MinHash LSH candidates, odd-sketch filtering and exact Jaccard verification.

No step materializes all pairs in a bucket. Identical shingle sets are deduplicated first. Each document is then
compared with the most central document (the leader) of its buckets, which resolves a large cluster of near
duplicates in linear time. Only documents not linked to a bucket's leader are compared with all of its other
members, in tiles of bounded size.
"""

from collections.abc import Iterable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.odd_sketches import OddSketcher
from barlake.llm.texts import Ragged, map_texts, splitmix64, build_shingle_sets
from barlake.llm.tiles import deal_tiles, get_side_indices
from barlake.operators.graphs import connected_components
from barlake.operators.groups import map_groups
from barlake.operators.joins import join_lookup
from barlake.sources.scratch import broadcast_if_small, materialize


class SimilarityConfig(NamedTuple):
    """Near-duplicate settings: words per shingle, minimum Jaccard ``similarity`` and sketch parameters."""

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: OddSketcher = OddSketcher()


# Target number of documents per tile block. Documents with more than _USUAL_SHINGLES shingles count as more than one.
BLOCK_DOCUMENTS = 1000
_USUAL_SHINGLES = 500


def near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the document's connected component.

    ASCII letters are lower-cased and text is split on ASCII whitespace. A null or blank text has no shingles and
    matches nothing. Rows that share an id are treated as one document, which can match on any of its texts. A row
    with a null id matches nothing, has a null component and is kept. Other columns are ignored.
    """
    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS id", "text")
    sketches = materialize(
        map_texts(
            texts,
            lambda batch: _compute_sketches(batch, config),
            "id bigint, n_shingles bigint, digest binary, bands array<bigint>, sketch binary",
        )
    )
    eligible = sketches.where("id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
    )
    unique_sets = materialize(
        eligible.groupBy("digest").agg(
            F.min("id").alias("id"), *sketch_aggs, F.count("*").alias("copies")
        )
    )
    duplicate_sets = unique_sets.where("copies > 1").selectExpr(
        "digest", "id AS b", "copies"
    )
    exact_edges = join_lookup(
        eligible.selectExpr("digest", "id AS a"),
        duplicate_sets,
        ["digest"],
        counted_in="copies",
    ).select("a", "b")

    doc_leaders = materialize(_select_bucket_leaders(unique_sets))
    candidate_texts = materialize(
        texts.join(
            broadcast_if_small(doc_leaders.select("id").distinct()), "id", "left_semi"
        )
    )
    loads = unique_sets.selectExpr(
        "id",
        "sketch",
        f"greatest(n_shingles / {_USUAL_SHINGLES}, 1) / {block_documents} AS load",
    )

    def find_edges(members: DataFrame) -> DataFrame:
        return materialize(
            _find_verified_edges(
                materialize(members.join(loads, "id")), candidate_texts, config
            )
        )

    leader_edges = find_edges(_group_by_best_leader(doc_leaders))
    components = connected_components(
        exact_edges.union(leader_edges).union(
            find_edges(_build_unresolved_groups(doc_leaders, leader_edges))
        )
    )
    return sketches.join(components, F.col("id") == F.col("node"), "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(root, id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, and deduplicate its rows by text."""
    doc_status = (
        near_duplicates(docs, config)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = materialize(doc_status.where("NOT kept OR count > 1"))
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_docs = docs.join(
        broadcast_if_small(duplicates.where("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id", "text"])).to(
        docs.schema
    )


def _compute_sketches(batch: pa.RecordBatch, config: SimilarityConfig) -> Iterable:
    sets = build_shingle_sets(batch["text"], config.shingle_words)
    sketcher = config.sketches
    digests = np.stack(
        [
            sets.reduce(np.add, sets.values),
            sets.reduce(np.add, splitmix64(sets.values)),
        ],
        axis=1,
    )
    samples = sketcher.sample(sets)
    bands = Ragged(
        sketcher.band_keys(samples).ravel(), sketcher.bands * np.arange(len(batch) + 1)
    )
    return (
        batch["id"],
        sets.lengths,
        _rows_to_bytes(digests),
        bands.to_arrow(),
        _rows_to_bytes(sketcher.fold(samples)),
    )


def _rows_to_bytes(matrix: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in matrix]


def _select_bucket_leaders(unique_sets: DataFrame) -> DataFrame:
    """Pair each ``id`` that shares a bucket with each ``leader`` of its buckets and that leader's ``company`` score.

    ``company`` measures centrality as the total size of a document's shared buckets. A bucket's leader is its
    highest-scoring member, which approximates the centre of the cluster.
    """
    bands = unique_sets.selectExpr("id", "explode(bands) AS band")
    shared = join_lookup(
        bands,
        bands.groupBy("band").count().where("count > 1"),
        ["band"],
        counted_in="count",
    )
    members = materialize(
        shared.select(
            "band", "id", F.sum("count").over(Window.partitionBy("id")).alias("company")
        )
    )
    leader_agg = F.expr("max(struct(company, ~id AS inverse)) AS best")
    doc_leaders = join_lookup(
        members,
        members.groupBy("band").agg(leader_agg, F.count("*").alias("size")),
        ["band"],
        counted_in="size",
    )
    return doc_leaders.selectExpr(
        "id", "~best.inverse AS leader", "best.company"
    ).distinct()


def _group_by_best_leader(doc_leaders: DataFrame) -> DataFrame:
    """Group documents by their highest-scoring leader, marking the leader as the group's probe."""
    best_leaders = (
        doc_leaders.groupBy("id")
        .agg(F.expr("max_by(leader, struct(company, ~leader)) AS leader"))
        .where("leader <> id")
    )
    return best_leaders.selectExpr(
        "leader AS `group`", "stack(2, id, false, leader, true) AS (id, probe)"
    ).distinct()


def _build_unresolved_groups(
    doc_leaders: DataFrame, leader_edges: DataFrame
) -> DataFrame:
    """Build groups covering all buckets, marking members not yet linked to the leader as probes."""
    with_parents = join_lookup(
        doc_leaders, leader_edges.toDF("leader", "top"), ["leader"], "left"
    )
    labelled = with_parents.join(leader_edges.toDF("id", "label"), "id", "left")
    return labelled.selectExpr(
        "coalesce(top, leader) AS `group`",
        "id",
        "coalesce(label, id) <> coalesce(top, leader) AS probe",
    ).distinct()


def _find_verified_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges from ``a`` to a probe ``b`` that span the components formed by probe matches within each group.

    To limit the shuffle, texts are joined only to the tile assignments that pass the sketch filter.
    """
    assignments = deal_tiles(members)
    candidates = map_groups(
        assignments,
        "tile",
        lambda tile: _filter_candidates(tile, config),
        assignments.schema.toDDL(),
    )
    candidate_texts = texts.join(broadcast_if_small(candidates), "id").distinct()
    return map_groups(
        candidate_texts,
        "tile",
        lambda tile: _verify_candidates(tile, config),
        "a bigint, b bigint",
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, config: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    left, right = get_side_indices(tile)
    ids = tile["id"].to_numpy()
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    pair_mask = config.sketches.may_reach(
        config.similarity, sketches[left], sketches[right]
    )
    return left, right, pair_mask & (ids[left, None] != ids[right])


def _filter_candidates(tile: pa.RecordBatch, config: SimilarityConfig) -> Iterable:
    left, right, pair_mask = _find_candidate_pairs(tile, config)
    return tile.take(
        np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)])
    ).columns


def _verify_candidates(tile: pa.RecordBatch, config: SimilarityConfig) -> Iterable:
    left, right, pair_mask = _find_candidate_pairs(tile, config)
    shingle_hashes = build_shingle_sets(tile["text"], config.shingle_words)
    codes, unique_hashes = pd.factorize(shingle_hashes.values)
    sets = Ragged(codes, shingle_hashes.offsets)
    in_probe = np.zeros(len(unique_hashes), bool)
    threshold = Fraction(config.similarity).limit_denominator(10_000)
    root = np.arange(len(tile))
    for probe, is_candidate in zip(left, pair_mask):
        candidates = right[is_candidate & (root[right] != root[probe])]
        if len(candidates):
            probe_set = sets.row(probe)
            candidate_sets = sets.take(candidates)
            in_probe[probe_set] = True
            overlap = candidate_sets.reduce(np.add, in_probe[candidate_sets.values])
            in_probe[probe_set] = False
            matches = candidates[
                overlap * threshold.denominator
                >= (len(probe_set) + candidate_sets.lengths - overlap)
                * threshold.numerator
            ]
            root[np.isin(root, root[matches])] = root[probe]
    ids = tile["id"].to_numpy()
    is_non_root = ids != ids[root]
    return ids[is_non_root], ids[root[is_non_root]]
