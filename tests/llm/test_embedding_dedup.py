import numpy as np
import pyarrow as pa

from barlake.llm import embedding_dedup
from barlake.llm.embedding_dedup import find_near_duplicate_vectors, estimate_num_passes
from tests.llm.support import connected_components, table
from tests.support import collect_sorted_rows


def embeddings(spark, rows):
    return table(
        spark,
        list(rows),
        ["id", "norm"],
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
    )


def brute_force_dedup(vectors):
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


def test_clusters_larger_than_window_match_brute_force(spark):
    noise = np.random.default_rng(0).standard_normal
    angles = np.linspace(0, 3, 20)[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    tight_cluster = noise(32) + 0.03 * noise((500, 32))
    loose_cluster = np.ones(32) + 0.19 * noise((300, 32))
    vectors = np.vstack(
        [
            noise((600, 32)),
            tight_cluster,
            loose_cluster,
            chain,
            np.tile(noise(32), (100, 1)),
        ]
    )
    actual = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors.tolist())), window=32
    )
    assert collect_sorted_rows(actual) == brute_force_dedup(vectors)


def test_finds_pairs_just_above_threshold_and_none_below(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_JOB_BYTES", 12 << 20)
    bases = np.linalg.qr(np.random.default_rng(1).standard_normal((2000, 32, 2))).Q
    cosines = np.resize([0.9501, 0.9499], (2000, 1))
    vectors = np.vstack(
        [
            bases[:, :, 0],
            cosines * bases[:, :, 0] + np.sqrt(1 - cosines**2) * bases[:, :, 1],
        ]
    )
    actual = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors.tolist())), window=32
    )
    n_links = np.array(collect_sorted_rows(actual, "vec_id", "n_links"))[:, 1]
    assert n_links[::2].mean() >= 0.995
    assert not n_links[1::2].any()


def test_finds_pairs_in_dense_cluster_with_one_third_of_rows(spark):
    rng = np.random.default_rng(2)
    bases = np.linalg.qr(rng.standard_normal((1000, 63, 2))).Q
    # Each cluster member has a cosine similarity of about 0.88 to the others, except for its one near-duplicate.
    residual_cosines = (rng.uniform(0.9501, 0.96, (1000, 1)) - 0.88) / 0.12
    residuals = np.vstack(
        [
            bases[:, :, 0],
            residual_cosines * bases[:, :, 0]
            + np.sqrt(1 - residual_cosines**2) * bases[:, :, 1],
        ]
    )
    cluster = np.hstack([np.full((2000, 1), np.sqrt(0.88)), np.sqrt(0.12) * residuals])
    vectors = np.vstack([cluster, rng.standard_normal((4000, 64))])
    actual = np.array(
        collect_sorted_rows(
            find_near_duplicate_vectors(
                embeddings(spark, enumerate(vectors.tolist())), window=32
            )
        )
    )
    expected = np.array(brute_force_dedup(vectors))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.997 * expected[:, 1].sum()
    assert (actual == expected).all(axis=1).mean() >= 0.999


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
        [float("inf"), 1],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1, 1]),
        (10, [1, 1]),
        (11, [3e38, 3e38]),
        (12, [1, 1, 0]),
        (None, [1, 1]),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(embeddings(spark, rows))
    ) == [
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        *[(10, 1, 10, True)] * 2,
        (11, 1, 10, False),
        (12, 0, 12, True),
        (None, 0, None, True),
    ]


def test_empty_input(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).count() == 0


def test_num_passes_grows_slowly_with_row_count():
    assert (
        estimate_num_passes(10**4, 0.95, 256, 0.999)
        < estimate_num_passes(10**9, 0.95, 256, 0.999)
        < 100
    )
