from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm import minhash_dedup
from barlake.llm.minhash_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from barlake.llm.odd_sketches import OddSketcher, compute_hamming_distances
from barlake.llm.texts import Ragged, build_shingle_sets
from barlake.llm.tiles import deal_tiles
from tests.llm.support import (
    documents,
    replace_random_words,
    connected_components,
    random_text,
    split_words,
)
from tests.support import collect_sorted_rows


def shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_dedup(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    component_ids = connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


def make_edge_case_texts():
    chain = [random_text(2)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 2, step))
    near_threshold = [
        replace_random_words(random_text(1), 1 + seed % 7, seed) for seed in range(80)
    ]
    shared_passage = [
        f"{random_text(3, 90)} {random_text(seed, seed % 40)}"
        for seed in range(100, 160)
    ]
    at_threshold = ["a b c d e", "a b c d e f", "g h i j", "g h i j k"]
    long_text = random_text(4, 150_000)
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "one\t",
        "É",
        "é",
        "x y",
        "x y",
        long_text,
        replace_random_words(long_text, 900, 0),
        "w" * 700_000,
    ]
    return (
        near_threshold
        + chain
        + shared_passage
        + at_threshold
        + edge_cases
        + [random_text(5)] * 30
    )


@pytest.mark.parametrize(("width", "block_documents"), [(2, 1000), (5, 16)])
def test_clusters_match_brute_force(spark, width, block_documents):
    texts = make_edge_case_texts()
    actual = near_duplicates(
        documents(spark, enumerate(texts), ["id", "kept"]),
        SimilarityConfig(width),
        block_documents,
    )
    assert collect_sorted_rows(actual) == brute_force_dedup(texts, width)


def test_large_near_duplicate_cluster_has_linear_cost(spark, monkeypatch):
    tile_row_counts = []

    def spy_deal_tiles(members):
        tile_row_counts.append(deal_tiles(members).count())
        return deal_tiles(members)

    monkeypatch.setattr(minhash_dedup, "deal_tiles", spy_deal_tiles)
    texts = [replace_random_words(random_text(1, 300), 1, seed) for seed in range(1500)]
    actual = near_duplicates(documents(spark, enumerate(texts)), block_documents=50)
    assert collect_sorted_rows(actual.select("component_id").distinct()) == [(0,)]
    assert sum(tile_row_counts) < 2 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [(1, random_text(1))] * 3 + [
        (2, replace_random_words(random_text(1), 1, 0)),
        (None, random_text(1)),
        (3, None),
        (4, None),
        (5, random_text(2)),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows, ["kept", "count"]))
    assert deduplicated.columns == ["doc_id", "text", "kept", "count"]
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (None,),
    ]


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_shingles_distinguish_words_differing_at_any_position():
    stems = ["a" * n for n in range(1, 30)]
    words = [
        *stems,
        *(stem + "\0" for stem in stems),
        *(f"{a}b{b}" for a in stems for b in stems),
    ]
    assert build_shingle_sets(
        pa.array([" ".join(words), None]), 1
    ).lengths.tolist() == [len(words), 0]


@pytest.mark.parametrize("similarity", [0.8, 0.95])
def test_sketches_estimate_high_similarities_accurately(similarity):
    sketcher = OddSketcher()
    n_shared = int(200 * similarity)
    elements = np.random.default_rng(0).integers(1 << 63, size=(1000, 200))
    full_samples = sketcher.sample(Ragged(elements.ravel(), 200 * np.arange(1001)))
    subset_samples = sketcher.sample(
        Ragged(elements[:, :n_shared].ravel(), n_shared * np.arange(1001))
    )
    estimates = sketcher.estimate(
        compute_hamming_distances(
            sketcher.fold(full_samples), sketcher.fold(subset_samples)
        ).diagonal()
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.std() < 0.03
    assert np.array_equal(
        sketcher.may_reach(
            0.8, sketcher.fold(full_samples), sketcher.fold(subset_samples)
        ),
        np.eye(1000, dtype=bool),
    )
    assert (
        (sketcher.band_keys(full_samples) == sketcher.band_keys(subset_samples))
        .any(axis=1)
        .all()
    )
