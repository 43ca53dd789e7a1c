import random

import pyarrow as pa
import pytest

from barlake.llm.decontamination import (
    find_benchmark_matches,
    find_closest_passage,
    drop_contaminated,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    is_single_pass_filter,
    random_text,
    table,
)
from tests.support import collect_sorted_rows


def benchmark(spark, rows):
    return table(spark, list(rows), ["doc_id"], item_id=pa.int64(), text=pa.string())


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_token in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_token != text_token),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(text, n_edits, seed):
    """Return the text after ``n_edits`` random word deletions, substitutions or insertions."""
    words, rng = text.split(), random.Random(seed)
    for position in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[position : position + 1] = rng.choice(
            [[], [f"new{position}"], [f"new{position}", words[position]]]
        )
    return " ".join(words)


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (
            rng.choices(range(3), k=rng.randint(min_length, 80))
            for min_length in (1, 0)
        )
        assert find_closest_passage(pattern, text) == reference_edit_distance(
            pattern, text
        )


def test_high_recall_and_exact_distances_at_max_allowed_edits(spark):
    items = [
        random_text(seed, n_words)
        for seed, n_words in enumerate([5, 9, 15, 24, 38, 59, 60, 200])
    ]
    leaked_ids = [i % len(items) for i in range(400)]
    texts = [
        f"{random_text(1000 + i, i % 30)} {apply_random_edits(items[item], len(items[item].split()) // 5, i)} {random_text(2000 + i, i % 7)}"
        for i, item in enumerate(leaked_ids)
    ]
    over_edit_limit = [
        replace_random_words(item, len(item.split()) // 5 + 1, 0) for item in items
    ]
    docs = documents(
        spark,
        enumerate(
            texts + over_edit_limit + [random_text(seed) for seed in range(3000, 3100)]
        ),
    )
    actual = set(
        collect_sorted_rows(
            find_benchmark_matches(docs, benchmark(spark, enumerate(items))),
            "doc_id",
            "item_id",
            "edits",
        )
    )
    expected = {
        (i, item, reference_edit_distance(items[item].split(), texts[i].split())[0])
        for i, item in enumerate(leaked_ids)
    }
    assert actual <= expected
    assert len(actual) >= 0.95 * len(expected)


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_match_offsets_for_edge_case_rows(spark, block_bytes):
    item = random_text(1, 30)
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, "?!"),
        (None, "Zürich"),
        (4, "天地玄黄宇宙洪荒"),
    ]
    rows = [
        *[(1, item)] * 2,
        (2, f"{random_text(2, 150_000)} “{item.upper().replace(' ', '—')}” {item}"),
        (3, None),
        (4, ""),
        (5, item[: len(item) // 2]),
        (6, item[len(item) // 2 :]),
        (7, "曰：天地玄黄，宇宙洪荒。"),
        (None, "to ZÜRICH."),
    ]
    matches = find_benchmark_matches(
        documents(spark, rows, ["item_id"]),
        benchmark(spark, items),
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(matches) == [
        *[(1, 1, 30, 0, 0, 30)] * 2,
        (2, 1, 30, 0, 150_000, 30),
        (7, 4, 8, 0, 1, 8),
        (None, None, 1, 0, 1, 1),
    ]


@pytest.mark.parametrize(("block_bytes", "in_place"), [(10**6, True), (400, False)])
def test_drop_contaminated_checks_every_benchmark_block(spark, block_bytes, in_place):
    items = benchmark(spark, [(seed, random_text(seed, 20)) for seed in range(8)])
    docs = documents(
        spark,
        [
            (seed, random_text(seed, 150_000 if seed % 5 == 0 else 50))
            for seed in range(12)
        ],
        ["is_clean"],
    )
    clean_docs = drop_contaminated(docs, items, block_bytes=block_bytes)
    assert is_single_pass_filter(clean_docs) == in_place
    assert collect_sorted_rows(clean_docs, "doc_id", "is_clean") == [
        (seed, "extra") for seed in range(8, 12)
    ]


def test_drop_contaminated_handles_duplicate_ids_nulls_and_empty_tables(spark):
    items = benchmark(spark, [(1, random_text(1, 20))])
    docs = documents(
        spark,
        [
            (1, random_text(1)),
            (1, random_text(2)),
            (None, random_text(1)),
            (None, None),
        ],
    )
    assert collect_sorted_rows(drop_contaminated(docs, items)) == [
        (1, random_text(2)),
        (None, None),
    ]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 4
    assert drop_contaminated(documents(spark, []), items).count() == 0
