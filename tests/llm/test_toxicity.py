import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pyarrow as pa
import pytest

from barlake.llm.queries import toxicity_scores
from barlake.llm.toxicity import fit_toxicity
from tests.llm.support import (
    documents,
    replace_random_words,
    is_single_pass_filter,
    random_text,
    table,
)
from tests.support import collect_sorted_rows

# Made-up insults.
INSULTS = ["grumblewort", "snarkle", "blörp"]


def labels(spark, rows):
    return table(spark, list(rows), doc_id=pa.int64(), toxic=pa.int32())


def make_toxic_text(seed):
    words = random_text(seed).split()
    rng = random.Random(seed)
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        replace_random_words(make_toxic_text(0), 1, seed) for seed in range(200)
    ]
    texts = [
        *near_duplicates,
        *map(make_toxic_text, range(200, 260)),
        *map(random_text, range(260, 700)),
    ]
    label_rows = [(i, int(i < 260)) for i in range(700)] + [
        (200, 0),
        (300, None),
        (None, 1),
        (9999, 1),
    ]
    return fit_toxicity(
        documents(spark, enumerate(texts), ["toxic", "label"]),
        labels(spark, label_rows),
    )


def test_classifies_unseen_texts_despite_near_duplicate_training_data(spark, model):
    toxic = [
        *map(make_toxic_text, range(1000, 1030)),
        make_toxic_text(1).upper().replace(" ", "!! "),
        f"{make_toxic_text(2)} " * 2000,
    ]
    non_toxic = [
        *map(random_text, range(2000, 2100)),
        random_text(0),
        None,
        "",
        "?!",
        random_text(3, 200_000),
    ]
    scores = collect_sorted_rows(
        model.score(documents(spark, enumerate(toxic + non_toxic), ["score"])),
        "doc_id",
        "score",
    )
    assert [0.7 <= score <= 1 for _, score in scores] == [True] * len(toxic) + [
        False
    ] * len(non_toxic)


@pytest.mark.parametrize(("max_keys", "in_place"), [(10**6, True), (3, False)])
def test_drop_toxic_distinguishes_rows_with_duplicate_ids(
    spark, model, max_keys, in_place
):
    rows = [
        (1, make_toxic_text(1)),
        (1, random_text(1)),
        (None, make_toxic_text(2)),
        (None, None),
        (2, random_text(2)),
        (2, random_text(2)),
    ]
    filtered_df = replace(model, max_broadcast_keys=max_keys).drop_toxic(
        documents(spark, rows, ["rejected"])
    )
    assert is_single_pass_filter(filtered_df) == in_place
    assert collect_sorted_rows(filtered_df) == [
        (1, random_text(1), "extra"),
        *[(2, random_text(2), "extra")] * 2,
        (None, None, "extra"),
    ]


def test_margins_match_reference_kneser_ney_when_every_word_is_a_marker(spark):
    texts = ["a b a c a b", "c c b d", "a b b e", "e a e a e b", "b", "d e d", "a a a"]
    bigram_counts = [
        Counter(bigram for t in class_texts for bigram in pairwise(["", *t.split()]))
        for class_texts in (texts[:2], texts[2:5])
    ]
    continuations = [Counter(word for _, word in bigrams) for bigrams in bigram_counts]
    pooled_counts = continuations[0] + continuations[1]

    def smoothed_probability(counts, word, lower_order_prob):
        return (
            (max(counts[word] - 0.75, 0) + 0.75 * len(counts) * lower_order_prob)
            / counts.total()
            if counts
            else lower_order_prob
        )

    def log_probability(label, prev_word, word):
        next_word_counts = Counter(
            {
                second: n
                for (first, second), n in bigram_counts[label].items()
                if first == prev_word
            }
        )
        return math.log(
            smoothed_probability(
                next_word_counts,
                word,
                smoothed_probability(
                    continuations[label],
                    word,
                    pooled_counts[word] / pooled_counts.total(),
                ),
            )
        )

    def expected_margin(words):
        bigrams = pairwise(["", *words])
        return sum(
            log_probability(0, *bigram) - log_probability(1, *bigram)
            for bigram in bigrams
        ) / (len(words) + 20)

    docs = documents(spark, enumerate(texts))
    model = fit_toxicity(
        docs, labels(spark, [(i, int(i < 2)) for i in range(5)]), min_evidence=-1
    )
    actual = [
        value for _, value in collect_sorted_rows(model.score(docs), "doc_id", "margin")
    ]
    assert actual == pytest.approx([expected_margin(text.split()) for text in texts])


def test_results_are_unchanged_when_markers_exceed_memory_limit(spark):
    training_df = documents(
        spark,
        enumerate(
            [*map(make_toxic_text, range(60)), *map(random_text, range(60, 200))]
        ),
    )
    labels_df = labels(spark, [(i, int(i < 60)) for i in range(200)])
    in_memory_model = fit_toxicity(training_df, labels_df)
    join_model = fit_toxicity(training_df, labels_df, max_markers=1)
    insult_texts = [
        f"{random_text(1, 20)} {word} {random_text(2, 20)} {word}"
        for word in [*INSULTS, "grumbleworts"]
    ]
    docs = documents(
        spark,
        [
            *enumerate([*insult_texts, random_text(3), "", None]),
            (None, make_toxic_text(300)),
        ],
        ["token"],
    )
    expected, actual = (
        [m for _, m in collect_sorted_rows(model.score(docs), "doc_id", "margin")]
        for model in (in_memory_model, join_model)
    )
    assert actual == pytest.approx(expected)
    filtered_rows = collect_sorted_rows(join_model.drop_toxic(docs))
    assert filtered_rows == collect_sorted_rows(in_memory_model.drop_toxic(docs))
    assert [row[0] for row in filtered_rows] == [3, 4, 5, 6]


@pytest.mark.parametrize("known", [[], [(1, 1)]])
def test_scores_are_neutral_when_a_class_is_missing(spark, known):
    docs = documents(spark, [(1, random_text(1)), (2, None)])
    model = fit_toxicity(docs, labels(spark, known))
    assert collect_sorted_rows(model.score(docs), "score") == [(0.5,), (0.5,)]
    assert model.drop_toxic(documents(spark, [])).count() == 0


def test_held_out_precision_and_recall(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, large_dir).where("held_out").join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_rows(held_out_df, "toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix[1, 0]
    assert confusion_matrix[1, 1] >= 9 * confusion_matrix[0, 1]
