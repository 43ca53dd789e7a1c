import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from barlake.llm.ppm import count_ngrams, score_texts
from tests.llm.support import documents, random_text, split_words
from tests.support import collect_sorted_rows


def steps(text, order):
    data = b"\xfe" * order + (text or "").encode().lower() + b"\xff"
    return Counter((data[i - order : i], data[i]) for i in range(order, len(data)))


def build_trie(texts, order):
    trie = defaultdict(Counter)
    for text in texts:
        for (context, byte), n in steps(text, order).items():
            for backoff in range(order + 1):
                trie[context[backoff:]][byte] += n
    return trie


def probability(trie, context, byte):
    escape_prob, excluded = 1.0, set()
    for backoff in range(len(context) + 1):
        counts = {
            symbol: n
            for symbol, n in trie[context[backoff:]].items()
            if symbol not in excluded
        }
        if byte in counts:
            return escape_prob * (counts[byte] - 0.5) / sum(counts.values())
        if counts:
            escape_prob *= len(counts) / 2 / sum(counts.values())
        excluded |= set(counts)
    return escape_prob / (256 - len(excluded))


def brute_force_scores(rows, training_texts, order):
    trie = build_trie(training_texts, order)
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), "end"]
    )
    total = counts.total()
    for doc_id, text in rows:
        tokens = [*split_words(text), "end"]
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        score = sum(
            n * math.log10(probability(trie, *ngram))
            for ngram, n in steps(text, order).items()
        )
        n_known = sum(counts[token] > 0 for token in tokens)
        yield doc_id, len(tokens), n_known, total, pytest.approx(
            base_score, 1e-9
        ), pytest.approx(score, 1e-9)


def test_reference_model_probabilities_sum_to_one():
    trie = build_trie(["abracadabra", "cadaver"], 3)
    for context in (b"bra", b"xra", b"xyz", b"\xfe\xfe\xfe"):
        assert sum(
            probability(trie, context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "max_broadcast_keys"), [(4, 10**6), (2, 50), (6, 0)])
def test_scores_match_brute_force_for_any_broadcast_limit(
    spark, order, max_broadcast_keys
):
    texts = [
        random_text(1),
        random_text(2),
        random_text(2),
        "",
        "The\tTHE É\0",
        "ab " * 300_000,
        random_text(3),
        None,
        "unseen 語",
        "the é",
    ]
    rows = [(0, texts[0]), *enumerate(texts), (None, random_text(4))]
    docs = documents(spark, rows, ["key", "score", "row"])
    scores = score_texts(
        docs, F.col("doc_id") < 6, order=order, max_broadcast_keys=max_broadcast_keys
    )
    assert collect_sorted_rows(scores) == list(
        brute_force_scores(rows, [texts[0], *texts[:6]], order)
    )


def test_pretrained_model_scores_in_distribution_text_higher(spark):
    model = count_ngrams(documents(spark, [(i, random_text(i)) for i in range(30)]))
    docs = documents(spark, enumerate([random_text(99), random_text(99)[::-1]]))
    (_, forward_score), (_, reversed_score) = collect_sorted_rows(
        score_texts(docs, F.lit(False), model), "doc_id", "score"
    )
    assert reversed_score < 3 * forward_score < 0


def test_empty_training_set_and_empty_input(spark):
    scores = score_texts(documents(spark, [(1, "ab")]), F.lit(False))
    assert collect_sorted_rows(scores) == [
        pytest.approx((1, 2, 0, 0, 0, -3 * math.log10(256)))
    ]
    assert score_texts(documents(spark, [])).count() == 0
