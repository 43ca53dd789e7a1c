"""Text scoring using prediction by partial matching (PPM; Cleary and Witten, 1984) with pretrained counts.

The model is a trie of byte contexts, read backwards from the byte to be predicted. Each byte is encoded in the
longest context in which it was observed. Every longer context contributes an escape probability, estimated by
method D of Howard (1993), and excludes its own bytes from the shorter contexts.

An n-gram is a byte and its context, packed into an integer with the oldest byte most significant. The trie is
never pruned. It is partitioned by the last two context bytes, and only its top two levels are broadcast.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.tallies import MAX_KEYS_IN_MEMORY, WeightTable, count_keys, sum_weights
from barlake.llm.texts import Ragged, TokenisedTexts, lengths_to_offsets, encode_texts
from barlake.operators.groups import map_groups
from barlake.sources.scratch import materialize

# At this order, each task's subtree has at most 256^3 leaves, regardless of the corpus.
ORDER = 4

# Sentinel bytes that never occur in UTF-8: start-of-text padding and the end-of-text marker.
_BEGIN, _END = b"\xfe", b"\xff"
_END_TOKEN = 0


def count_ngrams(
    docs: DataFrame, learn: Column | None = None, order: int = ORDER
) -> DataFrame:
    """Return the model as a persistable table of n-gram counts.

    For each n-gram ``key``, ``count`` covers the rows where ``learn`` is true and ``uses`` covers all rows.
    """
    if not 2 <= order <= 6:
        raise ValueError("The order must be from 2 to 6.")
    return count_keys(
        docs,
        lambda texts: _extract_ngrams(texts, order),
        count=_is_training_row(learn),
        uses=F.lit(1),
    )


def score_texts(
    docs: DataFrame,
    learn: Column | None = None,
    pretrained: DataFrame | None = None,
    order: int = ORDER,
    max_broadcast_keys: int = MAX_KEYS_IN_MEMORY,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``learn`` is true (all rows by default).

    ``score`` is the log10 probability of the text's bytes, with A-Z lower-cased, and its end marker. Counts from
    ``pretrained``, a ``count_ngrams`` table of the same order, are added to the training counts.

    ``base_score`` is a baseline from a unigram model of words and an end token, with add-one smoothing.
    ``n_tokens`` is the text's token count, ``n_known`` its in-vocabulary token count, and ``train_tokens`` the
    total number of training tokens.

    Null text is treated as empty, so only its end marker is scored. Every row is counted and returned, regardless
    of its ``doc_id``. Without training data, all bytes are equally likely. Other columns are ignored.
    """
    ngram_counts = count_ngrams(docs, learn, order)
    if pretrained is not None:
        combined = ngram_counts.unionByName(pretrained.withColumn("uses", F.lit(0.0)))
        ngram_counts = combined.groupBy("key").agg(
            F.sum("count").alias("count"), F.sum("uses").alias("uses")
        )
    ngram_scores = materialize(_score_ngrams(materialize(ngram_counts), order))

    word_counts = materialize(
        count_keys(docs, _tokenise, count=_is_training_row(learn), uses=F.lit(1))
    )
    n_train_tokens, vocab_size = word_counts.selectExpr(
        "coalesce(sum(CAST(count AS BIGINT)), 0)", "count_if(count > 0)"
    ).first()
    word_scores = word_counts.selectExpr(
        "key",
        "uses",
        "1D AS n_tokens",
        "double(count > 0) AS n_known",
        f"log10((count + 1) / {n_train_tokens + vocab_size + 1}) AS base_score",
    )
    sums = sum_weights(
        docs.select("doc_id", "text"),
        WeightTable(_tokenise, word_scores),
        WeightTable(lambda texts: _extract_ngrams(texts, order), ngram_scores),
        max_keys=max_broadcast_keys,
    )
    return sums.selectExpr(
        "doc_id",
        "CAST(n_tokens AS BIGINT) AS n_tokens",
        "CAST(n_known AS BIGINT) AS n_known",
        f"{n_train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def _is_training_row(learn: Column | None) -> Column:
    return F.lit(True) if learn is None else learn.eqNullSafe(True)


def _tokenise(texts: pa.Array) -> Ragged:
    words = TokenisedTexts(texts).hashes()
    return Ragged(
        np.insert(words.values, words.offsets[1:], _END_TOKEN),
        lengths_to_offsets(words.lengths + 1),
    )


def _extract_ngrams(texts: pa.Array, order: int) -> Ragged:
    encoded_texts = encode_texts(texts)
    data = np.frombuffer(
        (_BEGIN * 7 + (_END + _BEGIN * order).join([*encoded_texts, b""])).lower(),
        np.uint8,
    )
    offsets = lengths_to_offsets([len(encoded) + 1 for encoded in encoded_texts])
    is_target = np.ones(len(data) - 7, bool)
    is_target[
        (offsets[1:] + order * np.arange(len(encoded_texts)))[:, None]
        + np.arange(order)
    ] = False
    byte_windows = np.ndarray(len(is_target), ">i8", data, strides=(1,))
    return Ragged((byte_windows & _low_bytes_mask(order + 1))[is_target], offsets)


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


class _Level:
    """The trie nodes at one depth, stored as sorted n-grams so that each context's children are contiguous."""

    def __init__(
        self,
        depth: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        lower_order: "_Level | None",
    ):
        self.mask = _low_bytes_mask(depth + 1)
        self.grams, inverse = np.unique(ngrams & self.mask, return_inverse=True)
        self.counts_before = lengths_to_offsets(np.bincount(inverse, counts))
        self.shorter_counts_before = lengths_to_offsets(
            lower_order.count(self.grams) if lower_order else np.zeros(len(self.grams))
        )

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        start, end = (
            np.searchsorted(self.grams, ngrams & self.mask, side)
            for side in ("left", "right")
        )
        return self.counts_before[end] - self.counts_before[start]

    def context(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each context's number of distinct next bytes, their total count, and their count one order lower."""
        first_child = ngrams & self.mask & ~0xFF
        start = np.searchsorted(self.grams, first_child)
        end = np.searchsorted(self.grams, first_child + 256)
        total, lower_order_total = (
            sums[end] - sums[start]
            for sums in (self.counts_before, self.shorter_counts_before)
        )
        return end - start, total, lower_order_total


def _extend_context_levels(
    levels: list[_Level], ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[_Level]:
    levels = list(levels)
    while len(levels) <= order:
        levels.append(
            _Level(
                len(levels),
                ngrams[counts > 0],
                counts[counts > 0],
                levels[-1] if levels else None,
            )
        )
    return levels


def _compute_log_probabilities(levels: list[_Level], ngrams: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log10 probability, backing off from the longest context.

    A context's observed bytes include those of all longer contexts, so exclusion only needs the next longer one.
    """
    probability = np.ones(len(ngrams))
    pending = np.ones(len(ngrams), bool)
    excluded_bytes = excluded_count = 0
    for level in reversed(levels):
        count, (n_bytes, total, lower_order_total) = level.count(ngrams), level.context(
            ngrams
        )
        numerator = np.where(count > 0, count - 0.5, (n_bytes - excluded_bytes) / 2)
        is_active = pending & (n_bytes > excluded_bytes)
        probability[is_active] *= (
            numerator[is_active] / (total - excluded_count)[is_active]
        )
        pending &= count == 0
        excluded_bytes = n_bytes
        excluded_count = lower_order_total
    probability[pending] /= 256 - excluded_bytes[pending]
    return np.log10(probability)


def _score_ngrams(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Return the log10 probability of each n-gram with ``uses > 0``."""
    bigram_counts = (
        ngram_counts.groupBy(F.expr(f"key & {_low_bytes_mask(2)}"))
        .sum("count")
        .toArrow()
    )
    top_levels = _extend_context_levels(
        [], bigram_counts[0].to_numpy(), bigram_counts[1].to_numpy(), 1
    )

    def score_subtree(subtree: pa.RecordBatch) -> Iterable:
        keys, counts, uses = (
            subtree[name].to_numpy() for name in ("key", "count", "uses")
        )
        used = uses > 0
        return (
            keys[used],
            uses[used],
            _compute_log_probabilities(
                _extend_context_levels(top_levels, keys, counts, order), keys[used]
            ),
        )

    by_subtree = ngram_counts.withColumn(
        "subtree", F.expr(f"shiftright(key, 8) & {_low_bytes_mask(2)}")
    )
    return map_groups(
        by_subtree, "subtree", score_subtree, "key bigint, uses double, score double"
    )
