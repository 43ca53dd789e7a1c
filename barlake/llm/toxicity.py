"""Toxicity scoring with two interpolated Kneser-Ney bigram models, one for toxic texts and one for ordinary texts.

A text's margin is its per-word log-likelihood ratio of the toxic model to the ordinary model. Platt scaling
converts the margin to a probability.

Abuse is often a few words in a long text, and sampling noise from the other words would mask it. The models
therefore keep per-class counts only for markers: words and stems whose document frequency differs between the
classes. All other words map to one token, within which both models share word counts that cancel out. Unseen and
rare bigrams back off to per-class continuation counts, and then to the pooled continuation counts of both classes.

The marker vocabulary is unbounded. When it is too large to hold in memory, tokens are looked up with a join.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from barlake.llm.corpus import select_texts_with_row_keys, drop_by_row_keys
from barlake.llm.tallies import (
    MAX_KEYS_IN_MEMORY,
    KeyExtractor,
    WeightTable,
    count_keys,
    sum_weights,
    build_weight_sums_column,
)
from barlake.llm.texts import (
    Ragged,
    tokenise_alphanumeric,
    map_texts,
    lengths_to_offsets,
    build_shingle_sets,
    encode_texts,
)
from barlake.operators.joins import join_skewed, join_lookup
from barlake.operators.ranking import with_position
from barlake.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
)

TOXICITY_THRESHOLD = 0.7

_CLASSES = ("toxic", "ordinary")
_STEM_BYTES = 6
# Added to every text's word count, so that a single word cannot dominate the score of a very short text.
_SMOOTHING_WORDS = 20
# Matches any token in a bigram key.
_WILDCARD_TOKEN = (1 << 31) - 1


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier: marker hashes, bigram log-likelihood ratios and calibration parameters.

    ``markers`` is an in-memory index or, if too large for that, a DataFrame mapping ``key`` to ``token``.
    """

    markers: pd.Index | DataFrame
    log_ratios: DataFrame
    slope: float = 0.0
    intercept: float = 0.0
    max_broadcast_keys: int = MAX_KEYS_IN_MEMORY

    def margins(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with its ``margin``."""
        sums = sum_weights(
            _prepare_token_input(self.markers, df),
            self._weights,
            max_keys=self.max_broadcast_keys,
        )
        return sums.withColumn("margin", _margin(sums)).drop("log_ratio", "n_words")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``margin`` and ``score``, the probability that the text as a whole is toxic.

        Null or blank texts have a margin of 0. Ids may be null or duplicated, and other columns are ignored.
        """
        return self.margins(docs.select("doc_id", "text")).withColumn(
            "score", self._probability(F.col("margin"))
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, keeping all columns.

        Takes one scan and no shuffle, however many rows are dropped. Only a model too large to broadcast needs joins.
        """
        sums = (
            build_weight_sums_column(self._weights, self.max_broadcast_keys)
            if isinstance(self.markers, pd.Index)
            else None
        )
        if sums is None:
            return drop_by_row_keys(
                docs,
                self.score(select_texts_with_row_keys(docs)).where(
                    F.col("score") >= threshold
                ),
            )
        return docs.where(self._probability(_margin(sums)) < threshold)

    @property
    def _weights(self) -> WeightTable:
        return WeightTable(
            partial(_extract_backoff_keys, _get_token_reader(self.markers)),
            self.log_ratios,
        )

    def _probability(self, margin: Column) -> Column:
        return 1 / (1 + F.exp(-(margin * self.slope + self.intercept)))


def _margin(sums: DataFrame | Column) -> Column:
    return sums["log_ratio"] / (sums["n_words"] + _SMOOTHING_WORDS)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    discount: float = 0.75,
    min_evidence: float = 15.0,
    max_markers: int = 200_000,
) -> ToxicityModel:
    """Fit the model on all documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Markers need a G statistic of at least ``min_evidence``; about one word in 10,000 reaches the default by chance.
    All markers are kept: in memory if there are at most ``max_markers``, otherwise in a table, with identical scores.
    Null labels are ignored, and a document with conflicting labels is treated as toxic. If either class is missing,
    every text scores 0.5.
    """
    examples = _build_training_examples(docs, labels)
    weight_cols = {name: F.col(name) for name in _CLASSES}
    n_toxic, n_ordinary = examples.selectExpr(
        *(f"coalesce(sum({name}), 0)" for name in _CLASSES)
    ).first()
    doc_freqs = count_keys(examples, _hash_distinct_words_and_stems, **weight_cols)
    marker_keys, n_markers = materialize_with_count(
        doc_freqs.where(_g_statistic(n_toxic, n_ordinary) >= min_evidence).select("key")
    )
    if n_markers <= max_markers:
        markers = pd.Index(np.sort(marker_keys.toArrow()["key"].to_numpy()))
    else:
        markers = materialize(
            with_position(marker_keys, [], ["key"]).selectExpr(
                "key", "CAST(position AS INT) AS token"
            )
        )

    bigram_extractor = partial(_extract_bigrams, _get_token_reader(markers))
    bigrams = materialize(
        count_keys(
            _prepare_token_input(markers, examples), bigram_extractor, **weight_cols
        )
    )
    model = ToxicityModel(
        markers, materialize(compute_kneser_ney_log_ratios(bigrams, discount))
    )
    if not (n_toxic and n_ordinary):
        return model
    # A margin is a mean of log ratios, so rounding leaves at most a few thousand distinct values to collect.
    histogram = (
        model.margins(examples)
        .groupBy(F.round("margin", 3).alias("margin"))
        .sum(*_CLASSES)
        .toArrow()
    )
    slope, intercept = _fit_platt_scaling(
        *(column.to_numpy() for column in histogram.sort_by("margin").columns)
    )
    return replace(model, slope=slope, intercept=intercept)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled ``text`` with its ``toxic`` and ``ordinary`` sample weights.

    Near-duplicates within a class (texts with the same minimum shingle hash) share a total weight of 1. Otherwise
    every word of a heavily duplicated text would look like a marker.
    """

    def add_min_hash(batch: pa.RecordBatch) -> Iterable:
        shingles = build_shingle_sets(batch["text"], 5)
        return (
            batch["text"],
            batch["label"],
            shingles.reduce(np.minimum, shingles.values),
        )

    doc_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic) = 1 AS label"))
    )
    labelled = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(doc_labels), "doc_id")
        .drop("doc_id")
    )
    texts = materialize(
        map_texts(labelled, add_min_hash, "text string, label boolean, family bigint")
    )
    duplicate_counts = texts.groupBy("family", "label").count().where("count > 1")
    return join_lookup(
        texts, duplicate_counts, ["family", "label"], "left", counted_in="count"
    ).selectExpr(
        "text",
        "double(label) / coalesce(count, 1) AS toxic",
        "double(NOT label) / coalesce(count, 1) AS ordinary",
    )


def _g_statistic(n_toxic: float, n_ordinary: float) -> Column:
    """Compute Dunning's G statistic for the association between a key's presence and the document class."""

    def n_log_n(n: Column) -> Column:
        return F.when(n > 0, n * F.log(n)).otherwise(0.0)

    def log_likelihood(doc_freq: Column, total: float) -> Column:
        return n_log_n(doc_freq) + n_log_n(total - doc_freq) - n_log_n(F.lit(total))

    toxic, ordinary = map(F.col, _CLASSES)
    unpooled = log_likelihood(toxic, n_toxic) + log_likelihood(ordinary, n_ordinary)
    return 2 * (unpooled - log_likelihood(toxic + ordinary, n_toxic + n_ordinary))


def _hash_words_and_stems(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    words = tokenise_alphanumeric(texts)
    return words.hashes(), ~words.hashes(_STEM_BYTES).values


def _hash_distinct_words_and_stems(texts: pa.Array) -> Ragged:
    words, stems = _hash_words_and_stems(texts)
    return Ragged(
        np.stack([words.values, stems], axis=1).ravel(), 2 * words.offsets
    ).distinct()


def _tokenise(markers: pd.Index, texts: pa.Array) -> Ragged:
    """Map each word to its 1-based marker index, falling back to its stem's index and then to 0."""
    words, stems = _hash_words_and_stems(texts)
    word_indices = markers.get_indexer(words.values)
    return Ragged(
        np.where(word_indices >= 0, word_indices, markers.get_indexer(stems)) + 1,
        words.offsets,
    )


def _prepare_token_input(markers: pd.Index | DataFrame, df: DataFrame) -> DataFrame:
    """Prepare rows for ``_get_token_reader``. If ``markers`` is a DataFrame, replace ``text`` with packed tokens."""
    if isinstance(markers, pd.Index):
        return df
    passthrough_schema = df.drop("text").schema
    passthrough_cols = passthrough_schema.names

    def extract_keys(batch: pa.RecordBatch) -> Iterable:
        return batch["_row"], _hash_distinct_words_and_stems(batch["text"]).to_arrow()

    def pack_tokens(batch: pa.RecordBatch) -> Iterable:
        entries = batch["_markers"].flatten()
        keys, first_indices = np.unique(
            entries.field("key").to_numpy(), return_index=True
        )
        token_ids = np.append(
            0, entries.field("token").to_numpy()[first_indices]
        ).astype("<i4")
        local_tokens = _tokenise(pd.Index(keys), batch["text"])
        packed = [token_ids[local_tokens.row(i)].tobytes() for i in range(len(batch))]
        return *batch.select(passthrough_cols).columns, pa.array(packed, pa.binary())

    indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
    keys_by_row = map_texts(
        indexed.select("_row", "text"), extract_keys, "_row bigint, keys array<bigint>"
    )
    matched = join_skewed(
        keys_by_row.selectExpr("_row", "explode(keys) AS key"),
        markers.hint("merge"),
        ["key"],
    )
    markers_by_row = matched.groupBy("_row").agg(
        F.expr("collect_list(struct(key, token)) AS _markers")
    )
    schema = StructType(
        [*passthrough_schema, StructField("text", BinaryType())]
    ).toDDL()
    return map_texts(indexed.join(markers_by_row, "_row", "left"), pack_tokens, schema)


def _unpack_tokens(texts: pa.Array) -> Ragged:
    packed = encode_texts(texts)
    return Ragged(
        np.frombuffer(b"".join(packed), "<i4").astype(np.int64),
        lengths_to_offsets(list(map(len, packed))) // 4,
    )


def _get_token_reader(markers: pd.Index | DataFrame) -> KeyExtractor:
    return (
        partial(_tokenise, markers) if isinstance(markers, pd.Index) else _unpack_tokens
    )


def _extract_bigrams(tokens_of: KeyExtractor, texts: pa.Array) -> Ragged:
    """Pack each token and its predecessor into a bigram key. A text's first token is preceded by token 0."""
    tokens, offsets = tokens_of(texts)
    previous_tokens = np.concatenate([[0], tokens])
    previous_tokens[offsets] = 0
    return Ragged(previous_tokens[:-1] << 32 | tokens, offsets)


def _extract_backoff_keys(tokens_of: KeyExtractor, texts: pa.Array) -> Ragged:
    bigrams, offsets = _extract_bigrams(tokens_of, texts)
    return Ragged(
        np.stack(
            [bigrams, bigrams | _WILDCARD_TOKEN, bigrams | _WILDCARD_TOKEN << 32],
            axis=1,
        ).ravel(),
        3 * offsets,
    )


def compute_kneser_ney_log_ratios(bigrams: DataFrame, discount: float) -> DataFrame:
    """Convert per-class bigram counts into terms that sum to ``log P_toxic(w | h) - log P_ordinary(w | h)``.

    In each class ``P(w | h) = discounted(h, w) + backoff(h) * lower(w)``. There is one term for the context ``h``,
    one for the token ``w``, and a correction term for observed bigrams. Counts may be fractional.
    """

    def build_class_exprs(template: str) -> list[Column]:
        return [F.expr(template.format(c=name, d=f"{discount}D")) for name in _CLASSES]

    def build_terms(df: DataFrame, key: str, factor: str, n_words: float) -> DataFrame:
        toxic, ordinary = build_class_exprs(factor)
        terms = df.select(F.expr(key), "uses", F.log(toxic / ordinary), F.lit(n_words))
        return terms.toDF("key", "uses", "log_ratio", "n_words")

    pairs = bigrams.selectExpr(
        "*",
        "shiftright(key, 32) AS h",
        f"key & {_WILDCARD_TOKEN} AS w",
        "toxic + ordinary AS uses",
    )
    total_uses = F.sum("uses").alias("uses")
    contexts = pairs.groupBy("h").agg(
        total_uses,
        *build_class_exprs("sum({c}) AS total_{c}"),
        *build_class_exprs("sum(least({c}, {d})) AS freed_{c}"),
    )
    continuation_counts = materialize(
        pairs.groupBy("w").agg(
            total_uses, *build_class_exprs("sum(least({c}, 1)) AS {c}")
        )
    )
    totals = continuation_counts.select(
        *build_class_exprs("sum({c}) AS all_{c}"),
        *build_class_exprs("sum(least({c}, {d})) AS spare_{c}"),
    ).first()
    tokens = (
        continuation_counts.withColumns(
            {name: F.lit(value or 0.0) for name, value in totals.asDict().items()}
        )
        .withColumn(
            "shared", F.expr("try_divide(toxic + ordinary, all_toxic + all_ordinary)")
        )
        .select(
            "w",
            "uses",
            *build_class_exprs(
                "coalesce(try_divide(greatest({c} - {d}, 0) + spare_{c} * shared, all_{c}), shared) AS low_{c}"
            ),
        )
    )
    observed = pairs.join(contexts.drop("uses"), "h").join(tokens.drop("uses"), "w")
    return (
        build_terms(tokens, f"shiftleft({_WILDCARD_TOKEN}L, 32) | w", "low_{c}", 1.0)
        .union(
            build_terms(
                contexts,
                f"shiftleft(h, 32) | {_WILDCARD_TOKEN}",
                "coalesce(try_divide(freed_{c}, total_{c}), 1)",
                0.0,
            )
        )
        .union(
            build_terms(
                observed,
                "key",
                "IF({c} > {d}, 1 + ({c} - {d}) / (freed_{c} * low_{c}), 1)",
                0.0,
            )
        )
    )


def _fit_platt_scaling(
    margins: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic slope and intercept with Newton's method, smoothing the labels to keep both finite."""
    counts = toxic + ordinary
    targets = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + ordinary / (
        ordinary.sum() + 2
    )
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)

    def loss(coefs: np.ndarray) -> float:
        return counts @ np.logaddexp(0, inputs @ coefs) - targets @ (inputs @ coefs)

    coefs = np.zeros(2)
    while True:
        fitted = np.exp(-np.logaddexp(0, -inputs @ coefs))
        hessian = inputs.T * (counts * fitted * (1 - fitted)) @ inputs
        step = np.linalg.pinv(hessian) @ inputs.T @ (targets - counts * fitted)
        while loss(coefs + step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs + step) <= 1e-12 * counts.sum():
            return tuple((coefs + step).tolist())
        coefs += step
