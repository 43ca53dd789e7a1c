"""Vectorised text processing on flat numpy arrays of word and shingle hashes, about a megabyte at a time.

Words and shingles are identified by 64-bit hashes. Any two distinct values collide with probability 2^-64.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.operators.groups import run_bounds
from barlake.operators.series import map_batches, register_pickle_by_value
from barlake.session import set_default_conf

# Intermediate arrays take tens of times the size of a slice. A text larger than this gets its own slice.
SLICE_BYTES = 1 << 19

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64).view(
    np.int64
)

# Byte translation tables that lower-case A-Z and replace word delimiters with spaces.
_SPLIT_AT_SPACES = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
_SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_UNSPACED_LETTER_OR_SYMBOL = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\x00-\x7F\pL\pN\pM]"
)


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, rows: np.ndarray) -> "Ragged":
        indices = build_ragged_ranges(
            self.offsets[rows], self.offsets[rows + 1] - self.offsets[rows]
        )
        return Ragged(self.values[indices.values], indices.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, operation: np.ufunc, data: np.ndarray) -> np.ndarray:
        """Reduce ``data``, which must be aligned with ``values``, by row. Empty rows reduce to 0."""
        non_empty = self.lengths > 0
        reduced = operation.reduceat(data, self.offsets[:-1][non_empty])
        result = np.zeros(len(non_empty), reduced.dtype)
        result[non_empty] = reduced
        return result

    def distinct(self) -> "Ragged":
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return Ragged(values, self.offsets).where(is_first[:-1])

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build a ragged array whose row ``i`` is ``range(starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)


def encode_texts(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8, treating nulls as empty strings."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


class TokenisedTexts:
    """A batch of texts split into words, with A-Z lower-cased. Splits on ASCII whitespace by default."""

    def __init__(self, texts: pa.Array, translation: bytes = _SPLIT_AT_SPACES):
        encoded = encode_texts(texts)
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(translation), np.uint8
        )
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._eight_bytes_at = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - boundaries[::2]
        self._offsets = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        )

    def hashes(self, max_bytes: int | None = None) -> Ragged:
        """Hash each word, using only its first ``max_bytes`` bytes if given."""
        lengths = (
            self._lengths if max_bytes is None else np.minimum(self._lengths, max_bytes)
        )
        hashes = splitmix64(self._read(self._starts, lengths)) + lengths
        long_words = np.flatnonzero(lengths > 8)
        chunk_indices = build_ragged_ranges(
            np.ones_like(long_words), (lengths[long_words] - 1) // 8
        )
        word_indices = np.repeat(long_words, chunk_indices.lengths)
        byte_offsets = 8 * chunk_indices.values
        chunks = self._read(
            self._starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_words] += chunk_indices.reduce(
            np.add, splitmix64(splitmix64(chunks) + byte_offsets)
        )
        return Ragged(splitmix64(hashes), self._offsets)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def tokenise_alphanumeric(texts: pa.Array) -> TokenisedTexts:
    """Split texts into lower-case alphanumeric words in any script. Each ideograph or kana is a separate word."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(
            [encoded.decode(errors="replace") for encoded in encode_texts(texts)]
        )
    spaced = pc.replace_substring_regex(texts, _UNSPACED_LETTER_OR_SYMBOL, r" \1 ")
    return TokenisedTexts(
        pc.replace_substring(pc.utf8_lower(spaced), "ß", "ss"), _SPLIT_AT_PUNCTUATION
    )


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Hash each text's distinct ``width``-word shingles. Shorter texts yield one shingle and blank texts none."""
    words = TokenisedTexts(texts).hashes()
    padded_offsets = words.offsets + (width - 1) * np.arange(len(words.offsets))
    padded = np.zeros(padded_offsets[-1], np.int64)
    padded[build_ragged_ranges(padded_offsets[:-1], words.lengths).values] = (
        words.values
    )
    shingle_starts = build_ragged_ranges(
        padded_offsets[:-1], np.maximum(words.lengths - width + 1, words.lengths > 0)
    )
    hashes = padded[shingle_starts.values]
    for step in range(1, width):
        hashes = splitmix64(hashes) + padded[step:][shingle_starts.values]
    return Ragged(splitmix64(hashes), shingle_starts.offsets).distinct()


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit."""
    set_default_conf(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        for start, end in run_bounds(cumulative_bytes // SLICE_BYTES):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame, function: Callable[[pa.RecordBatch], Iterable], schema: str
) -> DataFrame:
    """Apply ``function`` to batches sliced by ``text`` size. It must return the columns of ``schema`` in order."""
    use_small_batches(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(list(function(batch)), schema=arrow_schema)

    return map_batches(df, apply, schema)


def map_text_column(
    spark: SparkSession, function: Callable[[pa.Array], Iterable], schema: str
) -> Column:
    """Build a struct column from ``text``. ``function`` returns the fields of ``schema`` for a slice of texts.

    Filtering on the result needs no shuffle, and no other column is serialised to Python.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    @F.arrow_udf(return_type)
    def compute_text_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield pa.record_batch(
                list(function(batch["text"])), schema=arrow_schema
            ).to_struct_array()

    register_pickle_by_value()
    use_small_batches(spark)
    return compute_text_metrics("text")
