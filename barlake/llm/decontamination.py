"""Benchmark decontamination: find exact and fuzzy matches of benchmark items in documents.

An item-sized sliding window starts at every word of a document. Each window is embedded with random walks, its
LSH keys are looked up in an index of the items, and each candidate is verified with the exact edit distance.

Windows that share too few bigrams with the benchmark to match any item are skipped. Since one edit breaks at
most two bigrams, this prefilter avoids most of the embedding work without reducing recall.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from barlake.llm.cgk import generate_walks
from barlake.llm.corpus import select_texts_with_row_keys, drop_by_row_keys
from barlake.llm.texts import (
    Ragged,
    tokenise_alphanumeric,
    map_texts,
    map_text_column,
    lengths_to_offsets,
)
from barlake.sources.scratch import materialize

# Bytes of benchmark text matched per scan of the documents. The index for one block takes tens of megabytes.
BLOCK_BYTES = 1 << 20

# Each item is indexed with the largest window size that fits in it. Items longer than _SEGMENT_WORDS are split
# into segments first: if an item is within the allowed edit ratio, so is at least one of its segments.
_WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 40, 50)
_SEGMENT_WORDS = 59
_PAIR_BITS = 22
_WINDOW_BATCH_SIZE = 256
_MATCH_SCHEMA = "doc_id bigint, item_id bigint, item_words int, edits int, first_word int, n_words int"


class MatchTolerance(NamedTuple):
    """Fuzzy match settings. ``edit_share`` caps insertions, deletions and substitutions as a fraction of item words.

    Exact copies are always found. Passages at the edit limit are found with probability at least ``recall``.
    """

    edit_share: float = 0.2
    recall: float = 0.95
    seed: int = 0

    def edits(self, n_words: int) -> int:
        return math.floor(self.edit_share * n_words + 1e-9)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document row and benchmark item (``item_id``, ``text``) found in it.

    The output has ``doc_id``, ``item_id``, ``item_words``, and the ``edits``, ``first_word`` (zero-based) and
    ``n_words`` of the closest passage found. Ties go to the earliest passage. Case and punctuation are ignored.

    Documents and items that are null or contain no words never match. Items are deduplicated. IDs may be null
    or duplicated, and other columns are ignored. Documents are never shuffled: they are scanned once per
    ``block_bytes`` of benchmark text.
    """
    return _find_matches(docs, _split_benchmark(benchmark, block_bytes), tolerance)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    The first benchmark block is applied as a map-side filter. Only matches from additional blocks need an anti join.
    """
    first_block, *other_blocks = _split_benchmark(benchmark, block_bytes)
    if other_blocks:
        docs = drop_by_row_keys(
            docs,
            _find_matches(select_texts_with_row_keys(docs), other_blocks, tolerance),
        )
    result = map_text_column(
        docs.sparkSession,
        _ItemIndex(first_block.toArrow(), tolerance).screen,
        "is_clean boolean",
    )
    return docs.where(result["is_clean"])


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = materialize(
        benchmark.selectExpr("CAST(item_id AS BIGINT) AS item_id", "text").distinct()
    )
    n_blocks = (
        items.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
        // block_bytes
        + 1
    )
    return [
        items.where(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}")
        for block_id in range(n_blocks)
    ]


def _find_matches(
    docs: DataFrame, blocks: list[DataFrame], tolerance: MatchTolerance
) -> DataFrame:
    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")

    def match_block(block: DataFrame) -> DataFrame:
        matches = map_texts(
            texts, _ItemIndex(block.toArrow(), tolerance).search, _MATCH_SCHEMA
        )
        return materialize(matches) if len(blocks) > 1 else matches

    return reduce(DataFrame.union, map(match_block, blocks))


class _Segment(NamedTuple):
    item: int
    offset: int
    words: np.ndarray


class _WindowIndex:
    """LSH index of the item segments that use the same window ``size``."""

    def __init__(self, size: int, segments: list[_Segment], tolerance: MatchTolerance):
        max_length = max(len(segment.words) for segment in segments)
        max_edits = tolerance.edits(max_length)
        rng = np.random.default_rng([tolerance.seed, size])
        self.size = size
        self.least_pairs = size - 1 - 2 * max_edits
        self.walks = generate_walks(size, max_length, max_edits, tolerance.recall, rng)
        self.items, self.offsets = np.array(
            [(segment.item, segment.offset) for segment in segments]
        ).T
        windows = np.array([segment.words[:size] for segment in segments]).astype(
            np.uint32
        )
        keys = np.hstack(
            [self.walks.keys(batch) for batch in _iter_batches(windows)]
        ).ravel()
        unique_keys, counts = np.unique(keys, return_counts=True)
        self.keys = pd.Index(unique_keys)
        self.segments = Ragged(
            (np.argsort(keys) % len(segments)).astype(np.int32),
            lengths_to_offsets(counts),
        )

    def propose(self, symbols: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (window start, item index, implied item start) for windows and items that share a key."""
        for batch in _iter_batches(starts):
            key_indices = self.keys.get_indexer(
                self.walks.keys(sliding_window_view(symbols, self.size)[batch]).ravel()
            )
            hits = np.flatnonzero(key_indices >= 0)
            buckets = self.segments.take(key_indices[hits])
            pairs = (
                np.repeat(batch[hits % len(batch)], buckets.lengths) * len(self.items)
                + buckets.values
            )
            start, segment = np.divmod(pd.unique(pairs), len(self.items))
            yield np.stack(
                [start, self.items[segment], start - self.offsets[segment]], axis=1
            )


class _ItemIndex:
    """Search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        self.tolerance = tolerance
        self.ids = items["item_id"].combine_chunks()
        self.words = tokenise_alphanumeric(items["text"].combine_chunks()).hashes()
        self.pair_cells = np.unique(_hash_word_pairs(self.words.values))
        segments_by_size = defaultdict(list)
        for item, length in enumerate(self.words.lengths.tolist()):
            for start, end in pairwise(
                np.linspace(
                    0, length, math.ceil(length / _SEGMENT_WORDS) + 1, dtype=int
                )
            ):
                size = max(size for size in _WINDOW_SIZES if size <= end - start)
                segments_by_size[size].append(
                    _Segment(item, start, self.words.row(item)[start:end])
                )
        self.indexes = [
            _WindowIndex(size, segments, tolerance)
            for size, segments in segments_by_size.items()
        ]

    def search(self, docs: pa.RecordBatch) -> Iterable:
        words = tokenise_alphanumeric(docs["text"]).hashes()
        matches = [
            (row, item, len(self.words.row(item)), *match)
            for (row, item), offsets in self._proposals(words).items()
            if (
                match := self._verify(
                    words.row(row), self.words.row(item).tolist(), offsets
                )
            )
        ]
        rows, items, *match_columns = np.array(matches, np.int32).reshape(-1, 6).T
        return docs["doc_id"].take(rows), self.ids.take(items), *match_columns

    def screen(self, texts: pa.Array) -> list[np.ndarray]:
        """Return one boolean column, true for texts that match no item. Verification stops at a text's first match."""
        words = tokenise_alphanumeric(texts).hashes()
        is_clean = np.ones(len(texts), bool)
        for (row, item), offsets in self._proposals(words).items():
            if is_clean[row] and self._verify(
                words.row(row), self.words.row(item).tolist(), offsets
            ):
                is_clean[row] = False
        return [is_clean]

    def _proposals(self, words: Ragged) -> dict[tuple[int, int], set[int]]:
        """Map each candidate (row, item) pair to the word offsets in the row where the item may start."""
        # Pad each text so windows can extend past its end, which is needed for passages shortened by deletions.
        pad_length = self.tolerance.edits(_SEGMENT_WORDS)
        symbols = np.insert(words.values, np.repeat(words.offsets[1:], pad_length), -1)
        row_starts = lengths_to_offsets(words.lengths + pad_length)
        in_benchmark = np.zeros(1 << _PAIR_BITS, bool)
        in_benchmark[self.pair_cells] = True
        cumulative_hits = lengths_to_offsets(in_benchmark[_hash_word_pairs(symbols)])[
            : len(symbols)
        ].astype(np.int32)
        symbols = symbols.astype(np.uint32)

        candidates = defaultdict(set)
        for index in self.indexes:
            hits_at_end = cumulative_hits[index.size - 1 :]
            starts = np.flatnonzero(
                hits_at_end - cumulative_hits[: len(hits_at_end)] >= index.least_pairs
            )
            for batch in index.propose(symbols, starts):
                rows = np.searchsorted(row_starts, batch[:, 0], "right") - 1
                for row, item, offset in np.stack(
                    [rows, batch[:, 1], batch[:, 2] - row_starts[rows]], 1
                ).tolist():
                    candidates[row, item].add(offset)
        return candidates

    def _verify(
        self, doc_words: np.ndarray, item_words: list[int], offsets: set[int]
    ) -> tuple[int, int, int] | None:
        """Return (edit distance, start offset, length) of the best match near the candidate ``offsets``, or None."""
        max_edits = self.tolerance.edits(len(item_words))
        vocabulary = set(item_words)
        regions: list[list[int]] = []
        for offset in sorted(offsets):
            start = max(offset - max_edits, 0)
            end = offset + len(item_words) + max_edits
            if regions and start <= regions[-1][1]:
                regions[-1][1] = end
            else:
                regions.append([start, end])
        matches = []
        for start, end in regions:
            region = doc_words[start:end].tolist()
            if sum(map(vocabulary.__contains__, region)) >= len(item_words) - max_edits:
                distance, match_end = find_closest_passage(item_words, region)
                if distance <= max_edits:
                    _, length = find_closest_passage(
                        item_words[::-1], region[:match_end][::-1]
                    )
                    matches.append((distance, start + match_end - length, length))
        return min(matches, default=None)


def find_closest_passage(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, and its earliest end offset.

    Uses the bit-vector algorithm of Myers (1999). ``vp`` and ``vn`` mark the positive and negative vertical deltas
    in a column of the distance matrix, ``hp`` and ``hn`` the horizontal ones, and ``d0`` the zero diagonal deltas.
    """
    symbol_masks = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        best = min(best, (distance, end))
    return best


def _hash_word_pairs(words: np.ndarray) -> np.ndarray:
    return ((words[:-1] >> _PAIR_BITS) ^ words[1:]) & ((1 << _PAIR_BITS) - 1)


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _WINDOW_BATCH_SIZE]
        for start in range(0, len(rows), _WINDOW_BATCH_SIZE)
    )
