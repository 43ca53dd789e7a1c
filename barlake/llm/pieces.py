"""SentencePiece encoding and decoding. Encoding finds the shortest path through a weighted finite-state transducer.

Three automata are lazily composed with the input text:

* The normaliser applies the model's character map, normalises spaces and adds the leading space.
* The lexicon has an arc for each piece. An out-of-vocabulary character gets an arc that emits its bytes, or the
  unknown id if the model has no byte fallback.
* The grammar's state is the previous piece. A unigram model allows every transition, and an arc's weight is its
  negated score. A BPE model's scores are merge priorities, which are not additive. Instead, a transition has
  infinite weight unless merging would leave the two pieces adjacent, so the only finite path is the BPE encoding
  (Berglund and van der Merwe, 2023).

Weights are in the tropical semiring: they are summed along a path, and the minimum-weight path is selected.
"""

import math
import re
import struct
from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import pairwise
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.character_map import CharacterMap, build_longest_match_pattern
from barlake.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from barlake.llm.texts import (
    Ragged,
    lengths_to_offsets,
    encode_texts,
    use_small_batches,
)
from barlake.operators.series import register_pickle_by_value

_MAX_CACHE_SIZE = 400_000
# In a unigram model, a user-defined piece scores this for each byte after its first, so it outranks learned pieces.
_USER_DEFINED_BONUS = 0.1


def encode(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Tokenize ``text_col`` into ``ids_col`` (added or replaced), matching SentencePiece's output for the full text.

    Null text returns null and empty text returns an empty array. Malformed UTF-8 is read as U+FFFD. No shuffle
    is required.
    """

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(Transducer(model)) as transducer:
            yield from map(transducer.encode, batches)

    register_pickle_by_value()
    use_small_batches(docs.sparkSession)
    # Mark the UDF nondeterministic, or Spark reruns it for each Python UDF that reads the ids, such as ``decode``.
    return docs.withColumn(
        ids_col, encode_batches.asNondeterministic()(F.make_valid_utf8(text_col))
    )


def decode(
    docs: DataFrame,
    model: PieceModel,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode ``ids_col`` into normalised text in ``text_col`` (added or replaced). U+2581 decodes to a space.

    A null array returns null. Control ids are skipped, null and unknown ids decode to the model's unknown-token
    placeholder, and invalid UTF-8 bytes decode to U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Decoder(model).spell, batches)

    register_pickle_by_value()
    use_small_batches(docs.sparkSession)
    return docs.withColumn(
        text_col, F.make_valid_utf8(decode_batches(ids_col).cast("string"))
    )


class _BoundedCache(dict):
    """A memoization cache that is cleared when it reaches ``_MAX_CACHE_SIZE`` entries."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        self[key] = result = self.function(key)
        return result


class Transducer:
    """A model compiled for encoding. Each arc is a ``(text, length, weight, packed_ids)`` tuple."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.lexicon = ahocorasick.Automaton()
        self.scores = {}
        self.byte_ids = {}
        self.frozen_ids = {}
        for piece_id, (text, score, kind) in enumerate(
            zip(model.texts, model.scores, model.kinds)
        ):
            piece = text.replace(SPACE_MARK, " ")
            if kind == USER_DEFINED and model.is_bpe:
                self.frozen_ids[piece] = _pack_int32(piece_id)
            elif kind in (NORMAL, USER_DEFINED):
                self.scores[piece] = score = (
                    score
                    if kind == NORMAL
                    else _USER_DEFINED_BONUS * (len(text.encode()) - 1)
                )
                self.lexicon.add_word(
                    piece,
                    (
                        piece,
                        len(piece),
                        1.0 if model.is_bpe else -score,
                        _pack_int32(piece_id),
                    ),
                )
            elif kind == BYTE:
                self.byte_ids[_parse_byte_piece(text)] = _pack_int32(piece_id)
        self.lexicon.make_automaton()
        self.alphabet = {piece for piece in self.scores if len(piece) == 1}
        self.fallback_weight = 1.0 if model.is_bpe else 10 - min(self.scores.values())
        self.unknown_id = model.kinds.index(UNKNOWN)
        user_defined = (
            text for text, kind in zip(model.texts, model.kinds) if kind == USER_DEFINED
        )
        self.character_map = (
            CharacterMap(model.character_map, user_defined)
            if model.character_map
            else None
        )
        self.frozen = re.compile(f"({build_longest_match_pattern(self.frozen_ids)})")
        self.is_cut = _build_byte_boundary_table([*self.scores, *self.frozen_ids])
        self.grammar = _BoundedCache(self._step_weight)
        self.paths = _BoundedCache(
            self._path_through_frozen if self.frozen_ids else self.shortest_path
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts as lists of token ids.

        Texts are split at boundaries that no arc spans. Every path passes through these boundaries, so each
        distinct segment can be encoded independently and cached.
        """
        normalised = [self._normalise(text) for text in encode_texts(texts)]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        starts = lengths_to_offsets([len(text) for text in normalised])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.is_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[starts] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        dict_encoded = segments.dictionary_encode()
        paths = list(
            map(
                self.paths.__getitem__,
                dict_encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        packed = _to_ragged_bytes(
            pa.array(paths, pa.large_binary()).take(dict_encoded.indices)
        )
        ids = Ragged(
            packed.values.view("<i4"),
            packed.offsets[np.searchsorted(boundaries, starts)] // 4,
        )
        if not self.model.has_byte_fallback:
            ids = _collapse_repeated_ids(ids, self.unknown_id)
        return pa.ListArray.from_arrays(
            ids.offsets.astype(np.int32), ids.values, mask=texts.is_null()
        )

    def shortest_path(self, text: str) -> bytes:
        """Return the packed ids of the minimum-weight path, relaxing arcs in order of end position.

        One state per position is sufficient: unigram weights do not depend on the state, and BPE has only one
        finite path per prefix.
        """
        arcs = self.lexicon.iter(text)
        if not self.alphabet.issuperset(text):
            arcs = sorted([*arcs, *self._fallback_arcs(text)], key=itemgetter(0))
        grammar = self.grammar
        # Entry i is the state after character i. The last entry (index -1) is the start state.
        weights = [math.inf] * len(text) + [0.0]
        best_arcs = [("", 0, 0.0, b"")] * (len(text) + 1)
        for end, arc in arcs:
            start = end - arc[1]
            weight = weights[start] + arc[2]
            if weight < weights[end]:
                weight += grammar[best_arcs[start][0], arc[0]]
                if weight < weights[end]:
                    weights[end], best_arcs[end] = weight, arc
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(best_arcs[end][3])
            end -= best_arcs[end][1]
        return b"".join(reversed(ids))

    def close(self) -> None:
        """Release the caches. They form a reference cycle with this object and would otherwise outlive the task."""
        del self.grammar, self.paths

    def _path_through_frozen(self, text: str) -> bytes:
        """Encode text with BPE, matching user-defined pieces first, left to right, and excluding them from merges."""
        return b"".join(
            self.frozen_ids.get(part) or self.shortest_path(part)
            for part in self.frozen.split(text)
        )

    def _normalise(self, text: bytes) -> bytes:
        if not text:
            return text
        if self.character_map:
            text = self.character_map.rewrite(text)
        if self.model.squeezes_spaces:
            text = re.sub(b"  +", b" ", text.strip(b" "))
        if self.model.adds_space:
            text = b" " + text
        text = text.replace(SPACE_MARK.encode(), b" ")
        return text.rstrip(b" ") if self.model.squeezes_spaces else text

    def _fallback_arcs(self, text: str) -> Iterator[tuple[int, tuple]]:
        for end, character in enumerate(text):
            if character not in self.alphabet:
                yield end, (
                    character,
                    1,
                    self.fallback_weight,
                    self._fallback_ids(character),
                )

    def _fallback_ids(self, character: str) -> bytes:
        if self.model.has_byte_fallback:
            return b"".join(map(self.byte_ids.get, character.encode()))
        return _pack_int32(self.unknown_id)

    def _step_weight(self, pair: tuple[str, str]) -> float:
        if not self.model.is_bpe:
            return 0.0
        symbols = list("".join(pair))
        while len(symbols) > 1:
            scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if max(scores) == -math.inf:
                break
            merge_index = scores.index(max(scores))
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return 0.0 if symbols == [piece for piece in pair if piece] else math.inf


def _collapse_repeated_ids(ids: Ragged, target_id: int) -> Ragged:
    is_repeat = np.zeros(len(ids.values) + 1, bool)
    is_repeat[1:-1] = (ids.values[1:] == target_id) & (ids.values[:-1] == target_id)
    is_repeat[ids.offsets] = False
    return ids.where(~is_repeat[:-1])


def _build_byte_boundary_table(pieces: list[str]) -> np.ndarray:
    """Build a lookup table marking byte pairs that occur in no piece and whose second byte starts a character."""
    piece_bytes = np.frombuffer(
        b"\xff".join(piece.encode() for piece in pieces), np.uint8
    )
    is_boundary = np.ones((256, 256), bool)
    is_boundary[piece_bytes[:-1], piece_bytes[1:]] = False
    is_boundary[:, 0x80:0xC0] = False
    return is_boundary.ravel()


class _Decoder:
    """Decode token ids to bytes by table lookup, as the transducer is deterministic in this direction."""

    def __init__(self, model: PieceModel):
        def decode_piece(text: str, kind: int) -> bytes:
            if kind in (NORMAL, USER_DEFINED):
                return text.replace(SPACE_MARK, " ").encode()
            return (
                bytes([_parse_byte_piece(text)])
                if kind == BYTE
                else b"" if kind == CONTROL else model.unknown_surface
            )

        surfaces = [*map(decode_piece, model.texts, model.kinds), model.unknown_surface]
        unprefixed = (
            text.removeprefix(SPACE_MARK) if model.adds_space else text
            for text in model.texts
        )
        self.unknown = len(model.texts)
        self.is_spoken = np.array([bool(surface) for surface in surfaces])
        self.surfaces = pa.array(
            [
                *surfaces,
                *map(decode_piece, unprefixed, model.kinds),
                model.unknown_surface,
            ],
            pa.large_binary(),
        )

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.unknown), ids, self.unknown)
        text_tokens = Ragged(
            ids, lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ).where(self.is_spoken[ids])
        text_tokens.values[text_tokens.offsets[:-1][text_tokens.lengths > 0]] += (
            self.unknown + 1
        )
        data, offsets = _to_ragged_bytes(self.surfaces.take(text_tokens.values))
        buffers = [
            None,
            pa.py_buffer(offsets[text_tokens.offsets].astype(np.int32)),
            pa.py_buffer(data),
        ]
        return pc.if_else(
            id_lists.is_valid(),
            pa.Array.from_buffers(pa.binary(), len(id_lists), buffers),
            None,
        )


def _to_ragged_bytes(strings: pa.LargeBinaryArray) -> Ragged:
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1)
    return Ragged(np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets)


def _pack_int32(value: int) -> bytes:
    return struct.pack("<i", value)


def _parse_byte_piece(piece: str) -> int:
    """Return the integer value of a byte piece, such as ``<0x0A>``."""
    return int(piece[1:-1], 16)
