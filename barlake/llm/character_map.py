"""A byte-level transducer for SentencePiece normalisation rules, such as NFKC or case folding.

A model stores the size of a double-array trie (Aoe, 1989), its 32-bit units, and the null-terminated replacement
strings. The transition (arc) from a state on a given byte is the unit at ``state ^ byte``, if its label is that byte.
"""

import re
from collections.abc import Iterable

import numpy as np

# Bit masks for a trie unit. A value unit holds the start offset of a replacement and never matches a label.
_HOLDS_VALUE = 1 << 31
_LONG_OFFSET = 1 << 9
_ENDS_RULE = 1 << 8
_LABEL = 0xFF
_OFFSET_SHIFT = 10


class CharacterMap:
    """Normalises text left to right using the longest matching rule, leaving ``verbatim`` strings unchanged."""

    def __init__(self, stored: bytes, verbatim: Iterable[str] = ()):
        trie_size = int.from_bytes(stored[:4], "little")
        units = np.frombuffer(stored, "<u4", trie_size // 4, 4).astype(np.int64)
        replacements = stored[4 + trie_size :]
        targets = np.arange(len(units)) ^ (
            units >> _OFFSET_SHIFT << np.where(units & _LONG_OFFSET, 8, 0)
        )
        self._labels = (units & (_HOLDS_VALUE | _LABEL)).tolist()
        self._targets = targets.tolist()
        terminal_arcs = np.flatnonzero(
            units & (_HOLDS_VALUE | _ENDS_RULE) == _ENDS_RULE
        )
        self._outputs = {
            arc: replacements[start : replacements.index(0, start)]
            for arc, start in zip(
                terminal_arcs.tolist(),
                (units[targets[terminal_arcs]] & ~_HOLDS_VALUE).tolist(),
            )
        }

        first_arcs = self._arcs_after(0)
        single_byte_arcs = [arc for arc in first_arcs if arc in self._outputs]
        second_arcs = [
            next_arc for arc in first_arcs for next_arc in self._arcs_after(arc)
        ]
        rule_prefix_pattern = b"%b|%b%b" % tuple(
            map(self._any_label, (single_byte_arcs, first_arcs, second_arcs))
        )
        self._stops = re.compile(
            b"(%b)|%b"
            % (build_longest_match_pattern(verbatim).encode(), rule_prefix_pattern)
        )

    def rewrite(self, text: bytes) -> bytes:
        parts, copy_start, pos = [], 0, 0
        while match := self._stops.search(text, pos):
            if match[1]:
                pos = match.end()
            elif rule := self._longest_rule(text, match.start()):
                pos, replacement = rule
                parts += text[copy_start : match.start()], replacement
                copy_start = pos
            else:
                pos = match.start() + 1
        return b"".join([*parts, text[copy_start:]])

    def _longest_rule(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Return the end offset and replacement of the longest rule matching at ``start``, or None."""
        arc, rule = 0, None
        for pos in range(start, len(text)):
            arc = self._targets[arc] ^ text[pos]
            if self._labels[arc] != text[pos]:
                break
            if arc in self._outputs:
                rule = pos + 1, self._outputs[arc]
        return rule

    def _arcs_after(self, arc: int) -> list[int]:
        state = self._targets[arc]
        return [
            state ^ byte for byte in range(1, 256) if self._labels[state ^ byte] == byte
        ]

    def _any_label(self, arcs: list[int]) -> bytes:
        return (
            b"[%b]" % re.escape(bytes({self._labels[arc] for arc in arcs}))
            if arcs
            else b"(?!)"
        )


def build_longest_match_pattern(strings: Iterable[str]) -> str:
    """Build a regex that matches the longest of ``strings`` at a position. With no strings, it never matches."""
    return "|".join(map(re.escape, sorted(strings, key=len, reverse=True))) or "(?!)"
