"""Multi-pattern glob matching with a bit-parallel Shift-And automaton.

Each pattern uses a start bit and one bit per character, packed contiguously into 64-bit words. A bit is set while the
input read so far matches that pattern prefix. A star needs no bit: it adds a self-loop to the preceding state.

See Baeza-Yates and Gonnet, "A new approach to text searching", 1992.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import to_utf8_buffer

_BYTES = np.arange(256)
_NO_BYTES = np.zeros(256, bool)
_IN_SEGMENT = ~np.isin(_BYTES, list(b"/?"))
_CONTINUATION = _BYTES >> 6 == 0b10


def escape(text: str) -> str:
    """Escape glob metacharacters so that `text` is matched literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class GlobAutomaton:
    """Match texts against multiple glob patterns in a single pass.

    `**` matches any text, `*` any text without `/` or `?`, and `?` any single character except those two. A backslash
    escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        states, start_bits, final_bits = [(_NO_BYTES, _NO_BYTES)], [], []
        for pattern in patterns:
            start_bits.append(len(states))
            states += _compile_pattern(pattern)
            final_bits.append(len(states) - 1)
        self._enter, self._stay = (
            _pack_bits(np.array(byte_masks).T) for byte_masks in zip(*states)
        )
        self._initial, self._final = _pack_bits(
            np.array(
                [np.isin(range(len(states)), bits) for bits in (start_bits, final_bits)]
            )
        )
        self._lasts = np.array(final_bits)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first pattern that fully matches each text, or -1 if none does."""
        data, offsets = to_utf8_buffer(texts)
        length_order = np.argsort(np.diff(offsets))
        starts = offsets[length_order]
        lengths = np.diff(offsets)[length_order]
        states = np.tile(self._initial, (len(texts), 1))
        for position in range(lengths.max(initial=0)):
            first_active = lengths.searchsorted(position, "right")
            state = states[first_active:]
            byte = data[starts[first_active:] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stay[byte]
            state |= shifted & self._enter[byte]

        states &= self._final
        word_index = (states != 0).argmax(axis=1)
        bits = states[np.arange(len(texts)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        matches = np.empty(len(texts), np.int32)
        matches[length_order] = np.where(
            bits != 0, self._lasts.searchsorted(lowest_set_bit), -1
        )
        return matches


def _compile_pattern(pattern: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compile a pattern into states, each with byte masks for its incoming transition and its self-loop."""
    states = [(_NO_BYTES, _NO_BYTES)]
    for token in re.findall(r"\*+|\\.|.", pattern, re.DOTALL):
        if token.startswith("*"):
            states[-1] = states[-1][0], (_IN_SEGMENT if token == "*" else ~_NO_BYTES)
        elif token == "?":
            states.append((_IN_SEGMENT & ~_CONTINUATION, _CONTINUATION))
        else:
            states += [(_BYTES == byte, _NO_BYTES) for byte in token[-1].encode()]
    return states


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )
