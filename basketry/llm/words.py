"""Words of whole texts as numpy arrays, for functions that run inside Spark tasks.

A word is a run of bytes other than space and the characters U+0009 to U+000D.
Words and word sequences are represented by 64-bit hashes. Texts come from an
Arrow column without copying and are handled in slices of bounded size, so the
arrays of one slice stay small however long a table's texts are; only a single
text longer than that makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_RANDOM = np.random.default_rng(20180)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    powers = np.full(max(n, 1), _FACTOR)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Bytes of UTF-8 that go on with a character."""
    return (data & 0xC0) == 0x80


class TextSlice:
    """Some consecutive texts: their bytes, and where each text begins and ends in them."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first_row: int):
        self.data, self.starts, self.ends, self.first_row = data, starts, ends, first_row

    def __len__(self) -> int:
        return len(self.starts)


def text_slices(column: pa.Array) -> Iterator[TextSlice]:
    """The texts of an Arrow string column in slices; NULL counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        until = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        until = min(max(until, row + 1), len(column))
        base = offsets[row]
        part = offsets[row : until + 1] - base
        yield TextSlice(data[base : offsets[until]], part[:-1], part[1:], row)
        row = until


class Words:
    """Words of a slice: `begin` and `end` in its bytes, `text` (position of the word's
    text in the slice), `hash`, and `counts`, the number of words of each text."""

    def __init__(self, texts: TextSlice, lower: bool = False):
        data = texts.data
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~_SEPARATOR[data]
        self.inside = inside[:-1]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        # A text's first byte opens a word even where the text before it ends in one.
        opens[texts.starts[texts.starts < texts.ends]] |= inside[texts.starts[texts.starts < texts.ends]]
        self.begin = np.flatnonzero(opens)
        closes = np.flatnonzero(inside[:-1] & (~inside[1:] | opens[1:]))
        self.end = closes + 1
        self.text = np.searchsorted(texts.ends, self.begin, "right")
        self.counts = np.bincount(self.text, minlength=len(texts)).astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        if len(self.begin):
            length = self.end - self.begin
            # Of each byte, how far it is from the start of its word.
            position = np.arange(len(data)) - self.begin[np.maximum(np.cumsum(opens[:-1]) - 1, 0)]
            position[: self.begin[0]] = 0
            value = (_LOWER_VALUE if lower else _BYTE_VALUE)[data]
            value[~inside[:-1]] = 0
            value *= _powers(int(position.max()) + 1)[position]
            self.hash = mix(np.add.reduceat(value, self.begin) + length.astype(np.uint64))
        else:
            self.hash = np.zeros(0, np.uint64)

    def sequences(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of `n` words within one text, and the position of their first words."""
        count = len(self.hash) - n + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        start = np.flatnonzero(self.text[:count] == self.text[n - 1 :])
        total = np.zeros(count, np.uint64)
        for i, power in enumerate(_powers(n)):
            total += self.hash[i : i + count] * power
        return mix(total[start]), start
