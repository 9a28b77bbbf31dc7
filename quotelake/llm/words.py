"""Words of whole texts as numpy arrays, for stages that run over Arrow batches.

A word is a longest run of characters other than space and the ASCII controls
9 to 13. Words are identified by a 64-bit polynomial hash that is computed for
all words of a slice at once, so no stage loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 512

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240311).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(factor: int, n: int) -> np.ndarray:
    """``factor ** (0 .. n-1)`` modulo 2**64."""
    known = _powers.get(factor)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        known = _powers[factor] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span, equal for equal contents."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_FACTOR, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """Words of the texts ``0 .. n-1`` of a slice.

    ``first[i]:first[i+1]`` are the words of text ``i``; ``start`` and ``end``
    are byte positions in ``data``, where text ``i`` is ``offsets[i]:offsets[i+1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def grams(self, n: int) -> np.ndarray:
        """First words of all runs of ``n`` words within one text."""
        starts = np.arange(max(len(self.hash) - n + 1, 0))
        last = np.repeat(self.first[1:], np.diff(self.first))[:len(starts)]
        return starts[starts + n <= last]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and len(texts) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def character_places(data: np.ndarray) -> np.ndarray:
    """Byte positions where the characters of UTF-8 data begin, and its end.

    The array turns a character's number into its byte, and a search in it does the reverse.
    """
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def text_hashes(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text; null counts as empty."""
    data, offsets = text_bytes(texts)
    return spans_hash(_BYTE_VALUES[data], offsets[:-1], offsets[1:])


def byte_table(members: list[int] | range) -> np.ndarray:
    """Which of the 256 bytes are ``members``."""
    table = np.zeros(256, bool)
    table[members] = True
    return table


def split_words(texts: pa.Array, lower: bool = False, separator: np.ndarray = _SEPARATOR) -> Words:
    """Words of a string column; ``lower`` folds A-Z to a-z first.

    ``separator`` tells which bytes stand between words.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    begins = inside[1:] & ~inside[:-1]
    begins[offsets] |= inside[1:][offsets]
    ends = inside[:-1] & ~inside[1:]
    ends[offsets] |= inside[:-1][offsets]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, offsets, start, end, spans_hash(_BYTE_VALUES[data], start, end), np.searchsorted(start, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES,
           max_texts: int = SLICE_TEXTS) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``max_bytes`` of text at most.

    A longer text forms a slice of its own.
    """
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1
            to = min(max(to, at + 1), at + max_texts, batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def per_text(words_or_offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the ranges between successive offsets."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[words_or_offsets[1:]] - total[words_or_offsets[:-1]]


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the ranges ``start .. start+width-1``."""
    depth = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(starts + width, minlength=n + 1)[:n + 1]
    return np.cumsum(depth)[:n] > 0


def covered_words(begins: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in one of the ranges ``begin .. end-1``."""
    return np.cumsum(np.bincount(begins, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0
