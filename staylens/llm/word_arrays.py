"""Hashes of words and of windows of words for many texts at once, as numpy arrays.

Texts stay UTF-8 bytes in Arrow buffers; no Python string is made per word. Python workers see a
slice of the rows at a time, so memory is bounded by the slice and by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

#: ASCII white space; every other byte belongs to a word
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: everything in ASCII but letters and digits
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LOWERED = BYTES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
WINDOW_BASE = 0xD1342543DE82EF95


@dataclass
class Words:
    """Words of a run of texts: text number, first byte and end of each, and the texts' bytes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    inside: np.ndarray

    def bounds(self) -> np.ndarray:
        """Where each text's words begin, and at the end their number."""
        return np.searchsorted(self.text, np.arange(len(self.offsets)))


def slices(batches, column: str = "text") -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Arrow batches cut to about ``SLICE_BYTES`` of text, each with its texts (null as empty)."""
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            base = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, base + SLICE_BYTES, side="right")))
            yield batch.slice(at, end - at), texts.slice(at, end - at)
            at = end


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each of the texts begins, with the end of the last, and their bytes."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return offsets - offsets[0], np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]


def split_words(texts: pa.Array, separators: np.ndarray = SPACES) -> Words:
    offsets, data = text_buffers(texts)
    inside = ~separators[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False  # words end with their text
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(np.searchsorted(offsets[1:], start, side="right"), start, end, data, offsets, inside)


def word_hashes(words: Words, letters: np.ndarray = BYTES) -> np.ndarray:
    """A 64-bit hash of each word; pass ``LOWERED`` to ignore the case of ASCII letters."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    length = words.end - words.start
    first = np.cumsum(length) - length
    powers = np.cumprod(np.full(length.max(), WORD_BASE, np.uint64))
    place = np.arange(first[-1] + length[-1]) - np.repeat(first, length)
    return mix(np.add.reduceat(letters[words.data[words.inside]] * powers[place], first))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive words; windows over two texts are the caller's to drop."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    if width == 1:
        return hashes
    half = width // 2
    left, right = window_hashes(hashes, half), window_hashes(hashes, width - half)
    n = len(hashes) - width + 1
    return left[:n] * np.uint64(pow(WINDOW_BASE, width - half, 1 << 64)) + right[half:half + n]


def window_starts(words: Words, width: int) -> np.ndarray:
    """True where ``width`` words from here on belong to one text; as long as ``window_hashes``."""
    n = max(0, len(words.text) - width + 1)
    return words.text[:n] == words.text[width - 1:width - 1 + n]


def concatenated(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... for each start, one run after the other."""
    first = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) - np.repeat(first - starts, lengths)
