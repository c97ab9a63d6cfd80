"""Word hashes of whole Arrow text columns, computed with numpy over the raw UTF-8 bytes.

A text column arrives in a task as one byte buffer with row offsets. Every word of the buffer gets a 64-bit
hash from prefix sums of a polynomial, so the cost is a few array passes for each byte and no Python object is made
for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in blocks of about this many bytes, which bounds the arrays built for them. One longer text
#: makes a block of its own.
BLOCK_BYTES = 2_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: The inverse of _STEP modulo 2**64.
_STEP_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table of the 256 byte values, true inside the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes of words made of ASCII letters and digits and of every other character beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Bytes of words divided by ASCII white space only.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_LOWER_VALUES = _BYTE_VALUES[_LOWER]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial's base and of its inverse up to n, kept for later blocks of the same worker."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_STEP, _STEP_BACK)):
            steps = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHashes:
    """Hashes of any spans of a byte array; equal bytes have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray, values: np.ndarray = _BYTE_VALUES):
        up, self.down = _power_tables(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def runs(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places first[i], first[i] + 1, ... of all runs of counts[i] places, one run after another."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


@dataclass
class Block:
    """The rows from start on of a text column: row start + i has the bytes from offsets[i] to offsets[i + 1]."""

    start: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Hashes of the words of a block in text order; row i has those from first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Divide a text column into blocks of about size bytes; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def hash_words(block: Block, inside: np.ndarray = ALPHANUMERIC, stem: int | None = None) -> Words:
    """Hash the words of a block, with A-Z taken as a-z; inside tells the bytes that belong to words.

    With stem, only so many bytes from each word's start count, so that words with other endings are equal.
    """
    n = len(block.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(block.offsets), np.int64), none, none)
    in_word = np.zeros(n + 2, bool)
    in_word[1:-1] = inside[block.data]
    edges = in_word[1:] != in_word[:-1]
    starts, ends = edges & in_word[1:], edges & in_word[:-1]
    borders = block.offsets[1:-1]
    borders = borders[in_word[borders] & in_word[borders + 1]]
    starts[borders] = ends[borders] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    if stem:
        ends = np.minimum(ends, starts + stem)
    hashes = SpanHashes(block.data, _LOWER_VALUES).of(starts, ends)
    return Words(hashes, np.searchsorted(starts, block.offsets), starts, ends)


def hash_word(word: str) -> int:
    """The hash that hash_words gives a single word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(hash_words(Block(0, data, np.array([0, len(data)])), np.ones(256, bool)).hashes[0])
