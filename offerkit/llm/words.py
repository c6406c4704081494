"""Words of text columns as numpy arrays, hashed in bulk inside Arrow tasks.

A slice of texts is one byte buffer. Words are maximal runs of bytes of a
class, so word positions, word hashes and hashes of word runs come from array
operations over the buffer instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

#: Word bytes: everything but ASCII white space.
VISIBLE = np.ones(256, bool)
VISIBLE[[0x20, *range(0x09, 0x0E)]] = False
#: Word bytes: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A random-looking value for each byte, the same for A-Z and a-z.
_VALUES = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_GRAM = mix(np.arange(101, 165, dtype=np.uint64)) | np.uint64(1)


class _Powers(dict):
    """base**0 .. base**(n-1) modulo 2**64, kept between slices but not sent along with tasks."""

    def table(self, base: int, n: int) -> np.ndarray:
        have = self.get(base)
        if have is None or len(have) < n:
            have = np.full(max(n, SLICE_BYTES + 4096), base, np.uint64)
            have[0] = 1
            self[base] = have = np.cumprod(have, dtype=np.uint64)
        return have[:n]

    def __reduce__(self):
        return _Powers, ()


_powers = _Powers()


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(int(a), int(b - a))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (one more entry than texts)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a slice of texts; hashes ignore the case of A-Z unless ``exact_case``."""

    def __init__(self, column: pa.Array, word_bytes: np.ndarray = VISIBLE, exact_case: bool = False):
        self.data, self.offsets = text_bytes(column)
        self._values = _EXACT if exact_case else _VALUES
        inside = word_bytes[self.data]
        before = np.empty_like(inside)
        after = np.empty_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        if len(inside):
            edges = self.offsets[(self.offsets < len(inside))]
            before[edges] = False
            after[edges - 1] = False  # -1 is the end of the last text
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        #: Index of the first word of each text, with one more entry.
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """Which text each word stands in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(self._values[self.data] * _powers.table(_BASE, len(self.data)), out=sums[1:])
        return sums

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes between two positions, wherever they stand."""
        back = _powers.table(pow(_BASE, -1, 1 << 64), len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * back[starts])

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.span_hash(self.starts, self.ends)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of n consecutive words of one text, and the index of the first word of each."""
        count = len(self) - n + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = self.hashes[:count] * _GRAM[0]
        for k in range(1, n):
            total = total + self.hashes[k : k + count] * _GRAM[k]
        at = np.flatnonzero(self.text_of[:count] == self.text_of[n - 1 :])
        return mix(total[at]), at

    def whole(self, text: int) -> np.uint64:
        """Hash of the whole word sequence of a short text."""
        words = self.hashes[self.firsts[text] : self.firsts[text + 1]]
        return mix(np.array([(words * _GRAM[: len(words)]).sum(dtype=np.uint64) + np.uint64(len(words))]))[0]
