"""Hash every word of an Arrow text column at once, and every run of consecutive words.

A word is a run of characters other than the space and the control characters 9 to 13. UTF-8 keeps
those bytes out of longer characters, so words are found and hashed on the column's bytes with
numpy, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed in one numpy step, and bytes of text handed to an operator at a time.
CHUNK = 1 << 19
SLICE = 1 << 22

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, *range(9, 14)]] = True
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_RUN_BASE = 0xC2B2AE3D27D4EB4D


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _inverse(base: int) -> int:
    return pow(base, -1, 2**64)


_UP, _DOWN = _powers(_BASE, CHUNK + 1), _powers(_inverse(_BASE), CHUNK + 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass
class Words:
    """Words of a text column: of text i, words first[i] to first[i + 1]; start and end are byte offsets into data."""

    data: np.ndarray
    text_start: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def runs(self, length: int, lane: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of ``length`` words inside one text; lanes hash independently."""
        position = np.arange(len(self.hashes))
        inside = position + length <= np.repeat(self.first[1:], self.counts)
        return position[inside], run_hashes(self.hashes, length, lane)[inside[: max(0, len(self.hashes) - length + 1)]]


def run_hashes(hashes: np.ndarray, length: int, lane: int = 0) -> np.ndarray:
    """Hash of ``length`` consecutive word hashes from each position, by a rolling polynomial."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    base = (_RUN_BASE + 8 * lane * 0x632BE59BD9B4E019) % 2**64
    values = mix(hashes + np.uint64(lane)) if lane else hashes
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(hashes)), out=total[1:])
    return mix((total[length:] - total[:-length]) * _powers(_inverse(base), len(hashes) - length + 1))


def hash_words(column: pa.Array, lower: bool = False, prefix: int | None = None) -> Words:
    """Split the texts of a column into hashed words; null texts have none.

    ``lower`` folds A-Z to a-z; with ``prefix``, only so many bytes of each word count.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held is not None and len(column) else np.empty(0, np.uint8)
    text_start = offsets - offsets[0]
    inside = ~_SEPARATOR[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = text_start[(text_start > 0) & (text_start < len(data))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    until = np.minimum(end, start + prefix) if prefix else end
    codes = _LOWER_CODES if lower else _BYTE_CODES
    at_start, at_end = np.empty(len(start), np.uint64), np.empty(len(end), np.uint64)
    scale, unscale, total = 1, 1, 0
    shift = np.empty(len(start), np.uint64)
    step_up, step_down = pow(_BASE, CHUNK, 2**64), pow(_inverse(_BASE), CHUNK, 2**64)
    for low in range(0, len(data), CHUNK):
        part = codes[data[low : low + CHUNK]]
        part *= _UP[: len(part)]
        sums = np.empty(len(part) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(part, out=sums[1:])
        sums *= np.uint64(scale)
        sums += np.uint64(total)
        a, b = np.searchsorted(start, (low, low + CHUNK))
        at_start[a:b] = sums[start[a:b] - low]
        shift[a:b] = _DOWN[start[a:b] - low] * np.uint64(unscale)
        a, b = np.searchsorted(until, (low + 1, low + CHUNK + 1))
        at_end[a:b] = sums[until[a:b] - low]
        total, scale, unscale = int(sums[-1]), scale * step_up % 2**64, unscale * step_down % 2**64
    return Words(data, text_start, np.searchsorted(start, text_start), start, end, mix((at_end - at_start) * shift))


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of n items lie in one of the ranges from a start up to, but without, its end."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about SLICE bytes of text, or a single longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + SLICE, "right")))
            yield batch.slice(low, high - low)
            low = high
