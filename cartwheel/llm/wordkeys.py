"""Words and 64-bit keys of words, word windows and byte windows of many texts at once (numpy).

Keys are polynomial sums modulo 2**64 taken from running totals, so the key of any window
costs the same whatever its length. Equal windows always have equal keys.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread keys evenly over 64 bits; different seeds give independent spreads."""
    keys = keys + np.uint64(seed * BASE % 2**64)
    keys ^= keys >> np.uint64(33)
    keys *= np.uint64(0xFF51AFD7ED558CCD)
    keys ^= keys >> np.uint64(33)
    keys *= np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(33))


def running(values: np.ndarray) -> np.ndarray:
    """Running totals of values times powers of the base, with a leading 0."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def window_keys(totals: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if not len(totals):
        return np.zeros(0, np.uint64)
    return mixed((totals[ends] - totals[starts]) * powers(INVERSE, len(totals))[starts])


def distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys; much faster on evenly spread 64-bit keys than numpy's own, which hashes them."""
    keys = np.sort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new]


class Texts:
    """Bytes of a string column end to end; `bounds[i]:bounds[i + 1]` is text i."""

    def __init__(self, column: pa.ChunkedArray | pa.Array, lower: bool = False):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        self.bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        low, high = int(self.bounds[0]), int(self.bounds[-1])
        self.bounds = self.bounds - low
        self.data = np.frombuffer(data, np.uint8, high - low, low) if high > low else np.zeros(0, np.uint8)
        if lower:
            self.data = LOWER[self.data]

    def find_words(self) -> None:
        """Set word starts and ends (bytes), `first` (each text's first word) and word keys."""
        space, n = SPACE[self.data], len(self.data)
        before, after = np.ones(n + 1, bool), np.ones(n + 1, bool)
        before[1:] = np.append(space[:-1], True) if n else True
        after[:-1] = np.append(space[1:], True) if n else True
        before[self.bounds[:-1]] = True
        after[self.bounds[1:] - 1] = True  # of an empty first text: the spare last place
        self.starts = np.flatnonzero(~space & before[:n])
        self.ends = np.flatnonzero(~space & after[:n]) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.words = window_keys(running(BYTE_VALUES[self.data]), self.starts, self.ends)

    def word_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and key of every window of `length` words inside one text."""
        end_of_text = np.repeat(self.first[1:], np.diff(self.first))
        at = np.flatnonzero(np.arange(len(self.words)) + length <= end_of_text)
        return at, window_keys(running(self.words), at, at + length)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` places lie in one of the half-open ranges."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def strings(data: np.ndarray, ends: np.ndarray, kind: pa.DataType = pa.string()) -> pa.Array:
    """An Arrow column of the texts that end at `ends` in `data`."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    wide = pa.large_string() if kind == pa.string() else pa.large_binary()
    return pa.Array.from_buffers(wide, len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())]).cast(kind)


def small_parts(batch: pa.RecordBatch, column: str, most_bytes: int = 1_000_000):
    """Cut a batch into runs of rows with about `most_bytes` of text, to bound numpy's memory."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + most_bytes, side="right")))
        yield batch.slice(low, high - low)
        low = high
