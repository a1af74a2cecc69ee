"""Arrow text columns as flat numpy arrays, and rolling hashes over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multiplier of the polynomial hash, its inverse modulo 2^64, and the
# multiplier of the finalizer.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIXER = 0xD6E8FEB86659FD93
# Texts are worked on in groups of about this many bytes, to bound memory.
GROUP_BYTES = 1 << 19


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and len + 1 offsets; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_groups(offsets: np.ndarray, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about `size` bytes each; a longer text stands alone."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of complete groups, from rows sorted by `key`. A group that reaches
    over a batch is carried on into the next."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        keys = np.asarray(table[key])
        others = np.flatnonzero(keys != keys[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(MIXER)
    values ^= values >> np.uint64(32)
    values *= np.uint64(MIXER)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class RollingHash:
    """Polynomial hash of any range of `items` (uint64) in constant time.

    Equal ranges hash alike wherever they stand: the prefix sum of a range is
    shifted back by the inverse power of its start.
    """

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, items: np.ndarray):
        cls = type(self)
        if len(cls._up) <= len(items):
            size = max(len(items) + 1, GROUP_BYTES)
            cls._up, cls._down = _powers(BASE, size), _powers(BASE_INVERSE, size)
        self.sums = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * cls._up[:len(items)], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self._down[starts]

    def windows(self, length: int) -> np.ndarray:
        """The hash of every range of `length` items, by start."""
        count = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:count]) * self._down[:count]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` neighbours, by start, in log2(width) passes."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of the words (runs free of ASCII white space), and each
    text's offsets in that list. Words never cross texts."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


_CODES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit code for each byte."""
    return _CODES[data]
