"""A count-min sketch of 64-bit hashes, built on every partition and merged.

Two rows of cells count how often a hash was seen, up to two. Hashes that share
a cell add up, so a sketch may overestimate a count and never underestimates
it: `repeated` keeps every hash that occurs twice. Its size is fixed by `cells`
(2^25 cells make 8 MB to broadcast), whatever the size of the corpus; a fuller sketch
only lets more single hashes pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CELLS = 1 << 25
BLOCK = 1 << 17  # bytes of a bitmap that travel together
SKETCH_SCHEMA = "block int, once binary, twice binary"


def _places(hashes: np.ndarray, cells: int) -> list[np.ndarray]:
    """One cell for each row of the sketch, from different bits of the hash."""
    mask = np.uint64(cells - 1)
    return [(hashes & mask).astype(np.int64), (hashes >> np.uint64(32) & mask).astype(np.int64) + cells]


class Repeated:
    """Bitmaps of the cells that counted at least two."""

    def __init__(self, bitmap: np.ndarray, cells: int):
        self.bitmap, self.cells = bitmap, cells

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        hit = np.ones(len(hashes), bool)
        for place in _places(hashes, self.cells):
            hit &= (self.bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        return hit


def count_repeated(frame: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                   cells: int = CELLS) -> Repeated:
    """Sketch what `hashes` yields for each batch of `frame`."""

    def sketch(batches):
        once, twice = (np.zeros(max(1, 2 * cells // 8), np.uint8) for _ in range(2))
        for batch in batches:
            for found in hashes(batch):
                for place in _places(found, cells):
                    place, times = np.unique(place, return_counts=True)
                    byte, bit = place >> 3, np.uint8(1) << (place & 7).astype(np.uint8)
                    again = (times > 1) | (once[byte] & bit > 0)
                    np.bitwise_or.at(twice, byte[again], bit[again])
                    np.bitwise_or.at(once, byte, bit)
        for start in range(0, len(once), BLOCK):
            if once[start:start + BLOCK].any():
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([start // BLOCK], pa.int32()),
                    "once": [once[start:start + BLOCK].tobytes()], "twice": [twice[start:start + BLOCK].tobytes()]})

    def merge(batches):
        merged = {}
        for batch in batches:
            for block, once, twice in zip(*(column.to_pylist() for column in batch.columns)):
                once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                seen = merged.get(block)
                merged[block] = (once, twice) if seen is None else (
                    seen[0] | once, seen[1] | twice | (seen[0] & once))
        for block, (once, twice) in merged.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                              "once": [once.tobytes()], "twice": [twice.tobytes()]})

    merged = frame.mapInArrow(sketch, SKETCH_SCHEMA).repartition("block").mapInArrow(merge, SKETCH_SCHEMA)
    bitmap = np.zeros(max(1, 2 * cells // 8), np.uint8)
    for block, twice in merged.select("block", "twice").collect():  # bounded by `cells`
        bitmap[block * BLOCK:block * BLOCK + len(twice)] = np.frombuffer(twice, np.uint8)
    return Repeated(bitmap, cells)
