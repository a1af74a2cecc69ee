"""Removal of word sequences that occur more than once (count-min prefilter).

Sketches built on every partition and merged overestimate how often a window of
words occurs. A second pass groups exactly those windows that are estimated to
repeat, so none is lost.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import RollingHash, byte_codes, mix, row_groups, utf8, word_ranges
from .repeats import candidate_runs, covered, equal_windows, identified, repeated_ranges, with_ranges
from .sketch import CELLS

GRAM = 8  # words of an anchor


def word_items(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, bounds = word_ranges(data, offsets)
    return mix(RollingHash(byte_codes(data)).ranges(starts, ends)), bounds


def remove_repeated_words(docs: DataFrame, length: int = 35, cells: int = CELLS) -> DataFrame:
    """Drop every word covered by a window of `length` words that also starts elsewhere.

    Words are runs free of ASCII white space. Windows lie within one text and
    are judged on the input. All copies go, the first included.

    Returns doc_id, n_words, n_removed, kept (the words left, joined by one
    space) for every row of `docs`. A null text has no words. Rows with the same
    id, or none, are judged each on its own; other columns are ignored.
    """
    gram = min(GRAM, length)

    def window_hashes(data, rolling, runs):
        each = np.repeat(runs.start - np.cumsum(runs.count) + runs.count, runs.count) + np.arange(runs.count.sum())
        hashes = mix(rolling.ranges(each, each + length)).view(np.int64)
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(runs.count)).astype(np.int32), pa.array(hashes))

    def compare(varied):
        return equal_windows(varied.select("anchor", "windows", "content", "copies",
                                           F.posexplode("payload").alias("offset", "hash")))

    def keep(batches):
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in row_groups(offsets):
                part, edges = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                bounds = word_ranges(part, edges)[2]
                kept = ~covered(batch, a, b, bounds)
                left = np.append(0, np.cumsum(kept))
                counts, stay = np.diff(bounds), left[bounds[1:]] - left[bounds[:-1]]
                part = part.tobytes()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(a, b - a),
                    "n_words": pa.array(counts), "n_removed": pa.array(counts - stay),
                    "kept": pa.array([b" ".join(compress(part[s:e].split(), kept[i:j])).decode()
                                      for s, e, i, j in zip(edges, edges[1:], bounds, bounds[1:])], pa.string())})

    texts = identified(docs)
    runs = candidate_runs(texts, word_items, length, gram, "array<bigint>", window_hashes, cells)
    return with_ranges(texts, repeated_ranges(runs, compare, length)).mapInArrow(
        keep, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
