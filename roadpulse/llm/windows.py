"""Runs of fixed-length windows that share an anchor.

Comparing every window of a corpus with every other would shuffle one hash per
position. Instead each window is filed under its anchor: the k-gram with the
least hash inside it. Equal windows have equal anchors, so windows can only
repeat within an anchor, and neighbouring windows mostly share theirs: one
row then stands for a run of windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from .arrays import RollingHash, mix, sliding_min

HALF, LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


class Runs(NamedTuple):
    text: np.ndarray      # index of the text
    start: np.ndarray     # first window's start, as an index into all items
    count: np.ndarray     # windows in the run, each one item further on
    anchor: np.ndarray    # hash of the anchor
    content: np.ndarray   # hash of all items that the run's windows cover


def anchor_runs(items: np.ndarray, offsets: np.ndarray, length: int, gram: int,
                rolling: RollingHash | None = None) -> Runs:
    """Runs of all windows of `length` items that lie within one text."""
    rolling = rolling or RollingHash(items)
    none = np.empty(0, np.int64)
    if len(items) < length:
        return Runs(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    width = length - gram + 1
    grams = mix(rolling.windows(gram))
    # The high half orders the grams, the low half says where the winner stands.
    # Ties go to the leftmost, so equal windows have their anchor at the same
    # place, and two equal windows of one text never share a run.
    ranked = (grams >> HALF << HALF) | np.arange(len(grams), dtype=np.uint64)
    places = sliding_min(ranked, width) & LOW
    valid = np.zeros(len(places) + 1, np.int8)
    firsts, ends = offsets[:-1], offsets[1:] - length + 1
    whole = ends > firsts
    np.add.at(valid, firsts[whole], 1)
    np.subtract.at(valid, ends[whole], 1)
    valid = np.cumsum(valid[:-1], dtype=np.int8).astype(bool)
    begins = valid.copy()
    begins[1:] &= places[1:] != places[:-1]
    begins[firsts[whole]] = True
    starts = np.flatnonzero(begins)
    text = np.searchsorted(offsets, starts, "right") - 1
    counts = np.minimum(np.append(starts[1:], len(places)), offsets[text + 1] - length + 1) - starts
    return Runs(text, starts, counts, grams[places[starts].astype(np.int64)],
                mix(rolling.ranges(starts, starts + counts + length - 1)))
