"""Packing of documents into training sequences of fixed capacity.

Best fit, with conflicts: open bins are ordered by what room is left. A piece
looks from the tightest bin that can hold it upwards, and takes the first that
has neither a text of its source nor a copy of its text. Each bin carries both
as bitmaps.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import global_row_number

GROUP = 8192  # documents packed together: bounds a task, and costs a few open bins each


def best_fit(sizes: list[int], marks: list[int], capacity: int) -> list[int]:
    """The bin of each piece, largest first. Pieces whose bitmaps `marks` meet stay apart."""
    room: list[tuple[int, int]] = []  # (room left, bin), ascending
    held: list[int] = []
    bins = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, mark = sizes[i], marks[i]
        at = bisect_left(room, (size, -1))
        while at < len(room) and held[room[at][1]] & mark:
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            held.append(0)
        held[chosen] |= mark
        bins[i] = chosen
        if left > size:
            insort(room, (left - size, chosen))
    return bins


def pack(docs: DataFrame, capacity: int = 8192) -> DataFrame:
    """Pack every whole text of `docs` into bins of `capacity` characters.

    Each text takes one more place, for its end mark. Longer texts are cut into
    full pieces, which fill bins alone, and a rest. Documents are dealt by a hash
    into groups of 8192, packed one group a task, so no source or group of copies
    can gather in one place. Texts of one source stay apart, unless a group has more
    of them than bins to come: then some share a bin, so that no bin stays near empty.

    Returns one row for each piece: bin_id, slot (order in the bin), doc_id,
    text_hash (with doc_id it names the row), start and length (characters of the
    text), and size (places taken). A null text is empty and takes one place.
    Repeated rows are packed each. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       F.xxhash64("source").alias("source"),
                       F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("length"),
                       F.xxhash64("text", "doc_id").alias("shuffled"))
    rows = global_row_number(rows, ["shuffled", "doc_id", "text_hash"], "row").withColumn(
        "part", F.expr(f"(row - 1) div {GROUP}"))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        copies = group.groupby("text_hash")["row"].transform("size") > 1
        total = group["length"] + 1
        rest = total % capacity
        # A source with more texts than bins to come has as many bits as it needs, dealt in turn.
        bits = (group.groupby("source")["row"].transform("size") / max(1, -(-rest.sum() // capacity))).apply(math.ceil)
        bit = group.groupby("source").cumcount() % bits
        sources = pd.factorize(pd.MultiIndex.from_arrays([group["source"], bit]))[0]
        texts = pd.factorize(group["text_hash"].where(copies))[0]
        marks = [1 << int(s) | (1 << int(t) + 1 + int(sources.max()) if t >= 0 else 0) for s, t in zip(sources, texts)]
        bins = best_fit([int(r) for r in rest], [m if r else 0 for m, r in zip(marks, rest)], capacity)
        # Texts without a rest only have full pieces; those get the ids after the shared bins.
        out = [(b, i, size - r, r) for i, (b, size, r) in enumerate(zip(bins, total, rest)) if r]
        following = max(bins, default=-1) + 1
        for i, size in enumerate(total):
            for start in range(0, size - size % capacity, capacity):
                out.append((following, i, start, capacity))
                following += 1
        found = pd.DataFrame(out, columns=["bin", "at", "start", "size"])
        of = group.loc[found["at"]].reset_index(drop=True)
        return pd.DataFrame({
            "bin_id": (group["part"].iloc[0] << 32) + found["bin"], "slot": found.groupby("bin").cumcount(),
            "doc_id": of["doc_id"], "text_hash": of["text_hash"], "start": found["start"],
            "length": found["size"].clip(upper=of["length"] - found["start"]), "size": found["size"]})

    return rows.select("part", "row", "doc_id", "text_hash", "source", "length").groupBy("part").applyInPandas(
        place, "bin_id bigint, slot int, doc_id bigint, text_hash bigint, start bigint, length bigint, size bigint")


def packed_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """`pieces` with each one's text, cut from `docs`."""
    texts = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"), "text").dropDuplicates(["_id", "_hash"])
    return (pieces.join(texts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
            .select(*pieces.columns, F.coalesce(F.substring("text", F.col("start").cast("int") + 1, F.col("length").cast("int")), F.lit("")).alias("text")))
