"""Windows of fixed length that occur more than once in a corpus.

Both exact substring operators share this plan; they differ in what an item is
(a word or a byte) and in how they compare the windows that are left.

1. A count-min sketch of all anchors (see `windows`, `sketch`) finds the runs of
   windows that can repeat at all. It may pass too many, never too few.
2. Runs with the same content are counted in a plain aggregation. Where copies
   are whole, that settles every window in them.
3. Only runs that share an anchor but not their content are compared window by
   window, one representative for each content.
4. The repeated ranges go back to their texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .arrays import RollingHash, row_groups, utf8
from .sketch import CELLS, count_repeated
from .windows import Runs, anchor_runs

# A text is known by its id and its hash, so repeated or missing ids do no harm.
TEXT = ["doc_id", "text_hash"]
RUN = ["anchor", "windows", "content"]
Items = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def identified(docs: DataFrame, with_row: bool = False) -> DataFrame:
    """The texts with their hashes; `with_row` adds the other columns as the struct `row`."""
    row = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")] if with_row else []
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.xxhash64("text").alias("text_hash"), "text", *row)


def candidate_runs(texts: DataFrame, items: Items, length: int, gram: int, payload_type: str,
                   payload: Callable[[np.ndarray, RollingHash, Runs], pa.Array], cells: int = CELLS) -> DataFrame:
    """Runs whose anchor may occur twice, written once. `payload` is what the
    comparison needs; it travels with the first run of each content in a batch."""

    def anchors(batch):
        data, offsets = utf8(batch["text"])
        for a, b in row_groups(offsets):
            yield anchor_runs(*items(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]), length, gram).anchor

    repeated = texts.sparkSession.sparkContext.broadcast(
        count_repeated(texts.select("text"), anchors, cells))

    def runs(batches):
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in row_groups(offsets):
                part = data[offsets[a]:offsets[b]]
                values, bounds = items(part, offsets[a:b + 1] - offsets[a])
                rolling = RollingHash(values)
                found = anchor_runs(values, bounds, length, gram, rolling)
                found = Runs(*(x[np.flatnonzero(repeated.value(found.anchor))] for x in found))
                if not len(found.text):
                    continue
                _, first = np.unique(found.content, return_index=True)
                sent = np.zeros(len(found.text), bool)
                sent[first] = True
                carried = payload(part, rolling, Runs(*(x[sent] for x in found)))
                place = pa.array(np.cumsum(sent) - 1, mask=~sent)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(found.text + a)),
                    "text_hash": batch["text_hash"].take(pa.array(found.text + a)),
                    "start": pa.array((found.start - bounds[found.text]).astype(np.int32)),
                    "windows": pa.array(found.count.astype(np.int32)),
                    "anchor": pa.array(found.anchor.view(np.int64)),
                    "content": pa.array(found.content.view(np.int64)),
                    "payload": carried.take(place)})

    return materialize(texts.mapInArrow(runs, (
        "doc_id bigint, text_hash bigint, start int, windows int, anchor bigint, content bigint, "
        f"payload {payload_type}")), "window-runs")


def repeated_ranges(runs: DataFrame, compare: Callable[[DataFrame], DataFrame], length: int) -> DataFrame:
    """For each text, the item ranges that repeated windows cover.

    `compare` gets one row for each content that shares its anchor with another
    (RUN, copies, variants, payload) and returns RUN, offset, n: n repeated
    windows from that offset on, at least for the contents with one copy.
    """
    contents = runs.groupBy(*RUN).agg(F.count(F.lit(1)).alias("copies"))
    variants = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    contents = materialize(contents.join(variants, "anchor", "left"), "window-contents")
    varied = (runs.where(F.col("payload").isNotNull())
              .join(contents.where("variants > 1"), RUN)
              .groupBy(*RUN, "copies", "variants").agg(F.first("payload").alias("payload")))
    whole = contents.where("copies > 1").select(*RUN, F.lit(0).alias("offset"), F.col("windows").alias("n"))
    found = whole.unionByName(compare(materialize(varied, "window-variants")))
    return (runs.select(*TEXT, "start", *RUN).join(found, RUN)
            .select(*TEXT, F.struct((F.col("start") + F.col("offset")).alias("start"),
                                    (F.col("start") + F.col("offset") + F.col("n") + (length - 1)).alias("end")).alias("range"))
            .groupBy(*TEXT).agg(F.collect_list("range").alias("ranges"))
            .select(*TEXT, F.col("ranges.start").alias("starts"), F.col("ranges.end").alias("ends")))


def equal_windows(windows: DataFrame) -> DataFrame:
    """Exact groups of single windows (RUN, copies, offset, hash)."""
    repeated = (windows.groupBy("anchor", "hash").agg(F.sum("copies").alias("times"))
                .where("times > 1").select("anchor", "hash"))
    return (windows.where("copies = 1").join(repeated, ["anchor", "hash"])
            .select(*RUN, "offset", F.lit(1).alias("n")))


def with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    ranges = ranges.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "starts", "ends")
    return (texts.join(ranges, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
            .drop("_id", "_hash", "text_hash"))


def covered(batch: pa.RecordBatch, a: int, b: int, bounds: np.ndarray) -> np.ndarray:
    """Which items of rows a..b lie in a range of their text."""
    change = np.zeros(bounds[-1] + 1, np.int32)
    for name, step in (("starts", 1), ("ends", -1)):
        lists = batch[name].slice(a, b - a)
        rows = np.asarray(pc.list_parent_indices(lists))
        np.add.at(change, bounds[rows] + np.asarray(lists.flatten()), step)
    return np.cumsum(change[:-1]) > 0
