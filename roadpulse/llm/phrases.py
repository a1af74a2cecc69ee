"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed from left to right into phrases, each the shortest string that
was no phrase before. Texts that would compress each other well share phrases.
The phrases are hashed, and the least hash in each of 128 slots makes the
fingerprint; the share of equal slots estimates how alike two phrase sets are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .arrays import RollingHash, mix

SLOTS = 128
EMPTY = 0xFFFF
ROWS = 500  # rows returned together


def parse(text: str, start: int, known: set[str]) -> tuple[list[int], int]:
    """Ends of the phrases from `start` on, and where the unfinished one starts."""
    ends, phrase = [], ""
    for at, character in enumerate(text[start:] if start else text, start + 1):
        phrase += character
        if phrase not in known:
            known.add(phrase)
            ends.append(at)
            phrase = ""
    return ends, len(text) - len(phrase)


def signature(text: str, ends: list[int]) -> np.ndarray:
    """The least hash in each slot, cut to 16 bits. An unfinished last phrase counts."""
    slots = np.full(SLOTS, EMPTY, np.uint64)
    if text:
        ends = np.array(ends if ends and ends[-1] == len(text) else [*ends, len(text)])
        starts = np.append(0, ends[:-1])
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        hashes = mix(RollingHash(mix(codes + np.uint64(1))).ranges(starts, ends))
        least = np.full(SLOTS, ~np.uint64(0))
        np.minimum.at(least, (hashes & np.uint64(SLOTS - 1)).astype(int), hashes >> np.uint64(7))
        filled = least != ~np.uint64(0)
        slots[filled] = mix(least[filled]) % np.uint64(EMPTY)
    return slots.astype(np.uint16)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal slots among those that either text fills; 1 for two empty texts."""
    filled = (one != EMPTY) | (other != EMPTY)
    return float((one == other)[filled].mean()) if filled.any() else 1.0


class Fingerprint:
    """A text, its signature, and the parse of its first half, to go on from."""

    def __init__(self, text: str):
        self.text, self.middle = text, len(text) - len(text) // 2
        known: set[str] = set()
        self.ends, self.rest = parse(text[:self.middle], 0, known)
        self.known = known.copy()
        self.slots = signature(text, self.ends + parse(text, self.rest, known)[0])

    def edited(self, other: str) -> tuple[str, np.ndarray]:
        """The text with its second half replaced by as much of `other`'s beginning."""
        text = self.text[:self.middle] + other[:len(self.text) // 2]
        return text, signature(text, self.ends + parse(text, self.rest, self.known)[0])


def with_successor(docs: DataFrame) -> DataFrame:
    """Deal `doc_id, text` into ranges of ids so that each range, in descending
    order, ends with a copy (`guest`) of the row that follows it.

    Ranges come from sampled quantiles. Null ids come last; equal ids are in the
    order of their texts' hashes. The first row follows the last.
    """
    spark = docs.sparkSession
    # As double, which Bucketizer takes: rounding keeps the order of the ranges.
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e19)).alias("_place"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = docs.agg(F.percentile_approx("_place", [i / parts for i in range(1, parts)], 10 * parts)).first()[0]
    edges = [-float("inf"), *sorted(set(quantiles or [])), float("inf")]
    docs = Bucketizer(splits=edges if len(edges) > 2 else [-float("inf"), 0.0, float("inf")],
                      inputCol="_place", outputCol="_range").transform(docs).drop("_place")
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", F.xxhash64("text").alias("hash"))
    # One row for each range: its first row goes to the range before it.
    tops = docs.groupBy("_range").agg(F.max(order).alias("top"))
    ranges = Window.orderBy("_range")
    tops = tops.select("top", F.coalesce(F.lead("_range").over(ranges), F.first("_range").over(ranges)).alias("_range"))
    guests = (docs.drop("_range").withColumn("_order", order)
              .join(F.broadcast(tops), F.col("_order").eqNullSafe(F.col("top"))).select("doc_id", "text", "_range"))
    rows = docs.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    return (rows.repartition("_range")
            .sortWithinPartitions("_range", "guest", F.desc_nulls_last("doc_id"), F.desc(F.xxhash64("text"))))


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and the same text with its second half
    replaced by the beginning of the next document (descending doc_id; the first
    follows the last).

    Returns doc_id, n_chars (code points), fingerprint, edited (the edited
    text's SHA-256), edited_fingerprint, near_edited and near_next (likeness to
    the edited text and to the next document) for every row. A null text is
    empty. Other columns are ignored.
    """
    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        done, waiting = [], None
        for batch in batches:
            columns = [batch[name] for name in ("doc_id", "_range", "guest")]
            for i in range(batch.num_rows):
                doc_id, part, guest = (column[i].as_py() for column in columns)
                if guest and (waiting is None or waiting[1] != part):
                    continue  # a repeated guest
                own = Fingerprint(batch["text"][i].as_py())
                if waiting is not None:
                    text, slots = waiting[2].edited(own.text)
                    mine = waiting[2]
                    done.append((waiting[0], len(mine.text), hashlib.sha256(text.encode("utf-8", "replace")).hexdigest(),
                                 mine.slots.tobytes().hex(), slots.tobytes().hex(),
                                 likeness(mine.slots, slots), likeness(mine.slots, own.slots)))
                waiting = None if guest else (doc_id, part, own)
                if len(done) >= ROWS:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*done)))), SCHEMA)
                    done = []
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*done)))), SCHEMA)

    return with_successor(docs).mapInArrow(run, schema)


SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])
