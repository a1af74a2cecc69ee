"""Removal of byte strings that occur more than once (partitioned suffix sorting).

A suffix starts at every anchor of the text (see `windows`); its leading tokens
are the anchor's bytes. Sampled splitters range-partition the suffixes by them.
Each bucket sorts the strings around its anchors by multikey quicksort and
compares neighbours. A group of equal anchors that reaches over a batch is
carried on into the next; one too large for a task is compared by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .arrays import RollingHash, byte_codes, mix, row_groups, utf8, whole_groups
from .repeats import RUN, candidate_runs, covered, equal_windows, identified, repeated_ranges, with_ranges
from .sketch import CELLS

GRAM = 100         # bytes of an anchor
GROUP_RUNS = 4000  # runs around one anchor that a single task compares
AT_ONCE = 1 << 18  # windows that are compared at a time, to bound memory


def byte_items(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_codes(data), offsets


def multikey_order(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Order rows by the first key, then only the ties by the next, and so on.

    Also returns which rows of that order equal their predecessor in all keys.
    """
    order = np.argsort(keys[0])
    tied = np.zeros(len(order), bool)
    tied[1:] = keys[0][order[1:]] == keys[0][order[:-1]]
    for key in keys[1:]:
        part = np.flatnonzero(tied | np.append(tied[1:], False))
        group = np.cumsum(~tied)[part]
        rows = order[part]
        order[part] = rows[np.lexsort((key[rows], group))]
        tied[1:] &= key[order[1:]] == key[order[:-1]]
    return order, tied


def _whole_characters(text: bytes) -> bytes:
    return text.decode("utf-8", "ignore").encode()


def _each_window(rows: pa.Table | pa.RecordBatch, length: int):
    """For every window of the rows: its row, its offset there, and the hashes of its halves."""
    data = rows["payload"]
    data = (data.combine_chunks() if isinstance(data, pa.ChunkedArray) else data).cast(pa.large_binary())
    _, bounds, text = data.buffers()
    bounds = np.frombuffer(bounds, np.int64)[data.offset:data.offset + len(data) + 1]
    rolling = RollingHash(byte_codes(np.frombuffer(text, np.uint8)[bounds[0]:bounds[-1]]))
    counts = np.asarray(rows["windows"]).astype(np.int64)
    row = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
    start = (bounds - bounds[0])[row] + offset
    half = length // 2
    return row, offset, rolling.ranges(start, start + half), rolling.ranges(start + half, start + length)


def some_groups(rows: pa.Table, windows: int = AT_ONCE) -> Iterator[pa.Table]:
    """`rows`, sorted by anchor, in parts of about that many windows. A group stays whole."""
    anchors = np.asarray(rows["anchor"])
    edges = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])) if len(anchors) else np.zeros(1, int)
    before = np.append(0, np.cumsum(np.asarray(rows["windows"]), dtype=np.int64))
    for a, b in row_groups(before[edges], windows):
        yield rows.slice(edges[a], edges[b] - edges[a])


def _compare_locally(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Repeated windows of the runs that have one copy, as ranges."""
    row, offset, head, tail = _each_window(rows, length)
    order, tied = multikey_order([head, tail])
    repeated = np.zeros(len(row), bool)
    repeated[order[tied]] = True
    repeated[order[:-1][tied[1:]]] = True
    at = np.flatnonzero(repeated & (np.asarray(rows["copies"]) == 1)[row])
    first = np.append(True, (np.diff(at) != 1) | (np.diff(row[at]) != 0))[:len(at)]
    starts = np.flatnonzero(first)
    return pa.RecordBatch.from_pydict({
        **{name: rows[name].take(pa.array(row[at[starts]])).combine_chunks() for name in RUN},
        "offset": pa.array(offset[at[starts]].astype(np.int32)),
        "n": pa.array(np.diff(np.append(starts, len(at))).astype(np.int32))})


def remove_repeated_bytes(docs: DataFrame, length: int = 400, cells: int = CELLS,
                          group_runs: int = GROUP_RUNS, as_text: bool = False) -> DataFrame:
    """Drop every byte covered by a string of `length` bytes that also starts elsewhere.

    Strings lie within one text's UTF-8 bytes, may overlap, and are judged on
    the input. All copies go, the first included.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept (binary; it
    may hold parts of characters) for every row of `docs`. A null text is empty.
    Rows with the same id, or none, are judged each on its own. Other columns are
    ignored. With `as_text`, `kept` is a string without the characters that were cut
    apart, null for a null text, and the struct `row` holds the other columns.
    """
    gram = min(GRAM, length)
    ranges_type = "anchor bigint, windows int, content bigint, offset int, n int"

    def run_texts(data, rolling, runs):
        text = data.tobytes()
        return pa.array([text[s:e] for s, e in zip(runs.start, runs.start + runs.count + length - 1)], pa.binary())

    def compare(varied):
        def bucket(batches):
            for groups in whole_groups(batches, "anchor"):
                for rows in some_groups(groups):
                    yield _compare_locally(rows, length)

        def single(batches):
            for batch in batches:
                for a in range(0, batch.num_rows, 1000):
                    rows = batch.slice(a, 1000)
                    row, offset, head, tail = _each_window(rows, length)
                    yield pa.RecordBatch.from_pydict({
                        **{name: rows[name].take(pa.array(row)) for name in (*RUN, "copies")},
                        "offset": pa.array(offset.astype(np.int32)),
                        "hash": pa.array(mix(mix(head) ^ tail).view(np.int64))})

        columns = varied.select(*RUN, "copies", "payload", "variants")
        near = (columns.where(F.col("variants") <= group_runs).drop("variants")
                .repartitionByRange("anchor").sortWithinPartitions("anchor").mapInArrow(bucket, ranges_type))
        spread = columns.where(F.col("variants") > group_runs).drop("variants").mapInArrow(
            single, "anchor bigint, windows int, content bigint, copies bigint, offset int, hash bigint")
        return near.unionByName(equal_windows(spread))

    def keep(batches):
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in row_groups(offsets):
                part, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                gone = covered(batch, a, b, bounds)
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                inner = bounds[:-1][np.diff(bounds) > 0]
                begins[inner] |= gone[inner]
                removed, spans = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(begins))
                removed, spans = removed[bounds], spans[bounds]
                left = part[~gone].tobytes()
                stay = bounds - removed
                kept = [left[i:j] for i, j in zip(stay, stay[1:])]
                rows = {}
                if as_text:
                    rows["row"] = batch["row"].slice(a, b - a)
                    given = batch["text"].slice(a, b - a).is_valid().to_pylist()
                    kept = [(_whole_characters(x) if n else x) if known else None
                            for x, n, known in zip(kept, np.diff(removed), given)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(a, b - a),
                    "n_bytes": pa.array(np.diff(bounds)), "n_removed": pa.array(np.diff(removed)),
                    "n_spans": pa.array(np.diff(spans)),
                    "kept": pa.array(kept, pa.binary()).view(pa.string() if as_text else pa.binary()), **rows})

    texts = identified(docs)
    runs = candidate_runs(texts, byte_items, length, gram, "binary", run_texts, cells)
    whole = identified(docs, with_row=as_text)
    schema = StructType().add("doc_id", "long").add("n_bytes", "long").add("n_removed", "long").add(
        "n_spans", "long").add("kept", "string" if as_text else "binary")
    return with_ranges(whole, repeated_ranges(runs, compare, length)).mapInArrow(
        keep, schema.add(whole.schema["row"]) if as_text else schema)


def without_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """`docs` with the repeated strings taken out of `text`, and characters that
    this cut apart. A null text stays null."""
    found = remove_repeated_bytes(docs, length, as_text=True)
    return found.select(*[F.col("kept").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
