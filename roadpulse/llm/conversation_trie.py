"""The prefix trie of conversations: which openings they share, and what sharing saves.

Conversations are sorted by their turns and cut into shards of consecutive ones.
A shard writes its part of the trie as balanced parentheses, one pair a node, with
the excess of opening over closing ones behind each. Blocks of doubling size keep
their least and greatest excess, so the closing parenthesis of a node, the end of
its subtree, is found in a few steps. Leaves are the pairs "()", which a running
count ranks; a running sum over the nodes gives what a subtree saves.

A node on the first or last path of a shard may go on in the next shard. Such
shared spines are merged by adding up their figures, less what two neighbouring
shards both count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

TURN = 20         # bytes of a path for each turn: MD5 of role and text, then the text's length
SHARD = 1 << 19   # turns encoded together
NODES = ("conv_id bigint, depth int, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, first_ending bigint, spine binary, parent_spine binary, part int, "
         "first_path binary, last_path binary")
SCHEMA = pa.schema([(name, {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind])
                    for name, kind in (column.split() for column in NODES.split(", "))])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The path of each conversation through the trie: conv_id and path, 20 bytes a turn.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns
    follow their number, null first, and equal numbers follow their content. A null
    role or text counts as empty, a turn without conv_id is left out.
    `conversations` (conv_id) names further ones, which may have no turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)),
                    F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct(F.col("turn").cast("bigint").alias("turn"), code.alias("code")).alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("one")), lambda one: one["code"])
    return (rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("bigint").alias("conv_id"))
            .agg(F.unhex(F.array_join(ordered, "")).alias("path")))


def prefix_trie(paths: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row for each distinct opening of the conversations in `paths` (conv_id, path).

    conv_id is the smallest conversation that starts so, and depth the opening's
    turns: together they name the node. parent_conv_id belongs to the opening
    without the last turn (null at the root). n_convs conversations start so,
    n_children openings go on by one turn, n_leaves nodes of the subtree have no
    child. saved_tokens adds up over the subtree what storing each node's last text
    once saves: its length times its conversations less one. first_ending is the
    smallest conversation that ends here, else null. No conversation, no row.

    A task holds the paths of some `shard` turns at a time, and one conversation's
    path whole: 20 bytes for each of its turns.
    """
    def encode(batches):
        return _encode(batches, shard)

    distinct = materialize(paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")),
                           "conversation-paths")
    parts = materialize(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(encode, NODES),
                        "conversation-shards")
    # One row a partition: its first and last path, next to those of the partition before.
    edges = parts.where("part IS NOT NULL").select(
        F.lag("last_path").over(Window.orderBy("part")).alias("before"), F.col("first_path").alias("after"))
    twice = edges.where("before IS NOT NULL").mapInArrow(_counted_twice, NODES)
    spines = materialize(parts.where("spine IS NOT NULL").unionByName(twice).groupBy("spine", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_spine").alias("parent_spine"),
        F.min("first_ending").alias("first_ending"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "conversation-spines")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "first_ending"]
    inner = parts.where("spine IS NULL AND part IS NULL")
    below = inner.where("parent_spine IS NOT NULL").drop("parent_conv_id").unionByName(
        spines.where("parent_spine IS NOT NULL"), allowMissingColumns=True)
    names = spines.select(F.col("spine").alias("parent_spine"), F.col("conv_id").alias("parent_conv_id"))
    root = spines.where("parent_spine IS NULL").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return (inner.where("parent_spine IS NULL").select(*columns)
            .unionByName(below.join(names, "parent_spine").select(*columns)).unionByName(root.select(*columns)))


def _encode(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Nodes of each shard of sorted distinct paths, and the partition's first and last path."""
    first = last = None
    for shard in _shards(batches, size):
        paths = shard["path"]
        if last is None:
            first = paths[0].as_py()
        else:
            yield _shared(last, paths[0].as_py())
        yield from _nodes(paths, np.asarray(shard["n"]), np.asarray(shard["conv_id"]))
        last = paths[-1].as_py()
    if last is not None:
        yield _batch(1, part=[TaskContext.get().partitionId()], first_path=[first], last_path=[last])


def _shards(batches: Iterator[pa.RecordBatch], turns: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose paths have about this many turns together."""
    held, size, step = [], 0, max(1, turns // 512)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            held.append(batch.slice(start, step))
            size += pc.sum(pc.binary_length(held[-1]["path"])).as_py()
            if size >= turns * TURN:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _batch(rows: int, **columns) -> pa.RecordBatch:
    """A batch of NODES; columns that aren't given are null."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in SCHEMA], schema=SCHEMA)


def _spine(path: bytes) -> list[bytes]:
    """A name for each opening of a path, from the root on."""
    names = [md5().digest()]
    for start in range(0, len(path), TURN):
        names.append(md5(names[-1] + path[start:start + TURN]).digest())
    return names


def _shared(before: bytes, after: bytes) -> pa.RecordBatch:
    """What two neighbouring shards both count, to be taken off the nodes on their common path."""
    a, b = (np.frombuffer(path, np.uint8).reshape(-1, TURN) for path in (before, after))
    common = min(len(a), len(b))
    other = np.flatnonzero((a[:common] != b[:common]).any(axis=1))
    common = int(other[0]) if len(other) else common
    sizes = np.ascontiguousarray(a[:common, 16:]).view(">u4").ravel().astype(np.int64)
    sizes = np.append(0, sizes)
    rows = common + 1
    # `after` goes on from the end of `before`, which is then no leaf.
    return _batch(rows, depth=np.arange(rows), spine=_spine(before[:common * TURN]), n_convs=np.zeros(rows, int),
                  n_children=np.where(np.arange(rows) < common, -1, 0), n_leaves=np.full(rows, -int(common == len(a))),
                  saved_tokens=np.cumsum(sizes[::-1])[::-1])


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for before, after in zip(batch["before"].to_pylist(), batch["after"].to_pylist()):
            yield _shared(before, after)


def _closings(excess: np.ndarray, openings: np.ndarray) -> np.ndarray:
    """Where each opening parenthesis is closed: the next place of an excess one less."""
    least = [excess]
    while len(least[-1]) > 1:
        level = least[-1]
        if len(level) % 2:
            level = least[-1] = np.append(level, np.iinfo(level.dtype).max)
        least.append(level.reshape(-1, 2).min(axis=1))
    target = excess[openings] - 1
    at, found = openings.copy(), np.zeros(len(openings), int)  # block looked at, level of the block that has it
    climbing = np.arange(len(openings))
    for level, values in enumerate(least[:-1]):
        block = at[climbing]
        here = (block % 2 == 0) & (values[block | 1] <= target[climbing])
        at[climbing[here]] += 1
        found[climbing[here]] = level
        climbing = climbing[~here]
        at[climbing] //= 2
    for level in range(len(least) - 1, 0, -1):
        down = np.flatnonzero(found >= level)
        left = at[down] * 2
        at[down] = left + (least[level - 1][left] > target[down])
    return at


def _nodes(paths: pa.BinaryArray, counts: np.ndarray, convs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The part of the trie that sorted distinct paths span. Its outer nodes get spine names."""
    data = np.frombuffer(b"".join(paths.to_pylist()), np.uint8).reshape(-1, TURN)
    sizes = np.asarray(pc.binary_length(paths)).astype(np.int64) // TURN
    starts = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(data)) - starts[row]
    # A turn is new unless the conversation before has the same turns up to it.
    inside = (row > 0) & (place < sizes[row - 1])
    same = inside & (data == data[np.where(inside, starts[row - 1] + place, 0)]).all(axis=1)
    some = np.flatnonzero(sizes)
    shared = np.zeros(len(sizes), np.int64)
    if len(some):
        shared[some] = np.minimum.reduceat(np.where(same, sizes[row], place), starts[some])
    new = place >= shared[row]
    depth = np.append(0, place[new] + 1)
    tokens = np.append(0, np.ascontiguousarray(data[new, 16:]).view(">u4").ravel().astype(np.int64))
    low = np.append(0, row[new])  # first conversation below each node
    ends = np.cumsum(sizes - shared)  # node at which each conversation ends
    nodes = np.arange(len(depth))

    opens = 2 * nodes - depth
    bits = np.zeros(2 * len(nodes), bool)
    bits[opens] = True
    closes = _closings(np.cumsum(np.where(bits, 1, -1).astype(np.int32)), opens)
    rank = np.append(0, np.cumsum(bits[:-1] & ~bits[1:]))
    after = nodes + (closes - opens + 1) // 2  # first node behind the subtree
    high = np.searchsorted(ends, after)        # first conversation behind it

    members = np.append(0, np.cumsum(counts))
    members = members[high] - members[low]
    least = np.minimum.reduceat(np.append(convs, np.iinfo(np.int64).max), np.stack([low, high], axis=1).ravel())[::2]
    saved = np.append(0, np.cumsum((members - 1) * tokens))
    ending = np.full(len(nodes), -1)
    ending[ends] = np.arange(len(ends))
    # The parent is the last node before that lies one turn higher.
    by_depth = np.sort(depth * len(nodes) + nodes)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * len(nodes) + nodes) - 1] % len(nodes)
    children = np.bincount(parent[1:], minlength=len(nodes))

    names = pa.array(_spine(paths[0].as_py()) + _spine(paths[-1].as_py()), pa.binary())
    on_first, on_last = low == 0, high == len(sizes)
    name = np.where(on_first, depth, sizes[0] + 1 + depth)
    outer = on_first | on_last
    for chosen in (np.flatnonzero(outer), np.flatnonzero(~outer)):
        up = parent[chosen]
        named = outer[up] & (chosen > 0)
        columns = {
            "conv_id": least[chosen], "depth": depth[chosen], "n_convs": members[chosen], "n_children": children[chosen],
            "n_leaves": (rank[closes] - rank[opens])[chosen], "saved_tokens": (saved[after] - saved[nodes])[chosen],
            "parent_conv_id": pa.array(least[up], mask=named | (chosen == 0)),
            "first_ending": pa.array(convs[ending[chosen]], mask=ending[chosen] < 0),
            "parent_spine": names.take(pa.array(np.where(named, name[up], 0), mask=~named))}
        if len(chosen) and outer[chosen[0]]:
            columns["spine"] = names.take(pa.array(name[chosen]))
        yield _batch(len(chosen), **columns)
