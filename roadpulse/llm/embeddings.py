"""Near-duplicate vectors by iterative quantisation.

A rotation is learned that makes the signs of the rotated vectors balanced
binary codes with little loss. Codes are filed in several tables, each under
another group of their bits; vectors that meet in a table are compared by the
cosine of the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .arrays import mix, whole_groups
from .components import components

SAMPLE = 20_000     # vectors that the rotation is learned from
CELL = 256          # vectors that a table's cell should hold
BLOCK = 1024        # vectors of a table's cell compared at a time
MISSED = 0.002      # share of links at the threshold that may meet in no table
PAIRS = 20_000      # pairs at the threshold that this share is measured on
TABLES = 64         # if more were needed, tables look at fewer bits


class Quantizer(NamedTuple):
    mean: np.ndarray
    rotation: np.ndarray    # dimensions x bits
    tables: np.ndarray      # the bits that each table looks at

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        signs = code(vectors, self.mean, self.rotation)
        return np.stack([signs[:, bits] @ (1 << np.arange(len(bits))) for bits in self.tables], axis=1)


def code(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return (vectors - mean) @ rotation > 0


def choose_tables(sample: np.ndarray, mean: np.ndarray, rotation: np.ndarray, width: int, cosine: float) -> np.ndarray:
    """Groups of up to `width` bits, as many as it takes for sampled vectors to
    meet copies of them that are turned to the threshold."""
    rng = np.random.default_rng(11)
    units = sample[rng.integers(0, len(sample), PAIRS)]
    aside = rng.normal(size=units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    turned = cosine * units + math.sqrt(max(0.0, 1 - cosine * cosine)) * aside
    differ = code(units, mean, rotation) != code(turned, mean, rotation)
    while True:
        tables, apart = [], differ
        while len(tables) < TABLES:
            tables.append(rng.choice(differ.shape[1], width, replace=False))
            apart = apart[apart[:, tables[-1]].any(axis=1)]
            if len(apart) <= MISSED * PAIRS:
                return np.array(tables)
        width -= 1


def learn_rotation(sample: np.ndarray, rounds: int = 40, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotation of unit vectors: principal axes, turned until the signs fit best."""
    mean = sample.mean(axis=0)
    axes = np.linalg.svd(sample - mean, full_matrices=False)[2].T
    projected = (sample - mean) @ axes
    size = axes.shape[1]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = (left @ right).T
    return mean, axes @ turn


def fit_quantizer(vectors: DataFrame, length: int, rows: int, cosine: float, sample: int = SAMPLE) -> Quantizer:
    """Learn from the `sample` rows of least hash. Tables look at more bits the
    more rows there are, and are as many as their recall needs. Few rows share one cell."""
    if rows <= CELL:
        return Quantizer(np.zeros(length), np.zeros((length, 1)), np.zeros((1, 0), int))
    chosen = vectors.select("unit", F.xxhash64("node").alias("_order")).orderBy("_order").limit(sample).collect()
    units = np.array([r.unit for r in chosen])
    mean, rotation = learn_rotation(units)
    bits = rotation.shape[1]
    width = min(bits, math.ceil(math.log2(rows / CELL)))
    return Quantizer(mean, rotation, choose_tables(units, mean, rotation, width, cosine))


def link_vectors(vectors: DataFrame, cosine: float = 0.98, sample: int = SAMPLE, block: int = BLOCK) -> DataFrame:
    """Link vectors of the same label whose cosine is at least `cosine`.

    Takes vec_id, embedding, label. Equal vectors are compared once and counted
    as often as they occur. Vectors that are null, all zero or hold a null or
    non-finite component, and vectors without a label, link with nothing. Only
    vectors of the same length are compared.

    Returns vec_id, n_links (other rows linked directly), component_id (least
    vec_id that links lead to) and kept (whether that is its own) for every row.
    """
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", "embedding").withColumn(
        "node", F.when(usable, F.xxhash64("label", "embedding")))
    classes = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"),
        F.any_value("label").cast("string").alias("label"), F.any_value("embedding").alias("embedding"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    classes = materialize(classes.withColumn("norm", norm).withColumn(
        "unit", F.transform("embedding", lambda x: x.cast("double") / F.col("norm"))).drop("embedding", "norm"), "vectors")
    sizes = classes.groupBy(F.size("unit").alias("length")).agg(F.count(F.lit(1)).alias("rows")).collect()
    shared = classes.sparkSession.sparkContext.broadcast({
        r.length: fit_quantizer(classes.where(F.size("unit") == r.length), r.length, r.rows, cosine, sample) for r in sizes})

    def file(batches):
        for length, batch in ((n, part) for batch in batches for n, part in by_length(batch)):
            unit = np.asarray(batch["unit"].flatten()).reshape(-1, length)
            cells = shared.value[length].cells(unit)
            labels = batch["label"].to_pylist()
            known = {name: hash_text(f"{length} {name}") for name in set(labels)}
            label = np.array([known[name] for name in labels], np.uint64)
            for table in range(cells.shape[1]):
                key = mix(mix(label + np.uint64(table)) ^ cells[:, table].astype(np.uint64))
                yield pa.RecordBatch.from_pydict({
                    "cell": pa.array(key.view(np.int64)), "table": pa.array(np.full(batch.num_rows, table, np.int32)),
                    "node": batch["node"], "copies": batch["copies"], "unit": batch["unit"]})

    filed = classes.mapInArrow(file, "cell bigint, table int, node bigint, copies bigint, unit array<double>")
    # Large cells are cut into blocks, and every two blocks of a cell meet in one task.
    parts = filed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"),
                                      F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    met = (filed.join(parts, "cell").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .withColumn("meeting", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")))
           .withColumn("alone", F.col("own") == F.col("other")))

    def compare(batches):
        for rows in whole_groups(batches, "meeting"):
            vectors = rows["unit"].combine_chunks()
            values, starts = np.asarray(vectors.flatten()), np.append(0, np.cumsum(pc.list_value_length(vectors)))
            meeting, node, copies, table, own, alone = (
                np.asarray(rows[c]) for c in ("meeting", "node", "copies", "table", "own", "alone"))
            edges = np.flatnonzero(np.append(True, meeting[1:] != meeting[:-1])).tolist() + [len(meeting)]
            found = []
            for a, b in zip(edges, edges[1:]):
                unit = values[starts[a]:starts[b]].reshape(b - a, -1)  # a cell's vectors have one length
                near = unit @ unit.T >= cosine
                near[np.arange(b - a), np.arange(b - a)] = False
                if not alone[a]:
                    near &= own[a:b, None] != own[a:b]
                i, j = np.nonzero(near)
                if not len(i):
                    continue
                # Count a pair in the first table where it meets.
                cells = shared.value[unit.shape[1]].cells(unit)
                first = (cells[i] == cells[j]).argmax(axis=1) == table[a]
                total = np.bincount(i[first], copies[a + j[first]], minlength=b - a).astype(np.int64)
                linked = np.unique(i)
                found.append((node[a + linked], total[linked], node[a + spread_least(i, j, b - a)[linked]]))
            if found:
                nodes, totals, roots = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_pydict({"node": nodes, "links": totals, "root": roots})

    links = materialize(met.select("meeting", "table", "own", "alone", "node", "copies", "unit").repartition("meeting")
                        .sortWithinPartitions("meeting").mapInArrow(compare, "node bigint, links bigint, root bigint"),
                        "vector-links")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    members = classes.select("node", "copies", "first_id").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    leaders = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = members.join(leaders, "component").join(counts, "node", "left").select(
        F.col("node").alias("_node"), "copies", "links", "component_id")
    return (rows.join(result, F.col("node") == F.col("_node"), "left")
            .select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each vector length."""
    lengths = np.asarray(pc.list_value_length(batch["unit"]))
    for length in np.unique(lengths).tolist():
        yield length, batch.filter(pa.array(lengths == length))


def spread_least(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """The least row that each row reaches over the links i-j (both ways, sorted by i)."""
    reach = np.arange(size)
    linked, starts = np.unique(i, return_index=True)
    while True:
        least = reach.copy()
        least[linked] = np.minimum(reach[linked], np.minimum.reduceat(reach[j], starts))
        least = least[least]
        if (least == reach).all():
            return reach
        reach = least


def hash_text(text: str) -> int:
    """A stable 64-bit number for a short text."""
    value = 14695981039346656037
    for byte in text.encode():
        value = (value ^ byte) * 1099511628211 & 0xFFFFFFFFFFFFFFFF
    return value
