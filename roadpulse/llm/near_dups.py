"""Near-duplicate documents by Order MinHash.

The k-mers are runs of five words, labelled by how often they occurred before in
the text. Each of several hashes picks the two least k-mers and keeps them in
text order, so texts meet more often the fewer edits lie between them. Texts
that meet are compared by a banded alignment of their k-mers: first with a few
pivots of their buckets, then, where a bucket still holds texts of several
groups, with all texts that share one of their rarest k-mers.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .arrays import RollingHash, byte_codes, mix, row_groups, utf8, word_ranges
from .components import components
from .repeats import identified

WORDS = 5
SKETCHES = 14  # texts of similarity 0.8 meet in none with probability 1e-6
SPLIT = 500    # texts compared with one pivot in one task
COUNTERS = 1 << 20  # cells that estimate how common a k-mer is
PIECE = 1 << 16     # cells that travel together


def labelled_grams(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the k-mers in text order, and each text's offsets in that list.
    A text with fewer words than a k-mer has one, of all its words."""
    starts, ends, bounds = word_ranges(data, offsets)
    counts = np.diff(bounds)
    grams = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    edges = np.append(0, np.cumsum(grams))
    text = np.repeat(np.arange(len(counts)), grams)
    first = bounds[text] + np.arange(len(text)) - edges[text]
    hashes = mix(RollingHash(byte_codes(data)).ranges(starts, ends))
    hashes = mix(RollingHash(hashes).ranges(first, np.minimum(first + words, bounds[text + 1])))
    keyed = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keyed, kind="stable")
    again = np.append(False, keyed[order[1:]] == keyed[order[:-1]])[:len(order)]
    if again.any():
        run = np.arange(len(order)) - np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))
        label = np.empty(len(order), np.uint64)
        label[order] = run
        hashes = np.where(label > 0, mix(hashes + label), hashes)
    return hashes, edges


def order_sketches(hashes: np.ndarray, edges: np.ndarray, sketches: int) -> np.ndarray:
    """For each text with k-mers and each hash function: its two least k-mers, in text order."""
    texts = np.flatnonzero(np.diff(edges))
    starts, sizes = edges[texts], np.diff(edges)[texts]
    keys = np.empty((len(texts), sketches), np.uint64)
    place = np.arange(len(hashes), dtype=np.uint64)
    low, worst = np.uint64(0xFFFFFFFF), ~np.uint64(0)
    for nth in range(sketches):
        ranked = mix(hashes + np.uint64(nth * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)) & ~low | place
        one = (np.minimum.reduceat(ranked, starts) & low).astype(int)
        ranked[one] = worst
        two = (np.minimum.reduceat(ranked, starts) & low).astype(int)
        two = np.where(sizes > 1, two, one)
        keys[:, nth] = mix(mix(hashes[np.minimum(one, two)] + np.uint64(nth)) ^ hashes[np.maximum(one, two)])
    return keys


def aligned_similarity(one: np.ndarray, other: np.ndarray, least: float) -> float:
    """Shared k-mers in the same order, over all distinct ones; 0 if under `least`.

    Labelled k-mers occur once in a text, so an alignment is an increasing chain
    of matches. If the texts are that similar, no match of the chain is further
    off the diagonal than the number of k-mers that either text has alone.
    """
    needed = least * (len(one) + len(other)) / (1 + least)
    if min(len(one), len(other)) < needed - 1e-9:
        return 0.0
    _, at, to = np.intersect1d(one, other, return_indices=True)
    band = max(len(one), len(other)) - needed + 1e-9
    near = np.abs(at - to) <= band
    if near.sum() < needed - 1e-9:
        return 0.0
    to = to[near][np.argsort(at[near])]
    chain: list[int] = []
    if (np.diff(to) > 0).all():
        length = len(to)
    else:
        for place in to.tolist():
            spot = bisect_left(chain, place)
            chain[spot:spot + 1] = [place]
        length = len(chain)
    similarity = length / (len(one) + len(other) - length)
    return similarity if similarity >= least - 1e-12 else 0.0


def _sketch(texts: DataFrame, sketches: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            data, offsets = utf8(batch["text"])
            names = np.asarray(batch["text_hash"])
            for a, b in row_groups(offsets):
                hashes, edges = labelled_grams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                if not len(hashes):
                    continue
                keys = order_sketches(hashes, edges, sketches)
                rows = names[a:b][np.diff(edges) > 0]
                _, first = np.unique(rows, return_index=True)  # copies in a batch say nothing new
                yield pa.RecordBatch.from_pydict({
                    "text_hash": pa.array(np.repeat(rows[first], sketches)),
                    "bucket": pa.array(keys[first].reshape(-1).view(np.int64))})

    return texts.select("text_hash", "text").mapInArrow(run, "text_hash bigint, bucket bigint").distinct()


def _buckets(sketches: DataFrame) -> DataFrame:
    """The texts (text_hash) of each bucket that holds `n` of them, two or more."""
    sizes = sketches.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return materialize(sketches.join(sizes, "bucket"), "buckets")


def _candidates(met: DataFrame) -> DataFrame:
    """Pairs of each text with pivots of its buckets.

    The first pivot is the text that shares most with others: in a group of
    copies, the one that the others were made from. Two more are the texts of
    least and greatest hash. No bucket is ever gathered.
    """
    weights = met.groupBy("text_hash").agg(F.sum("n").alias("weight"))
    weighed = met.select("bucket", "text_hash").join(weights, "text_hash")
    pivots = weighed.groupBy("bucket").agg(F.max(F.struct("weight", "text_hash")).alias("best"),
                                           F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
    pairs = weighed.join(pivots, "bucket").select(
        F.col("text_hash").alias("text"),
        F.explode(F.array(F.struct(F.col("best.weight").alias("weight"), F.col("best.text_hash").alias("pivot")),
                          F.struct(F.lit(0).cast("bigint").alias("weight"), F.col("low").alias("pivot")),
                          F.struct(F.lit(0).cast("bigint").alias("weight"), F.col("high").alias("pivot")))).alias("to"))
    return materialize(pairs.select("text", "to.*").where("text != pivot")
                       .groupBy("text", "pivot").agg(F.max("weight").alias("weight")), "pairs")


def _compare(pairs: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """The pairs (text, pivot) that are similar enough."""
    parts = pairs.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / SPLIT).cast("int").alias("parts"))
    members = (pairs.join(parts, "pivot").join(grams, F.col("text") == F.col("text_hash"))
               .select("pivot", F.pmod(F.xxhash64("text"), "parts").cast("int").alias("part"), "text", "grams"))
    heads = (parts.join(grams, F.col("pivot") == F.col("text_hash"))
             .select("pivot", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                     F.lit(None).cast("bigint").alias("text"), "grams"))

    def run(batches):
        head = None
        for batch in batches:
            found = []
            for pivot, text, grams in zip(*(batch[c].to_pylist() for c in ("pivot", "text", "grams"))):
                grams = np.frombuffer(grams, np.uint32)
                if text is None:
                    head = grams
                elif aligned_similarity(head, grams, similarity):
                    found.append((text, pivot))
            if found:
                yield pa.RecordBatch.from_pydict(dict(zip(("a", "b"), map(list, zip(*found)))))

    return (members.unionByName(heads).repartition("pivot", "part")
            .sortWithinPartitions("pivot", "part", F.asc_nulls_first("text")).mapInArrow(run, "a bigint, b bigint"))


def _unsettled(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts, with their component, of the buckets that hold texts of several
    components. The pivots of a bucket of up to three texts leave no pair out."""
    members = (met.where("n > 3").join(groups, F.col("text_hash") == F.col("node"), "left")
               .select("bucket", F.col("text_hash").alias("member"), F.coalesce("component", "text_hash").alias("component")))
    mixed = (members.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("greatest"))
             .where("least < greatest"))
    return materialize(members.join(mixed, "bucket", "left_semi").select("member", "component").distinct(), "unsettled")


def _grams_of(batch: pa.RecordBatch):
    """Row range, k-mers and offsets of each group of texts in the batch."""
    data, offsets = utf8(batch["text"])
    for a, b in row_groups(offsets):
        yield a, b, *labelled_grams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])


def _count_grams(texts: DataFrame) -> np.ndarray:
    """How many k-mers of `texts` fall into each of the cells."""

    def count(batches):
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, _, hashes, _ in _grams_of(batch):
                cells, times = np.unique(hashes & np.uint64(COUNTERS - 1), return_counts=True)
                counts[cells.astype(np.int64)] += times
        for piece, part in enumerate(counts.reshape(-1, PIECE)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "counts": [part.tobytes()]})

    def merge(batches):
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(*(column.to_pylist() for column in batch.columns)):
                merged[piece] = merged.get(piece, 0) + np.frombuffer(counts, np.int64)
        for piece, counts in merged.items():
            yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "counts": [counts.tobytes()]})

    schema = "piece int, counts binary"
    total = np.zeros((COUNTERS // PIECE, PIECE), np.int64)
    for piece, counts in texts.select("text").mapInArrow(count, schema).repartition("piece").mapInArrow(merge, schema).collect():
        total[piece] = np.frombuffer(counts, np.int64)
    return total.reshape(-1)


def _rare_pairs(texts: DataFrame, similarity: float, split: int = SPLIT) -> DataFrame:
    """All pairs of `texts` (text_hash, text, component) of different components
    that can be similar enough.

    Each text's k-mers are ranked from rare to common. Two near copies share a
    k-mer among their first ranks, and after the first one that they share both
    have enough k-mers left. What a large family has in common ranks last, so its
    members meet only if they share more than that. The counts need not be exact:
    any order that is the same for all texts finds every pair.
    """
    counts = texts.sparkSession.sparkContext.broadcast(_count_grams(texts))

    def rank(batches):
        for batch in batches:
            names, component = np.asarray(batch["text_hash"]), np.asarray(batch["component"])
            for a, _, hashes, edges in _grams_of(batch):
                sizes = np.diff(edges)
                text = np.repeat(np.arange(len(sizes)), sizes)
                common = counts.value[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)]
                order = np.lexsort((hashes, common, text))
                place = np.arange(len(order)) - edges[text]
                first = place <= sizes[text] * (1 - similarity) + 1e-9
                text, place = text[first], place[first]
                yield pa.RecordBatch.from_pydict({
                    "gram": hashes[order[first]].view(np.int64), "text": names[a + text],
                    "component": component[a + text], "size": sizes[text].astype(np.int32),
                    "behind": (sizes[text] - place).astype(np.int32)})

    share = similarity / (1 + similarity)  # of both texts' k-mers, that near copies have in common
    ranked = materialize(texts.select("text_hash", "text", "component").mapInArrow(
        rank, "gram bigint, text bigint, component bigint, size int, behind int"), "rare-grams")
    # The shorter text of a pair has more of its k-mers in common, so fewer ranks count.
    ranked = ranked.withColumn("short", F.col("behind") >= 2 * share * F.col("size") - 1e-9)
    # A common k-mer's texts are cut into blocks, and every two blocks meet in one task.
    blocks = (ranked.groupBy("gram").agg(
        F.ceil(F.count_if("short") / split).cast("int").alias("rows"), F.ceil(F.count(F.lit(1)) / split).cast("int").alias("columns"),
        F.min("component").alias("least"), F.max("component").alias("greatest"))
        .where("rows > 0 AND least < greatest").select("gram", "rows", "columns"))
    dealt = ranked.join(blocks, "gram")
    own = F.xxhash64("text")

    def side(rows: DataFrame, name: str, row, column) -> DataFrame:
        rows = rows.withColumn("row", row).withColumn("column", column)
        return rows.select("gram", "row", "column", *[F.col(c).alias(f"{name}_{c}") for c in ("text", "component", "size", "behind")])

    one = side(dealt.where("short"), "a", F.pmod(own, "rows").cast("int"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)))
    other = side(dealt, "b", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)), F.pmod(own, "columns").cast("int"))
    one = one.withColumnsRenamed({c: f"a_{c}" for c in ("gram", "row", "column")})
    near = ((F.col("a_gram") == F.col("gram")) & (F.col("a_row") == F.col("row")) & (F.col("a_column") == F.col("column"))
            & (F.col("a_component") != F.col("b_component"))
            & (F.struct("a_size", "a_text") < F.struct("b_size", "b_text"))
            & (F.least("a_behind", "b_behind") >= share * (F.col("a_size") + F.col("b_size")) - 1e-9))
    return one.join(other, near).select(F.col("a_text").alias("text"), F.col("b_text").alias("pivot")).distinct()


def group_near_duplicates(docs: DataFrame, similarity: float = 0.8, sketches: int = SKETCHES) -> DataFrame:
    """Group texts that a chain of near copies connects.

    Two texts are near copies if their runs of five words, aligned in order,
    agree to at least `similarity` (shared over all). Equal texts always share a
    group. Null texts and texts without words are each in a group with their
    equals only.

    Returns doc_id, text_hash, group_id (a text hash), and kept: true for the
    least doc_id of the group (of equal ids, the least text hash; null ids come
    last). Identical rows are marked alike. Other columns are ignored.
    """
    texts = identified(docs)
    met = _buckets(_sketch(texts, sketches))
    pairs = _candidates(met)
    wanted = pairs.select("text").union(pairs.select("pivot")).distinct()
    chosen = (texts.groupBy("text_hash").agg(F.min("doc_id").alias("_id"))
              .join(wanted, F.col("text_hash") == F.col("text")).select(F.col("text_hash").alias("_hash"), "_id"))
    full = (texts.join(chosen, (F.col("text_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")))
            .select("text_hash", "text"))

    def cut(batches):
        for batch in batches:
            for a, b, hashes, edges in _grams_of(batch):
                short = (hashes >> np.uint64(32)).astype(np.uint32).tobytes()
                yield pa.RecordBatch.from_pydict({
                    "text_hash": batch["text_hash"].slice(a, b - a),
                    "grams": pa.array([short[4 * i:4 * j] for i, j in zip(edges, edges[1:])], pa.binary())})

    grams = materialize(full.mapInArrow(cut, "text_hash bigint, grams binary"), "grams")
    # First each text with its best pivot; then only pairs that this left apart.
    best = pairs.groupBy("text").agg(F.max(F.struct("weight", "pivot")).alias("best")).select("text", "best.pivot")
    links = materialize(_compare(best, grams, similarity), "near-links")
    groups = components(links)
    of = groups.select(F.col("node").alias("text"), F.col("component").alias("_one"))
    to = groups.select(F.col("node").alias("pivot"), F.col("component").alias("_other"))
    apart = (pairs.join(of, "text", "left").join(to, "pivot", "left")
             .where(F.coalesce("_one", "text") != F.coalesce("_other", "pivot")).select("text", "pivot")
             .join(best, ["text", "pivot"], "left_anti"))
    links = materialize(links.union(_compare(apart, grams, similarity)), "near-links")
    groups = components(links)
    # Last the texts that share a bucket but no pivot that is near both.
    unsettled = _unsettled(met, groups)
    if not unsettled.isEmpty():
        rest = full.join(unsettled, F.col("text_hash") == F.col("member")).select("text_hash", "text", "component")
        groups = components(links.union(_compare(materialize(_rare_pairs(rest, similarity), "pairs"), grams, similarity)))
    members = (texts.select("doc_id", "text_hash").join(groups, F.col("text_hash") == F.col("node"), "left")
               .select("doc_id", "text_hash", F.coalesce("component", "text_hash").alias("group_id")))
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    firsts = members.groupBy("group_id").agg(F.min(order).alias("first"))
    return members.join(firsts, "group_id").select(
        "doc_id", "text_hash", "group_id", order.eqNullSafe(F.col("first")).alias("kept"))


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """`docs` with one row of each group of near duplicates."""
    kept = (group_near_duplicates(docs, similarity).where("kept")
            .select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash")).distinct())
    # The row travels as one column, so that names of its columns cannot clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return (rows.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")))
            .dropDuplicates(["doc_id", "text_hash"]).select("row.*"))
