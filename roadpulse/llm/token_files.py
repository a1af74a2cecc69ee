"""Token ids in compressed files: canonical Huffman codes of limited length.

Texts are encoded with a tokenizer, and the ids are counted over the whole corpus.
The counts give one code of at most 20 bits for each id. Only the lengths of the
codes are stored, since canonical codes follow from them.

A set of files has three parts. `blocks` holds runs of whole documents in ascending
doc_id order: who they are, how many ids each has, the bits, and the bit at which
every 128th id starts. `codes` holds the length of each id's code. `starts` holds the
number of ids before each block. A block is decoded without any other, all its
checkpoints side by side, by a table that maps the next 20 bits to an id.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import materialize

LONGEST = 20       # bits of the longest code
BLOCK = 1 << 20    # ids from which a block is full
CHECKPOINT = 128   # ids between two checkpoints
MEMO = 1_000_000   # distinct words whose ids a Python worker remembers
TEXTS = 200        # texts whose ids are sent on together
# No token reaches from a visible character over the white space behind it, nor
# from a letter over an ASCII character that is none. Such places cut a text into
# words that can be encoded alone. LETTERS are Latin and Cyrillic.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏЀ-ҁҊ-ԯ"
MARKS = r"!-/:-@\[-`{-~"
WORDS = re.compile(rf"\s*[{LETTERS}]+(?![^\s0-9{MARKS}])|[{MARKS}]+(?!\S)|\s*\S+|\s+")
PLAIN = re.compile(f" ?[{LETTERS}]+")
# The sign that stands for each byte in the tokens of a byte-level vocabulary: its own
# Latin-1 character where that is visible, else the next one from 256 on.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_SIGNS = {byte: 256 + place for place, byte in enumerate(HIDDEN)}
# Characters that Python counts as white space, and tokenizers don't.
SEPARATORS = re.compile("[\x1c-\x1f]")


def _packed(ids: list[int] | np.ndarray, width: int) -> bytes:
    """Ids as little-endian integers of `width` bytes each."""
    return np.array(ids, "<u4").view(np.uint8).reshape(-1, 4)[:, :width].tobytes()


def _unpacked(data: bytes | pa.Buffer | None, width: int) -> np.ndarray:
    lean = np.frombuffer(data or b"", np.uint8).reshape(-1, width)
    ids = np.zeros((len(lean), 4), np.uint8)
    ids[:, :width] = lean
    return ids.view("<u4").ravel()


class _Words(dict):
    """The packed ids of words, each encoded when it is first asked for."""

    def __init__(self, definition: str, width: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task a core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.packed = [_packed([i], width) for i in range(max(self.tokenizer.get_vocab().values()) + 1)]

    def __missing__(self, word: str) -> bytes:
        if PLAIN.fullmatch(word):  # nothing to look for but merges
            signs = word.replace(" ", "Ġ") if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SIGNS)
            found = [token.id for token in self.model.tokenize(signs)]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = ids = b"".join([self.packed[i] for i in found])
        return ids

    def encode(self, text: str) -> bytes:
        """The packed ids of a whole text."""
        if len(self) > MEMO:
            self.clear()
        return b"".join(map(self.__getitem__, [text] if SEPARATORS.search(text) else WORDS.findall(text)))


_coders: dict[tuple[str, int], _Words] = {}  # what a Python worker has learned, kept for its next task


def tokenize(docs: DataFrame, definition: str, end_id: int | None = None, width: int = 4) -> DataFrame:
    """doc_id and ids (binary, little-endian integers of `width` bytes) of every whole text.

    `definition` is the JSON text of a byte-level BPE tokenizer without a normalizer; the
    strings of its special tokens, none of letters alone, count as such. `end_id` is appended to every document. A null text
    is encoded as an empty one. Other columns are ignored. A task holds one text and
    its ids whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = b"" if end_id is None else _packed([end_id], width)

    def run(batches):
        key = shared.value, width
        if key not in _coders:
            _coders[key] = _Words(*key)
        words = _coders[key]
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                ids = [words.encode(text or "") + end for text in part["text"].to_pylist()]
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "ids": pa.array(ids, pa.binary())})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def _id_counts(tokens: DataFrame, width: int) -> DataFrame:
    """How often each id occurs: id, n."""
    def run(batches):
        counts = np.zeros(0, np.int64)
        for batch in batches:
            some = np.bincount(_unpacked(b"".join(batch["ids"].drop_null().to_pylist()), width))
            if len(some) > len(counts):
                some, counts = counts, some
            counts[:len(some)] += some
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["id", "n"])

    return tokens.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each symbol's code, `longest` at most, so that all symbols together take the fewest.

    Packages of two are merged with the symbols `longest` times; how often a symbol
    is among the cheapest 2n - 2 of them is its length.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols do not fit into codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    weights = np.asarray(counts, np.int64)[order]
    merged, single = weights, [np.ones(n, bool)]
    for _ in range(longest - 1):
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.append(weights, pairs)
        place = np.argsort(merged, kind="stable")
        merged = merged[place]
        single.append(place < n)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(single):
        symbols = int(level[:taken].sum())
        lengths[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


class Codebook:
    """Canonical codes: shorter ones first, equal lengths in the order of the ids."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.width = int(self.lengths.max(initial=1))
        self.spans = 1 << (self.width - self.lengths)  # entries of the decoding table that start with the code
        self.codes = (np.cumsum(self.spans) - self.spans) >> (self.width - self.lengths)

    def encoder(self):
        code, length = (np.zeros(int(self.ids.max(initial=0)) + 1, np.uint64) for _ in range(2))
        code[self.ids], length[self.ids] = self.codes, self.lengths

        def encode(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
            """The bits of all codes end to end, and the bit at which each checkpoint starts."""
            sizes = length[ids]
            ends = np.cumsum(sizes)
            starts = ends - sizes
            words = np.zeros((int(ends[-1]) >> 6) + 2 if len(ids) else 1, np.uint64)
            if len(ids):
                # A code lies in one 64-bit word, or goes on in the next.
                word, room = starts >> np.uint64(6), np.uint64(64) - (starts & np.uint64(63))
                over = np.where(sizes > room, sizes - room, 0).astype(np.uint64)
                head = np.where(over > 0, code[ids] >> over, code[ids] << np.where(over > 0, 0, room - sizes).astype(np.uint64))
                first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                words[word[first]] = np.bitwise_or.reduceat(head, first)
                split = np.flatnonzero(over)
                words[word[split] + np.uint64(1)] |= code[ids[split]] << (np.uint64(64) - over[split])
            return words.astype(">u8").tobytes()[:(int(ends[-1]) + 7) // 8 if len(ids) else 0], starts[::CHECKPOINT].astype(np.int64)

        return encode

    def decoder(self):
        table = np.zeros(1 << self.width, np.int64)  # id and code length of what the next bits start with
        filled = np.repeat(self.ids << 5 | self.lengths, self.spans)
        table[:len(filled)] = filled

        def decode(bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
            data = np.frombuffer(bits + bytes(4 + CHECKPOINT), np.uint8).astype(np.uint32)
            window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
            last, at = len(window) - 1, checkpoints.copy()
            ids = np.empty((min(CHECKPOINT, n), len(at)), np.uint32)
            for step in range(len(ids)):
                ahead = window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)
                found = table[ahead >> np.uint32(32 - self.width)]
                ids[step] = found >> 5
                at += found & 31
            return ids.T.ravel()[:n]

        return decode


BLOCKS = ("part int, block int, n_ids bigint, doc_ids array<bigint>, counts array<bigint>, bits binary, "
          "checkpoints array<bigint>")


def write_token_files(tokens: DataFrame, path: str, width: int = 4) -> None:
    """Write `tokens` (doc_id, ids of `width` bytes) below the new folder `path`, in ascending doc_id order.

    A null doc_id comes first, rows of equal doc_id follow their ids, and null ids
    count as none. `tokens` is read three times: pass a stored table. What the driver
    and each task hold of all documents is the number of bits for each id in use.
    """
    counted = _id_counts(tokens, width).toPandas()  # no more rows than the vocabulary has
    ids = counted["id"].to_numpy(np.int64)
    lengths = code_lengths(counted["n"].to_numpy(np.int64))
    spark = tokens.sparkSession
    shared = spark.sparkContext.broadcast((ids, lengths))

    def run(batches):
        encode, part = Codebook(*shared.value).encoder(), TaskContext.get().partitionId()
        for block, rows in enumerate(_full_blocks(batches, BLOCK * width)):
            numbers = [_unpacked(one, width) for _, one in rows]
            joined = np.concatenate(numbers)
            bits, checkpoints = encode(joined)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "n_ids": len(joined), "doc_ids": [doc for doc, _ in rows],
                "counts": [len(x) for x in numbers], "bits": bits, "checkpoints": checkpoints.tolist()}], schema=schema)

    wide = pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", wide),
                        ("counts", wide), ("bits", pa.binary()), ("checkpoints", wide)])
    ordered = tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(run, BLOCKS).write.parquet(f"{path}/blocks")
    spark.createDataFrame(pa.table({"id": ids, "bits": lengths})).write.parquet(f"{path}/codes")
    # One row for each block; the window over all rows has one for each partition.
    blocks = spark.read.parquet(f"{path}/blocks").select("part", "block", "n_ids")
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    (blocks.join(parts, "part")
     .select("part", "block", (F.col("before") - F.col("n_ids") + F.sum("n_ids").over(
         Window.partitionBy("part").orderBy("block"))).alias("start"))
     .write.parquet(f"{path}/starts"))


def _full_blocks(batches: Iterator[pa.RecordBatch], full: int) -> Iterator[list[tuple[int | None, bytes | None]]]:
    held, size = [], 0
    for batch in batches:
        for row in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
            held.append(row)
            size += len(row[1] or b"") + 4
            if size >= full:
                yield held
                held, size = [], 0
    if held:
        yield held


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files below `path`: doc_id, start (ids of all documents before it), ids."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    shared = spark.sparkContext.broadcast((codes["id"].to_numpy(np.int64), codes["bits"].to_numpy(np.int64)))

    def run(batches):
        decode = Codebook(*shared.value).decoder()
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch[name][row].as_py() for name in ("n_ids", "start", "bits")}
                counts = np.asarray(batch["counts"][row].values)
                ids = decode(one["bits"], np.asarray(batch["checkpoints"][row].values), one["n_ids"])
                ends = np.cumsum(counts)
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(one["start"] + ends - counts),
                     pa.array([data[a * 4:b * 4] for a, b in zip(ends - counts, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/starts"), ["part", "block"])
    return blocks.select("n_ids", "start", "doc_ids", "counts", "bits", "checkpoints").mapInArrow(
        run, "doc_id bigint, start bigint, ids binary")


def store_texts(docs: DataFrame, definition: str, path: str, end_id: int | None = None) -> DataFrame:
    """Encode all texts, write them below `path`, and return what the files hold."""
    width = (Tokenizer.from_str(definition).get_vocab_size().bit_length() + 7) // 8  # as narrow as the vocabulary allows
    write_token_files(materialize(tokenize(docs, definition, end_id, width), "token-ids"), path, width)
    return read_token_files(docs.sparkSession, path)
