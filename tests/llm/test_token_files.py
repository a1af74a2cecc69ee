"""Token files: optimal code lengths, exact round trips, and the tokenizer's own ids."""

import heapq
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadpulse.llm.token_files import Codebook, code_lengths, read_token_files, store_texts, write_token_files

DOCS = "doc_id bigint, text string, ids string, part int"


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        return file.read()


def test_code_lengths_are_optimal():
    rng = np.random.default_rng(1)
    for size in (2, 3, 17, 300):
        counts = np.unique(rng.zipf(1.3, size * 3) % 10 ** 9)[:size] + 1
        heap, cost = counts.tolist(), 0
        heapq.heapify(heap)
        while len(heap) > 1:  # the cost of an unlimited Huffman code
            both = heapq.heappop(heap) + heapq.heappop(heap)
            cost += both
            heapq.heappush(heap, both)
        assert (counts * code_lengths(counts, 40)).sum() == cost
        short = code_lengths(counts, 9)
        assert short.max() <= 9 and (0.5 ** short).sum() == 1
    assert code_lengths(np.array([1, 1, 2, 4, 8, 16]), 3).tolist() == [3, 3, 3, 3, 2, 2]
    assert code_lengths(np.array([5])).tolist() == [1]


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 5000])
def test_bits_decode_to_the_same_ids(n):
    rng = np.random.default_rng(n)
    ids = np.append(rng.geometric(0.01, n), [])[:n].astype(np.int64)
    known, counts = np.unique(np.append(ids, [3, 70000]), return_counts=True)
    codes = Codebook(known, code_lengths(counts))
    bits, checkpoints = codes.encoder()(ids)
    assert codes.decoder()(bits, checkpoints, n).tolist() == ids.tolist()


def test_files_hold_what_the_tokenizer_says(spark, tmp_path, definition):
    tokenizer = Tokenizer.from_str(definition)
    rng = random.Random(3)
    odd = [None, "", " ", "\n\n a", "a  b \t c　 d  e", "x\x1c y\x1f\x1f z", "it's  <|endoftext|> !", "  ", "é" * 3000,
           "中文 字", "﻿ a  b\u0085 c", "a\x00b", "word " * 20_000]
    pieces = [" ", "  ", "\n", "\t", "a", "'s", "Été", "12", "…", "　", "\x1d", "!", "<|endoftext|>", "​"]
    texts = odd + ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(400)]
    rows = [(None if i == 0 else i // 2 * 3, text, "x", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS).repartition(6)
    found = store_texts(docs, definition, str(tmp_path / "files"), end_id=0).collect()
    def ids(text):
        return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
    expected, start = [], 0
    for doc, data in sorted(((r[0], ids(r[1])) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        expected.append((doc, start, data))
        start += len(data) // 4
    assert sorted(((r.doc_id, r.start, bytes(r.ids)) for r in found), key=lambda r: r[1]) == expected


def test_several_blocks_and_partitions(spark, tmp_path):
    rng = np.random.default_rng(9)
    rows = [(i, rng.geometric(0.001, 7000).astype("<u4").tobytes()) for i in range(700)] + [(800, None)]
    tokens = spark.createDataFrame(rows, "doc_id bigint, ids binary")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        write_token_files(tokens, str(tmp_path / "files"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert spark.read.parquet(str(tmp_path / "files/starts")).count() > 3
    found = {r.doc_id: r for r in read_token_files(spark, str(tmp_path / "files")).collect()}
    assert [(i, bytes(found[i].ids)) for i, _ in rows] == [(i, data or b"") for i, data in rows]
    assert [found[i].start for i in range(700)] == list(range(0, 4_900_000, 7000))


def test_empty_table(spark, tmp_path, definition):
    assert store_texts(spark.createDataFrame([], DOCS), definition, str(tmp_path / "files")).collect() == []
