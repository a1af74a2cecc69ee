"""The exact substring operators against brute force."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from roadpulse.llm.substring_dedup import remove_repeated_words
from roadpulse.llm.suffix_dedup import remove_repeated_bytes, some_groups, without_repeated_bytes


def brute_force(items_of, texts, length):
    """(items, covered flags) of each text."""
    items = [items_of(t) for t in texts]
    windows = Counter(tuple(x[i:i + length]) for x in items for i in range(len(x) - length + 1))
    out = []
    for x in items:
        gone = [False] * len(x)
        for i in range(len(x) - length + 1):
            if windows[tuple(x[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        out.append((x, gone))
    return out


def by_row(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, *map(str, r[1:])))


@pytest.mark.parametrize("length", [3, 9, 20])
def test_repeated_words(spark, odd_docs, length):
    rows = odd_docs.select("doc_id", "text").collect()
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    expected = [(r.doc_id, len(x), sum(gone), " ".join(w for w, g in zip(x, gone) if not g))
                for r, (x, gone) in zip(rows, brute_force(words, [r.text for r in rows], length))]
    found = [tuple(r) for r in remove_repeated_words(odd_docs, length, cells=1 << 12).collect()]
    assert by_row(found) == by_row(expected)


@pytest.mark.parametrize("length,group_runs", [(8, 4000), (30, 4000), (30, 2), (120, 2)])
def test_repeated_bytes(spark, odd_docs, length, group_runs):
    rows = odd_docs.select("doc_id", "text").collect()
    expected = []
    for r, (x, gone) in zip(rows, brute_force(lambda t: (t or "").encode(), [r.text for r in rows], length)):
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        expected.append((r.doc_id, len(x), sum(gone), spans, bytes(b for b, g in zip(x, gone) if not g)))
    found = remove_repeated_bytes(odd_docs, length, cells=1 << 12, group_runs=group_runs).collect()
    assert by_row((*r[:4], bytes(r[4])) for r in found) == by_row(expected)


def test_bytes_around_a_very_common_passage(spark):
    """More surroundings of one passage than are compared at a time."""
    rng = random.Random(3)
    some = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = some(110)  # made-up text, as is all around it
    ends = [some(40) for _ in range(900)]
    texts = [some(40) + passage + ends[i % 900] for i in range(2500)]
    expected = [(i, sum(gone), bytes(b for b, g in zip(x, gone) if not g))
                for i, (x, gone) in enumerate(brute_force(str.encode, texts, 120))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    found = remove_repeated_bytes(docs, 120, cells=1 << 12, group_runs=100).collect()
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in found) == expected


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_table(spark, remove):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove(docs, cells=1 << 12).collect() == []


def test_text_without_repeated_bytes(spark, capsys):
    """Null stays null, cut characters go, and all of it is one step outside the JVM."""
    digits = "0123456789" * 50  # made-up text; é and ũ end with the same byte
    rows = [(1, "aé" + digits, 7), (2, "bũ" + digits + "ü", 8), (3, None, 9), (4, "", 10), (5, "ö alone", 11)]
    found = without_repeated_bytes(spark.createDataFrame(rows, "doc_id bigint, text string, row int"))
    assert sorted(map(tuple, found.collect())) == [(1, "a", 7), (2, "bü", 8), (3, None, 9), (4, "", 10), (5, "ö alone", 11)]
    capsys.readouterr()
    found.explain()
    assert "EvalPython" not in capsys.readouterr().out


def test_groups_compared_at_a_time():
    rows = pa.table({"anchor": [1, 1, 2, 3, 3, 3, 4, 5], "windows": [3, 3, 4, 9, 9, 9, 2, 1]})
    assert [part["anchor"].to_pylist() for part in some_groups(rows, 10)] == [[1, 1, 2], [3, 3, 3], [4, 5]]
    assert list(some_groups(rows.slice(0, 0), 10)) == []
