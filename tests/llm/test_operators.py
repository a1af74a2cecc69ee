"""Corpus operators against brute force, exact round trips and held-out labels."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from roadpulse.llm.bpe import encode_texts
from roadpulse.llm.embeddings import link_vectors
from roadpulse.llm.language import identify, learn_profiles
from roadpulse.llm.lines import remove_boilerplate
from roadpulse.llm.near_dups import group_near_duplicates
from roadpulse.llm.packing import pack
from roadpulse.llm.phrases import fingerprint_with_edits
from roadpulse.llm.sharding import interleave


def test_shards_hold_the_mixture(spark, odd_docs):
    rows = interleave(odd_docs, 4).collect()
    total = odd_docs.count()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == total
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_lines_of_many_sources_stay_once(spark):
    docs = spark.createDataFrame(
        [(i, f"own {i}\nshared\n\nfew" if i < 3 else f"own {i}\nshared", f"s{i}") for i in range(12)]
        + [(None, None, None), (20, "", "s1")], "doc_id bigint, text string, source string")
    texts = {r.doc_id: r.text for r in remove_boilerplate(docs, sites=10).collect()}
    assert texts[0] == "own 0\nshared\n\nfew" and texts[1] == "own 1\n\nfew" and texts[11] == "own 11"
    assert texts[None] is None and texts[20] == ""


def test_encoding_equals_the_tokenizer(spark, odd_docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    extra = spark.createDataFrame([(1, "It's ΑΣ <|endoftext|>x 12é" + "a" * 300 + "中文\x00")], "doc_id bigint, text string")
    docs = odd_docs.select("doc_id", "text").union(extra)
    def expected(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)
    found = Counter((r.doc_id, bytes(r.ids), r.decoded) for r in encode_texts(docs, open(path).read(), decode=True).collect())
    assert found == Counter((r.doc_id, *expected(r.text)) for r in docs.collect())


def test_vectors_linked_as_by_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(150, 16))
    rows = np.concatenate([base, base[:60] + rng.normal(size=(60, 16)) * 0.1, base[:9]]).astype(np.float32)
    data = [(i, [float(x) for x in v], i % 3 if i < 210 else (i - 210) % 3) for i, v in enumerate(rows)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, data[0][1], None), (903, [float("nan")] * 16, 1)]
    found = {r.vec_id: r for r in link_vectors(
        spark.createDataFrame(data + odd, "vec_id bigint, embedding array<float>, label int"), block=20).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    labels = np.array([d[2] for d in data])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    assert [found[i].n_links for i in range(len(data))] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903))


def test_vectors_with_a_common_part_are_linked(spark):
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    base = unit(unit(rng.normal(size=(3000, 64))) + 3 * unit(rng.normal(size=(1, 64))))
    aside = rng.normal(size=base.shape)
    aside = unit(aside - (aside * base).sum(axis=1, keepdims=True) * base)
    rows = np.concatenate([base, 0.9801 * base + np.sqrt(1 - 0.9801 ** 2) * aside])
    found = {r.vec_id: r.n_links for r in link_vectors(spark.createDataFrame(
        [(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>, label int")).collect()}
    links = (unit(rows) @ unit(rows).T >= 0.98).sum() - len(rows)
    assert 0.995 * links <= sum(found.values()) <= links


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(6)
    rows = []
    for length, count in ((16, 400), (8, 300), (5, 20)):
        base = rng.normal(size=(count, length))
        rows += [v.tolist() for v in np.concatenate([base, base * 2 + 1e-3])]
    found = {r.vec_id: r.n_links for r in link_vectors(spark.createDataFrame(
        [(i, v, 1) for i, v in enumerate(rows)], "vec_id bigint, embedding array<double>, label int"), block=100).collect()}
    expected = []
    for length in (16, 8, 5):
        unit = np.array([v for v in rows if len(v) == length])
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        expected += ((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()
    assert min(expected) > 0
    assert sum(expected) * 0.995 <= sum(found.values()) <= sum(expected)
    assert all(found[i] <= n for i, n in enumerate(expected))


def test_near_copies_share_a_group(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 5000, 200)) for _ in range(12)]
    edited = [t.replace(t.split()[100], "edited") for t in texts]  # 5 of 196 runs differ
    far = [" ".join(t.split()[:120] + ["other"] * 80) for t in texts]
    rows = [(i, t) for i, t in enumerate(texts + edited + far + texts[:2] + [None, "", "one"])]
    found = {r.doc_id: r for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(found[i].group_id == found[i + 12].group_id != found[i + 24].group_id for i in range(12))
    assert found[36].group_id == found[0].group_id
    assert sorted(i for i, r in found.items() if r.kept and i < 24) == list(range(12))


def test_near_copies_in_a_large_family_share_a_group(spark):
    # Made-up texts that share a passage of 280 words; each has a copy with 40 of its own 120 words replaced.
    rng = np.random.default_rng(8)
    words = lambda n: [f"w{x}" for x in rng.integers(0, 1 << 40, n)]
    passage, pairs = words(280), 200
    texts = [passage + words(120) for _ in range(pairs)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts + [t[:-40] + words(40) for t in texts])]
    found = {r.doc_id: r.group_id for r in group_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [i for i in range(pairs) if found[i] != found[i + pairs]] == []
    assert len(set(found.values())) == pairs


def test_packing_keeps_every_character(spark, odd_docs):
    rows = pack(odd_docs, capacity=64).collect()
    bins = defaultdict(int)
    for r in rows:
        bins[r.bin_id] += r.size
    assert max(bins.values()) <= 64
    assert sum(r.length for r in rows) == sum(len(r.text or "") for r in odd_docs.collect())
    assert sum(r.size for r in rows) == sum(len(r.text or "") + 1 for r in odd_docs.collect())


def test_languages_of_held_out_texts(spark):
    # Made-up labelled sentences.
    known = [("the cat and the dog are in the house", "en"), ("le chat et le chien sont dans la maison", "fr")] * 5
    profiles = learn_profiles(spark.createDataFrame(known + [(None, "en"), ("x", None)], "text string, lang string"))
    tests = [("the dog and the cat", "en"), ("le chien et la maison", "fr"), (None, "und"), ("12 !", "und"), ("", "und")]
    rows = identify(spark.createDataFrame(tests, "text string, want string"), profiles).collect()
    assert all(r.language == r.want and 0 <= r.language_share <= 1 for r in rows)


def test_fingerprints_follow_the_text(spark, odd_docs):
    docs = odd_docs.select("doc_id", "text").where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rows = {r.doc_id: r for r in fingerprint_with_edits(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert rows.keys() == texts.keys()
    from hashlib import sha256
    order = sorted(texts, reverse=True)
    for one, other in zip(order, order[1:] + order[:1]):
        text, half = texts[one], len(texts[one]) // 2
        edited = text[:len(text) - half] + texts[other][:half]
        assert rows[one].edited_sha256 == sha256(edited.encode()).hexdigest() and rows[one].n_chars == len(text)
        assert (rows[one].fingerprint == rows[one].edited_fingerprint) or edited != text


@pytest.mark.parametrize("apply", [interleave, pack, group_near_duplicates, fingerprint_with_edits, remove_boilerplate])
def test_empty_table(spark, apply):
    assert apply(spark.createDataFrame([], "doc_id bigint, text string, source string")).collect() == []
