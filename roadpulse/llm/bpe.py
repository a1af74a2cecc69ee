"""Byte-pair encoding by forced boundaries, and decoding.

A merge only ever joins symbols whose union is a vocabulary token. So where two
neighbouring bytes occur next to each other in no token at all, no merge can
reach across: that cut is certain. Words are cut there, the fragments are
encoded on their own (each distinct one once in a task), and the ids are
concatenated. The result equals that of encoding the whole text.

Tokenizer files are JSON with a BPE model whose words end in a suffix.
"""

from __future__ import annotations

import heapq
import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMO = 600_000   # distinct words a task remembers at a time
LONG = 64        # symbols from which a fragment is merged on its own
TEXTS = 500      # texts encoded together


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    itself where it is visible, else the next free one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one tokenizer definition (the JSON text)."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, self.special = parts["model"], {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.end, vocabulary = model["end_of_word_suffix"], model["vocab"]
        self.tokens = {i: t for t, i in (vocabulary | self.special).items()}
        ranked = [(vocabulary[a] << 32 | vocabulary[b], rank, vocabulary[a + b])
                  for rank, (a, b) in enumerate(map(tuple, model["merges"]))]
        self.merges = {pair: (rank, new) for pair, rank, new in ranked}
        self.pairs, self.ranks, self.joins = (np.array(x) for x in zip(*sorted(ranked)))
        symbols = byte_symbols()
        self.inner = np.array([vocabulary[s] for s in symbols])
        self.final = np.array([vocabulary[s + self.end] for s in symbols])
        split = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # joined[a, b]: byte b follows byte a inside some token
        self.joined = np.zeros((256, 256), bool)
        byte_of = {s: b for b, s in enumerate(symbols)}
        for token in vocabulary:
            code = [byte_of[c] for c in token.removesuffix(self.end)]
            self.joined[code[:-1], code[1:]] = True
        self.known: dict[str, bytes] = {}  # words and their ids

    def _learn(self, words: list[str]) -> None:
        """Encode new words together: cut them into fragments, merge those side by side."""
        if len(self.known) > MEMO:
            self.known.clear()
        data = "".join(words).encode()
        code = np.frombuffer(data, np.uint8)
        ends = np.cumsum([len(w.encode()) for w in words])
        ids = self.inner[code]
        ids[ends - 1] = self.final[code[ends - 1]]
        cut = np.ones(len(code), bool)
        cut[1:] = ~self.joined[code[:-1], code[1:]]
        cut[ends[:-1]] = True
        merged = np.full(len(ids), -1)
        starts = np.flatnonzero(cut)
        sizes = np.diff(np.append(starts, len(ids)))
        for start, size in zip(starts[sizes > LONG], sizes[sizes > LONG]):
            found = self._merge_long(ids[start:start + size].tolist())
            merged[start:start + len(found)] = found
        self._merge_short(ids, np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes <= LONG, sizes), merged)
        counts = np.append(0, np.cumsum(merged >= 0))[np.append(0, ends)] * 4
        coded = merged[merged >= 0].astype("<u4").tobytes()
        self.known.update(zip(words, (coded[a:b] for a, b in zip(counts, counts[1:]))))

    def _priority(self, left: np.ndarray, right: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each pair's merge; no merge ranks last."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        found = same & (self.pairs[at] == pair)
        return np.where(found, self.ranks[at], len(self.pairs)), self.joins[at]

    def _merge_short(self, ids, fragment, chosen, merged) -> None:
        """In every fragment at once, join the pair of lowest rank, the leftmost first, until none is left."""
        place = np.flatnonzero(chosen)
        ids, fragment = ids[place], fragment[place]
        last = len(self.pairs)
        rank, new = self._priority(ids, np.append(ids[1:], 0), np.append(fragment[1:] == fragment[:-1], False)[:len(ids)])
        while len(ids):
            starts = np.flatnonzero(np.append(True, fragment[1:] != fragment[:-1]))
            best = np.minimum.reduceat(rank * len(ids) + np.arange(len(ids)), starts)
            open_ = best < last * len(ids)
            keep = np.repeat(open_, np.diff(np.append(starts, len(ids))))
            merged[place[~keep]] = ids[~keep]
            at = best[open_] % len(ids)
            ids[at] = new[at]
            keep[at + 1] = False
            moved = np.cumsum(keep)
            at = moved[at] - 1
            ids, fragment, place, rank, new = ids[keep], fragment[keep], place[keep], rank[keep], new[keep]
            if not len(ids):
                break
            at = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(at + 1, len(ids) - 1)
            rank[at], new[at] = self._priority(ids[at], ids[after], (fragment[at] == fragment[after]) & (after > at))

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same for one long fragment, by a queue."""
        size = len(ids)
        after, before, queue = list(range(1, size + 1)), list(range(-1, size - 1)), []

        def offer(left, right):
            if left >= 0 and right < size and (pair := ids[left] << 32 | ids[right]) in self.merges:
                rank, joined = self.merges[pair]
                heapq.heappush(queue, (rank, left, joined, pair))

        for i in range(size - 1):
            offer(i, i + 1)
        while queue:
            _, i, new, pair = heapq.heappop(queue)
            j = after[i]
            if j >= size or ids[i] < 0 or ids[i] << 32 | ids[j] != pair:
                continue
            ids[i], ids[j] = new, -1
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [i for i in ids if i >= 0]

    def _normal(self, text: str) -> str:
        # Capital sigma becomes the plain small one, wherever it stands.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the special tokens' own strings in a text count as such."""
        split = []
        for text in texts:
            parts = self.specials.split(text) if self.specials else [text]
            split.append([w for part in parts for w in
                          ([part] if part in self.special else self.words.findall(self._normal(part)))])
        known = self.known
        new = set().union(*split).difference(known, self.special)
        if new:
            self._learn(list(new))
            new = set().union(*split).difference(known, self.special)
            if new:  # the memory was emptied for the others
                self._learn(list(new))
        known |= {text: np.array([i], "<u4").tobytes() for text, i in self.special.items()}
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings, word ends marked, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_coders: dict[str, WordBpe] = {}  # one for each tokenizer that a Python worker has met


def _coder(definition: str) -> WordBpe:
    if definition not in _coders:
        _coders[definition] = WordBpe(definition)
    return _coders[definition]


def encode_texts(docs: DataFrame, definition: str, decode: bool = False) -> DataFrame:
    """Encode every whole text of `docs` with the tokenizer `definition` (JSON text).

    Returns doc_id and ids (binary, little-endian unsigned 32-bit integers) for
    every row; a null or empty text has none. `decode` adds `decoded`, the text
    that these ids decode to. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        coder = _coder(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                part = batch.slice(first, TEXTS)
                ids = coder.encode([text or "" for text in part["text"].to_pylist()])
                columns = {"doc_id": part["doc_id"], "ids": pa.array([x.tobytes() for x in ids], pa.binary())}
                if decode:
                    columns["decoded"] = pa.array(map(coder.decode, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, ids binary" + ", decoded string" * decode)
