"""Language identification as a mixture of languages.

Byte trigrams are counted for each language over all labelled texts. A text is
then a mixture: each of its words was written in one language, and expectation
maximisation finds the languages' proportions from the words' trigram
likelihoods. More than one language is admitted only if the likelihood rises by
more than a penalty for the added proportion.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import row_groups, utf8, word_ranges

CODES = 1 << 16  # trigrams share this many counters
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
STEPS = 8        # of expectation maximisation

# Bytes as the trigrams see them: small letters; what is no letter separates words.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


class Profiles(NamedTuple):
    languages: list[str]
    log_share: np.ndarray  # trigram code x language


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A code for each byte of a word with its neighbours, where each word's
    codes start, and each text's offsets in the list of words."""
    folded = FOLDED[data]
    starts, ends, bounds = word_ranges(folded, offsets)
    code = folded.astype(np.uint32) << 8
    code[1:] |= folded[:-1].astype(np.uint32) << 16
    code[:-1] |= folded[1:]
    code[starts] = code[starts] & 0xFFFF | 32 << 16  # also at the edge of a text
    code[ends - 1] = code[ends - 1] & 0xFFFF00 | 32
    code = code[folded != 32]
    sizes = ends - starts
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16), np.cumsum(sizes) - sizes, bounds


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Count the trigrams of all rows (text, lang) by language; null rows teach nothing."""
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")

    def count(batches):
        found = {}
        for batch in batches:
            data, offsets = utf8(batch["text"])
            names = np.array(batch["lang"].to_pylist(), object)
            for a, b in row_groups(offsets):
                codes, words, bounds = _trigrams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                sizes = np.diff(np.append(words, len(codes))[bounds])
                kinds, kind = np.unique(names[a:b].astype(str), return_inverse=True)
                counts = np.bincount(np.repeat(kind, sizes) * CODES + codes, minlength=len(kinds) * CODES)
                for name, part in zip(kinds, counts.reshape(-1, CODES)):
                    found[str(name)] = found.get(str(name), 0) + part
        for name, counts in found.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "counts": [counts.astype(np.int64).tobytes()]})

    def merge(batches):
        found = {}
        for batch in batches:
            for name, counts in zip(batch["lang"].to_pylist(), batch["counts"].to_pylist()):
                found[name] = found.get(name, 0) + np.frombuffer(counts, np.int64)
        for name, counts in found.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "counts": [counts.tobytes()]})

    schema = "lang string, counts binary"
    merged = labelled.mapInArrow(count, schema).repartition("lang").mapInArrow(merge, schema)
    rows = sorted(merged.collect())  # one fixed-size row for each language
    counts = np.array([np.frombuffer(r.counts, np.int64) for r in rows], float).reshape(len(rows), CODES) + 0.5
    return Profiles([r.lang for r in rows], np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32))


def _fit(likely: np.ndarray, text: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of each text's languages, and the log likelihood they reach.
    A language whose share starts at 0 stays out."""
    firsts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    for _ in range(STEPS):
        part = likely * shares[text]
        total = part.sum(axis=1)
        shares = np.add.reduceat(part / total[:, None], firsts, axis=0)
        shares /= shares.sum(axis=1, keepdims=True)
    return shares, np.add.reduceat(np.log((likely * shares[text]).sum(axis=1)), firsts)


def mixture(profiles: Profiles, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Language proportions of each text; all 0 where it has no word."""
    codes, words, bounds = _trigrams(data, offsets)
    found = np.zeros((len(offsets) - 1, len(profiles.languages)))
    if not len(words) or not profiles.languages:
        return found
    score = np.add.reduceat(profiles.log_share[codes], words, axis=0)
    top = score.max(axis=1, keepdims=True)
    # A floor of 1e-9 keeps one odd word from ruling a language out.
    likely = np.exp(score - top).astype(float) + 1e-9
    rows = np.flatnonzero(np.diff(bounds))
    counts = np.diff(bounds)[rows]
    text = np.repeat(np.arange(len(rows)), counts)
    order = np.argsort(-_fit(likely, text, np.full((len(rows), score.shape[1]), 1 / score.shape[1]))[0], axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    chosen = (rank == 0).astype(float)
    reached = np.add.reduceat(np.log((likely * chosen[text]).sum(axis=1)), np.cumsum(counts) - counts)
    open_ = np.arange(len(rows))
    for size in range(2, score.shape[1] + 1):
        part = np.isin(text, open_)
        if not part.any():
            break
        place = np.searchsorted(open_, text[part])
        shares, gained = _fit(likely[part], place, (rank[open_] < size) / size)
        better = gained - reached[open_] > 2 * np.log(counts[open_] + 1)
        chosen[open_[better]], reached[open_[better]] = shares[better], gained[better]
        open_ = open_[better]
    found[rows] = chosen
    return found


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add `language` and `language_share` (0 to 1) to every row of `docs`.

    The language is the one with the largest proportion of the text's words. It
    is `und`, with share 0, if the text is null or holds no letter, or if no
    language was learned. Only `text` is looked at; columns of these names are
    replaced, all others are kept.
    """
    docs = docs.drop("language", "language_share")
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    # Only texts travel to Python, and only names and shares travel back.
    @F.arrow_udf("language string, share double")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            data, offsets = utf8(texts)
            names, tops = [], []
            for a, b in row_groups(offsets):
                shares = mixture(model, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                for share, text in zip(shares, texts.slice(a, b - a).to_pylist()):
                    known = len(share) and text and LETTER.search(text)
                    best = int(np.argmax(share)) if known else None
                    names.append(UNKNOWN if best is None else model.languages[best])
                    tops.append(0.0 if best is None else min(1.0, float(share[best])))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(tops, pa.float64())],
                                             names=["language", "share"])

    rows = docs.withColumns({"language": found("text")})
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns],
                       F.col("language.language").alias("language"), F.col("language.share").alias("language_share"))


def held_out(doc_id: str = "doc_id"):
    """A fifth of all ids, chosen by their checksum; none where the id is null."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("doc_id").isNotNull() & ~held_out())
