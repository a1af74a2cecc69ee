"""Every pipeline stage on rows with odd column names, and on an empty table."""

import pytest

from corpus_pipeline import STAGES
from roadpulse.llm.sketch import count_repeated

COLUMNS = ["a.b", "_id", "_hash", "_text_hash", "_gone", "row", "kept", "text_hash"]
DOCS = "doc_id bigint, text string, lang string, source string, n_chars int, " + ", ".join(f"`{c}` int" for c in COLUMNS)


@pytest.mark.parametrize("name,stage", STAGES)
def test_stage_keeps_columns(spark, name, stage):
    # Made-up documents.
    words = [f"word{i}" for i in range(60)]
    rows = [(i, " ".join(words[i:] + words[:i]) + "\nshared line", "en" if i % 2 else None, f"s{i}", 0, *[i] * len(COLUMNS))
            for i in range(20)]
    rows += [(None, None, None, None, None, *[None] * len(COLUMNS)), (30, "", "en", "s1", 0, *[30] * len(COLUMNS))]
    docs = spark.createDataFrame(rows, DOCS)
    found = stage(spark, docs, "").collect()
    assert len(found) >= 1
    if name != "packing":
        assert found[0].__fields__ == docs.columns
        assert all(r[5:] == (r.doc_id,) * len(COLUMNS) for r in found)
    empty = stage(spark, docs.limit(0), "")
    assert empty.collect() == [] and (name == "packing" or empty.columns == docs.columns)


def test_sketch_finds_all_repeated_hashes(spark):
    import numpy as np
    once = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    frame = spark.createDataFrame([(i,) for i in range(6)], "part int").repartition(3)
    def hashes(batch):  # one in six hashes comes again in another row, the first five twice in each
        for part in batch["part"].to_pylist():
            yield np.append(once[part * 500:part * 500 + 500], once[np.r_[part * 500 + 500:part * 500 + 600, :5, :5] % 3000])
    found = count_repeated(frame, hashes, 1 << 20)(once)
    repeated = np.zeros(3000, bool)
    for part in range(6):
        repeated[np.r_[part * 500 + 500:part * 500 + 600, :5] % 3000] = True
    assert found[repeated].all() and found[~repeated].mean() < 0.01
