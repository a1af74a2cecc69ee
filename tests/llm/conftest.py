import random

import pytest


def made_up_texts(seed: int, rows: int = 40) -> list[str | None]:
    """Invented texts: few words, many repeats, copies, periods, odd rows."""
    rng = random.Random(seed)
    words = ["ab", "b", "été", "c.", "dd", "x"]
    passage = " ".join(rng.choices(words, k=30))
    texts = [None, "", " ", "one", "x" * 70, "ab " * 40, " \n\t ", " a b"]
    for i in range(rows):
        text = " ".join(rng.choices(words, k=rng.randrange(60)))
        texts.append(text + "\n" + passage[rng.randrange(9):rng.randrange(30, 80)] if i % 3 == 0 else text)
    return texts + texts[3:12]


@pytest.fixture
def odd_docs(spark):
    """Rows with repeated and missing ids and columns named like the operators' own."""
    rows = [(None if i % 17 == 5 else i - i % 13 // 12, text, "en", "a", i, i)
            for i, text in enumerate(made_up_texts(7))]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, text_hash int, kept int").repartition(5)
