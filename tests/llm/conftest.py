import random

import pytest

WORDS = [a + b for a in ("ba", "co", "du", "fi", "gre", "hal", "mon", "ter") for b in ("la", "ne", "rik", "so", "tam", "ved", "wu", "xo")]


@pytest.fixture()
def prose():
    """A function that makes up text of so many words, for tests only."""
    rng = random.Random(11)
    return lambda n: " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture()
def odd_documents(spark, prose):
    """Made-up documents with nulls, empty and long texts, repeated rows and columns that operators also use."""
    long = prose(30_000)
    rows = [(1, None), (2, ""), (3, "!?"), (4, long), (5, "one"), (5, "one"), (6, prose(80)), (None, prose(40)), (7, "é 日本 🙂 \x00 x")]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, fp int, score string, spans int, length int"
    return spark.createDataFrame([(*r, "en", None, len(r[1] or ""), 1, "x", 2, 3) for r in rows], schema)
