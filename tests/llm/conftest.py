"""Helpers for corpus tests; texts, labels and credentials in these tests are made up for them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def corpus(spark):
    """Rows with copies, near copies, shared passages, odd white space, nulls and one long text."""
    base, passage = words(120, 1), words(40, 2)
    near = base.copy()
    near[60] = "changed"
    texts = [
        " ".join(base), " ".join(near), " ".join(base), None, "", " \n ", "two words", "Two WORDS",
        " ".join(words(50, 3) + passage), " ".join(words(50, 4) + passage + words(5, 5)),
        "a line that repeats here\nown line one\na line that repeats here", "A line, that repeats here!\nown line two",
        " ".join(words(6000, 6)), "naïve  café\t漢字 ²³ 'tis it's\r\n\r\nend ", "x" * 300,
    ]
    return [(i, t, "en" if i % 2 else None, None, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
