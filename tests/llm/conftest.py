"""Small documents for the training-data operators, odd ones included."""

from __future__ import annotations

import random
import re

import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def prose(rng: random.Random, n: int, vocabulary: int = 3000) -> str:
    """Made-up words with a line feed now and then."""
    return "".join(f"w{rng.randrange(vocabulary)}{'\n' if rng.random() < 0.1 else ' '}" for _ in range(n)).strip()


@pytest.fixture(scope="session")
def odd_documents(spark):
    """(DataFrame, rows): made-up documents with copies, near copies, nulls and very short and long texts.

    The extra columns have names that operators use themselves.
    """
    rng = random.Random(5)
    rows = []
    for i in range(60):
        text = prose(rng, rng.choice([12, 60, 200]))
        rows.append((i * 3, text, "en", rng.choice(["a", "b", None])))
        if i % 4 == 0:
            near = text.split(" ")
            near[rng.randrange(len(near))] = "changed"
            rows += [(i * 3 + 1, text, "en", "a"), (i * 3 + 2, " ".join(near), None, "b")]
    rows += [(1000, None, None, None), (1001, "", "en", ""), (1002, " \n\t ", "en", "a"), (1003, "One", "en", "a"),
             (1004, "one", "en", "a"), (1005, "12 34", "en", "a"), (1006, prose(rng, 40_000), "en", "c"),
             (1007, "same " * 500, "en", "a"), (1008, "é😀 ß\r\nÉ " * 30, "de", "é")]
    schema = "doc_id long, text string, lang string, source string, size long, key string, id long, h long"
    return spark.createDataFrame([(*r, 1, "x", 2, 3) for r in rows], schema), rows


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents[0].limit(0)
