"""Small tables made up for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int, str | None]]:
    """Null, empty, blank, short, repeated, near-equal and very long texts."""
    base = prose(1, 120)
    words = base.split()
    near = " ".join([*words[:60], "changed", *words[61:]])
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one two"),
        (5, "One TWO"),
        (6, base),
        (7, base),
        (8, near),
        (9, prose(2, 120)),
        (10, prose(3, 40_000)),
        (11, "é ü ß 日本 🙂 " * 3),
        (12, "x" * 70_000),
    ]


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    """The odd texts with an extra column whose name operators use themselves."""
    rows = [(i, t, "clash") for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, shingle string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")
