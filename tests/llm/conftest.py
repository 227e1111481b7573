"""Small tables with the odd rows that every corpus operator must take. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, size string, rank string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "re", "tun", "os"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    """Plain, empty, null, repeated and very long texts, null sources, and columns named like internal ones."""
    texts = [prose(i, 60) for i in range(30)] + ["", None, "  \n ", "one", prose(3, 60), prose(4, 59) + " end", prose(99, 30_000)]
    rows = [(i, t, None if i % 7 == 0 else "en", [None, "a", "b", ""][i % 4], None, "x", "y", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
