"""Small corpora that the tests build; all of their text is invented."""

from __future__ import annotations

import random

import pytest

WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper kauri larch maple nutmeg oak pine quince rowan spruce teak".split()


@pytest.fixture(scope="session")
def prose():
    """prose(seed, n): n invented words, always the same ones for a seed."""

    def make(seed: int, n: int) -> str:
        pick = random.Random(seed)
        return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n))

    return make


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, columns string, size int"


@pytest.fixture(scope="session")
def documents(spark):
    """documents(rows): a table from (doc_id, text, source), with further columns whose names clash."""
    return lambda rows: spark.createDataFrame([(i, text, None, source, None, "x", 1) for i, text, source in rows], DOCUMENTS)
