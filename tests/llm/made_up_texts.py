"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    """Invented text with a full stop and a new line after every ten words."""
    draw = random.Random(seed)
    found = ["".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(words)]
    return " ".join(w + (".\n" if i % 10 == 9 else "") for i, w in enumerate(found)).replace("\n ", "\n")


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds a table of documents, with columns whose names the operators also use themselves."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "x", 7, "own") for i, t in rows],
            "doc_id long, text string, score string, n_words int, node string").repartition(3)
    return build


# Texts that operators must cope with: NULL, empty, blank, without letters, and one word.
ODD_TEXTS = [None, "", " \n\t ", "123 456 !!", "word"]
