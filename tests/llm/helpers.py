"""Rows that the tests of these operators share. All texts are made up."""

from __future__ import annotations

import random

WORDS = "stone river cloud lamp garden window paper bridge winter copper violet engine harbor meadow signal thread".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", "ed"]) + str(draw.randint(0, 99)) for _ in range(words))


def odd_documents(spark):
    """Null ids and texts, empty and blank texts, repeated rows, one long text, and columns that operators use too."""
    rows = [(None, None, None, 1, "x"), (None, "a b", "s", 2, "y"), (1, None, "s", 3, None), (2, "", "s", 4, "z"), (3, " \n\t ", None, 5, "z"),
            (4, "one two", "t", 6, "z"), (4, "one two", "t", 6, "z"), (5, prose(5, 30_000), "t", 7, "z"), (6, prose(6, 80), "t", 8, "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int, version string")
