"""Small made-up corpora."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, bucket string, component long, count int"


def documents(spark, texts, first_id: int = 0):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(first_id + n, t, "en", "x", 5, 1) for n, t in enumerate(texts)], SCHEMA)


def prose(pick: random.Random, words: int, vocabulary: int = 900) -> str:
    """Words of letters only."""
    letters = str.maketrans("0123456789", "aeioubdlnt")
    return " ".join(f"w{pick.randrange(vocabulary):03d}".translate(letters) for _ in range(words))


#: Null, empty, blank, repeated and very long texts.
ODD = [None, "", " \t\n", "one", "one", "one two", "One  TWO\n", "é ü 漢字 \U0001f600", "a" * 70_000, "many words " * 20_000]
