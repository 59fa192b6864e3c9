"""Restoring disguised words: a noisy channel over character lattices.

A disguised word ("1d10t", "i d i o t", "idiooot") is read as a lattice: each
character may stand for itself, for letters it resembles, or for nothing, if it
separates or repeats. The Viterbi path weighs these readings against a character
trigram model of ordinary text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.wordhash import blocks

LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Letters that digits and symbols are written for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "*": "aeiou",
}
SEPARATORS = " ._-*~'"
#: Log10 costs of the channel.
LOOKALIKE_COST, SEPARATOR_COST, REPEAT_COST, DROPPED_SYMBOL_COST = 0.3, 0.1, 0.1, 4.0

_STANDS_FOR = "[0-9@$!|+(<€£*]"
#: Symbols or digits within a word, a letter three times in a row, or letters set apart.
DISGUISED = re.compile(
    rf"(?<![^\s])[^\W\d_](?:[ ._*~-](?:[^\W\d_]|{_STANDS_FOR})){{3,}}(?!\w)"
    rf"|(?<![^\s]){_STANDS_FOR}*[^\W\d_]+(?:{_STANDS_FOR}+[^\W\d_]+)+[0-9@$]*"
    rf"|(?<![^\s]){_STANDS_FOR}+[^\W\d_]{{2,}}"
    r"|(?<![^\s])[^\W\d_]*?([^\W\d_])\1\1[^\W\d_]*"
)
_HINT = re.compile(rf"{_STANDS_FOR}[^\W\d_]|([^\W\d_])\1\1|\b[^\W\d_][ ._*~-][^\W\d_][ ._*~-]")


def character_model(docs: DataFrame) -> np.ndarray:
    """Log10 probabilities [a, b, c] of letter c after a and b, from all texts; 0 is a word's edge."""
    code = np.zeros(256, np.int64)
    for k, letter in enumerate(LETTERS, 1):
        code[[ord(letter), ord(letter.upper())]] = k

    def count(batches):
        counts = np.zeros(27**3, np.int64)
        for batch in batches:
            for _, _, data, _ in blocks(batch.column(0)):
                letters = np.concatenate([[0], code[data], [0]])
                after = letters[1:]
                before = np.concatenate([[0], letters[:-2]])
                # at a word's first letter, what came before the edge doesn't matter
                before[letters[:-1] == 0] = 0
                place = (before * 27 + letters[:-1]) * 27 + after
                counts += np.bincount(place[(letters[:-1] > 0) | (after > 0)], minlength=27**3)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"place": pa.array(found, pa.int64()), "n": pa.array(counts[found], pa.int64())})

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect()
    counts = np.zeros(27**3)
    for place, n in rows:
        counts[place] = n
    counts = counts.reshape(27, 27, 27)
    pairs = counts.sum(0) + 0.5
    lower = pairs / pairs.sum(1, keepdims=True)
    return np.log10((counts + 5 * lower) / (counts.sum(2, keepdims=True) + 5))


def restore_word(word: str, model: list) -> str:
    """The likeliest letters behind a disguised word; ``model`` is nested lists [a][b][c]."""
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    for char in word.lower():
        readings = [(char, 0.0)] if char in LETTERS else [(c, LOOKALIKE_COST) for c in LOOKALIKES.get(char, "")]
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            steps = [((b, LETTERS.index(c) + 1), score - cost + model[a][b][LETTERS.index(c) + 1], text + c) for c, cost in readings]
            if text and char == text[-1]:
                steps.append(((a, b), score - REPEAT_COST, text))
            if char not in LETTERS:
                if char.isalpha():
                    steps.append(((0, 0), score, text + char))
                else:
                    steps.append(((a, b), score - (SEPARATOR_COST if char in SEPARATORS else DROPPED_SYMBOL_COST), text))
            for state, total, read in steps:
                if state not in after or total > after[state][0]:
                    after[state] = (total, read)
        paths = after
    return max((score + model[a][b][0], text) for (a, b), (score, text) in paths.items())[1]


class Restorer:
    """Replaces the disguised words of texts; each distinct one is decoded once."""

    def __init__(self, model: np.ndarray, remembered: int = 200_000):
        self._model, self._known, self._most = model.tolist(), {}, remembered

    def _restored(self, found: re.Match) -> str:
        word = found.group()
        if word not in self._known:
            if len(self._known) >= self._most:
                self._known.clear()
            self._known[word] = restore_word(word, self._model)
        return self._known[word]

    def restore(self, text: str) -> str:
        return DISGUISED.sub(self._restored, text) if _HINT.search(text) else text
