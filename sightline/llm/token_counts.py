"""Token counts of documents under a unigram tokenizer.

The best segmentation of a word extends those of its beginnings. So the distinct
words of a batch are put into a trie, each node's forward score is computed once
for all words that share it, and the token count is kept where a word ends.
"""

from __future__ import annotations

import functools
import math

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.tables import require

WORD_START = "▁"
#: Texts whose words share a trie.
BATCH_TEXTS = 4096


class UnigramPieces:
    """Vocabulary pieces with log probabilities; a character without a piece costs one token per byte."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10


@functools.lru_cache(maxsize=1)
def pieces_by_rank(path: str) -> UnigramPieces:
    """Pieces of a sentencepiece file; as it orders them by frequency, Zipf's law gives their probabilities."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    total = sum(1 / rank for rank in range(1, len(usual) + 1))
    return UnigramPieces({model.id_to_piece(i): -math.log(rank * total) for rank, i in enumerate(usual, 1)})


def word_token_counts(words: set[str], pieces: UnigramPieces) -> dict[str, int]:
    """Tokens in the likeliest segmentation of each word, the fewer on ties.

    Sorted order walks the trie of the words depth first; ``path`` holds the
    forward (score, -tokens) of the nodes from the root to the current one.
    """
    scores, longest, byte_score = pieces.scores.get, pieces.longest, pieces.byte_score
    path, before, counts = [(0.0, 0)], "", {}
    for word in sorted(words):
        marked = WORD_START + word
        shared = 0
        for a, b in zip(before, marked):
            if a != b:
                break
            shared += 1
        del path[shared + 1 :]
        for end in range(shared + 1, len(marked) + 1):
            size = len(marked[end - 1].encode("utf-8", "replace"))
            score, tokens = path[end - 1]
            best = (score + size * byte_score, tokens - size)
            for start in range(max(0, end - longest), end):
                piece = scores(marked[start:end])
                if piece is not None:
                    score, tokens = path[start]
                    if (score + piece, tokens - 1) > best:
                        best = (score + piece, tokens - 1)
            path.append(best)
        before = marked
        counts[word] = -path[-1][1]
    return counts


def count_tokens(docs: DataFrame, pieces_path: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words (runs of non-space characters) and n_tokens.

    ``pieces_path`` is a sentencepiece model file. Null and empty texts have no
    tokens. Other columns are ignored, and every row counts for itself.
    """
    require(docs, "doc_id", "text")

    def count(batches):
        pieces = pieces_by_rank(pieces_path)
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_TEXTS):
                texts = [(t or "").split() for t in batch.column(1)[first : first + BATCH_TEXTS].to_pylist()]
                tokens = word_token_counts(set().union(*texts), pieces).__getitem__
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[first : first + BATCH_TEXTS],
                        pa.array([len(words) for words in texts], pa.int64()),
                        pa.array([sum(map(tokens, words)) for words in texts], pa.int64()),
                    ],
                    names=["doc_id", "n_words", "n_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_words long, n_tokens long")
