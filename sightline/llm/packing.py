"""Packing documents into training sequences of a fixed number of tokens.

The packing is planned on the histogram of piece lengths, which has at most one
entry per length however many documents there are, and then looked up by every
piece. So all documents are packed together, and no task or driver holds them.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.tables import require, stored
from sightline.llm.tokens import word_tokenizer

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
)
SLOT_SCHEMA = "length long, first_nth long, end_nth long, first_sequence long, offset long"


def document_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Token ids of each document plus an end id 0, cut into pieces of at most ``capacity``.

    ``task`` and ``nth`` number the pieces of each length within each task.
    """

    def cut(batches):
        tokenizer, task = word_tokenizer(tokenizer_path), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            texts = batch.column(1).cast(pa.binary() if pa.types.is_string(batch.column(1).type) else pa.large_binary())
            for k in range(0, batch.num_rows, 256):
                rows = []
                doc_ids = batch.column(0)[k : k + 256].to_pylist()
                coded = tokenizer.encode(t or b"" for t in texts[k : k + 256].to_pylist())
                for doc_id, ids in zip(doc_ids, coded):
                    ids += b"\0\0\0\0"
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        length = len(part) // 4
                        rows.append((doc_id, piece, start // 4, length, zlib.crc32(part), task, seen[length]))
                        seen[length] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_TYPES)]
                yield pa.RecordBatch.from_arrays(columns, names=_PIECE_NAMES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE_SCHEMA)


_PIECE_NAMES = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
_PIECE_TYPES = [pa.int32() if c.endswith(" int") else pa.int64() for c in PIECE_SCHEMA.split(", ")]


def _fill(free: np.ndarray, capacity: int) -> Counter[int]:
    """Lengths of one sequence, chosen from the lengths with ``free`` pieces left."""
    free = free.copy()
    lengths = np.arange(capacity + 1)

    def largest(most: int) -> int:
        fitting = np.flatnonzero(free[: most + 1])
        return int(fitting[-1]) if len(fitting) else 0

    chosen: list[int] = []
    gap = capacity
    while gap and (length := largest(gap)):
        chosen.append(length)
        free[length] -= 1
        gap -= length
    if gap and len(chosen) > 1:
        # Two other pieces may fill the place of the smallest one more tightly.
        room = gap + chosen[-1]
        below = np.maximum.accumulate(np.where(free > 0, lengths, 0))
        one = np.flatnonzero(free[:room])
        two = below[room - one]
        once = (one == two) & (free[one] < 2)
        two[once] = below[one[once] - 1]
        total = np.where(two > 0, one + two, 0)
        if len(one) and total.max() > chosen[-1]:
            best = int(total.argmax())
            chosen[-1:] = [int(one[best]), int(two[best])]
    return Counter(chosen)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, by best-two-fit.

    A sequence is filled greedily, largest piece first. Then its smallest piece
    gives way to two unpacked ones if they fill the gap more tightly. The same
    filling is used for as many sequences as the counts allow. Each tuple
    (length, first, end, sequence, offset) places the pieces numbered first to
    end - 1 of that length at ``offset`` of the sequences from ``sequence`` on.
    """
    free = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        free[length] = count
    used = np.zeros(capacity + 1, np.int64)
    slots, sequence = [], 0
    while free.any():
        filling = _fill(free, capacity)
        times = min(int(free[length]) // n for length, n in filling.items())
        offset = 0
        for length, n in sorted(filling.items(), reverse=True):
            for _ in range(n):
                first = int(used[length])
                slots.append((length, first, first + times, sequence, offset))
                used[length] += times
                offset += length
            free[length] -= n * times
        sequence += times
    return slots


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pack every document into as few sequences of ``capacity`` tokens as best-two-fit can.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per piece: doc_id, piece (from 0), start (its document's ids before it),
    length, ids_crc32, sequence_id and offset. Only documents longer than
    ``capacity`` are cut. A null or empty text is the end id alone. Rows with
    the same or a null doc_id are packed each on its own. No documents give no
    rows.
    """
    require(docs, "doc_id", "text")
    pieces = stored(document_pieces(docs, tokenizer_path, capacity), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    by_task = stored(by_task.withColumn("before", before), "piece-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(plan_sequences(counts, capacity), SLOT_SCHEMA)
    numbered = pieces.join(by_task.drop("n"), ["task", "length"]).withColumn("nth", F.col("nth") + F.col("before"))
    # The plan's size depends on the capacity only, never on the number of documents.
    placed = numbered.join(
        F.broadcast(slots.withColumnRenamed("length", "slot_length")),
        (F.col("length") == F.col("slot_length")) & (F.col("nth") >= F.col("first_nth")) & (F.col("nth") < F.col("end_nth")),
    )
    sequence = F.col("first_sequence") + F.col("nth") - F.col("first_nth")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", sequence.alias("sequence_id"), "offset"
    )
