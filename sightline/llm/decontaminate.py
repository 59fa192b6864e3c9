"""Finding passages of benchmark items in training documents.

Rare runs of words from the items are the seeds. Where a document holds a seed,
the item is aligned with the words around it, so that edited and paraphrased
copies are found as well as exact ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.tables import require, stored
from sightline.llm.wordhash import WORD_BREAKS, blocks, shingle_hashes, word_hashes

SEED_WORDS = 4
#: A seed's words would follow each other by chance this often at most.
MOST_BY_CHANCE = 1e-8
LEAST_SIMILARITY = 0.6
#: Of a passage this long, by its equal words less its edits, the item's length doesn't matter.
LEAST_PASSAGE = 13
#: Characters of benchmark text searched for in one pass over the documents.
ITEMS_CHARS = 16_000_000


class Items(NamedTuple):
    """Benchmark items as word hashes, and their seeds sorted by hash."""

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_place: np.ndarray


def alignment_score(item: np.ndarray, words: np.ndarray) -> int:
    """Best local alignment (Smith-Waterman): 1 for equal words, -1 for a change or gap."""
    steps = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, np.int64)
    best = 0
    for word in item:
        reached = np.maximum(row - 1, 0)
        np.maximum(reached[1:], row[:-1] + np.where(words == word, 1, -1), out=reached[1:])
        row = np.maximum.accumulate(reached + steps) - steps
        best = max(best, int(row.max()))
    return best


def word_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each hash of the sorted ``vocabulary`` occurs in all documents, and the number of words."""

    def count(batches):
        counts, total = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                words, _ = word_hashes(data, offsets, WORD_BREAKS)
                place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                counts += np.bincount(place[vocabulary[place] == words], minlength=len(vocabulary))
                total += len(words)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"word": pa.array([-1, *found], pa.int64()), "n": pa.array([total, *counts[found]], pa.int64())})

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(vocabulary), np.int64)
    total = 0
    for word, n in rows:
        if word < 0:
            total = n
        else:
            counts[word] = n
    return counts, total


def read_items(rows: list[tuple[int, str]], docs: DataFrame) -> Items | None:
    """Choose each item's seeds: its runs of words that are rare given the documents' words."""
    ids, words = [], []
    for item_id, text in rows:
        for _, _, data, offsets in blocks(pa.array([text])):
            hashes, _ = word_hashes(data, offsets, WORD_BREAKS)
            if len(hashes) >= SEED_WORDS:
                ids.append(item_id)
                words.append(hashes)
    if not ids:
        return None
    vocabulary = np.unique(np.concatenate(words))
    counts, total = word_counts(docs, vocabulary)
    log_share = np.log10((counts + 1) / (total + len(vocabulary)))
    seeds, items, places = [], [], []
    for k, item in enumerate(words):
        share = log_share[np.searchsorted(vocabulary, item)]
        chance = np.convolve(share, np.ones(SEED_WORDS), "valid")
        # an item of common words only is sought by its rarest run
        rare = np.flatnonzero(chance <= max(np.log10(MOST_BY_CHANCE), chance.min()))
        hashes, _ = shingle_hashes(item, np.array([0, len(item)]), SEED_WORDS)
        seeds.append(hashes[rare])
        items.append(np.full(len(rare), k))
        places.append(rare)
    found = np.concatenate(seeds)
    order = np.argsort(found, kind="stable")
    return Items(np.array(ids), words, found[order], np.concatenate(items)[order], np.concatenate(places)[order])


def _matches(items: Items, words: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(text, item, alignment score) for each text and item that share a seed."""
    runs, starts = shingle_hashes(words, before, SEED_WORDS)
    first = np.searchsorted(items.seeds, runs, side="left")
    hits = np.flatnonzero(items.seeds[np.minimum(first, len(items.seeds) - 1)] == runs)
    if not len(hits):
        return
    times = np.searchsorted(items.seeds, runs[hits], side="right") - first[hits]
    seed = np.repeat(first[hits], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    at = np.repeat(hits, times)
    text = np.searchsorted(starts, at, side="right") - 1
    begin = at - starts[text] - items.seed_place[seed]  # where the item would begin in the text
    item = items.seed_item[seed]
    order = np.lexsort((begin, item, text))
    text, item, begin = text[order], item[order], begin[order]
    length = np.array([len(w) for w in items.words])[item]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > length[1:])
    edges = [*np.flatnonzero(new).tolist(), len(text)]
    for a, b in zip(edges, edges[1:]):
        own = words[before[text[a]] : before[text[a] + 1]]
        slack = int(length[a]) // 2
        near = own[max(0, begin[a] - slack) : max(0, begin[b - 1] + int(length[a]) + slack)]
        yield int(text[a]), int(item[a]), alignment_score(items.words[item[a]], near)


def _search(docs: DataFrame, items: Items, least: float) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(tuple(items))

    def search(batches):
        own = Items(*sent.value)
        for batch in batches:
            for first, _, data, offsets in blocks(batch.column(1)):
                best: dict[tuple[int, int], float] = {}
                for text, item, score in _matches(own, *word_hashes(data, offsets, WORD_BREAKS)):
                    similarity = score / len(own.words[item])
                    if similarity >= least or score >= LEAST_PASSAGE:
                        best[text, item] = max(similarity, best.get((text, item), 0))
                doc_ids = batch.column(0).take(pa.array([first + text for text, _ in best], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array([int(own.ids[i]) for _, i in best], pa.int64()), pa.array(list(best.values()), pa.float64())],
                    names=["doc_id", "item_id", "similarity"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        search, "doc_id long, item_id long, similarity double"
    )


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """Documents that hold a passage of a benchmark item, exactly or edited.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of the
    benchmark. Returns doc_id, item_id and similarity: the score of the item's
    best alignment within the document over that of an exact copy. A long passage
    of an item counts whatever its share of the item. Words are runs
    of letters and digits. Items with fewer than four words match nothing, as do
    null texts and items without an id. A larger benchmark is sought in several
    passes, so what a worker holds of it stays bounded.
    """
    require(docs, "doc_id", "text")
    require(benchmark, "item_id", "text")
    found, rows, chars = [], [], 0
    usable = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()

    def search() -> None:
        if items := read_items(rows, docs):
            found.append(stored(_search(docs, items, least_similarity), "contaminated"))

    for item_id, text in usable.toLocalIterator():
        rows.append((item_id, text))
        chars += len(text)
        if chars >= ITEMS_CHARS:
            search()
            rows, chars = [], 0
    search()
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
