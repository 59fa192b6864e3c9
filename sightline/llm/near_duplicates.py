"""Near-duplicate documents by min-max hashing of their word shingles.

Each hash function gives two signature values per document, the smallest and
the largest hash of its shingles, so half as many functions are evaluated. Bands
of signature values put similar documents into the same buckets; links are then
confirmed on the full shingle sets.

Copies with equal sets count as one text throughout. Buckets that hold the same
texts count as one bucket. A bucket is compared in blocks of bounded size, each
of which returns a spanning set of links, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.components import connected_components
from sightline.llm.tables import require, stored
from sightline.llm.wordhash import blocks, mix, shingle_hashes, word_hashes

HASH_FUNCTIONS = 126
#: The chance that a pair at the threshold shares no band.
MOST_MISSED = 1e-5
#: Shingles and texts of one side of a comparison; larger buckets are compared block by block.
BLOCK_SHINGLES, BLOCK_TEXTS = 1_000_000, 2000


def band_rows(threshold: float, values: int = 2 * HASH_FUNCTIONS, most_missed: float = MOST_MISSED) -> int:
    """The most signature values per band at which a pair at ``threshold`` is still found."""
    fits = [r for r in range(1, 33) if (1 - threshold**r) ** (values // r) <= most_missed]
    return max(fits, default=1)


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of texts with their sorted distinct shingle hashes: first, end, hashes, offsets."""
    for first, end, data, offsets in blocks(column):
        hashes, starts = shingle_hashes(*word_hashes(data, offsets), size)
        text = np.repeat(np.arange(end - first), np.diff(starts))
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        hashes, text = hashes[new], text[new]
        yield first, end, hashes, np.searchsorted(text, np.arange(end - first + 1))


def min_max_signatures(hashes: np.ndarray, offsets: np.ndarray, functions: int = HASH_FUNCTIONS) -> np.ndarray:
    """Per non-empty set, the least and the greatest value of each hash function, side by side."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    values = np.empty((len(starts), 2 * functions), np.uint64)
    factors = mix(np.arange(1, functions + 1, dtype=np.uint64)) | np.uint64(1)
    for k, factor in enumerate(factors):
        permuted = hashes * factor
        permuted ^= permuted >> np.uint64(32)
        values[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        values[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    return values


def sketches(docs: DataFrame, size: int, threshold: float) -> DataFrame:
    """Per document: shingle count, two hashes of its shingle set, and its band keys."""
    rows = band_rows(threshold)

    def sketch(batches):
        for batch in batches:
            for first, end, hashes, offsets in _shingle_sets(batch.column(1), size):
                counts = np.diff(offsets)
                full = counts > 0
                sums = np.zeros((2, end - first), np.int64)
                bands = np.zeros((int(full.sum()), 0), np.int64)
                if full.any():
                    at = offsets[:-1][full]
                    sums[0, full] = np.add.reduceat(hashes, at).view(np.int64)
                    sums[1, full] = np.add.reduceat(mix(hashes), at).view(np.int64)
                    values = min_max_signatures(hashes, offsets)
                    # A band mixes values of different functions, and least with greatest ones.
                    values = values[:, np.random.default_rng(7).permutation(values.shape[1])]
                    keys = []
                    for band in range(values.shape[1] // rows):
                        key = np.full(len(values), band + 1, np.uint64)
                        for k in range(rows):
                            key = mix(key ^ values[:, band * rows + k])
                        keys.append(key.view(np.int64))
                    bands = np.stack(keys, axis=1)
                ends = np.concatenate([[0], np.cumsum(full * bands.shape[1])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(counts.astype(np.int64)), pa.array(sums[0]), pa.array(sums[1]), lists],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    )


def shared_buckets(texts: DataFrame) -> DataFrame:
    """(bucket, text, blocks) for buckets of at least two texts, each set of texts once.

    ``texts`` has text, n_shingles and bands. ``blocks`` is the number of blocks
    that the bucket is cut into.
    """
    entries = texts.select("text", "n_shingles", F.explode("bands").alias("band"))
    known = F.xxhash64("text")
    buckets = (
        entries.groupBy("band")
        .agg(
            F.count("*").alias("texts"),
            F.sum("n_shingles").alias("shingles"),
            F.bit_xor(known).alias("x"),
            F.bit_xor(F.xxhash64(known, F.lit(1))).alias("y"),
        )
        .where("texts > 1")
        .groupBy("texts", "x", "y")
        .agg(F.min("band").alias("band"), F.min("shingles").alias("shingles"))
    )
    count = F.ceil(F.greatest(F.col("shingles") / BLOCK_SHINGLES, F.col("texts") / BLOCK_TEXTS)).cast("int")
    kept = buckets.select("band", count.alias("blocks"))
    return entries.join(kept, "band").select(F.col("band").alias("bucket"), "text", "blocks")


def _links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (member, other member) that connect what similar sets connect."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    member = np.repeat(np.arange(n), sizes)
    hashes, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    column = np.full(len(hashes), -1)
    column[shared] = np.arange(len(shared))
    place = column[place]
    member, place = member[place >= 0], place[place >= 0]
    order = np.argsort(place, kind="stable")
    member, place = member[order], place[order]
    both = np.zeros((n, n), np.float32)
    width = max(64, (1 << 22) // n)
    for first in range(0, len(shared), width):
        a, b = np.searchsorted(place, [first, first + width])
        part = np.zeros((n, min(width, len(shared) - first)), np.float32)
        part[member[a:b], place[a:b] - first] = 1
        both += part @ part.T
    linked = np.zeros((n, n), bool)
    for k in range(n):
        common = both[k].astype(np.int64)
        linked[k] = 100 * common >= percent * (sizes[k] + sizes - common)
    np.fill_diagonal(linked, False)
    found, seen = [], np.zeros(n, bool)
    for root in range(n):
        if seen[root]:
            continue
        seen[root], frontier = True, [root]
        while frontier:
            at = frontier.pop()
            new = np.flatnonzero(linked[at] & ~seen)
            seen[new] = True
            found += [(at, int(k)) for k in new]
            frontier += new.tolist()
    return found


def confirmed_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between similar texts of each bucket, enough to connect them.

    ``members`` has bucket, blocks, text and the text's words. Each pair of
    blocks of a bucket is compared on its own.
    """
    block = F.pmod(F.xxhash64("text"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        members.withColumn("block", block)
        .withColumn("other", other)
        .select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "text", "words")
        .repartition("bucket", "i", "j")
        .sortWithinPartitions("bucket", "i", "j")
    )

    def compare(batches):
        key, texts, sets, found = None, [], [], []

        def done():
            found.extend((texts[a], texts[b]) for a, b in (_links(sets, percent) if len(sets) > 1 else []))

        for batch in batches:
            keys = list(zip(*(batch.column(k).to_pylist() for k in range(3))))
            ids = batch.column(3).to_pylist()
            for first, end, hashes, offsets in _shingle_sets(batch.column(4), size):
                for k in range(first, end):
                    if keys[k] != key:
                        done()
                        key, texts, sets = keys[k], [], []
                    texts.append(ids[k])
                    sets.append(hashes[offsets[k - first] : offsets[k - first + 1]].copy())
            yield pa.RecordBatch.from_pydict(
                {"a": pa.array([p[0] for p in found], pa.int64()), "b": pa.array([p[1] for p in found], pa.int64())}
            )
            found.clear()
        done()
        yield pa.RecordBatch.from_pydict(
            {"a": pa.array([p[0] for p in found], pa.int64()), "b": pa.array([p[1] for p in found], pa.int64())}
        )

    return dealt.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` per cent.

    Words are runs of non-space characters, lower-cased over A-Z. A document's
    set holds its distinct shingles of ``size`` words, or its whole word sequence
    if it has fewer. Takes ``doc_id`` and ``text``; other columns are ignored.
    Returns per row: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach) and kept (doc_id = component_id). Null and empty texts have no
    shingles and stay alone. Rows with a null doc_id are left out; rows that
    repeat a doc_id are linked through it.
    """
    require(docs, "doc_id", "text")
    docs = docs.where("doc_id is not null")
    sketched = stored(sketches(docs, size, percent / 100), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    # bands are equal for equal sets, so any copy's will do
    texts = stored(
        sketched.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("text"), F.first("bands").alias("bands")),
        "distinct-texts",
    )
    buckets = stored(shared_buckets(texts), "buckets")
    wanted = buckets.groupBy("text").agg(F.collect_list(F.struct("bucket", "blocks")).alias("buckets"))
    words = docs.select(F.col("doc_id").cast("long").alias("text"), F.col("text").cast("string").alias("words"))
    # both sides grow with the corpus, so neither is broadcast
    members = words.join(wanted.hint("merge"), "text").select("text", "words", F.explode("buckets").alias("b")).select("text", "words", "b.*")
    links = stored(confirmed_links(members, size, percent), "links")
    components = connected_components(links)
    groups = texts.join(components, texts["text"] == components["node"], "left").select(
        *same_set, F.coalesce("component", "text").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return sketched.drop("bands").join(groups, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
