"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in at most three bits differ in at most one bit of
either their upper or their lower half. Each half is therefore looked up in a
table of halves together with its Hamming ball of radius one, and whatever
shares a table entry is verified on all 64 bits.

Equal fingerprints count once throughout. Halves that differ in one bit have an
odd and an even number of bits, so only the odd ones enumerate their ball. An
entry with many fingerprints is compared in blocks of bounded size, each of
which returns a spanning set of links, never all its pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.components import connected_components
from sightline.llm.tables import require, stored

SEED = 42
HALF_BITS = 32
#: Bytes of a text that are split into words at a time.
STRETCH = 1 << 20
#: Fingerprints of one side of a comparison; larger table entries are compared block by block.
BLOCK = 4096

_SPACE = re.compile(rb"[\x20\x09-\x0d]")


def word_runs(text: bytes, size: int) -> Iterator[list[bytes]]:
    """Every run of ``size`` lower-cased words, joined by spaces; all words of a shorter text."""
    at, words, found = 0, [], False
    while at < len(text):
        gap = _SPACE.search(text, at + STRETCH)
        end = gap.start() if gap else len(text)
        words += text[at:end].lower().split()
        at = end
        runs = [b" ".join(run) for run in zip(*(words[k:] for k in range(size)))]
        if runs:
            found = True
            yield runs
        words = words[max(0, len(words) - size + 1) :]
    if words and not found:
        yield [b" ".join(words)]


def fingerprint(text: bytes, size: int = 3) -> int:
    """The bits that more than half of the text's shingle hashes have set; zero without words."""
    ones, count = np.zeros(64, np.int64), 0
    for runs in word_runs(text, size):
        hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), np.uint64, len(runs))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        count += len(runs)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """(doc_id, fingerprint) per document; the fingerprint's 64 bits are held in a signed long."""

    def prints(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = [fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"", size) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(prints, "doc_id long, fingerprint long")


def _halves() -> Column:
    """The table keys of a fingerprint: each half, marked with its place."""
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    high = F.shiftrightunsigned("fingerprint", HALF_BITS)
    return F.array(low, high.bitwiseOR(F.lit(1 << HALF_BITS)))


def table_members(distinct: DataFrame) -> DataFrame:
    """(half, fingerprint): each fingerprint under its halves, and under those in the table that differ in one bit."""
    table = stored(distinct.select("fingerprint", F.explode(_halves()).alias("half")), "fingerprint-halves")
    one_bit = F.array(*(F.lit(1 << bit) for bit in range(HALF_BITS)))
    odd = F.bit_count(F.col("half").bitwiseAND(F.lit((1 << HALF_BITS) - 1))) % 2 == 1
    ball = table.where(odd).select("fingerprint", F.explode(F.transform(one_bit, lambda bit: F.col("half").bitwiseXOR(bit))).alias("half"))
    return table.unionByName(ball.join(table.select("half").distinct().hint("merge"), "half", "left_semi"))


def spanning_links(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect whatever fingerprints within ``bits`` of each other connect."""
    prints = prints.view(np.uint64)  # the bits of a negative number are counted without its sign
    found, rest = [], np.arange(len(prints))
    while len(rest):
        frontier, rest = [int(rest[0])], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= bits
            reached = rest[near].tolist()
            found += [(at, other) for other in reached]
            frontier += reached
            rest = rest[~near]
    return found


def verified_links(members: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between fingerprints under one table entry that differ in at most ``bits`` bits."""
    sizes = members.groupBy("half").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    shared = members.join(sizes.select("half", blocks.alias("blocks")), "half")
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = (
        shared.withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("half", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "fingerprint")
        .repartition("half", "i", "j")
        .sortWithinPartitions("half", "i", "j")
    )

    def compare(batches):
        key, group = None, []

        def links() -> pa.RecordBatch:
            prints = np.concatenate(group) if group else np.zeros(0, np.int64)
            pairs = np.array(spanning_links(prints, bits), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(prints[pairs[:, 0]]), pa.array(prints[pairs[:, 1]])], names=["a", "b"])

        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1)
            prints = batch.column(3).to_numpy()
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for first, end in zip([0, *edges], [*edges, len(keys)]):
                if end > first and tuple(keys[first]) != key:
                    yield links()
                    key, group = tuple(keys[first]), []
                group.append(prints[first:end])
        yield links()

    return dealt.mapInArrow(compare, "a long, b long")


def near_fingerprints(docs: DataFrame, size: int = 3, bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``bits`` bits (3 at most).

    Words are runs of non-space characters, lower-cased over A-Z; a fingerprint
    is taken over all shingles of ``size`` words, repeats included, or over the
    whole word sequence of a shorter text. Takes ``doc_id`` and ``text``; other
    columns are ignored. Returns per row: doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id that links reach. Null, empty
    and blank texts have the fingerprint zero and are linked like any other.
    Rows with a null doc_id are left out; rows that repeat a doc_id are texts of
    their own.
    """
    require(docs, "doc_id", "text")
    if not 0 <= bits <= 3:
        raise ValueError(f"bits must be from 0 to 3, got {bits}")
    prints = stored(fingerprints(docs.where("doc_id is not null"), size), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = verified_links(table_members(distinct), bits)
    linked = distinct.join(connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint")
    linked = stored(linked, "linked-fingerprints")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    groups = distinct.join(linked.join(least, "component").select("fingerprint", "least"), "fingerprint", "left")
    groups = groups.select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(groups, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")
