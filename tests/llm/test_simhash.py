"""SimHash groups against a comparison of all pairs, on made-up texts that include odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from sightline.llm import simhash
from sightline.llm.simhash import near_fingerprints, spanning_links, word_runs
from tests.llm.texts import ODD, documents, prose


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of_all_pairs(prints: list[int], bits: int) -> list[int]:
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= bits and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("block", [simhash.BLOCK, 8])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    pick = random.Random(5)
    base = prose(pick, 400)
    copies = [f"{base} {prose(pick, 1 + n % 4)}" for n in range(60)]
    texts = [*ODD, *[base] * 20, *copies, *(prose(pick, pick.randrange(1, 40)) for _ in range(60))]
    pick.shuffle(texts)
    prints = [plain_fingerprint(t) for t in texts]
    found = near_fingerprints(documents(spark, texts)).collect()
    groups = groups_of_all_pairs(prints, 3)
    assert sorted(map(tuple, found)) == [(n, f"{p:016x}", g) for n, (p, g) in enumerate(zip(prints, groups))]
    assert len(set(groups)) < len(set(prints))


def test_prints_that_differ_anywhere_in_three_bits_are_linked(spark):
    pick = random.Random(6)
    prints = []
    for _ in range(60):
        first = pick.getrandbits(64)
        prints += [first, first ^ sum(1 << bit for bit in pick.sample(range(64), pick.randrange(1, 6)))]
    signed = [int(np.uint64(p).view(np.int64)) for p in prints]
    members = simhash.table_members(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    links = {frozenset(r) for r in simhash.verified_links(members, 3).collect()}
    near = {frozenset((a, b)) for a, b in zip(signed[::2], signed[1::2]) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert links == near and 0 < len(near) < 60


def test_links_span_a_chain_without_listing_all_pairs():
    prints = np.array([(1 << n) - 1 for n in range(40)], np.int64)
    assert len(spanning_links(prints, 3)) == 39


def test_words_are_cut_the_same_in_texts_longer_than_a_stretch(monkeypatch):
    text = prose(random.Random(7), 300).encode()
    whole = [run for runs in word_runs(text, 3) for run in runs]
    monkeypatch.setattr(simhash, "STRETCH", 50)
    assert [run for runs in word_runs(text, 3) for run in runs] == whole and len(whole) == 298


def test_empty_tables_and_null_ids_give_no_rows(spark):
    assert near_fingerprints(documents(spark, [])).isEmpty()
    assert near_fingerprints(documents(spark, ["a b c"]).selectExpr("cast(null as long) as doc_id", "text")).isEmpty()
