"""Manifests against a tree built in plain Python, on made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sightline.llm.merkle import folded_root, merkle_manifest, proof_digest, row_digest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the digests before and after it at every level."""
    proofs, nodes, level = [[] for _ in leaves], leaves, 1
    while len(nodes) > 1:
        for leaf, proof in enumerate(proofs):
            place = leaf // level
            first = place // 8 * 8
            proof.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 8])))
        nodes, level = [sha(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)], level * 8
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for group, key, leaf in rows:
        groups.setdefault(group, []).append((key is not None, key or 0, leaf))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree([leaf for *_, leaf in sorted(groups[name])]) for name in names]
    root, above = plain_tree([subroot for subroot, _ in trees])
    return sorted(
        (leaf, subroot, root, proof + top)
        for name, (subroot, proofs), top in zip(names, trees, above)
        for (*_, leaf), proof in zip(sorted(groups[name]), proofs)
    )


SIZES = {None: 1, "de": 8, "en": 9, "fr": 600, "é": 65, "\U0001f600": 2, "": 64}


@pytest.mark.parametrize("names", [list(SIZES), [*SIZES, *(f"x{n}" for n in range(20))], ["en"], [None], []], ids=len)
def test_manifest_equals_a_plain_tree(spark, names):
    pick = random.Random(1)
    rows = [(name, pick.choice([None, pick.randrange(10**6)]), sha(str(name), str(n))) for name in names for n in range(SIZES.get(name, 3))]
    rows += rows[:2]
    pick.shuffle(rows)
    leaves = spark.createDataFrame([(*row, "kept", {"a": 1}) for row in rows], "lang string, doc_id long, leaf string, root string, tree map<string,int>")
    found = merkle_manifest(leaves)
    assert found.columns == ["lang", "doc_id", "leaf", "tree", "subroot", "root", "proof"]
    listed = sorted((r.leaf, r.subroot, r.root, [tuple(level) for level in r.proof]) for r in found.collect())
    assert listed == (plain_manifest(rows) if rows else [])
    folded = found.select(F.count_if(folded_root(F.col("leaf"), F.col("proof")) != F.col("root")), F.count_if(folded_root(F.lit("changed"), F.col("proof")) == F.col("root")))
    assert tuple(folded.first()) == (0, 0)


def test_row_digests_tell_null_empty_and_moved_values_apart(spark):
    rows = [(1, None, None), (1, "", None), (1, None, ""), (1, "a", "bc"), (1, "ab", "c"), (None, "é", "-")]
    table = spark.createDataFrame(rows, "a long, b string, c string")
    found = [r[0] for r in table.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert len(set(found)) == len(rows)
    assert found[0] == sha("1:1", "-", "-") and found[5] == sha("-", "2:é", "1:-")


def test_proof_digest_joins_the_siblings_from_the_leaf_upwards(spark):
    table = spark.createDataFrame([([("a", "b"), ("", "c")],), ([],)], "proof array<struct<before:string,after:string>>")
    assert [r[0] for r in table.select(proof_digest(F.col("proof"))).collect()] == [sha("abc"), sha("")]
