"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are leaves of a tree per group; the roots of the groups are leaves of one
more tree, whose root stands for the whole table. A node is labelled with the
interval of leaf ranks below it. At each level a node's rank interval falls into
exactly one parent's, so the parent's bucket (its first rank over its span) joins
the two, and what the parent's interval holds beside the node are its siblings.

Everything is DataFrame functions. Rows are ranked by a range shuffle and counts
per partition, so no group passes through one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.tables import require, stored

#: Nodes that share a parent.
FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its UTF-8 length, a colon and its value, or a dash for null."""
    texts = [field.cast("string") for field in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Number the rows from 0 by ``order``, in a new column ``name``.

    The rows are stored in order, so each partition's numbers start where the
    one before it ended.
    """
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    placed = stored(in_order.withColumn("_part", F.shiftright(place, 33)).withColumn("_place", place % (1 << 33)), "numbered-rows")
    parts = placed.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return placed.join(starts, "_part").withColumn(name, F.col("_start") + F.col("_place")).drop("_part", "_place", "_start")


def _parents(nodes: DataFrame, span: int) -> DataFrame:
    """Join every run of nodes whose intervals fall into one of ``span`` ranks."""
    child = F.struct("low", "high", "digest", "item")
    runs = nodes.groupBy("tree", "size", F.floor(F.col("low") / span).alias("bucket"))
    children = F.array_sort(F.collect_list(child), lambda a, b: (a["low"] - b["low"]).cast("int"))
    return runs.agg(F.min("low").alias("low"), F.max("high").alias("high"), children.alias("children")).withColumn(
        "digest", F.sha2(F.array_join("children.digest", ""), 256)
    )


def _proofs_of_children(runs: DataFrame, proofs: DataFrame, span: int) -> DataFrame:
    """Proofs of the nodes in each run, given their parents' proofs."""
    above = proofs.select("tree", F.floor(F.col("low") / span).alias("bucket"), F.col("low").alias("from"), F.col("high").alias("to"), "top", "proof")
    within = (F.col("from") <= F.col("low")) & (F.col("high") <= F.col("to"))
    attached = runs.drop("digest").join(above, ["tree", "bucket"]).where(within)
    each = attached.select("tree", "children", "top", "proof", F.explode("children").alias("own"))

    def beside(of: Column) -> Column:
        return F.array_join(F.transform(F.filter("children", lambda c: of(c)), lambda c: c["digest"]), "")

    siblings = F.struct(
        beside(lambda c: c["high"] <= F.col("own.low")).alias("before"), beside(lambda c: c["low"] >= F.col("own.high")).alias("after")
    )
    return each.select("tree", "own.*", "top", F.concat(F.array(siblings), "proof").alias("proof"))


def _trees(leaves: DataFrame) -> tuple[DataFrame, list[tuple[int, DataFrame]]]:
    """The root of each tree, and the runs of nodes under one parent at each level, lowest first.

    ``leaves`` has tree, size (its leaves), low (its rank), high, digest and item.
    """
    levels, roots, nodes, span = [], [], leaves, 1
    while True:
        whole = F.col("high") - F.col("low") == F.col("size")
        roots.append(nodes.where(whole).select("tree", "low", "high", "digest", "item"))
        nodes = nodes.where(~whole)
        if nodes.isEmpty():
            return reduce(DataFrame.unionByName, roots), levels
        span *= FANOUT
        runs = stored(_parents(nodes, span), "manifest-level")
        levels.append((span, runs))
        nodes = runs.select("tree", "size", "low", "high", "digest", F.lit(None).cast(leaves.schema["item"].dataType).alias("item"))


def _leaf_proofs(roots: DataFrame, levels: list[tuple[int, DataFrame]]) -> DataFrame:
    """Carry each root's ``top`` and ``proof`` down to the leaves of its tree."""
    lone, nodes = roots.where("high = 1"), None
    for span, runs in reversed(levels):
        of_level = roots.where((F.col("high") > span // FANOUT) & (F.col("high") <= span))
        nodes = _proofs_of_children(runs, of_level if nodes is None else of_level.unionByName(nodes), span)
    return lone if nodes is None else lone.unionByName(nodes)


def merkle_manifest(leaves: DataFrame, group: str = "lang", key: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to a table of row digests (column ``leaf``).

    The leaves of a ``group`` ascend by ``key``, then digest; groups ascend too,
    null first. Runs of eight nodes are joined until one is left. ``proof`` lists,
    from the leaf upwards, the digests ``before`` and ``after`` the node within
    its run; it is empty where a table has a single row. All other columns of
    ``leaves`` are kept as they are, so leave out long ones; columns with the three
    new names are replaced. Repeated rows are
    leaves of their own, and null keys come first. An empty table has no rows.
    """
    require(leaves, group, key, "leaf")
    columns = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    items = leaves.select(F.struct(*columns).alias("item"))
    of_group, order = F.col("item")[group], [F.col("item")[group], F.col("item")[key], F.col("item")["leaf"]]
    ranked = numbered(items, [c.asc_nulls_first() for c in order], "rank")
    sizes = ranked.groupBy(of_group.alias("name")).agg(F.min("rank").alias("start"), F.count("*").alias("size"))
    groups = numbered(sizes, [F.col("name").asc_nulls_first()], "tree")
    low = F.col("rank") - F.col("start")
    placed = ranked.join(groups, of_group.eqNullSafe(F.col("name"))).select(
        "tree", "size", low.alias("low"), (low + 1).alias("high"), F.col("item.leaf").alias("digest"), "item"
    )
    subroots, levels = _trees(placed)
    subroots = stored(subroots, "manifest-subroots")

    count = subroots.count()
    tops, top_levels = _trees(
        subroots.select(
            F.lit(0).alias("tree"), F.lit(count).alias("size"), F.col("tree").alias("low"), (F.col("tree") + 1).alias("high"), "digest",
            F.struct("tree", "low", "high", "digest", "item").alias("item"),
        )
    )
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    over = F.struct(F.lit("").alias("subroot"), F.col("digest").alias("root"))
    above = _leaf_proofs(tops.select("tree", "low", "high", "digest", "item", over.alias("top"), nothing.alias("proof")), top_levels)
    known = F.struct(F.col("item.digest").alias("subroot"), F.col("top.root").alias("root"))
    started = stored(above.select("item.*", known.alias("top"), "proof"), "manifest-groups")
    return _leaf_proofs(started, levels).select(*(F.col("item")[c].alias(c) for c in columns), "top.subroot", "top.root", "proof")


def proof_digest(proof: Column) -> Column:
    """Digest of all sibling digests, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its siblings lead to; any change to the row gives another one."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["before"], node, level["after"]))
