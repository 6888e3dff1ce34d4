"""A Merkle manifest of a dataset: one hash for all of it, and for every row a proof that it belongs.

Rows are leaves, the leaves of one group make up a tree, and the trees' roots, in
order of their groups, a last tree. Each level spreads the children of a node over
slot columns by conditional aggregates: all columns together give the node's hash,
all but a child's own give its siblings, which are its share of the proof.

A tree is climbed several levels at a time, in blocks of neighbouring leaves. Only
hashes are shuffled, never texts, and a block is the same size in every group, so a
group with most of the rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolus.session import checkpoint_dir

# Levels climbed at once; a block of a tree with two children a node has 1024 leaves.
LEVELS = 10


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lowercase hexadecimal; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts).cast("binary"), 256)


def leaf_hash(*columns: Column) -> Column:
    """Hash of a row: every value as its length in bytes, a colon and itself, or ``-`` for null."""
    text = [c.cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text))


def placed(leaves: DataFrame, *order: str) -> DataFrame:
    """Add a leaf's ``place`` in its ``tree``, from 0, and the tree's ``size``.

    Leaves are dealt out in order, so a place is that within the part plus the
    sizes of the parts before.
    """
    checkpoint_dir(leaves.sparkSession)
    dealt = (leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
             .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)).checkpoint())
    parts = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return (dealt.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
            .drop("at", "part", "shift"))


def with_proofs(nodes: DataFrame, widest: int, fanout: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``proof``, and what ``finish`` says about a tree's root, to ``nodes(tree, place, size, hash, ...)``.

    ``proof`` has, for each level from the node's own up, the siblings ``before``
    and ``after`` it. ``finish`` gets one row per tree, with its root as ``hash``,
    and adds the rest of the proof. ``widest`` is the largest tree's size.
    """
    if widest <= 1:
        return finish(nodes)
    levels = next(n for n in range(1, LEVELS + 1) if n == LEVELS or fanout ** n >= widest)
    width = fanout ** levels
    places = [f"slot_{k}" for k in reversed(range(levels))]  # the way from the block's node down to the leaf
    rows = (nodes.withColumn("block", F.floor(F.col("place") / width))
            .withColumns({f"slot_{k}": F.floor(F.col("place") / fanout ** k) % fanout for k in range(levels)})
            .repartition("tree", "block").sortWithinPartitions("tree", "block", *places)
            .withColumn("node_0", F.col("hash")))
    for k in range(levels):
        # Sorted by the whole way down, rows are also sorted by every beginning of it.
        family, own = Window.partitionBy("tree", "block", *places[:levels - 1 - k]), F.col(f"slot_{k}")
        children = [F.col(f"child_{k}_{s}") for s in range(fanout)]
        grows = F.ceil(F.col("size") / fanout ** k) > 1
        siblings = F.struct(F.concat_ws("", *(F.when(own > s, c) for s, c in enumerate(children))).alias("before"),
                            F.concat_ws("", *(F.when(own < s, c) for s, c in enumerate(children))).alias("after"))
        rows = (rows.withColumns({f"child_{k}_{s}": F.max(F.when(own == s, F.col(f"node_{k}"))).over(family) for s in range(fanout)})
                .withColumns({f"node_{k + 1}": F.when(grows, digest(*children)).otherwise(F.col(f"node_{k}")),
                              f"siblings_{k}": F.when(grows, siblings)})
                .drop(f"node_{k}", *(f"child_{k}_{s}" for s in range(fanout))))
    above = (rows.where(F.col("place") % width == 0)
             .select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"),
                     F.col(f"node_{levels}").alias("hash")))
    above = with_proofs(above, -(-widest // width), fanout, finish).withColumnsRenamed({"place": "block", "proof": "rest"})
    lower = F.array_compact(F.array(*(f"siblings_{k}" for k in range(levels))))
    return (rows.select(*nodes.columns, "block", lower.alias("lower")).join(above.drop("size", "hash"), ["tree", "block"])
            .withColumn("proof", F.concat("lower", "rest")).drop("block", "lower", "rest"))


def manifest(rows: DataFrame, columns: list[str], *, group: str, order: str, fanout: int = 2,
             keep: dict[str, Column] | None = None) -> DataFrame:
    """``order``, ``leaf``, ``subroot``, ``root`` and ``proof`` for each row of ``rows``.

    A leaf covers ``columns``. Leaves of one ``group`` ascend by ``order``; every
    ``fanout`` neighbours (the last run may have fewer, even one) become the hash of
    theirs, until one is left: the ``subroot``. Subroots, ordered by group as UTF-8
    bytes with null first, become the ``root`` in the same way. ``keep`` names more
    columns to return.

    Null values have a sign of their own in a leaf; a null group is a group, and a
    null ``order`` comes first. Rows equal in ``order`` are ordered by their hashes,
    and repeated rows are leaves each. Other columns are left out; an empty table
    gives an empty one.
    """
    keep = keep or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("sort"), leaf_hash(*map(F.col, columns)).alias("hash"),
                         F.struct(F.lit(0), *(c.alias(name) for name, c in keep.items())).alias("kept"))
    widest = lambda nodes: nodes.agg(F.max("size")).first()[0] or 0

    def top(roots: DataFrame) -> DataFrame:
        return roots.withColumns({"root": F.col("hash"), "proof": F.array().cast("array<struct<before:string,after:string>>")})

    def join_trees(roots: DataFrame) -> DataFrame:
        last = placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "hash"), "group")
        found = with_proofs(last, widest(last), fanout, top)
        return found.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), F.lit(1).cast("long").alias("size"),
                            "hash", F.col("hash").alias("subroot"), "root", "proof")

    nodes = placed(leaves, "sort", "hash")
    most = widest(nodes)
    if most <= 1:  # every leaf is a subroot
        found = nodes.join(join_trees(nodes.select("tree", "hash")).drop("place", "size", "hash"), "tree")
    else:
        found = with_proofs(nodes, most, fanout, join_trees)
    return found.select(F.col("sort").alias(order), F.col("hash").alias("leaf"), "subroot", "root", "proof",
                        *(F.col("kept")[name].alias(name) for name in keep))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way up give."""
    return F.aggregate(proof, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def proof_hash(proof: Column) -> Column:
    """One hash for all siblings of a proof, level by level and from left to right."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""))
