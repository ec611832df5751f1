"""Merkle manifest of a dataset, to prove that single rows arrived unchanged.

Each row's columns are hashed to a leaf.  Leaves with the same tree value (such
as a language) form a tree, in order of their ids, and the roots of these trees
form one more tree above them.  The digests left and right of a row's path up
to the root are its proof: whoever holds the root can check the row with them
alone, without the other rows.

A level is a table of nodes with their places in the tree.  Siblings are found
by equijoins on computed places: the node ``k`` slots after the first of a group
shifts its own place back by ``k``.  The first nodes then hold their group's
digests and emit the parents.  No task ever holds more than a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition above these bits
_STEP = "struct<before:string,after:string>"


def row_digest(values: Sequence[Column]) -> Column:
    """Lower-case hex SHA-256 of columns, each with its length so that none can
    run into the next; null has a form of its own."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``place``, a leaf's position in its tree, and ``width``, the leaves of the tree.

    Leaves are dealt out in ranges and numbered within them, so a tree may hold
    any share of the rows."""
    ranges = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ranges.withColumn("row", F.monotonically_increasing_id()), "manifest_rows")
    part = F.shiftright("row", _PARTITION_BITS).alias("part")
    runs = rows.groupBy("tree", part).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("leaves"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("leaves").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = runs.select(
        "tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("leaves").over(tree).alias("width")
    )
    placed = rows.withColumn("part", part).join(shifts, ["tree", "part"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _sibling_groups(nodes: DataFrame, arity: int) -> DataFrame:
    """The digests of up to ``arity`` consecutive nodes of a tree, by their ``parent``'s place."""

    def at(slot: int) -> DataFrame:
        there = nodes.where(F.col("place") % arity == slot)
        return there.select("tree", (F.col("place") - slot).alias("first"), "width", F.col("digest").alias(f"slot_{slot}"))

    groups = at(0)
    for slot in range(1, arity):
        groups = groups.join(at(slot).drop("width"), ["tree", "first"], "left")
    return groups.select(
        "tree",
        (F.col("first") / arity).cast("long").alias("parent"),
        "width",
        F.array_compact(F.array(*(f"slot_{k}" for k in range(arity)))).alias("digests"),
    )


def _levels(nodes: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """Sibling groups of each level, bottom first, and every tree's root with its level."""
    levels, roots = [], None
    while True:
        tops = nodes.where("width = 1").select("tree", F.lit(len(levels)).alias("level"), "digest")
        roots = tops if roots is None else roots.unionByName(tops)
        nodes = nodes.where("width > 1")
        if nodes.isEmpty():
            return levels, stored(roots, "manifest_roots")
        groups = stored(_sibling_groups(nodes, arity), "manifest_level")
        levels.append(groups)
        nodes = groups.select(
            "tree",
            F.col("parent").alias("place"),
            F.ceil(F.col("width") / arity).alias("width"),
            F.sha2(F.array_join("digests", ""), 256).alias("digest"),
        )


def _step(digests: Column, slot: Column) -> Column:
    """The digests of a group before and after one of its nodes."""
    before, after = F.slice(digests, F.lit(1), slot), F.slice(digests, slot + 2, F.size(digests))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def _with_proofs(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """Adds ``proof``, the steps from a leaf to its root and on, and the columns of ``roots``.

    ``roots`` has each tree's ``level`` and the ``proof`` of its root.  Proofs
    are extended level by level from the top, so what leaves share is built once."""
    above = roots.where(F.col("level") == len(levels)).drop("level").withColumn("parent", F.lit(0).cast("long"))
    for level in range(len(levels) - 1, -1, -1):
        groups = levels[level].drop("width").join(above, ["tree", "parent"])
        tops = roots.where(F.col("level") == level).drop("level").withColumn("parent", F.lit(0).cast("long"))
        if level == 0:  # a lone leaf is its tree's root and has no group
            above = groups.unionByName(tops, allowMissingColumns=True)
            break
        nodes = groups.select("*", F.posexplode("digests").alias("slot", "digest"))
        nodes = nodes.withColumn("proof", F.concat(F.array(_step(F.col("digests"), F.col("slot"))), "proof"))
        nodes = nodes.withColumn("parent", F.col("parent") * arity + F.col("slot"))
        above = nodes.drop("digests", "slot", "digest").unionByName(tops)
    if not levels:
        above = above.withColumn("digests", F.lit(None).cast("array<string>"))
    placed = leaves.withColumn("parent", F.floor(F.col("place") / arity)).join(above, ["tree", "parent"])
    step = F.array(_step(F.col("digests"), (F.col("place") % arity).cast("int")))
    proof = F.when(F.col("digests").isNull(), F.col("proof")).otherwise(F.concat(step, "proof"))
    return placed.withColumn("proof", proof).drop("tree", "parent", "place", "width", "digests")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def verified_manifest(
    rows: DataFrame,
    fields: Sequence[str],
    received: dict[str, str] | None = None,
    tree: str = "lang",
    key: str = "doc_id",
    arity: int = 8,
) -> DataFrame:
    """Builds the manifest of ``rows`` and checks what was received against it.

    Leaves are the digests of ``fields``.  ``received`` names, for fields that
    were transferred, the columns that hold them as they arrived.  Returns for
    each row ``key``, ``leaf``, ``subroot`` (of its tree), ``root``, ``proof``
    (steps with the digests before and after the path, from the leaf upwards),
    ``folded_root`` (from the received row and the proof) and ``verified``.

    A null ``tree`` value is a tree of its own and comes first; trees are ordered
    bytewise.  Null keys come first, and equal keys are ordered by their leaves.
    Repeated rows are leaves of their own.  Without rows the result is empty.
    Other columns don't matter, whatever their names."""
    column = lambda name: F.col(f"`{name}`")
    arrived = [column((received or {}).get(f, f)) for f in fields]
    leaves = rows.select(
        column(key).alias("key"),
        F.coalesce(F.concat(F.lit("="), column(tree).cast("string")), F.lit("")).alias("tree"),
        row_digest([column(f) for f in fields]).alias("digest"),
        row_digest(arrived).alias("received"),
        F.monotonically_increasing_id().alias("seen"),  # lets ranges split repeated rows
    )
    leaves = _placed(stored(leaves, "manifest_leaves"), ["key", "digest", "seen"]).drop("seen")
    levels, subroots = _levels(leaves.select("tree", "place", "width", "digest"), arity)

    trees = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "level", "digest")
    trees = stored(_placed(trees, ["name"]), "manifest_trees")
    top_levels, top = _levels(trees.select("tree", "place", "width", "digest"), arity)
    top = top.select("tree", "level", F.col("digest").alias("root"), F.array().cast(f"array<{_STEP}>").alias("proof"))
    roots = _with_proofs(trees.withColumnRenamed("level", "height"), top_levels, top, arity)
    roots = roots.select(F.col("name").alias("tree"), F.col("height").alias("level"), F.col("digest").alias("subroot"), "root", "proof")

    proven = _with_proofs(leaves, levels, stored(roots, "manifest_proofs"), arity)
    proven = proven.withColumn("folded_root", folded(F.col("received"), F.col("proof")))
    return proven.select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
