"""Merkle manifest of a table: one root digest that vouches for every document.

The documents of each source form a tree: runs of 16 digests are hashed into one, and again,
until one is left. These subroots form the root in the same way. Each level is one aggregation
that spreads the children of a parent over 16 slot columns: joined they give the parent's digest,
and without the column of one child they give its siblings. With the siblings on its way up, a
document can be checked against the root without any other document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoframe.llm.positions import numbered
from chronoframe.llm.shared import stored

FANOUT = 16
SLOTS = [f"slot_{i}" for i in range(FANOUT)]
NO_SIBLINGS = "cast(array() as array<struct<before: string, after: string>>)"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of all fields, each led by its length in bytes so that no two rows read alike; null is `-`."""
    framed = lambda text: F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[framed(f.cast("string")) for f in fields]), 256)


def parent() -> Column:
    return F.expr(f"position div {FANOUT}")


def parents(nodes: DataFrame) -> DataFrame:
    """The next level of every tree that still has several nodes, with the children of each parent in slots."""
    spread = nodes.where("last > 0").groupBy("tree", parent().alias("position")).agg(
        F.max("last").alias("last"), *[F.expr(f"max(if(position % {FANOUT} = {i}, node, null))").alias(name) for i, name in enumerate(SLOTS)]
    )
    return spread.withColumns({"last": F.expr(f"last div {FANOUT}"), "node": F.sha2(F.concat_ws("", *SLOTS), 256)})


def siblings() -> Column:
    """What stands before and after a node in its parent: the slot columns without its own."""
    slot = (F.col("position") % FANOUT).cast("int")
    beside = lambda first, number: F.array_join(F.slice("_slots", first, number), "")
    return F.struct(beside(1, slot).alias("before"), beside(slot + 2, FANOUT).alias("after"))


def with_paths(nodes: DataFrame, joined: bool) -> DataFrame:
    """Add `subroot`, `root` and `path`, the siblings on every level up to the root.

    `nodes` has `tree`, `position`, `last` and `node`. With `joined` the roots of all trees
    form one further tree, in order of `tree`."""
    levels = [nodes]
    for _ in range(depth(nodes)):
        levels.append(stored(parents(levels[-1])))
    tops = reduce(DataFrame.union, [level.where("last = 0").select("tree", F.col("node").alias("subroot")) for level in levels])
    if joined:
        roots = tops.select(F.col("tree").alias("below"), F.col("subroot").alias("node"))
        upper = with_paths(numbered(roots, ["below"]).withColumn("tree", F.lit("")), joined=False)
        ends = stored(upper.select(F.col("below").alias("tree"), F.col("node").alias("subroot"), "root", "path"))
    else:
        ends = tops.withColumns({"root": F.col("subroot"), "path": F.expr(NO_SIBLINGS)})
    found = levels[-1].where("last = 0").join(ends, "tree")
    for level in reversed(levels[:-1]):
        over = found.select(F.col("tree").alias("_tree"), F.col("position").alias("_position"), F.array(*SLOTS).alias("_slots"),
                            "subroot", "root", F.col("path").alias("_path"))
        below = level.where("last > 0").join(over, (F.col("tree") == F.col("_tree")) & (parent() == F.col("_position")))
        path = F.concat(F.array(siblings()), "_path").alias("path")
        found = level.where("last = 0").join(ends, "tree").unionByName(below.select(*level.columns, "subroot", "root", path))
    return found


def depth(nodes: DataFrame) -> int:
    """Levels above the leaves of the largest tree."""
    last, levels = nodes.agg(F.max("last")).first()[0] or 0, 0
    while last:
        last, levels = last // FANOUT, levels + 1
    return levels


def folded(path: Column, leaf: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def verified_documents(docs: DataFrame, received: Mapping[str, str] = {}, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Check every document, as received, against the manifest of the originals.

    `received` names, for some of the `fields`, the column that holds the value as received. Returns
    one row per row of `docs`: `doc_id`, `leaf`, its source's `subroot`, the `root`, `path` (the siblings
    on each level, before and after the node), `folded_root` from the received values, and `verified`.
    Documents are ordered by `doc_id` within `source`, rows that share it by their digest; null comes first.
    Nulls, empty and long texts count like any value; an empty table gives no rows.
    """
    arrived = leaf_digest([F.col(received.get(f, f)) for f in fields])
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # null first
    leaves = docs.select("doc_id", tree.alias("tree"), leaf_digest([F.col(f) for f in fields]).alias("node"), arrived.alias("arrived"))
    placed = stored(numbered(stored(leaves), ["doc_id", "node"], ["tree"]))
    found = with_paths(placed, joined=True)
    return found.select("doc_id", F.col("node").alias("leaf"), "subroot", "root", "path", folded(F.col("path"), F.col("arrived")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
