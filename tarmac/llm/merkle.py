"""Merkle manifest of a dataset: one digest that stands for all rows, and for every row the siblings that prove it.

Rows are leaves, in order within their tree; every `fanout` consecutive nodes become one parent, until one
node remains. A parent's children are spread into columns, one per slot: the columns in order, hashed, are
the parent, and the columns but a child's own are its siblings. Several levels are built from one shuffle,
as a group of `fanout ** levels` neighbours holds all that these levels need. Siblings then flow down from
the roots by a join on the parent, so no step depends on how many rows one tree has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import saved

NODES = ("tree", "position", "size", "node")


def digest(*parts: Column | str) -> Column:
    """Lowercase hex SHA-256 of the parts, concatenated; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def field(value: Column | str) -> Column:
    """A value in a form that no neighbouring value can run into: '-' if null, else its UTF-8 length, ':' and itself."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with their `position` within `tree`, gapless from 0 by the columns of `order`, and the `size` of their tree.

    Rows are sorted over all tasks; a row's position is its place in its task's run plus the lengths of the
    runs before it, so a tree may hold any share of the rows. Rows equal in `order` get neighbouring places.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    run = saved(ordered.select("*", F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("place")), "merkle-order")
    lengths = run.groupBy("tree", "run").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("length"))
    upto = F.sum("length").over(Window.partitionBy("tree").orderBy("run"))
    starts = lengths.select("tree", "run", (upto - F.col("length") - F.col("first")).alias("shift"), F.sum("length").over(Window.partitionBy("tree")).alias("size"))
    return run.join(starts, ["tree", "run"]).select(*rows.columns, (F.col("place") + F.col("shift")).alias("position"), "size")


def _parents(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """The nodes `levels` above, as `tree`, `position`, `size` and `node`, with `paths`: per slot, its siblings on the way there."""
    width = fanout ** levels
    slots = [f"slot_0_{i}" for i in range(width)]
    spread = [F.max(F.when(F.col("position") % width == i, F.col("node"))).alias(s) for i, s in enumerate(slots)]
    rows = nodes.groupBy("tree", F.expr(f"position div {width}").alias("position")).agg(F.max("size").alias("size"), *spread)
    paths: list[list[Column]] = [[] for _ in range(width)]
    for level in range(1, levels + 1):
        runs = [slots[i:i + fanout] for i in range(0, len(slots), fanout)]
        unfinished = F.col(f"size_{level - 1}") > 1 if level > 1 else F.col("size") > 1
        for i, path in enumerate(paths):
            own = i // fanout ** (level - 1)
            run, at = runs[own // fanout], own % fanout
            path.append(F.when(unfinished, F.struct(F.concat_ws("", F.lit(""), *run[:at]).alias("left"), F.concat_ws("", F.lit(""), *run[at + 1:]).alias("right"))))
        slots = [f"slot_{level}_{i}" for i in range(len(runs))]
        # a tree down to one node is done: its root goes on as it is
        above = {s: F.when(unfinished & F.col(run[0]).isNotNull(), digest(*run)).otherwise(F.col(run[0])) for s, run in zip(slots, runs, strict=True)}
        size = F.col(f"size_{level - 1}") if level > 1 else F.col("size")
        rows = rows.withColumns(above | {f"size_{level}": F.ceil(size / fanout)})
    return rows.select("tree", "position", F.col(f"size_{levels}").alias("size"), F.col(slots[0]).alias("node"),
                       F.array(*(F.array_compact(F.array(*path)) for path in paths)).alias("paths"))


def build(leaves: DataFrame, fanout: int = 2, levels: int = 4) -> list[DataFrame]:
    """The rounds of parents over `leaves` (tree, position, size, node), each saved; the last has one node a tree, its root."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    rounds = [saved(_parents(leaves, fanout, levels), "merkle-nodes")]
    while largest > fanout ** levels:
        largest = -(-largest // fanout ** levels)
        rounds.append(saved(_parents(rounds[-1], fanout, levels), "merkle-nodes"))
    return rounds


def proofs(leaves: DataFrame, rounds: list[DataFrame], above: DataFrame, fanout: int = 2, levels: int = 4) -> DataFrame:
    """`leaves` with `path`, the siblings `left` and `right` of every level from the leaf up, and the further columns of `above`.

    `above` has one row a tree, with the `path` that goes on from its root (empty if it ends there).
    """
    width = fanout ** levels
    further = [c for c in above.columns if c not in ("tree", "path")]
    known = rounds[-1].join(above, "tree")
    for below in [*reversed(rounds[:-1]), leaves]:
        parent = known.select("tree", F.col("position").alias("parent"), F.col("paths").alias("steps"), "path", *further)
        own = below.withColumn("parent", F.expr(f"position div {width}"))
        step = F.get("steps", (F.col("position") % width).cast("int"))
        known = own.join(parent, ["tree", "parent"]).withColumn("path", F.concat(step, "path")).drop("parent", "steps")
    return known


def folded(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf and its siblings lead to; a proof holds if this is the known root."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, s: digest(s["left"], node, s["right"]))


def manifest(rows: DataFrame, leaf: str, part: str, order: list[str], fanout: int = 2, levels: int = 4) -> DataFrame:
    """`rows` with `subroot`, the root of their part's tree, `root`, that of the tree of all subroots, and `path`.

    `leaf` holds each row's digest. Leaves are ordered by `order`, nulls first, and rows equal in it by their
    digest; parts are ordered by value, null first, and a null part is one like any other. `path` lists the
    siblings from the leaf over its subroot to the root, so `folded(leaf, path)` is the root again. Repeated rows
    are leaves of their own. An empty table gives no rows. Columns of these names that `rows` has are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    # '-' sorts before '=', so the null part comes first
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("-"))
    by = [F.col(c).alias(f"order_{i}") for i, c in enumerate(order)]
    flat = rows.select(tree.alias("tree"), F.struct(*kept).alias("row"), F.col(leaf).alias("node"), *by)
    leaves = placed(flat, [f"order_{i}" for i in range(len(order))] + ["node"]).select(*NODES, "row")
    rounds = build(leaves, fanout, levels)
    subroots = placed(rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part"), "node"), ["part"])
    upper = build(subroots, fanout, levels)
    top = upper[-1].select("tree", F.col("node").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    above = proofs(subroots, upper, top, fanout, levels).select(F.col("part").alias("tree"), F.col("node").alias("subroot"), "root", "path")
    return proofs(leaves, rounds, above, fanout, levels).select("row.*", "subroot", "root", "path")
