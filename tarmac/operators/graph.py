"""Connected components of an undirected graph held as an edge DataFrame.

Alternating star contraction: each round first links every node's larger neighbours to the node's
smallest neighbour, then links a node's smaller neighbours to the smallest of them, until the links
no longer change and every node hangs on its component's smallest node. The number of rounds grows
with the logarithm of a component's length, not with the length, and there is no limit on it. Each
round is grouped minima (combined map-side) and joins that adaptive execution can split, so no
component is gathered into one task. Lineage is cut every round with a reliable checkpoint in the
cluster's checkpoint folder, so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.store import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of `edges`; a component is named by its smallest node.

    A node linked only to itself is its own component; links with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna().distinct().checkpoint()
    links = given.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    seen = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(b, a) % 1000003)")).first()
        if state == seen:
            break
        seen = state
    nodes = given.select(F.col("a").alias("node")).unionByName(given.select(F.col("b").alias("node"))).distinct()
    return nodes.join(links, nodes["node"] == links["a"], "left").select("node", F.coalesce("b", "node").alias("component"))
