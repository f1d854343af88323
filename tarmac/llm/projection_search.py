"""Approximate nearest neighbours by cosine, through stable random projections to few dimensions.

Vectors are scaled to length one and projected on a few Gaussian directions. The squared distance of two
projected vectors, over their squared true distance, then follows a chi-square distribution. So a search
walks through the projected vectors from the nearest on, verifies the originals, and stops as soon as a
vector this far off in the projection would be among the nearest with less than a small probability.

The projected space is cut into cells of bounded size by the upper levels of a kd-tree, one task a cell;
its lower levels are built within the task. A query first searches its own cell. What it finds there
bounds how far away in the projection a nearer vector can lie, and it visits only the cells within.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import saved

_LEAF = 128
FOUND = "query long, vec_id long, score double"


def chi_square_quantile(p: float, dims: int) -> float:
    """The x below which a chi-square variable of an even number of degrees of freedom lies with probability p."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dims // 2))

    low, high = 0.0, 1000.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if below(mid) < p else (low, mid)
    return high


def split_evenly(points: np.ndarray, leaf: int) -> tuple[list[tuple[int, float, int, int]], np.ndarray]:
    """A kd-tree over `points`: inner nodes (axis, cut, left, right), where a child under 0 is leaf ~child, and each point's leaf.

    A node is cut at the median of its widest axis; equal points stay together.
    """
    nodes, where, leaves = [], np.zeros(len(points), np.int64), 0
    todo = [(np.arange(len(points)), None, 0)]
    while todo:
        rows, parent, side = todo.pop()
        me, axis = None, 0
        if len(rows) > leaf:
            part = points[rows]
            axis = int(np.argmax(part.max(0) - part.min(0)))
            cut = float(np.median(part[:, axis]))
            left = part[:, axis] < cut
            if left.any():
                me = len(nodes)
                nodes.append([axis, cut, 0, 0])
                todo += [(rows[left], me, 2), (rows[~left], me, 3)]
        if me is None:
            where[rows], me, leaves = leaves, ~leaves, leaves + 1
        if parent is not None:
            nodes[parent][side] = me
    return [tuple(n) for n in nodes], where


def leaf_of(nodes: list[tuple[int, float, int, int]], points: np.ndarray) -> np.ndarray:
    """The leaf that each point falls into."""
    at = np.zeros(len(points), np.int64) if nodes else np.full(len(points), -1)
    axes, cuts, lefts, rights = (np.array([n[i] for n in nodes]) for i in range(4)) if nodes else [np.zeros(1, int)] * 4
    while (open_ := np.flatnonzero(at >= 0)).size:
        n = at[open_]
        at[open_] = np.where(points[open_, axes[n]] < cuts[n], lefts[n], rights[n])
    return ~at


def boxes(nodes: list[tuple[int, float, int, int]], dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of the leaves' cells, infinite on the outside."""
    out, todo = {}, [(0 if nodes else -1, np.full(dims, -np.inf), np.full(dims, np.inf))]
    while todo:
        at, low, high = todo.pop()
        if at < 0:
            out[~at] = low, high
            continue
        axis, cut, left, right = nodes[at]
        below, above = high.copy(), low.copy()
        below[axis] = above[axis] = cut
        todo += [(left, low, below), (right, above, high)]
    return tuple(np.array([out[i][side] for i in range(len(out))]) for side in (0, 1))


def _distances(low: np.ndarray, high: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared distances from a point to boxes."""
    gap = np.maximum(np.maximum(low - point, point - high), 0)
    return np.einsum("ij,ij->i", gap, gap)


class Projection:
    """Scales vectors to length one and projects them on `dims` Gaussian directions."""

    def __init__(self, length: int, dims: int, seed: int):
        self.directions = np.random.default_rng(seed).standard_normal((length, dims))

    def read(self, vectors: pd.Series) -> np.ndarray:
        """The vectors as a matrix of doubles; shorter ones end in zeros."""
        out = np.zeros((len(vectors), len(self.directions)))
        for row, vector in zip(out, vectors, strict=True):
            row[:len(vector)] = vector
        return out

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors / np.linalg.norm(vectors, axis=1)[:, None]) @ self.directions


def search(data: pd.DataFrame, queries: pd.DataFrame, project: Projection, k: int, reach: float) -> pd.DataFrame:
    """The k nearest rows of `data` for each query, as far as they are nearer than the query's `bound`, a squared distance.

    `data` has distinct vectors, each with its smallest ids. The projected leaves are visited from the nearest on, ever
    more of them at a time, until the next one is beyond `reach` times the squared distance of the k-th row found.
    """
    vectors = project.read(data["known"])
    norms, points = np.linalg.norm(vectors, axis=1), project(vectors)
    _, leaf = split_evenly(points, _LEAF)
    order = np.argsort(leaf, kind="stable")
    starts = np.r_[np.flatnonzero(np.r_[True, np.diff(leaf[order]) > 0]), len(order)]
    low, high = (f.reduceat(points[order], starts[:-1]) for f in (np.minimum, np.maximum))
    ids, copies = data["ids"].to_numpy(), np.array([len(i) for i in data["ids"]])
    out = []
    asked = project.read(queries["vector"])
    for query, bound, vector, point in zip(queries["query"], queries["bound"], asked, project(asked), strict=True):
        away, norm = _distances(low, high, point), np.linalg.norm(vector)
        near, at, step = np.argsort(away, kind="stable"), 0, 1
        best, scores, least = np.zeros(0, np.int64), np.zeros(0), 1 - bound / 2 - 1e-12
        while at < len(near) and away[near[at]] <= reach * bound:
            rows = np.concatenate([order[starts[i]:starts[i + 1]] for i in near[at:at + step]])
            # row by row, so that a score does not depend on which rows are verified together
            found = np.einsum("ij,j->i", vectors[rows], vector) / (norms[rows] * norm)
            best, scores = np.r_[best, rows[found >= least]], np.r_[scores, found[found >= least]]
            first = np.argsort(-scores, kind="stable")
            enough = int(np.searchsorted(np.cumsum(copies[best[first]]), k))
            if enough < len(first):
                # equal scores stay, as the smaller id decides between them
                kept = scores >= scores[first[enough]]
                best, scores = best[kept], scores[kept]
                bound = min(bound, 2 - 2 * scores.min())
            at, step = at + step, step * 2
        rows = [(query, i, s) for b, s in zip(best, scores.tolist(), strict=True) for i in ids[b]]
        out += sorted(rows, key=lambda r: (-r[2], r[1]))[:k]
    return pd.DataFrame(out, columns=["query", "vec_id", "score"]).astype({"query": "int64", "vec_id": "int64", "score": "float64"})


def _usable(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return rows.where(finite & F.exists(vector, lambda x: x != 0))


def nearest(rows: DataFrame, is_query: str, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", dims: int = 8,
            confidence: float = 0.97, cell_bytes: int = 32_000_000, min_cells: int = 16, sample_rows: int = 200_000, seed: int = 11) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row that satisfies the SQL condition `is_query`, its `k` nearest other rows by cosine.

    Ranks go by score, then by the smaller id; with fewer candidates all are returned. Each true neighbour is found with at least the
    given confidence. Vectors that are null, zero or hold null or non-finite components take no part, nor do rows without an
    id; rows that share an id are no candidates for each other. Shorter vectors are read as ending in zeros. The cells are
    cut by a sample of about `sample_rows` vectors; every vector is then filed. There are `min_cells` of them at least, so that small
    tables are searched by several tasks too. Equal vectors are searched as one, with their
    k + 1 smallest ids, so no group of copies grows a cell.
    """
    usable = _usable(rows.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector"), F.expr(f"coalesce({is_query}, false)").alias("asked")), "vector").dropna(subset=["id"])
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    first = usable.select("id", "vector").distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = saved(first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "search-vectors")
    total, length = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not total:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    project, reach = Projection(length, dims, seed), chi_square_quantile(confidence, dims)

    @F.pandas_udf("array<double>")
    def projected(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(project(project.read(vectors))))

    cells = max(min_cells, math.ceil(total * length * 8 / cell_bytes))
    chosen = distinct.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < math.ceil(min(1.0, sample_rows / total) * (1 << 30)))
    sample = np.array([r.point for r in chosen.select(projected("vector").alias("point")).collect()], np.float64).reshape(-1, dims)
    nodes, _ = split_evenly(sample, math.ceil(max(1, len(sample)) / cells))
    low, high = boxes(nodes, dims)

    @F.pandas_udf("int")
    def cell_of(vectors: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(nodes, project(project.read(vectors))), dtype="int32")

    @F.pandas_udf("array<int>")
    def cells_within(vectors: pd.Series, bounds: pd.Series, own: pd.Series) -> pd.Series:
        points = project(project.read(vectors))
        return pd.Series([[c for c in np.flatnonzero(_distances(low, high, p) <= reach * b).tolist() if c != o] for p, b, o in zip(points, bounds, own, strict=True)])

    filed = saved(distinct.withColumn("cell", cell_of("vector")), "search-cells")
    asking = usable.where("asked").select("id", F.col("vector").alias("of")).distinct()
    members = saved(asking.join(filed, F.col("of") == F.col("vector")).select(F.col("id").alias("query_id"), F.col("ids")[0].alias("query")), "search-queries")
    queries = filed.withColumn("query", F.col("ids")[0]).join(members.select("query").distinct(), "query").select("query", "vector", "cell")
    # many queries of one cell are dealt over several tasks, each with the cell's vectors
    parts = max(1, math.ceil(members.select("query").distinct().count() * length * 8 / cell_bytes))

    def searched(asked: DataFrame) -> DataFrame:
        data = filed.select(F.col("cell").alias("filed"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "ids", F.col("vector").alias("known"))
        dealt = asked.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int"))

        def in_cell(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
            return search(data, queries, project, k + 1, reach) if len(data) and len(queries) else pd.DataFrame({"query": [], "vec_id": [], "score": []})

        return data.groupBy("filed", "part").cogroup(dealt.groupBy("cell", "part")).applyInPandas(in_cell, FOUND)

    home = saved(searched(queries.withColumn("bound", F.lit(float("inf")))), "search-home")
    # the squared distance of the last row found; with too few rows every cell is within reach
    bounds = home.groupBy("query").agg(F.when(F.count(F.lit(1)) > k, 2 - 2 * F.min("score")).otherwise(F.lit(float("inf"))).alias("bound"))
    visits = queries.join(bounds, "query").withColumn("cell", F.explode(cells_within("vector", "bound", "cell")))
    found = home.unionByName(searched(visits))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    lists = found.withColumn("place", best).where(F.col("place") <= k + 1).groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return members.join(lists, "query").select("query_id", F.posexplode(others).alias("at", "n")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("n.vec_id").alias("vec_id"), F.col("n.score").alias("score"))
