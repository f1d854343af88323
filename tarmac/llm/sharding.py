"""Uniform random sharding with exact shard sizes, by a hypergeometric communication matrix.

Rows first fall into source parts. How many rows of each part go to each shard is drawn from the
multivariate hypergeometric distribution, which is what a uniform shuffle of all rows would give;
each part then deals its rows out in random order, and each shard orders what it gets at random.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import saved


def communication_matrix(parts: dict[int, int], shards: int, seed: int) -> dict[int, list[int]]:
    """Per part, the running totals of its rows over shards; shard sizes differ by one row at most."""
    rng, total = np.random.default_rng(seed), sum(parts.values())
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    upto = {}
    for part in sorted(parts):
        drawn = _draw(rng, room, parts[part])
        room -= drawn
        upto[part] = np.cumsum(drawn).tolist()
    return upto


def _draw(rng: np.random.Generator, room: np.ndarray, n: int) -> np.ndarray:
    if room.sum() < 1_000_000_000:
        return rng.multivariate_hypergeometric(room, n, method="marginals")
    # numpy draws from fewer than a billion rows; beyond, a binomial per shard, kept within what is possible, is
    # as good as equal to the hypergeometric, and the counts stay exact
    out, left = np.zeros_like(room), n
    for s in range(len(room)):
        after = int(room[s + 1:].sum())
        share = room[s] / max(1, room[s] + after)
        out[s] = min(max(int(rng.binomial(left, share)), left - after), int(room[s]), left)
        left -= int(out[s])
    return out


def _bytes(rows: DataFrame) -> Column:
    """About how many bytes a row takes."""
    kinds = {f.name: f.dataType.typeName() for f in rows.schema}
    return sum((F.coalesce(F.octet_length(F.col(c)), F.lit(0)) if k in ("string", "binary") else F.lit(8) for c, k in kinds.items()), F.lit(8)).cast("long")


def shuffle_into_shards(docs: DataFrame, columns: list[str], shards: int, seed: int = 0, rows_per_task: int = 500_000, bytes_per_task: int = 128_000_000) -> DataFrame:
    """`columns` of every row with `shard` (0 to shards - 1) and `slot` (gapless from 0 within the shard).

    Input columns of these two names are replaced. The order is a function of the seed, the rows' values and the input partition they
    come from, so a repeated task deals alike, while the same rows in other files may be dealt otherwise; rows equal in all columns are interchangeable. No window holds more than about `rows_per_task` rows or `bytes_per_task`
    bytes of text. The driver sees only one count per source part.
    """
    def dice(n: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(n), *columns)

    columns = [c for c in columns if c not in ("shard", "slot")]
    rows = docs.select(*columns)
    total, size = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(_bytes(rows)), F.lit(0))).first()
    parts = max(16, math.ceil(total / rows_per_task), math.ceil(size / bytes_per_task))
    # equal rows have equal hashes; the input partition they come from keeps large groups of them out of one part
    spread = saved(rows.withColumn("__part", F.pmod(dice(1) + F.spark_partition_id() % 8191, F.lit(parts))), "sharding-parts")
    counts = {r[0]: r[1] for r in spread.groupBy("__part").count().collect()}
    matrix = spread.sparkSession.createDataFrame(list(communication_matrix(counts, shards, seed).items()), "__part long, __upto array<long>")
    dealt = spread.withColumn("__rank", F.row_number().over(Window.partitionBy("__part").orderBy(dice(2), *columns)))
    dealt = saved(dealt.join(matrix, "__part").select(
        *columns, F.size(F.filter("__upto", lambda c: c < F.col("__rank"))).alias("shard"),
        F.pmod(dice(3), F.lit(max(1, math.ceil(parts / shards)) * 4)).alias("__cell")), "sharding-dealt")
    cells = dealt.groupBy("shard", "__cell").agg(F.count(F.lit(1)).alias("__n"))
    before = cells.select("shard", "__cell", (F.sum("__n").over(Window.partitionBy("shard").orderBy("__cell")) - F.col("__n")).alias("__before"))
    order = Window.partitionBy("shard", "__cell").orderBy(dice(4), *columns)
    return dealt.withColumn("__at", F.row_number().over(order)).join(before, ["shard", "__cell"]).select(
        *columns, "shard", (F.col("__before") + F.col("__at") - 1).cast("long").alias("slot"))
