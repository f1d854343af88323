"""Lasting changes in an airline's traffic: its history is split into stretches of steady traffic.

The split with the lowest cost over all possible ones is found by dynamic programming on each airline's
monthly sums, one airline a group. A stretch costs its squared deviations from its mean, on a logarithmic
scale, and a fixed price that follows from how much the series jumps from month to month.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.base import monthly_airline_pax
from tarmac.sources import feeds

EQUAL = 1e-9  # costs this close count as equal
STRETCHES = "operating_airline_key string, from_period long, to_period long, months long, mean_passengers double, change_ratio double"


def best_split(y: np.ndarray, least: int) -> list[int]:
    """The places at which `y` is split into stretches of at least `least` values at the lowest cost.

    Of splits that cost the same, the one with fewer stretches is taken, then the one with the earlier places.
    """
    n = len(y)
    if n < 2 * least:
        return []
    price = 3 * np.mean(np.diff(y) ** 2) / 2 * np.log(n)
    centred = y - y.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred ** 2))
    cost, places = np.full(n + 1, np.inf), [()] * (n + 1)
    cost[0] = 0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        sums = total[end] - total[start]
        all_costs = cost[start] + np.maximum(squares[end] - squares[start] - sums ** 2 / (end - start), 0) + price
        cost[end] = all_costs.min()
        equal = np.flatnonzero(all_costs <= cost[end] + EQUAL).tolist()
        places[end] = min(((*places[s], s) for s in equal), key=lambda p: (len(p), p))
    return list(places[n][1:])


def stretches(rows: pd.DataFrame, least: int) -> pd.DataFrame:
    """The stretches of one airline from its (date_id, passengers_excl_transit) rows; months without a row are 0."""
    month = rows["date_id"] // 100 * 12 + rows["date_id"] % 100 - 1
    first = int(month.min())
    sums = np.zeros(int(month.max()) - first + 1)
    sums[(month - first).to_numpy()] = rows["passengers_excl_transit"]
    cuts = [0, *best_split(np.log1p(np.maximum(sums, 0)), least), len(sums)]
    period = lambda i: (first + i) // 12 * 100 + (first + i) % 12 + 1
    out, before = [], None
    for a, b in zip(cuts, cuts[1:]):
        mean = float(sums[a:b].mean())
        out.append((rows["operating_airline_key"].iloc[0], period(a), period(b - 1), b - a, mean, mean / before if before else None))
        before = mean
    return pd.DataFrame(out, columns=["operating_airline_key", "from_period", "to_period", "months", "mean_passengers", "change_ratio"]).astype({"change_ratio": float})


def level_shifts(monthly: DataFrame, least: int = 12) -> DataFrame:
    """One row per stretch of steady traffic of each airline, with the ratio of its mean to that of the stretch before."""
    found = monthly.groupBy("operating_airline_key").applyInPandas(lambda rows: stretches(rows, least), STRETCHES)
    return found.withColumn("change_ratio", F.nanvl("change_ratio", F.lit(None).cast("double")))


def traffic_level_shifts(spark: SparkSession, source_dir: str, least: int = 12) -> DataFrame:
    """Find the months in which an airline's traffic moved to a lasting new level."""
    return level_shifts(monthly_airline_pax(feeds.passengers(spark, source_dir)), least)
