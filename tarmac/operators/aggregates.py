"""Aggregate building blocks: sums with exclusions, ratios of sums and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.numeric import safe_divide

TRANSIT = "THRU / TRANSIT"


def sum_excluding(measure: Column, excluded: Column) -> Column:
    """Sum of `measure`, counting 0 where `excluded` is true (an all-excluded group gives 0, not null)."""
    return F.sum(F.when(excluded, F.lit(0)).otherwise(measure))


def share_of_total(df: DataFrame, measure: str, within: Sequence[str], out: str) -> DataFrame:
    """Add `out` = measure / sum(measure) over the partition `within`, null when that sum is 0."""
    w = Window.partitionBy(*within)
    return df.withColumn(out, safe_divide(F.col(measure), F.sum(measure).over(w)))


def value_counts(df: DataFrame, col: str, k: int | None = None, out: str = "row_count") -> DataFrame:
    """Rows per non-null value, largest first; the top k only when k is given."""
    counted = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))
    ordered = counted.orderBy(F.col(out).desc(), F.col(col))
    return ordered.limit(k) if k is not None else ordered
