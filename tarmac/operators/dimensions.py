"""Dimension builders: distinct members with deterministic surrogate keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import surrogate_key


def members_normalised_after(df: DataFrame, cols: Sequence[str], id_col: str, tag: str,
                             norm: Callable[[Column], Column]) -> DataFrame:
    """One member per distinct raw tuple, then each part normalised.

    Raw tuples are compared exactly (case and white space distinguish, null is a value), so
    spelling variants become separate members with equal normalised values. The key hashes the raw
    tuple, which keeps those members' ids distinct.
    """
    distinct = df.select(*cols).distinct()
    return distinct.select(
        surrogate_key(tag, *cols).alias(id_col),
        *[norm(F.col(c)).alias(c) for c in cols],
    )


def members_normalised_before(df: DataFrame, cols: Sequence[str], id_col: str, tag: str) -> DataFrame:
    """One member per distinct tuple of already-normalised values (nulls counted as a value)."""
    distinct = df.select(*cols).distinct()
    return distinct.select(surrogate_key(tag, *cols).alias(id_col), *cols)
