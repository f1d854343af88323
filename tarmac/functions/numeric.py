"""Arithmetic and key expressions that never fail on a zero divisor or a non-finite value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; null when den is 0 or null."""
    d = _col(den).cast("double")
    return F.when(d != 0, _col(num).cast("double") / d)


def in_millions(c: Column | str) -> Column:
    """A count expressed in millions, as a double."""
    return _col(c).cast("double") / F.lit(1_000_000.0)


def round_half_away(c: Column | str) -> Column:
    """Round a double to the nearest long, halves away from zero."""
    return F.round(_col(c), 0).cast("long")


def null_non_finite(c: Column | str) -> Column:
    """Replace NaN and +/-infinity by null in a floating column."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def surrogate_key(tag: str, *cols: Column | str) -> Column:
    """Deterministic surrogate key: MD5 of a JSON array of a table tag and the member's values.

    The same member always gets the same key, so rebuilds, reruns and partitions agree, and nulls
    are encoded (unlike concat_ws), so different tuples never share a key.
    """
    parts = [F.lit(tag)] + [_col(c).cast("string") for c in cols]
    return F.md5(F.to_json(F.array(*parts)))
