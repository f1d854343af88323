"""Looking up the version in effect at each row's time, without joining rows to intervals.

Rows and versions are merged into one stream in the order of time, in which each row takes the version last
seen. A busy member's stream is cut into ranges of time that hold about equally many rows; a version enters every
range in which it is in effect. So work grows with rows and versions alone, and no member is one task's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _moment(column: str) -> Column:
    return F.unix_micros(F.col(column).cast("timestamp"))


def as_of(rows: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str, until: str | None = None, ranges: int = 16) -> DataFrame:
    """`rows` with `version`: of those with equal `keys`, the last that began at or before `at`, as a struct of its other columns.

    It is null where none had begun, or where the last had ended (`until`, not included) by then. Null keys equal each other. Of
    versions that begin together, the one that ends last counts. Rows without a time have no version.
    """
    shares = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(rows.agg(F.percentile_approx(_moment(at), shares, 1000)).first()[0] or [])) if ranges > 1 else []
    part = lambda moment: F.size(F.filter(F.lit(cuts).cast("array<bigint>"), lambda c: c <= moment))
    ends = _moment(until) if until else F.lit(None).cast("long")
    value = F.struct(*(c for c in versions.columns if c not in keys))
    known = versions.select(*keys, _moment(since).alias("__at"), ends.alias("__until"), value.alias("__version")).where("__at IS NOT NULL")
    order = [F.col("__at"), F.col("__until").asc_nulls_last()]
    following = F.lead("__at").over(Window.partitionBy(*keys).orderBy(*order))
    last = F.when(following.isNotNull(), part(following)).otherwise(len(cuts))
    entered = known.withColumn("__last", last).select(*keys, "__at", "__until", "__version", F.explode(F.sequence(part(F.col("__at")), "__last")).alias("__part"))
    asked = rows.select(*keys, _moment(at).alias("__at"), part(_moment(at)).alias("__part"), F.struct(*rows.columns).alias("__row"))
    merged = entered.unionByName(asked, allowMissingColumns=True)
    # versions come before the rows of the same moment
    stream = Window.partitionBy(*keys, "__part").orderBy("__at", F.col("__row").isNotNull(), F.col("__until").asc_nulls_last())
    seen = F.last(F.when(F.col("__version").isNotNull(), F.struct("__version", "__until")), ignorenulls=True).over(stream.rowsBetween(Window.unboundedPreceding, 0))
    found = merged.withColumn("__seen", seen).where(F.col("__row").isNotNull())
    holds = F.col("__at").isNotNull() & (F.col("__seen.__until").isNull() | (F.col("__at") < F.col("__seen.__until")))
    return found.select("__row.*", F.when(holds, F.col("__seen.__version")).alias("version"))
