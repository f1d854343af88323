"""Slowly changing dimensions as snapshot transforms: a dimension and a change set in, the next
snapshot out. Nothing is updated in place; the caller saves the result as a new table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_START = dt.date(1900, 1, 1)
OPEN_END = dt.date(9999, 12, 31)


def last_change_per_key(changes: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """Per key, the value of the change that comes last in `order` (applying the changes one after
    another leaves exactly that value). Exact repeated change rows are counted once."""
    ordered = F.struct(*[F.col(c) for c in order])
    return (changes.where(F.col(key).isNotNull()).distinct()
            .groupBy(key).agg(F.max_by(F.col(value), ordered).alias("__new")))


def scd1_apply(dim: DataFrame, changes: DataFrame, key: str, column: str, new_value: str,
               order: Sequence[str]) -> DataFrame:
    """Type 1: overwrite `column` on every member whose `key` equals a change's key exactly.

    Ids and keys stay, unmatched changes insert nothing, and an update to null is applied (a
    coalesce would lose it).
    """
    last = last_change_per_key(changes, key, new_value, order).withColumnRenamed(key, "__k")
    joined = dim.join(last, dim[key] == last["__k"], "left")
    matched = last["__k"].isNotNull()
    return joined.select(*[F.when(matched, F.col("__new")).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
                           for c in dim.columns])


def scd2_init(dim: DataFrame, id_col: str, sk_col: str, start: dt.date = OPEN_START, end: dt.date = OPEN_END) -> DataFrame:
    """Type 2 start: one open, current version per member."""
    return dim.select(F.md5(F.to_json(F.array(F.lit(sk_col), F.col(id_col), F.lit(None).cast("string")))).alias(sk_col),
                      *dim.columns,
                      F.lit(start).alias("effective_start_date"), F.lit(end).alias("effective_end_date"),
                      F.lit(True).alias("is_current"))


def scd2_apply(history: DataFrame, changes: DataFrame, id_col: str, sk_col: str, column: str,
               order: Sequence[str] = ("effective_date",), end: dt.date = OPEN_END) -> DataFrame:
    """Type 2: each change (member id, new value, effective_date) opens a new version of its member
    from its date and closes the version before it there; the last version stays open and current.

    Versions are chained per member by a window over that member's versions only, so work is
    spread by member and a change touches nothing but its own member's rows. A member's intervals
    [start, end) chain without gaps or overlap. Changes are ordered by `order` within a member.
    """
    change_order = F.struct(*[F.col(c) for c in order])
    existing = history.select(*history.columns, F.lit(0).alias("__new"),
                              F.lit(None).cast(changes.select(change_order.alias("o")).schema[0].dataType).alias("__o"))
    keep = [c for c in history.columns if c not in (sk_col, column, "effective_start_date", "effective_end_date", "is_current")]
    attrs = history.select(id_col, *[c for c in keep if c != id_col]).dropDuplicates([id_col])
    new = (changes.join(attrs, id_col, "inner")
           .select(F.md5(F.to_json(F.array(F.lit(sk_col), F.col(id_col),
                                           F.concat_ws("|", *[F.col(c).cast("string") for c in order])))).alias(sk_col),
                   *[F.col(c) for c in keep],
                   F.col("new_value").alias(column),
                   F.col("effective_date").alias("effective_start_date"),
                   F.lit(None).cast("date").alias("effective_end_date"),
                   F.lit(None).cast("boolean").alias("is_current"),
                   F.lit(1).alias("__new"), change_order.alias("__o")))
    versions = existing.unionByName(new)
    w = Window.partitionBy(id_col).orderBy("effective_start_date", "__new", "__o", "effective_end_date")
    nxt = F.lead("effective_start_date").over(w)
    any_new = F.max("__new").over(Window.partitionBy(id_col))
    out = versions.select(
        *[c for c in history.columns if c not in ("effective_end_date", "is_current")],
        F.when(any_new == 0, F.col("effective_end_date")).otherwise(F.coalesce(nxt, F.lit(end))).alias("effective_end_date"),
        F.when(any_new == 0, F.col("is_current")).otherwise(nxt.isNull()).alias("is_current"),
    )
    return out.select(*history.columns)


def scd3_apply(dim: DataFrame, changes: DataFrame, id_col: str, current: str, previous: str,
               order: Sequence[str]) -> DataFrame:
    """Type 3: per matched member, the last change becomes current and the one before it (or the
    member's value before any change) becomes previous, as applying the changes in turn would."""
    w = Window.partitionBy(id_col).orderBy(*[F.col(c).desc() for c in order])
    ranked = changes.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= 2)
    last_two = ranked.groupBy(id_col).agg(
        F.max(F.when(F.col("__rn") == 1, F.struct(F.col("new_value").alias("v")))).alias("__c1"),
        F.max(F.when(F.col("__rn") == 2, F.struct(F.col("new_value").alias("v")))).alias("__c2"))
    joined = dim.join(last_two, id_col, "left")
    hit = F.col("__c1").isNotNull()
    cols = []
    for c in dim.columns:
        if c == current:
            cols.append(F.when(hit, F.col("__c1.v")).otherwise(F.col(current)).alias(c))
        elif c == previous:
            cols.append(F.when(F.col("__c2").isNotNull(), F.col("__c2.v"))
                        .when(hit, F.col(current)).otherwise(F.col(previous)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(cols)


def in_effect(ts: Column, start: str = "effective_start_date", end: str = "effective_end_date") -> Column:
    """True where a version's [start, end) interval holds `ts`."""
    return (F.col(start) <= ts) & (ts < F.col(end))
