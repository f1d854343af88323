"""Incremental refreshes driven by the load time of raw rows.

Both refreshes keep a watermark (the largest `data_loaded_at` already absorbed) committed with the
data, read only rows loaded after it, and rewrite only the months those rows touch. The result
equals a full rebuild over all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import conformed
from tarmac.plans.conformed import PASSENGER_ATTRS, kpi_from_sides, kpi_sides, passenger_grain
from tarmac.sources import feeds
from tarmac.sources.store import SegmentedTable, new_run_dir

FIRST_WATERMARK = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _micros(ts: dt.datetime) -> int:
    return int((ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1_000_000)


def loaded_after(df: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """Rows with data_loaded_at after the watermark, compared as instants (session time zone free)."""
    if watermark is None:
        return df
    return df.where(F.col("data_loaded_at") > F.timestamp_micros(F.lit(_micros(watermark))))


def loaded_until(df: DataFrame, watermark: dt.datetime) -> DataFrame:
    return df.where(F.col("data_loaded_at") <= F.timestamp_micros(F.lit(_micros(watermark))))


def _as_utc(ts) -> dt.datetime | None:
    """A collected timestamp (naive in the Python process's local time) as an aware UTC instant."""
    if ts is None:
        return None
    return ts.astimezone(dt.timezone.utc)


def _max_loaded(df: DataFrame) -> dt.datetime | None:
    micros = df.agg(F.max(F.unix_micros("data_loaded_at"))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def refresh_passenger_fact(table: SegmentedTable, pax: DataFrame, first_watermark: dt.datetime = FIRST_WATERMARK) -> None:
    """One refresh of the conformed passenger fact stored in `table`.

    The first run builds the fact from rows loaded up to `first_watermark`. Later runs sum the rows
    loaded after the committed watermark to the fact grain, add them to the stored groups of the
    months they touch (new groups are inserted) and commit those months with the new watermark.
    """
    mapping, watermark = table.state()
    if mapping is None:
        table.commit(passenger_grain(loaded_until(pax, first_watermark)), first_watermark)
        return
    watermark = _as_utc(watermark)
    new_rows = loaded_after(pax, watermark)
    high = _max_loaded(new_rows)
    if high is None:
        return
    delta = passenger_grain(new_rows)
    touched = delta.select("date_id").distinct()
    old = table.read(delta.schema).join(touched, "date_id", "left_semi")
    keys = ["date_id", *PASSENGER_ATTRS]
    merged = old.unionByName(delta).groupBy(*keys).agg(F.sum("passenger_count").cast("long").alias("passenger_count"))
    table.commit(merged, high)


def incremental_fact_refresh(spark: SparkSession, source_dir: str, first_watermark: dt.datetime = FIRST_WATERMARK,
                             root: str | None = None) -> DataFrame:
    """Build the stored fact up to the first watermark, refresh it with every later row, return it."""
    table = SegmentedTable(spark, root or f"{new_run_dir(spark, 'incremental')}/fact_passenger_conformed")
    pax = feeds.passengers(spark, source_dir)
    refresh_passenger_fact(table, pax, first_watermark)
    refresh_passenger_fact(table, pax, first_watermark)
    out = table.read(passenger_grain(pax).schema)
    return out.select("date_id", *PASSENGER_ATTRS, "passenger_count")


def refresh_kpi(table: SegmentedTable, pax: DataFrame, land: DataFrame,
                first_watermark: dt.datetime = FIRST_WATERMARK) -> None:
    """One refresh of the conformed passengers-per-landing KPI stored in `table`.

    Months with a row of either feed loaded after the watermark are recomputed from all of their
    rows and replace the stored months; other months stay as they are.
    """
    mapping, watermark = table.state()
    if mapping is None:
        p, lnd = kpi_sides(loaded_until(pax, first_watermark), loaded_until(land, first_watermark))
        table.commit(kpi_from_sides(p, lnd), first_watermark)
        return
    watermark = _as_utc(watermark)
    new_p, new_l = loaded_after(pax, watermark), loaded_after(land, watermark)
    touched = (new_p.select(F.col("activity_period").cast("long").alias("date_id"))
               .unionByName(new_l.select(F.col("activity_period").cast("long").alias("date_id"))).distinct())
    highs = [h for h in (_max_loaded(new_p), _max_loaded(new_l)) if h is not None]
    if not highs:
        return
    months = touched.withColumnRenamed("date_id", "activity_period")
    p, lnd = kpi_sides(pax.join(months, "activity_period", "left_semi"), land.join(months, "activity_period", "left_semi"))
    table.commit(kpi_from_sides(p, lnd), max(highs), months=touched)


def incremental_kpi_refresh(spark: SparkSession, source_dir: str, first_watermark: dt.datetime = FIRST_WATERMARK,
                            root: str | None = None) -> DataFrame:
    """Build the stored KPI up to the first watermark, refresh the touched months, return the KPI."""
    table = SegmentedTable(spark, root or f"{new_run_dir(spark, 'incremental')}/kpi_conformed")
    pax, land = feeds.passengers(spark, source_dir), feeds.landings(spark, source_dir)
    refresh_kpi(table, pax, land, first_watermark)
    refresh_kpi(table, pax, land, first_watermark)
    cols = ["year", "month", "date_id", "operating_airline_key", "geo_summary", "geo_region",
            "passengers_excl_transit", "landings", "passengers_per_landing"]
    return table.read(kpi_from_sides(*kpi_sides(pax, land)).schema).select(*cols)


# Reference SQL (DuckDB): an incremental refresh ends equal to the full build over all rows.
INCREMENTAL_FACT_REFRESH_SQL = conformed.FACT_PASSENGER_CONFORMED_SQL
INCREMENTAL_KPI_REFRESH_SQL = conformed.PASSENGERS_PER_LANDING_CONFORMED_SQL
