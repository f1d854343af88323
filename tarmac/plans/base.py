"""Conformed row-level views of the raw feeds shared by the analytics jobs.

Each raw row is counted once, with its text conformed (outer white space trimmed, upper-cased) and
its operating airline reduced to a business key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import airline_key, normalize, period_month, period_year
from tarmac.operators.aggregates import TRANSIT


def is_activity(code: str, col: str = "activity_type_code") -> Column:
    """True where the normalised activity equals `code` (false for null)."""
    return F.coalesce(normalize(col) == F.lit(code), F.lit(False))


def non_transit_pax(count_col: str = "passenger_count") -> Column:
    """Passenger count with null as 0, and 0 on through/transit lines."""
    return F.when(is_activity(TRANSIT), F.lit(0)).otherwise(F.coalesce(F.col(count_col), F.lit(0))).cast("long")


def operating_key() -> Column:
    return airline_key("operating_airline_iata_code", "operating_airline")


def published_key() -> Column:
    return airline_key("published_airline_iata_code", "published_airline")


def passenger_rows(pax: DataFrame, keep_null_key: bool = False) -> DataFrame:
    """Passenger lines summed on their raw period, operating carrier and activity: date_id, year,
    month, operating key, pax (non-transit passengers, null counts as 0) and rows (line count).

    Summing on raw values first means the key and activity rules run once per distinct raw
    combination, not once per line; consumers sum `pax` and `rows` further.
    """
    pre = pax.groupBy("activity_period", "operating_airline_iata_code", "operating_airline", "activity_type_code").agg(
        F.sum(F.coalesce(F.col("passenger_count"), F.lit(0))).alias("p"), F.count(F.lit(1)).alias("rows"))
    out = pre.select(
        F.col("activity_period").cast("long").alias("date_id"),
        period_year("activity_period").alias("year"),
        period_month("activity_period").alias("month"),
        operating_key().alias("operating_airline_key"),
        F.when(is_activity(TRANSIT), F.lit(0)).otherwise(F.col("p")).cast("long").alias("pax"),
        "rows",
    )
    return out if keep_null_key else out.where(F.col("operating_airline_key").isNotNull())


def monthly_airline_pax(pax: DataFrame) -> DataFrame:
    """Non-transit passengers per (date_id, operating airline key); keys with rows only."""
    return (passenger_rows(pax)
            .groupBy("date_id", "operating_airline_key")
            .agg(F.sum("pax").cast("long").alias("passengers_excl_transit")))
