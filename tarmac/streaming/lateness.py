"""Lateness accounting: which rows a watermarked monthly stream would have counted on time.

A monthly window closes when the watermark passes the end of the month plus the allowed
lateness; rows loaded after that are late. They are reported apart, not dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import month_start, period_month, period_year, safe_divide
from tarmac.operators.quality import dedupe_by_id
from tarmac.plans import sqltext
from tarmac.sources import feeds


def late_arrival_split(pax: DataFrame, allowed_lateness_days: int = 90) -> DataFrame:
    """Monthly passengers split into rows loaded within the allowance after the month ends, and later."""
    once = dedupe_by_id(pax)
    next_month = F.add_months(month_start(period_year("activity_period"), period_month("activity_period")), 1)
    cutoff_micros = (F.unix_date(next_month).cast("long") + allowed_lateness_days) * F.lit(86_400_000_000)
    late = F.unix_micros("data_loaded_at") >= cutoff_micros
    count = F.coalesce(F.col("passenger_count"), F.lit(0))
    out = once.groupBy(F.col("activity_period").cast("long").alias("date_id")).agg(
        F.sum(F.when(~late, count).otherwise(0)).cast("long").alias("on_time_passengers"),
        F.sum(F.when(late, count).otherwise(0)).cast("long").alias("late_passengers"),
        F.count(F.when(late, 1)).cast("long").alias("late_rows"))
    return out.withColumn("late_share", safe_divide("late_passengers",
                                                    F.col("on_time_passengers") + F.col("late_passengers")))


def late_arrival_cutoff(spark: SparkSession, source_dir: str, allowed_lateness_days: int = 90) -> DataFrame:
    """Monthly passengers split into on-time and late rows for a lateness allowance (default 90 days)."""
    return late_arrival_split(feeds.passengers(spark, source_dir), allowed_lateness_days)


# Reference SQL (DuckDB)
LATE_ARRIVAL_CUTOFF_SQL = f"""WITH once AS (SELECT DISTINCT * FROM passenger_stats),
f AS (SELECT activity_period::BIGINT AS date_id, coalesce(passenger_count, 0) AS c,
             epoch_us(data_loaded_at) >= (date_diff('day', DATE '1970-01-01',
               make_date({sqltext.year('activity_period')}::INT, {sqltext.month('activity_period')}::INT, 1)
               + INTERVAL 1 MONTH) + 90) * 86400000000 AS late
      FROM once)
SELECT date_id, sum(CASE WHEN NOT late THEN c ELSE 0 END)::BIGINT AS on_time_passengers,
       sum(CASE WHEN late THEN c ELSE 0 END)::BIGINT AS late_passengers, count(*) FILTER (WHERE late)::BIGINT AS late_rows,
       {sqltext.div('sum(CASE WHEN late THEN c ELSE 0 END)', 'sum(c)')} AS late_share
FROM f GROUP BY date_id"""
