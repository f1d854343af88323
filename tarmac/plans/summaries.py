"""One small summary a month, and answers about any span of months from the summaries alone.

A summary holds counts and sketches that can be merged: distinct record ids (HyperLogLog), passenger counts by
rank (KLL) and the month's frequent airlines. Its size doesn't depend on how many rows the month has. A new
month adds a summary and leaves the others as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import period_year
from tarmac.plans.base import operating_key
from tarmac.sources import feeds
from tarmac.sources.store import SegmentedTable, new_run_dir

RECORDS_LG_K = 13  # relative standard error of about 1.2 %
COUNTS_K = 1024  # rank error of about 0.3 %
FREQUENT, DROPPED = 0.02, 0.0025  # share of a span's rows that makes an airline frequent; share of a month's below which it isn't kept


def month_summaries(passengers: DataFrame) -> DataFrame:
    """One summary for each month of the rows.

    An airline with under `DROPPED` of a month's rows is left out of it, which bounds the list by 400 entries and
    what an airline can lose in any span by the same share of that span's rows.
    """
    month = F.col("activity_period").cast("long").alias("date_id")
    sketches = passengers.groupBy(month).agg(
        F.count("passenger_count").alias("row_count"), F.hll_sketch_agg("record_id", RECORDS_LG_K).alias("records"),
        F.kll_sketch_agg_bigint("passenger_count", COUNTS_K).alias("counts"))
    raw = passengers.groupBy(month, "operating_airline_iata_code", "operating_airline").agg(F.count(F.lit(1)).alias("rows"))
    airlines = raw.groupBy("date_id", operating_key().alias("airline")).agg(F.sum("rows").alias("rows")).where("airline IS NOT NULL")
    keyed = airlines.groupBy("date_id").agg(F.sum("rows").alias("keyed_rows"))
    kept = airlines.join(keyed, "date_id").where(F.col("rows") >= DROPPED * F.col("keyed_rows")).groupBy("date_id", "keyed_rows").agg(
        F.sort_array(F.collect_list(F.struct("airline", "rows"))).alias("airlines"))
    return sketches.join(kept, "date_id", "left")


def save_summaries(table: SegmentedTable, passengers: DataFrame) -> None:
    """Save the summaries of all months in the rows, which must hold these months in full; other months stay untouched."""
    table.commit(month_summaries(passengers), None)


def span_answers(summaries: DataFrame) -> DataFrame:
    """Answers for every pair of years with rows, from January of the first to December of the second.

    Exact are row_count and which airlines can't be missing: all with at least `FREQUENT` of the span's rows are listed, none
    with less than three quarters of it. Quantiles are within 1 % in rank, the number of records within 5 %.
    """
    # months are merged to years first, so that a span merges as many sketches as it has years
    year = period_year("date_id").alias("year")
    years = summaries.groupBy(year).agg(F.sum("row_count").alias("row_count"), F.hll_union_agg("records").alias("records"),
                                        F.kll_merge_agg_bigint("counts").alias("counts"), F.sum("keyed_rows").alias("keyed_rows"))
    all_years = F.lit(sorted(r.year for r in years.select("year").collect())).cast("array<bigint>")

    def by_span(rows: DataFrame) -> DataFrame:
        def around(first: Column) -> Column:
            return F.transform(F.filter(all_years, lambda y: y >= F.col("year")), lambda last: F.struct(first.alias("from_year"), last.alias("to_year")))
        spans = F.flatten(F.transform(F.filter(all_years, lambda y: y <= F.col("year")), around))
        return rows.select("*", F.inline(spans)).drop("year")

    totals = by_span(years).groupBy("from_year", "to_year").agg(
        F.sum("row_count").alias("row_count"), F.hll_sketch_estimate(F.hll_union_agg("records")).alias("record_count"),
        F.kll_merge_agg_bigint("counts").alias("counts"), F.sum("keyed_rows").alias("keyed_rows"))
    airlines = summaries.select(year, F.inline("airlines")).groupBy("year", "airline").agg(F.sum("rows").alias("rows"))
    listed = by_span(airlines).groupBy("from_year", "to_year", "airline").agg(F.sum("rows").alias("rows"))
    frequent = listed.join(totals.select("from_year", "to_year", "keyed_rows"), ["from_year", "to_year"]).where(
        F.col("rows") >= (FREQUENT - DROPPED) * F.col("keyed_rows")).groupBy("from_year", "to_year").agg(F.sort_array(F.collect_list("airline")).alias("frequent_airlines"))
    quantile = lambda q: F.when(F.col("row_count") > 0, F.kll_sketch_get_quantile_bigint("counts", F.lit(q)))
    return totals.join(frequent, ["from_year", "to_year"], "left").select(
        "from_year", "to_year", "row_count", "record_count", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), quantile(0.99).alias("p99"),
        F.coalesce("frequent_airlines", F.array().cast("array<string>")).alias("frequent_airlines"))


def answer_spans_from_month_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save one summary for every month of the passenger feed and answer all spans of years from them."""
    table = SegmentedTable(spark, f"{new_run_dir(spark, 'summaries')}/months")
    save_summaries(table, feeds.passengers(spark, source_dir))
    return span_answers(table.read())
