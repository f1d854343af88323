"""How traffic moves over the years: slumps and recoveries, months still filling up, and what drives passengers per landing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import index_to_period, month_index, month_label, safe_divide
from tarmac.operators.quality import dedupe_by_id
from tarmac.plans.base import non_transit_pax
from tarmac.plans.conformed import passengers_per_landing_conformed
from tarmac.plans.models import regional_monthly
from tarmac.sources import feeds
from tarmac.sources.store import staged


def slump_and_recovery(monthly: DataFrame) -> DataFrame:
    """Per region, the deepest fall of its twelve-month traffic below an earlier peak, and when the peak was reached again.

    `monthly` has geo_region, year, month and passengers. A month without rows counts 0. Windows hold one
    region's months, whose number the calendar bounds.
    """
    rows = monthly.select("geo_region", month_index(F.col("year") * 100 + F.col("month")).alias("at"), F.col("passengers").cast("long").alias("n"))
    first, last = rows.agg(F.min("at"), F.max("at")).first()
    months = F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"))
    calendar = rows.select("geo_region").distinct().select("geo_region", F.explode(months).alias("at"), F.lit(0).cast("long").alias("n"))
    region = Window.partitionBy("geo_region")
    in_order = region.orderBy("at")
    sums = (rows.unionByName(calendar).groupBy("geo_region", "at").agg(F.sum("n").alias("n"))
            .withColumn("s", F.sum("n").over(in_order.rowsBetween(-11, 0))).where(F.col("at") >= F.lit(first) + 11)
            .withColumn("peak", F.max("s").over(in_order))
            .withColumn("slump", F.coalesce(1 - safe_divide("s", "peak"), F.lit(0.0))))
    trough = F.min_by(F.struct("at", "s", "peak", "slump"), F.struct(-F.col("slump"), "at"))
    found = sums.withColumn("t", trough.over(region)).groupBy("geo_region").agg(
        F.first("t").alias("t"), F.min(F.when(F.col("s") == F.col("t.peak"), F.col("at"))).alias("peak_at"),
        F.min(F.when((F.col("at") > F.col("t.at")) & (F.col("s") >= F.col("t.peak")), F.col("at"))).alias("recovered_at"))
    fell = lambda value, name: F.when(F.col("t.slump") > 0, value).alias(name)
    return found.select(
        "geo_region", "t.slump", fell(index_to_period("peak_at"), "peak_month"), fell(F.col("t.peak"), "peak_passengers"),
        fell(index_to_period("t.at"), "trough_month"), fell(F.col("t.s"), "trough_passengers"), fell(index_to_period("recovered_at"), "recovery_month"))


def traffic_slump_and_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's deepest slump in yearly traffic and the month in which the earlier peak was reached again."""
    return slump_and_recovery(staged(regional_monthly(feeds.passengers(spark, source_dir)), "regional_months"))


def nowcast(pax: DataFrame, as_of: dt.date, settled: int = 24) -> DataFrame:
    """Estimate the final passengers of the twelve months before `as_of`, the first day of a month.

    Late rows arrive for months. How complete a month of some age usually is follows from months that are at
    least `settled` months old: what they had reported at that age over what they had after `settled` months.
    Rows loaded from `as_of` on change only final_passengers.
    """
    now = as_of.year * 12 + as_of.month - 1
    loaded = F.to_utc_timestamp("data_loaded_at", F.current_timezone())
    delays = dedupe_by_id(pax).groupBy(
        month_index("activity_period").alias("at"), (F.year(loaded) * 12 + F.month(loaded) - 1).cast("long").alias("loaded_at")).agg(
        F.sum(non_transit_pax()).alias("n"))
    aged = delays.select((F.lit(now - 1) - F.col("at")).alias("own_age"), (F.col("loaded_at") - F.col("at")).alias("delay"), "n")
    old = F.col("own_age") >= settled
    ages = F.when(old, F.sequence(F.lit(0), F.lit(11))).when(F.col("own_age").between(0, 11), F.array(F.col("own_age").cast("int")))
    by_age = aged.select("*", F.explode(ages).alias("age"))
    total = lambda rule, name: F.coalesce(F.sum(F.when(rule, F.col("n"))), F.lit(0)).cast("long").alias(name)
    seen = F.col("delay") <= F.col("age")
    sums = by_age.groupBy("age").agg(total(~old & seen, "reported"), total(~old, "final"), total(old & seen, "part"), total(old & (F.col("delay") <= settled), "whole"))
    months = pax.sparkSession.range(12).select(F.col("id").alias("age"), index_to_period(F.lit(now - 1) - F.col("id")).alias("date_id"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    share = safe_divide("part", "whole")
    return months.join(sums, "age", "left").select(
        "date_id", month_label("date_id").alias("year_month"), "age", number("reported").alias("reported_passengers"), share.alias("completeness"),
        safe_divide(number("reported"), share).alias("estimated_passengers"), number("final").alias("final_passengers"))


def nowcast_incomplete_months(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Final passengers of the last twelve months, estimated from how earlier months filled up."""
    return nowcast(feeds.passengers(spark, source_dir), as_of)


def decompose_change(kpi: DataFrame) -> DataFrame:
    """Split each year's change in passengers per landing into airlines' own changes and shifts between airlines.

    The two effects of all airlines add up to the year's change. An airline absent from one of two years has
    no share there and the other year's ratio. Airline years without landings are left out.
    """
    number = lambda c: F.sum(F.coalesce(c, F.lit(0)))
    yearly = kpi.groupBy("year", "operating_airline_key").agg(number("passengers_excl_transit").alias("p"), number("landings").alias("l")).where("l <> 0")
    # each airline year takes part twice: as a year itself and as the year before the next
    sides = yearly.select("operating_airline_key", "p", "l", F.explode(F.array(
        F.struct("year", F.lit(True).alias("now")), F.struct((F.col("year") + 1).alias("year"), F.lit(False).alias("now")))).alias("side"))
    side = lambda now, c, name: F.sum(F.when(F.col("side.now") == now, F.col(c))).alias(name)
    pairs = sides.groupBy(F.col("side.year").alias("year"), "operating_airline_key").agg(
        side(True, "p", "p1"), side(True, "l", "l1"), side(False, "p", "p0"), side(False, "l", "l0"))
    year = Window.partitionBy("year")
    both = pairs.withColumns({f"all_{c}": F.sum(c).over(year) for c in ("p1", "l1", "p0", "l0")}).where("all_l1 is not null and all_l0 is not null")
    ratio = both.withColumns({
        "k1": safe_divide("all_p1", "all_l1"), "k0": safe_divide("all_p0", "all_l0"),
        "r1": F.coalesce(safe_divide("p1", "l1"), safe_divide("p0", "l0")), "r0": F.coalesce(safe_divide("p0", "l0"), safe_divide("p1", "l1")),
        "s1": F.coalesce(safe_divide("l1", "all_l1"), F.lit(0.0)), "s0": F.coalesce(safe_divide("l0", "all_l0"), F.lit(0.0))})
    return ratio.select("year", "operating_airline_key", F.col("s1").alias("landing_share"), F.expr("(r1 - r0) * (s1 + s0) / 2").alias("own_effect"),
                        F.expr("(s1 - s0) * (r1 + r0 - k1 - k0) / 2").alias("mix_effect"), F.expr("k1 - k0").alias("kpi_change"))


def kpi_change_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each year's change in passengers per landing by airline: its own change and its gain or loss of landings."""
    return decompose_change(passengers_per_landing_conformed(spark, source_dir))
