"""Traffic analytics over the raw feeds, each raw row counted once.

Rankings, growth, running and rolling totals, shares, concentration, seasonality, anomalies and
simple models. Every job aggregates to a small monthly or yearly grain first (partial aggregation
happens before the shuffle), and windows only ever partition that aggregated grain, so a carrier
holding a large part of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import (
    index_to_period,
    month_index,
    normalize,
    period_month,
    period_year,
    round_half_away,
    safe_divide,
)
from tarmac.operators.aggregates import TRANSIT, share_of_total
from tarmac.plans import sqltext
from tarmac.plans.base import (
    is_activity,
    monthly_airline_pax,
    non_transit_pax,
    operating_key,
    passenger_rows,
    published_key,
)
from tarmac.sources import feeds


def _body_bucket_of_raw() -> F.Column:
    b = normalize("aircraft_body_type")
    return F.when(b.isin("WIDE-BODY", "NARROW-BODY"), b).otherwise(F.lit("OTHER"))


# ------------------------------------------------------------ rankings and growth

def airline_monthly_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank operating airlines within each month by non-transit passengers (ties share a rank)."""
    monthly = monthly_airline_pax(feeds.passengers(spark, source_dir))
    w = Window.partitionBy("date_id").orderBy(F.col("passengers_excl_transit").desc())
    return monthly.withColumn("rank_in_month", F.rank().over(w).cast("long"))


def airline_mom_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month growth per airline against the calendar month just before (gaps not bridged)."""
    monthly = monthly_airline_pax(feeds.passengers(spark, source_dir)).withColumn("m", month_index("date_id"))
    w = Window.partitionBy("operating_airline_key").orderBy("m")
    prev_m = F.lag("m").over(w)
    prev_v = F.lag("passengers_excl_transit").over(w)
    out = monthly.withColumn("prev_month_pax", F.when(prev_m == F.col("m") - 1, prev_v).cast("long"))
    return out.select(
        "date_id", "operating_airline_key", "passengers_excl_transit", "prev_month_pax",
        safe_divide(F.col("passengers_excl_transit") - F.col("prev_month_pax"),
                    F.col("prev_month_pax")).alias("mom_growth"),
    )


def ytd_cumulative_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date running total of non-transit passengers per airline and month."""
    monthly = monthly_airline_pax(feeds.passengers(spark, source_dir)).withColumn("year", period_year("date_id"))
    w = (Window.partitionBy("operating_airline_key", "year").orderBy("date_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("year", "date_id", "operating_airline_key", "passengers_excl_transit",
                          F.sum("passengers_excl_transit").over(w).cast("long").alias("ytd_passengers"))


def rolling_12m_passengers_per_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing twelve-month passengers and landings per airline, and their ratio."""
    pax = monthly_airline_pax(feeds.passengers(spark, source_dir))
    land = (feeds.landings(spark, source_dir)
            .select(F.col("activity_period").cast("long").alias("date_id"),
                    operating_key().alias("operating_airline_key"),
                    F.coalesce(F.col("landing_count"), F.lit(0)).alias("landing_count"))
            .where(F.col("operating_airline_key").isNotNull())
            .groupBy("date_id", "operating_airline_key")
            .agg(F.sum("landing_count").cast("long").alias("landings")))
    both = pax.join(land, ["date_id", "operating_airline_key"], "full_outer").withColumn("m", month_index("date_id"))
    w = Window.partitionBy("operating_airline_key").orderBy("m").rangeBetween(-11, 0)
    out = both.select(
        "date_id", "operating_airline_key",
        F.coalesce(F.sum("passengers_excl_transit").over(w), F.lit(0)).cast("long").alias("pax_12m"),
        F.coalesce(F.sum("landings").over(w), F.lit(0)).cast("long").alias("landings_12m"),
    )
    return out.withColumn("passengers_per_landing_12m", safe_divide("pax_12m", "landings_12m"))


def monthly_passenger_anomalies(spark: SparkSession, source_dir: str, z_limit: float = 3.0,
                                trailing_months: int = 12) -> DataFrame:
    """Airline months more than `z_limit` population standard deviations from the trailing months.

    Each airline's series is made dense from its first month (missing months count 0) by joining
    its observed months onto a generated calendar; the series is bounded by the calendar span, not
    by the number of raw rows.
    """
    monthly = monthly_airline_pax(feeds.passengers(spark, source_dir)).withColumn("m", month_index("date_id"))
    spans = monthly.groupBy("operating_airline_key").agg(F.min("m").alias("first_m"), F.max("m").alias("last_m"))
    calendar = spans.select("operating_airline_key", "first_m",
                            F.explode(F.sequence("first_m", "last_m")).alias("m"))
    dense = (calendar.join(monthly, ["operating_airline_key", "m"], "left")
             .withColumn("observed", F.col("passengers_excl_transit").isNotNull())
             .withColumn("x", F.coalesce(F.col("passengers_excl_transit"), F.lit(0)).cast("double")))
    w = Window.partitionBy("operating_airline_key").orderBy("m").rowsBetween(-trailing_months, -1)
    stats = dense.select(
        "operating_airline_key", "m", "first_m", "observed", "passengers_excl_transit",
        F.avg("x").over(w).alias("trailing_mean"),
        F.stddev_pop("x").over(w).alias("trailing_sd"),
    )
    cand = stats.where(F.col("observed") & (F.col("m") >= F.col("first_m") + trailing_months))
    scored = cand.withColumn("z_score", F.when(F.col("trailing_sd") != 0,
                                               (F.col("passengers_excl_transit") - F.col("trailing_mean"))
                                               / F.col("trailing_sd")))
    return scored.where(F.abs("z_score") > z_limit).select(
        index_to_period("m").alias("date_id"), "operating_airline_key",
        F.col("passengers_excl_transit").cast("long").alias("passengers_excl_transit"),
        "trailing_mean", "trailing_sd", "z_score")


# ------------------------------------------------------------ shares and mixes

def passenger_rollup_year_region_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-transit passengers by (year, region, airline) with subtotals by (year, region), year and total."""
    pax = feeds.passengers(spark, source_dir)
    rows = pax.select(period_year("activity_period").alias("year"),
                      normalize("geo_region").alias("geo_region"),
                      operating_key().alias("operating_airline_key"),
                      non_transit_pax().alias("pax")).where(F.col("operating_airline_key").isNotNull())
    rolled = rows.rollup("year", "geo_region", "operating_airline_key").agg(
        F.sum("pax").cast("long").alias("passengers_excl_transit"),
        (3 - F.grouping("year") - F.grouping("geo_region") - F.grouping("operating_airline_key"))
        .cast("long").alias("grouping_level"),
    )
    return rolled.select("grouping_level", "year", "geo_region", "operating_airline_key", "passengers_excl_transit")


def terminal_share_of_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each terminal and boarding area's share of the month's non-transit passengers."""
    pax = feeds.passengers(spark, source_dir)
    sums = (pax.groupBy(F.col("activity_period").cast("long").alias("date_id"),
                        normalize("terminal").alias("terminal"),
                        normalize("boarding_area").alias("boarding_area"))
            .agg(F.sum(non_transit_pax()).cast("long").alias("passengers_excl_transit")))
    return share_of_total(sums, "passengers_excl_transit", ["date_id"], "share_of_month")


def terminal_area_peak_months(spark: SparkSession, source_dir: str, top: int = 3) -> DataFrame:
    """The `top` busiest months of each terminal and boarding area (ties may add rows)."""
    pax = feeds.passengers(spark, source_dir)
    sums = (pax.groupBy(normalize("terminal").alias("terminal"),
                        normalize("boarding_area").alias("boarding_area"),
                        F.col("activity_period").cast("long").alias("date_id"))
            .agg(F.sum(non_transit_pax()).cast("long").alias("passengers_excl_transit"))
            .where(F.col("terminal").isNotNull()))
    w = Window.partitionBy("terminal", "boarding_area").orderBy(F.col("passengers_excl_transit").desc())
    ranked = sums.withColumn("peak_rank", F.rank().over(w).cast("long"))
    return ranked.where(F.col("peak_rank") <= top)


def transit_share_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each airline's yearly passengers that are through or transit passengers."""
    pax = feeds.passengers(spark, source_dir)
    count = F.coalesce(F.col("passenger_count"), F.lit(0))
    rows = pax.select(period_year("activity_period").alias("year"), operating_key().alias("operating_airline_key"),
                      F.when(is_activity(TRANSIT), count).otherwise(F.lit(0)).alias("t"),
                      count.alias("a")).where(F.col("operating_airline_key").isNotNull())
    out = rows.groupBy("year", "operating_airline_key").agg(
        F.sum("t").cast("long").alias("transit_passengers"), F.sum("a").cast("long").alias("all_passengers"))
    return out.withColumn("transit_share", safe_divide("transit_passengers", "all_passengers"))


def codeshare_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly non-transit passengers flown by one airline but published under another."""
    pax = feeds.passengers(spark, source_dir)
    rows = pax.select(period_year("activity_period").alias("year"),
                      operating_key().alias("operating_airline_key"),
                      published_key().alias("published_airline_key"),
                      non_transit_pax().alias("pax")).where(F.col("operating_airline_key").isNotNull())
    by_pair = rows.groupBy("year", "published_airline_key", "operating_airline_key").agg(
        F.sum("pax").cast("long").alias("passengers_excl_transit"))
    # Operator totals come from the same pair sums, so the raw feed is scanned once.
    w = Window.partitionBy("year", "operating_airline_key")
    with_total = by_pair.withColumn("operator_total", F.sum("passengers_excl_transit").over(w))
    shared = with_total.where(F.col("published_airline_key").isNotNull()
                              & (F.col("published_airline_key") != F.col("operating_airline_key")))
    return shared.select("year", "published_airline_key", "operating_airline_key", "passengers_excl_transit",
                         safe_divide("passengers_excl_transit", "operator_total").alias("share_of_operator"))


def low_fare_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly share of non-transit passengers on low-fare lines."""
    pax = feeds.passengers(spark, source_dir)
    low = F.coalesce(normalize("price_category_code") == F.lit("LOW FARE"), F.lit(False))
    out = pax.groupBy(period_year("activity_period").alias("year")).agg(
        F.sum(F.when(low, non_transit_pax()).otherwise(F.lit(0))).cast("long").alias("low_fare_passengers"),
        F.sum(non_transit_pax()).cast("long").alias("total_passengers"))
    return out.withColumn("low_fare_share", safe_divide("low_fare_passengers", "total_passengers"))


def enplaned_deplaned_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly enplaned and deplaned passengers per airline and their difference."""
    pax = feeds.passengers(spark, source_dir)
    count = F.coalesce(F.col("passenger_count"), F.lit(0))
    rows = pax.select(F.col("activity_period").cast("long").alias("date_id"),
                      operating_key().alias("operating_airline_key"),
                      F.when(is_activity("ENPLANED"), count).otherwise(F.lit(0)).alias("e"),
                      F.when(is_activity("DEPLANED"), count).otherwise(F.lit(0)).alias("d"),
                      ).where(F.col("operating_airline_key").isNotNull())
    out = rows.groupBy("date_id", "operating_airline_key").agg(
        F.sum("e").cast("long").alias("enplaned"), F.sum("d").cast("long").alias("deplaned"))
    return out.withColumn("net_enplaned", F.col("enplaned") - F.col("deplaned"))


def airline_share_of_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each airline's share of a region's yearly non-transit passengers."""
    pax = feeds.passengers(spark, source_dir)
    rows = pax.select(period_year("activity_period").alias("year"), normalize("geo_region").alias("geo_region"),
                      operating_key().alias("operating_airline_key"), non_transit_pax().alias("pax")
                      ).where(F.col("operating_airline_key").isNotNull())
    sums = rows.groupBy("year", "geo_region", "operating_airline_key").agg(
        F.sum("pax").cast("long").alias("passengers_excl_transit"))
    return share_of_total(sums, "passengers_excl_transit", ["year", "geo_region"], "share_of_region")


def airline_market_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly concentration: active airlines, Herfindahl-Hirschman index and the leader's share."""
    pax = feeds.passengers(spark, source_dir)
    yearly = (passenger_rows(pax).groupBy("year", "operating_airline_key")
              .agg(F.sum("pax").cast("long").alias("p")))
    totals = yearly.groupBy("year").agg(
        F.sum("p").cast("long").alias("total_passengers"),
        F.count(F.when(F.col("p") > 0, 1)).cast("long").alias("airlines"),
        F.sum(F.col("p").cast("double") * F.col("p").cast("double")).alias("sum_sq"),
        # largest sum first, then the smallest key by code point
        F.min_by("operating_airline_key", F.struct((-F.col("p")).alias("neg"), F.col("operating_airline_key")))
        .alias("top_airline_key"),
        F.max("p").alias("top_p"),
    )
    tot = F.col("total_passengers").cast("double")
    return totals.select(
        "year", "total_passengers", "airlines",
        F.when(tot != 0, F.col("sum_sq") / (tot * tot)).alias("hhi"),
        "top_airline_key",
        safe_divide("top_p", "total_passengers").alias("top_share"),
    )


def seasonality_index_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average monthly passengers per (region, calendar month) relative to the region's average month."""
    pax = feeds.passengers(spark, source_dir)
    sums = pax.groupBy(period_year("activity_period").alias("year"), period_month("activity_period").alias("month"),
                       normalize("geo_region").alias("geo_region")).agg(F.sum(non_transit_pax()).alias("s"))
    avg = sums.groupBy("geo_region", "month").agg(F.avg("s").alias("avg_monthly_passengers"))
    w = Window.partitionBy("geo_region")
    return avg.withColumn("seasonality_index",
                          safe_divide("avg_monthly_passengers", F.avg("avg_monthly_passengers").over(w)))


def airline_service_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last reported month per airline, active months and months missing in between."""
    def periods(df: DataFrame) -> DataFrame:
        return df.select(operating_key().alias("operating_airline_key"),
                         F.col("activity_period").cast("long").alias("p"))

    both = (periods(feeds.passengers(spark, source_dir)).unionByName(periods(feeds.landings(spark, source_dir)))
            .where(F.col("operating_airline_key").isNotNull()).distinct())
    out = both.groupBy("operating_airline_key").agg(
        F.min("p").alias("first_period"), F.max("p").alias("last_period"),
        F.count(F.lit(1)).cast("long").alias("active_months"))
    span = (month_index("last_period") - month_index("first_period") + 1).cast("long")
    return out.withColumn("span_months", span).withColumn("gap_months", F.col("span_months") - F.col("active_months"))


def month_coverage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar month of the span with each feed's row count and a coverage status."""
    pcount = (feeds.passengers(spark, source_dir).groupBy(F.col("activity_period").cast("long").alias("date_id"))
              .agg(F.count(F.lit(1)).alias("passenger_rows")))
    lcount = (feeds.landings(spark, source_dir).groupBy(F.col("activity_period").cast("long").alias("date_id"))
              .agg(F.count(F.lit(1)).alias("landing_rows")))
    counts = pcount.join(lcount, "date_id", "full_outer")
    bounds = counts.agg(F.min(month_index("date_id")).alias("lo"), F.max(month_index("date_id")).alias("hi"))
    calendar = (bounds.select(F.explode(F.sequence("lo", "hi")).alias("m"))
                .select(index_to_period("m").alias("date_id")))
    out = calendar.join(counts, "date_id", "left").select(
        "date_id",
        F.coalesce("passenger_rows", F.lit(0)).cast("long").alias("passenger_rows"),
        F.coalesce("landing_rows", F.lit(0)).cast("long").alias("landing_rows"))
    p, lnd = F.col("passenger_rows") > 0, F.col("landing_rows") > 0
    return out.withColumn("status", F.when(p & lnd, "complete").when(lnd, "passengers_missing")
                          .when(p, "landings_missing").otherwise("both_missing"))


# ------------------------------------------------------------ landings

def landed_weight_per_landing_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly landings, landed weight and weight per landing by aircraft manufacturer and model."""
    land = feeds.landings(spark, source_dir)
    both = F.col("landing_count").isNotNull() & F.col("total_landed_weight").isNotNull()
    out = land.groupBy(period_year("activity_period").alias("year"),
                       normalize("aircraft_manufacturer").alias("aircraft_manufacturer"),
                       normalize("aircraft_model").alias("aircraft_model")).agg(
        F.sum("landing_count").cast("long").alias("landings"),
        F.sum("total_landed_weight").cast("long").alias("landed_weight"),
        F.sum(F.when(both, F.col("total_landed_weight"))).alias("w"),
        F.sum(F.when(both, F.col("landing_count"))).alias("c"))
    return out.select("year", "aircraft_manufacturer", "aircraft_model", "landings", "landed_weight",
                      safe_divide("w", "c").alias("weight_per_landing"))


def airline_fleet_mix_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each airline's yearly landings split into wide-body, narrow-body and other, with shares."""
    land = feeds.landings(spark, source_dir)
    rows = land.select(period_year("activity_period").alias("year"), operating_key().alias("operating_airline_key"),
                       _body_bucket_of_raw().alias("body_bucket"),
                       F.coalesce(F.col("landing_count"), F.lit(0)).alias("c")
                       ).where(F.col("operating_airline_key").isNotNull())
    sums = rows.groupBy("year", "operating_airline_key", "body_bucket").agg(F.sum("c").cast("long").alias("landings"))
    return share_of_total(sums, "landings", ["year", "operating_airline_key"], "share_of_airline")


def impute_missing_landed_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill missing landed weights from the weight per landing of the same manufacturer and model."""
    land = feeds.landings(spark, source_dir).select(
        "record_id", "landing_count", "total_landed_weight",
        normalize("aircraft_manufacturer").alias("mf"), normalize("aircraft_model").alias("md"))
    usable = F.col("landing_count").isNotNull() & F.col("total_landed_weight").isNotNull() & (F.col("landing_count") > 0)
    rates = (land.where(usable).groupBy("mf", "md")
             .agg(F.sum("total_landed_weight").alias("w"), F.sum("landing_count").alias("c"))
             .select(F.col("mf").alias("r_mf"), F.col("md").alias("r_md"), (F.col("w") / F.col("c")).alias("rate")))
    missing = land.where(F.col("total_landed_weight").isNull())
    cond = missing["mf"].eqNullSafe(rates["r_mf"]) & missing["md"].eqNullSafe(rates["r_md"])
    out = missing.join(rates, cond, "left")
    return out.select("record_id", "landing_count",
                      round_half_away(F.col("landing_count") * F.col("rate")).alias("imputed_weight"))


def landings_from_passengers_regression(spark: SparkSession, source_dir: str, min_points: int = 3) -> DataFrame:
    """Per airline, a least-squares line predicting monthly landings from monthly non-transit passengers."""
    x = monthly_airline_pax(feeds.passengers(spark, source_dir))
    y = (feeds.landings(spark, source_dir)
         .select(F.col("activity_period").cast("long").alias("date_id"), operating_key().alias("operating_airline_key"),
                 F.coalesce(F.col("landing_count"), F.lit(0)).alias("c"))
         .where(F.col("operating_airline_key").isNotNull())
         .groupBy("date_id", "operating_airline_key").agg(F.sum("c").alias("landings")))
    pts = x.join(y, ["date_id", "operating_airline_key"], "inner").select(
        "operating_airline_key", F.col("passengers_excl_transit").cast("double").alias("x"),
        F.col("landings").cast("double").alias("y"))
    fit = pts.groupBy("operating_airline_key").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    fit = fit.where((F.col("n") >= min_points) & (F.col("vx") > 0))
    slope = F.col("cxy") / F.col("vx")
    return fit.select(
        "operating_airline_key", "n", slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(F.col("vy") > 0, (F.col("cxy") * F.col("cxy")) / (F.col("vx") * F.col("vy"))).alias("r_squared"))


# ------------------------------------------------------------ approximate answers

def approx_distinct_airlines_per_month(spark: SparkSession, source_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct operating airlines per month and region."""
    pax = feeds.passengers(spark, source_dir)
    return pax.groupBy(F.col("activity_period").cast("long").alias("date_id"),
                       normalize("geo_region").alias("geo_region")).agg(
        F.approx_count_distinct(operating_key(), rsd).cast("long").alias("approx_airlines"))


def approx_passenger_count_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line passenger counts per airline.

    `percentile_approx` keeps a bounded-size quantile summary per group and merges summaries
    across partitions; its rank error is at most n / accuracy.
    """
    pax = feeds.passengers(spark, source_dir).select(operating_key().alias("operating_airline_key"), "passenger_count")
    rows = pax.where(F.col("operating_airline_key").isNotNull() & F.col("passenger_count").isNotNull())
    q = F.percentile_approx("passenger_count", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("operating_airline_key").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
    return out.select("operating_airline_key", "n", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))


def approx_heavy_hitter_airlines(spark: SparkSession, source_dir: str, support: float = 0.02) -> DataFrame:
    """Per year, the airlines reporting at least `support` of the year's passenger lines.

    Line counts per (year, airline) are combined map-side before the shuffle, so the shuffled state
    is one small counter per group; exact counts satisfy the stated error bound.
    """
    rows = passenger_rows(feeds.passengers(spark, source_dir))
    counts = rows.groupBy("year", "operating_airline_key").agg(F.sum("rows").cast("long").alias("estimated_rows"))
    w = Window.partitionBy("year")
    return (counts.withColumn("r", F.sum("estimated_rows").over(w))
            .where(F.col("estimated_rows") >= F.lit(support) * F.col("r"))
            .select("year", "operating_airline_key", "estimated_rows"))


# ------------------------------------------------------------ reference SQL (DuckDB)

_N = sqltext.n
_KEY = sqltext.key("operating_airline_iata_code", "operating_airline")
_PKEY = sqltext.key("published_airline_iata_code", "published_airline")
_PAX = sqltext.pax()
_BASE = f"""base AS (SELECT activity_period::BIGINT AS date_id, {sqltext.year('activity_period')} AS year,
                    {sqltext.month('activity_period')} AS month, {_KEY} AS k, {_N('geo_region')} AS geo_region,
                    {_PAX} AS pax FROM passenger_stats),
monthly AS (SELECT date_id, k AS operating_airline_key, sum(pax)::BIGINT AS passengers_excl_transit
            FROM base WHERE k IS NOT NULL GROUP BY date_id, k)"""

AIRLINE_MONTHLY_RANK_SQL = f"""WITH {_BASE}
SELECT *, rank() OVER (PARTITION BY date_id ORDER BY passengers_excl_transit DESC)::BIGINT AS rank_in_month FROM monthly"""

AIRLINE_MOM_GROWTH_SQL = f"""WITH {_BASE}
SELECT m.date_id, m.operating_airline_key, m.passengers_excl_transit, p.passengers_excl_transit AS prev_month_pax,
       {sqltext.div('m.passengers_excl_transit - p.passengers_excl_transit', 'p.passengers_excl_transit')} AS mom_growth
FROM monthly m LEFT JOIN monthly p ON p.operating_airline_key = m.operating_airline_key
 AND {sqltext.month_index('p.date_id')} = {sqltext.month_index('m.date_id')} - 1"""

YTD_CUMULATIVE_PASSENGERS_SQL = f"""WITH {_BASE}
SELECT (date_id // 100)::BIGINT AS year, date_id, operating_airline_key, passengers_excl_transit,
       sum(passengers_excl_transit) OVER (PARTITION BY operating_airline_key, date_id // 100 ORDER BY date_id)::BIGINT
         AS ytd_passengers
FROM monthly"""

ROLLING_12M_PASSENGERS_PER_LANDING_SQL = f"""WITH {_BASE},
lm AS (SELECT activity_period::BIGINT AS date_id, {_KEY} AS k, coalesce(landing_count, 0) AS c FROM landing_stats),
land AS (SELECT date_id, k AS operating_airline_key, sum(c)::BIGINT AS landings FROM lm WHERE k IS NOT NULL GROUP BY ALL),
keys AS (SELECT date_id, operating_airline_key FROM monthly UNION SELECT date_id, operating_airline_key FROM land),
win AS (
  SELECT k.date_id, k.operating_airline_key,
         coalesce((SELECT sum(passengers_excl_transit) FROM monthly m WHERE m.operating_airline_key = k.operating_airline_key
                   AND {sqltext.month_index('m.date_id')} BETWEEN {sqltext.month_index('k.date_id')} - 11
                   AND {sqltext.month_index('k.date_id')}), 0)::BIGINT AS pax_12m,
         coalesce((SELECT sum(landings) FROM land l WHERE l.operating_airline_key = k.operating_airline_key
                   AND {sqltext.month_index('l.date_id')} BETWEEN {sqltext.month_index('k.date_id')} - 11
                   AND {sqltext.month_index('k.date_id')}), 0)::BIGINT AS landings_12m
  FROM keys k)
SELECT *, {sqltext.div('pax_12m', 'landings_12m')} AS passengers_per_landing_12m FROM win"""

PASSENGER_ROLLUP_YEAR_REGION_AIRLINE_SQL = f"""WITH {_BASE},
b AS (SELECT year, geo_region, k AS operating_airline_key, pax FROM base WHERE k IS NOT NULL)
SELECT (3 - grouping(year) - grouping(geo_region) - grouping(operating_airline_key))::BIGINT AS grouping_level,
       year, geo_region, operating_airline_key, sum(pax)::BIGINT AS passengers_excl_transit
FROM b GROUP BY ROLLUP (year, geo_region, operating_airline_key)"""

TERMINAL_SHARE_OF_MONTH_SQL = f"""WITH s AS (
  SELECT activity_period::BIGINT AS date_id, {_N('terminal')} AS terminal, {_N('boarding_area')} AS boarding_area,
         sum({_PAX})::BIGINT AS passengers_excl_transit FROM passenger_stats GROUP BY ALL)
SELECT *, {sqltext.div('passengers_excl_transit', 'sum(passengers_excl_transit) OVER (PARTITION BY date_id)')}
         AS share_of_month FROM s"""

TERMINAL_AREA_PEAK_MONTHS_SQL = f"""WITH s AS (
  SELECT {_N('terminal')} AS terminal, {_N('boarding_area')} AS boarding_area, activity_period::BIGINT AS date_id,
         sum({_PAX})::BIGINT AS passengers_excl_transit FROM passenger_stats GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY terminal, boarding_area ORDER BY passengers_excl_transit DESC)::BIGINT AS peak_rank
      FROM s WHERE terminal IS NOT NULL)
SELECT * FROM r WHERE peak_rank <= 3"""

TRANSIT_SHARE_BY_AIRLINE_SQL = f"""WITH b AS (
  SELECT {sqltext.year('activity_period')} AS year, {_KEY} AS k, coalesce(passenger_count, 0) AS c,
         {sqltext.transit('activity_type_code')} AS t FROM passenger_stats),
s AS (SELECT year, k AS operating_airline_key, sum(CASE WHEN t THEN c ELSE 0 END)::BIGINT AS transit_passengers,
             sum(c)::BIGINT AS all_passengers FROM b WHERE k IS NOT NULL GROUP BY year, k)
SELECT *, {sqltext.div('transit_passengers', 'all_passengers')} AS transit_share FROM s"""

CODESHARE_PASSENGERS_SQL = f"""WITH b AS (
  SELECT {sqltext.year('activity_period')} AS year, {_KEY} AS o, {_PKEY} AS p, {_PAX} AS pax FROM passenger_stats),
tot AS (SELECT year, o, sum(pax) AS t FROM b WHERE o IS NOT NULL GROUP BY year, o),
pairs AS (SELECT year, p AS published_airline_key, o AS operating_airline_key, sum(pax)::BIGINT AS passengers_excl_transit
          FROM b WHERE o IS NOT NULL AND p IS NOT NULL AND o <> p GROUP BY year, p, o)
SELECT pairs.*, {sqltext.div('passengers_excl_transit', 'tot.t')} AS share_of_operator
FROM pairs JOIN tot ON tot.year = pairs.year AND tot.o = pairs.operating_airline_key"""

LOW_FARE_SHARE_BY_YEAR_SQL = f"""WITH s AS (
  SELECT {sqltext.year('activity_period')} AS year,
         sum(CASE WHEN coalesce({_N('price_category_code')} = 'LOW FARE', false) THEN {_PAX} ELSE 0 END)::BIGINT
           AS low_fare_passengers,
         sum({_PAX})::BIGINT AS total_passengers FROM passenger_stats GROUP BY ALL)
SELECT *, {sqltext.div('low_fare_passengers', 'total_passengers')} AS low_fare_share FROM s"""

ENPLANED_DEPLANED_BALANCE_SQL = f"""WITH b AS (
  SELECT activity_period::BIGINT AS date_id, {_KEY} AS k, coalesce(passenger_count, 0) AS c,
         {_N('activity_type_code')} AS a FROM passenger_stats),
s AS (SELECT date_id, k AS operating_airline_key,
             sum(CASE WHEN a = 'ENPLANED' THEN c ELSE 0 END)::BIGINT AS enplaned,
             sum(CASE WHEN a = 'DEPLANED' THEN c ELSE 0 END)::BIGINT AS deplaned FROM b WHERE k IS NOT NULL GROUP BY date_id, k)
SELECT *, enplaned - deplaned AS net_enplaned FROM s"""

AIRLINE_SHARE_OF_REGION_SQL = f"""WITH {_BASE},
s AS (SELECT year, geo_region, k AS operating_airline_key, sum(pax)::BIGINT AS passengers_excl_transit
      FROM base WHERE k IS NOT NULL GROUP BY year, geo_region, k)
SELECT *, {sqltext.div('passengers_excl_transit', 'sum(passengers_excl_transit) OVER (PARTITION BY year, geo_region)')}
         AS share_of_region FROM s"""

AIRLINE_MARKET_CONCENTRATION_SQL = f"""WITH {_BASE},
y AS (SELECT year, k, sum(pax) AS p FROM base WHERE k IS NOT NULL GROUP BY year, k),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY p DESC, k) AS rn FROM y),
t AS (SELECT year, sum(p)::BIGINT AS total_passengers, count(*) FILTER (WHERE p > 0)::BIGINT AS airlines,
             sum(p::DOUBLE * p::DOUBLE) AS sq FROM y GROUP BY year)
SELECT t.year, t.total_passengers, t.airlines,
       CASE WHEN t.total_passengers <> 0 THEN t.sq / (t.total_passengers::DOUBLE * t.total_passengers::DOUBLE) END AS hhi,
       r.k AS top_airline_key, {sqltext.div('r.p', 't.total_passengers')} AS top_share
FROM t JOIN r ON r.year = t.year AND r.rn = 1"""

SEASONALITY_INDEX_BY_REGION_SQL = f"""WITH s AS (
  SELECT {sqltext.year('activity_period')} AS year, {sqltext.month('activity_period')} AS month,
         {_N('geo_region')} AS geo_region, sum({_PAX}) AS s FROM passenger_stats GROUP BY ALL),
a AS (SELECT geo_region, month, avg(s)::DOUBLE AS avg_monthly_passengers FROM s GROUP BY ALL)
SELECT *, {sqltext.div('avg_monthly_passengers', 'avg(avg_monthly_passengers) OVER (PARTITION BY geo_region)')}
         AS seasonality_index FROM a"""

AIRLINE_SERVICE_SPAN_SQL = f"""WITH p AS (
  SELECT {_KEY} AS k, activity_period::BIGINT AS p FROM passenger_stats
  UNION SELECT {_KEY}, activity_period::BIGINT FROM landing_stats),
s AS (SELECT k AS operating_airline_key, min(p) AS first_period, max(p) AS last_period, count(*)::BIGINT AS active_months
      FROM p WHERE k IS NOT NULL GROUP BY k)
SELECT *, ({sqltext.month_index('last_period')} - {sqltext.month_index('first_period')} + 1)::BIGINT AS span_months,
       ({sqltext.month_index('last_period')} - {sqltext.month_index('first_period')} + 1 - active_months)::BIGINT AS gap_months
FROM s"""

MONTH_COVERAGE_CHECK_SQL = f"""WITH pc AS (SELECT activity_period::BIGINT AS d, count(*) AS n FROM passenger_stats GROUP BY 1),
lc AS (SELECT activity_period::BIGINT AS d, count(*) AS n FROM landing_stats GROUP BY 1),
b AS (SELECT min(m) AS lo, max(m) AS hi FROM (SELECT {sqltext.month_index('d')} AS m FROM pc
                                              UNION ALL SELECT {sqltext.month_index('d')} FROM lc)),
cal AS (SELECT ((i // 12) * 100 + i % 12 + 1)::BIGINT AS date_id FROM b, range(b.lo, b.hi + 1) AS t(i))
SELECT cal.date_id, coalesce(pc.n, 0)::BIGINT AS passenger_rows, coalesce(lc.n, 0)::BIGINT AS landing_rows,
       CASE WHEN coalesce(pc.n, 0) > 0 AND coalesce(lc.n, 0) > 0 THEN 'complete'
            WHEN coalesce(lc.n, 0) > 0 THEN 'passengers_missing'
            WHEN coalesce(pc.n, 0) > 0 THEN 'landings_missing' ELSE 'both_missing' END AS status
FROM cal LEFT JOIN pc ON pc.d = cal.date_id LEFT JOIN lc ON lc.d = cal.date_id"""

LANDED_WEIGHT_PER_LANDING_BY_MODEL_SQL = f"""SELECT {sqltext.year('activity_period')} AS year,
       {_N('aircraft_manufacturer')} AS aircraft_manufacturer, {_N('aircraft_model')} AS aircraft_model,
       sum(landing_count)::BIGINT AS landings, sum(total_landed_weight)::BIGINT AS landed_weight,
       {sqltext.div('sum(total_landed_weight) FILTER (WHERE landing_count IS NOT NULL AND total_landed_weight IS NOT NULL)',
                    'sum(landing_count) FILTER (WHERE landing_count IS NOT NULL AND total_landed_weight IS NOT NULL)')}
         AS weight_per_landing
FROM landing_stats GROUP BY ALL"""

AIRLINE_FLEET_MIX_SHARE_SQL = f"""WITH b AS (
  SELECT {sqltext.year('activity_period')} AS year, {_KEY} AS k,
         CASE WHEN {_N('aircraft_body_type')} IN ('WIDE-BODY', 'NARROW-BODY') THEN {_N('aircraft_body_type')} ELSE 'OTHER' END
           AS body_bucket, coalesce(landing_count, 0) AS c FROM landing_stats),
s AS (SELECT year, k AS operating_airline_key, body_bucket, sum(c)::BIGINT AS landings FROM b WHERE k IS NOT NULL
      GROUP BY year, k, body_bucket)
SELECT *, {sqltext.div('landings', 'sum(landings) OVER (PARTITION BY year, operating_airline_key)')} AS share_of_airline
FROM s"""

IMPUTE_MISSING_LANDED_WEIGHT_SQL = f"""WITH b AS (
  SELECT record_id, landing_count, total_landed_weight, {_N('aircraft_manufacturer')} AS mf, {_N('aircraft_model')} AS md
  FROM landing_stats),
r AS (SELECT mf, md, sum(total_landed_weight)::DOUBLE / sum(landing_count)::DOUBLE AS rate FROM b
      WHERE landing_count IS NOT NULL AND total_landed_weight IS NOT NULL AND landing_count > 0 GROUP BY mf, md)
SELECT b.record_id, b.landing_count, round(b.landing_count * r.rate)::BIGINT AS imputed_weight
FROM b LEFT JOIN r ON r.mf IS NOT DISTINCT FROM b.mf AND r.md IS NOT DISTINCT FROM b.md
WHERE b.total_landed_weight IS NULL"""

LANDINGS_FROM_PASSENGERS_REGRESSION_SQL = f"""WITH {_BASE},
lm AS (SELECT activity_period::BIGINT AS date_id, {_KEY} AS k, coalesce(landing_count, 0) AS c FROM landing_stats),
land AS (SELECT date_id, k, sum(c) AS y FROM lm WHERE k IS NOT NULL GROUP BY ALL),
pts AS (SELECT m.operating_airline_key, m.passengers_excl_transit::DOUBLE AS x, l.y::DOUBLE AS y
        FROM monthly m JOIN land l ON l.date_id = m.date_id AND l.k = m.operating_airline_key),
f AS (SELECT operating_airline_key, count(*)::BIGINT AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
             avg(x) AS mx, avg(y) AS my FROM pts GROUP BY ALL)
SELECT operating_airline_key, n, cxy / vx AS slope, my - (cxy / vx) * mx AS intercept,
       CASE WHEN vy > 0 THEN (cxy * cxy) / (vx * vy) END AS r_squared
FROM f WHERE n >= 3 AND vx > 0"""

MONTHLY_PASSENGER_ANOMALIES_SQL = f"""WITH {_BASE},
mi AS (SELECT operating_airline_key, {sqltext.month_index('date_id')} AS m, passengers_excl_transit FROM monthly),
span AS (SELECT operating_airline_key, min(m) AS first_m, max(m) AS last_m FROM mi GROUP BY 1),
cal AS (SELECT s.operating_airline_key, s.first_m, t.m FROM span s, range(s.first_m, s.last_m + 1) AS t(m)),
dense AS (SELECT cal.*, mi.passengers_excl_transit, coalesce(mi.passengers_excl_transit, 0)::DOUBLE AS x
          FROM cal LEFT JOIN mi USING (operating_airline_key, m)),
st AS (SELECT *, avg(x) OVER w AS trailing_mean, stddev_pop(x) OVER w AS trailing_sd FROM dense
       WINDOW w AS (PARTITION BY operating_airline_key ORDER BY m ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)),
z AS (SELECT *, CASE WHEN trailing_sd <> 0 THEN (passengers_excl_transit - trailing_mean) / trailing_sd END AS z_score
      FROM st WHERE passengers_excl_transit IS NOT NULL AND m >= first_m + 12)
SELECT ((m // 12) * 100 + m % 12 + 1)::BIGINT AS date_id, operating_airline_key, passengers_excl_transit::BIGINT
         AS passengers_excl_transit, trailing_mean, trailing_sd, z_score
FROM z WHERE abs(z_score) > 3"""

APPROX_HEAVY_HITTER_AIRLINES_SQL = f"""WITH {_BASE},
c AS (SELECT year, k AS operating_airline_key, count(*)::BIGINT AS estimated_rows FROM base WHERE k IS NOT NULL GROUP BY 1, 2)
SELECT year, operating_airline_key, estimated_rows FROM (
  SELECT *, sum(estimated_rows) OVER (PARTITION BY year) AS r FROM c) WHERE estimated_rows >= 0.02 * r"""
