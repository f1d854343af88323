"""Models over the monthly traffic: a seasonal forecast per region and airline route-profile clusters.

Both work on aggregates (region-months, airline profiles) built with grouped sums, so model
fitting never sees raw rows and its input size is bounded by the calendar and the carrier list.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import normalize, period_month, period_year, safe_divide
from tarmac.plans.base import is_activity, non_transit_pax, operating_key
from tarmac.sources import feeds
from tarmac.sources.store import staged


def regional_monthly(pax: DataFrame) -> DataFrame:
    """Non-transit passengers per (region, year, month), all rows, null counts as 0."""
    return pax.groupBy(normalize("geo_region").alias("geo_region"), period_year("activity_period").alias("year"),
                       period_month("activity_period").alias("month")).agg(
        F.sum(non_transit_pax()).cast("double").alias("passengers"))


_NO_REGION = "\0"  # stands for a null region while tables are joined


def seasonal_forecast(monthly: DataFrame, train_until: int | None = None, trend_years: int = 3) -> DataFrame:
    """Forecast the twelve months of the year after `train_until` (default: the last year with data) per region.

    History ends with the last month of the data. Every region gets a forecast.
    """
    if train_until is None:
        train_until = monthly.agg(F.max("year")).first()[0] or 0
    observed = monthly.where(F.col("year") <= train_until).select(F.coalesce("geo_region", F.lit(_NO_REGION)).alias("region"), _at(), "passengers")
    last = observed.agg(F.max("at")).first()[0]
    out = _forecast(observed.withColumns({"target": F.lit(train_until + 1).cast("long"), "last": F.lit(last).cast("long")}), trend_years)
    return out.select(F.nullif("region", F.lit(_NO_REGION)).alias("geo_region"), F.col("target").alias("year"), "month",
                      (F.col("target") * 100 + F.col("month")).alias("date_id"), "forecast_passengers")


def _at() -> Column:
    """Months since year 0."""
    return (F.col("year") * 12 + F.col("month") - 1).cast("long").alias("at")


def _forecast(observed: DataFrame, trend_years: int) -> DataFrame:
    """Forecast the twelve months of year `target` for every (region, target) from its months `at`, up to month `last`.

    Multiplicative decomposition: a calendar month's seasonal index is its pooled ratio to the mean month of
    its years, full years first; a year's level is its passengers over its months' indexes and follows a
    least-squares line over the last `trend_years` years; the forecast is level times index, never below 0.
    A region with a single year keeps that year's level, and a calendar month that a region never had counts
    as an average one.
    """
    series = ["region", "target"]
    # every month from the region's first to the last of the data; one without rows counts 0
    calendar = observed.groupBy(*series).agg(F.min("at").alias("first"), F.max("last").alias("last")).select(
        *series, F.explode(F.sequence("first", "last")).alias("at"))
    hist = calendar.join(observed.drop("last"), [*series, "at"], "left").select(
        *series, F.floor(F.col("at") / 12).alias("year"), (F.col("at") % 12 + 1).alias("month"), F.coalesce("passengers", F.lit(0.0)).alias("passengers"))
    year = Window.partitionBy(*series, "year")
    leveled = hist.withColumns({"mean": F.avg("passengers").over(year), "full": F.count(F.lit(1)).over(year) == 12})
    ratio = lambda rows: safe_divide(F.sum(F.when(rows, F.col("passengers"))), F.sum(F.when(rows, F.col("mean"))))
    season = leveled.groupBy(*series, "month").agg(F.coalesce(ratio(F.col("full")), ratio(F.lit(True)), F.lit(1.0)).alias("index"))
    yearly = hist.join(season, [*series, "month"]).groupBy(*series, "year").agg(
        F.coalesce(safe_divide(F.sum("passengers"), F.sum("index")), F.lit(0.0)).alias("level"))
    trend = yearly.where(F.col("year") >= F.col("target") - trend_years).groupBy(*series).agg(
        F.regr_slope("level", F.col("year").cast("double")).alias("slope"),
        F.regr_intercept("level", F.col("year").cast("double")).alias("intercept"),
        F.avg("level").alias("mean_level"))
    level = F.coalesce(F.col("intercept") + F.col("slope") * F.col("target"), F.col("mean_level"))
    months = trend.select(*series, level.alias("level"), F.explode(F.sequence(F.lit(1).cast("long"), F.lit(12).cast("long"))).alias("month"))
    return months.join(season, [*series, "month"], "left").select(
        *series, "month", F.greatest(F.col("level") * F.coalesce("index", F.lit(1.0)), F.lit(0.0)).alias("forecast_passengers"))


def forecast_monthly_passengers_by_region(spark: SparkSession, source_dir: str, trend_years: int = 3) -> DataFrame:
    """Next year's monthly non-transit passengers per region, with seasonality and trend."""
    return seasonal_forecast(regional_monthly(feeds.passengers(spark, source_dir)), None, trend_years)


def backtest(monthly: DataFrame, trend_years: int = 3) -> DataFrame:
    """Per past year and region, the forecast's error and that of repeating the year before, as shares of the actual passengers.

    Tested are the years that lie, with the two before them, within the feed's months. All of them are
    forecast in one job, each from the months before it.
    """
    first, last = monthly.select(_at()).agg(F.min("at"), F.max("at")).first()
    years = [y for y in range((first or 0) // 12 + 2, (last or 0) // 12 + 1) if (y - 2) * 12 >= first and y * 12 + 11 <= last]
    tested = F.explode(F.array(*[F.lit(y).cast("long") for y in years]).cast("array<bigint>")).alias("target")
    rows = monthly.select(F.coalesce("geo_region", F.lit(_NO_REGION)).alias("region"), "year", "month", _at(), "passengers", tested)
    forecast = _forecast(rows.where("year < target").select("region", "target", "at", "passengers", (F.col("target") * 12 - 1).alias("last")), trend_years)
    number = lambda rule, value: F.when(rule, F.col(value)).alias
    known = rows.where("year in (target, target - 1)").select(
        "region", "target", "month", number(F.expr("year = target"), "passengers")("actual"),
        number(F.expr("year < target"), "passengers")("before"), F.lit(None).cast("double").alias("forecast"))
    no = F.lit(None).cast("double")
    both = known.unionByName(forecast.select("region", "target", "month", no.alias("actual"), no.alias("before"),
                                             F.col("forecast_passengers").alias("forecast")))
    by_month = both.groupBy("region", "target", "month").agg(
        F.count("before").alias("had"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("actual", "before", "forecast")])
    error = lambda guess: safe_divide(F.sum(F.abs(F.col("actual") - F.col(guess))), F.sum("actual"))
    out = by_month.groupBy("region", "target").agg(F.sum("had").alias("had"), F.sum("actual").cast("long").alias("actual_passengers"),
                                                   error("before").alias("naive_error"), error("forecast").alias("model_error"))
    return out.where("had > 0").select(F.col("target").alias("test_year"), F.nullif("region", F.lit(_NO_REGION)).alias("geo_region"),
                                       "actual_passengers", "naive_error", "model_error")


def forecast_backtest_by_region(spark: SparkSession, source_dir: str, trend_years: int = 3) -> DataFrame:
    """How far the regional forecast would have been off in past years, against repeating the year before."""
    return backtest(staged(regional_monthly(feeds.passengers(spark, source_dir)), "regional_months"), trend_years)


# ------------------------------------------------------------ route-profile clusters

def _shares(df: DataFrame, key: str, category: str, weight: str, prefix: str) -> DataFrame:
    """Per key, each category's share of the key's weight, one column per category."""
    sums = df.groupBy(key, category).agg(F.sum(weight).alias("w"))
    w = Window.partitionBy(key)
    shares = sums.withColumn("s", F.coalesce(safe_divide("w", F.sum("w").over(w)), F.lit(0.0)))
    wide = shares.groupBy(key).pivot(category).agg(F.first("s"))
    return wide.select(key, *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(f"{prefix}{c}")
                              for c in wide.columns if c != key])


def airline_profiles(pax: DataFrame, land: DataFrame) -> DataFrame:
    """One row per operating airline: shares of regions and terminals, transit share, body mix."""
    p = pax.select(operating_key().alias("k"), F.coalesce(normalize("geo_region"), F.lit("UNKNOWN")).alias("region"),
                   F.coalesce(normalize("terminal"), F.lit("UNKNOWN")).alias("terminal"),
                   F.coalesce(F.col("passenger_count"), F.lit(0)).alias("c"),
                   F.when(is_activity("THRU / TRANSIT"), F.coalesce(F.col("passenger_count"), F.lit(0)))
                   .otherwise(0).alias("t")).where(F.col("k").isNotNull())
    body = normalize("aircraft_body_type")
    lnd = land.select(operating_key().alias("k"),
                      F.when(body.isin("WIDE-BODY", "WIDE BODY"), "wide").when(body == "NARROW-BODY", "narrow")
                      .otherwise("other").alias("body"),
                      F.coalesce(F.col("landing_count"), F.lit(0)).alias("c")).where(F.col("k").isNotNull())
    # the shares are taken from sums, so each feed is read once
    p = staged(p.groupBy("k", "region", "terminal").agg(F.sum("c").alias("c"), F.sum("t").alias("t")), "airline_passengers")
    lnd = staged(lnd.groupBy("k", "body").agg(F.sum("c").alias("c")), "airline_landings")
    totals = p.groupBy("k").agg(F.sum("c").cast("long").alias("passengers"),
                                F.coalesce(safe_divide(F.sum("t"), F.sum("c")), F.lit(0.0)).alias("transit_share"))
    prof = (totals.join(_shares(p, "k", "region", "c", "region_"), "k", "left")
            .join(_shares(p, "k", "terminal", "c", "terminal_"), "k", "left")
            .join(_shares(lnd, "k", "body", "c", "body_"), "k", "full_outer"))
    return prof.fillna(0.0).withColumnRenamed("k", "operating_airline_key")


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means over the profile shares; every airline gets the cluster of its nearest centre."""
    features = [c for c in profiles.columns if c.startswith(("region_", "terminal_", "body_")) or c == "transit_share"]
    profiles = staged(profiles, "airline_profiles")
    vec = VectorAssembler(inputCols=features, outputCol="features").transform(profiles)
    n = profiles.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    out = model.transform(vec)
    return out.select("operating_airline_key", F.col("cluster").cast("long").alias("cluster"),
                      F.col("passengers").cast("long").alias("passengers"), "transit_share",
                      *[c for c in features if c != "transit_share"])


def airline_route_profile_clusters(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Operating airlines grouped by their mix of regions, terminals, transit and aircraft bodies."""
    return cluster_profiles(airline_profiles(feeds.passengers(spark, source_dir), feeds.landings(spark, source_dir)), k)
