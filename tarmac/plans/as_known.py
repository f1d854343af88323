"""Yearly airline reports over two times: when something was valid, and when it was recorded.

A year's report is published on a fixed day of the next year. Whatever arrives later changes what is
known now, but not what the report said. Rows and renames are therefore filed under the first report that
could know them; a running maximum over the reports of an airline then gives each its newest name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import normalize, period_year
from tarmac.plans import sqltext
from tarmac.plans.base import non_transit_pax, operating_key
from tarmac.sources import feeds

PUBLISHED_ON = (3, 1)  # month and day of the year after the reported one, at midnight UTC
NEVER = 9999


def first_report(recorded_at: str, published_on: tuple[int, int]) -> Column:
    """The first year whose report is published after the given moment."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(recorded_at) / F.lit(86_400_000_000)).cast("int"))
    month, of_month = published_on
    early = F.month(day) * 100 + F.dayofmonth(day) < month * 100 + of_month
    return F.coalesce(F.year(day) - early.cast("int"), F.lit(NEVER)).cast("long")


def reports_as_known(passengers: DataFrame, renames: DataFrame, published_on: tuple[int, int] = PUBLISHED_ON) -> DataFrame:
    """Per year and airline with rows in it: name and non-transit passengers as published and as known now.

    A name is that of the last rename in effect by the year's end, null if it says so, else the one reported for the latest
    month. An airline without any row known at publication has no published name or figure. Copies of a record count once.
    """
    rows = passengers.dropDuplicates(["record_id"]).select(
        operating_key().alias("airline_key"), period_year("activity_period").alias("year"), F.col("activity_period").cast("long").alias("period"),
        normalize("operating_airline").alias("name"), non_transit_pax().alias("pax"), first_report("data_loaded_at", published_on).alias("known")
    ).where("airline_key IS NOT NULL")
    # few combinations are left of all rows before anything is compared by year
    few = rows.groupBy("airline_key", "year", F.greatest("year", "known").alias("known")).agg(
        F.sum("pax").alias("pax"), F.max(F.when(F.col("name").isNotNull(), F.struct("period", "name"))).alias("named"))
    change = F.struct("effective_date", "recorded_at", "change_id", "new_name")
    changes = renames.where("airline_key IS NOT NULL AND effective_date IS NOT NULL").select(
        "airline_key", F.year("effective_date").cast("long").alias("year"), first_report("recorded_at", published_on).alias("known"), change.alias("renamed"))

    def by_year(year: Column, side: str) -> DataFrame:
        """What each report newly knows: figures of its own year, names and renames of any."""
        own = F.when(F.col("year") == year, F.col("pax"))
        seen = few.groupBy("airline_key", year.alias("report_year")).agg(F.sum(own).alias("passengers"), F.max("named").alias("named"))
        told = changes.groupBy("airline_key", year.alias("report_year")).agg(F.max("renamed").alias("renamed"))
        return seen.unionByName(told, allowMissingColumns=True).withColumn("side", F.lit(side))

    news = by_year(F.greatest("year", "known"), "published").unionByName(by_year(F.col("year"), "current"))
    asked = few.select("airline_key", F.col("year").alias("report_year")).distinct().withColumn("asked", F.lit(True))
    asked = asked.withColumn("side", F.explode(F.array(F.lit("published"), F.lit("current"))))
    upto = Window.partitionBy("airline_key", "side").orderBy("report_year").rangeBetween(Window.unboundedPreceding, 0)
    year = news.unionByName(asked, allowMissingColumns=True).groupBy("airline_key", "side", "report_year").agg(
        F.sum("passengers").alias("passengers"), F.max("named").alias("named"), F.max("renamed").alias("renamed"), F.max("asked").alias("asked"))
    known = year.select("*", F.max("named").over(upto).alias("last_named"), F.max("renamed").over(upto).alias("last_renamed")).where("asked")
    name = F.when(F.col("last_renamed").isNotNull(), F.col("last_renamed.new_name")).otherwise(F.col("last_named.name"))
    side = lambda s, value: F.max(F.when(F.col("side") == s, value))
    reported = F.when(F.col("passengers").isNotNull(), name)
    return known.groupBy("report_year", "airline_key").agg(
        side("published", reported).alias("published_name"), side("published", F.col("passengers")).cast("long").alias("published_passengers"),
        side("current", name).alias("current_name"), side("current", F.col("passengers")).cast("long").alias("current_passengers"))


def airline_report_as_known(spark: SparkSession, source_dir: str, published_on: tuple[int, int] = PUBLISHED_ON) -> DataFrame:
    """Every year's airline report as it stood on its publishing day, beside today's names and figures."""
    return reports_as_known(feeds.passengers(spark, source_dir), feeds.read_table(spark, source_dir, "airline_renames"), published_on)


# ------------------------------------------------------------ reference SQL (DuckDB)

_NAME_SQL = """CASE WHEN EXISTS (SELECT 1 FROM airline_renames c WHERE {rename}) THEN
         (SELECT c.new_name FROM airline_renames c WHERE {rename}
          ORDER BY c.effective_date DESC, c.recorded_at DESC, c.change_id DESC LIMIT 1)
       ELSE (SELECT r.name FROM r WHERE r.k = y.k AND r.y <= y.y AND r.name IS NOT NULL {known}
             ORDER BY r.period DESC, r.name DESC LIMIT 1) END"""
_RENAME_SQL = "c.airline_key = y.k AND year(c.effective_date) <= y.y"

AIRLINE_REPORT_AS_KNOWN_SQL = f"""WITH once AS (SELECT DISTINCT ON (record_id) * FROM passenger_stats),
r AS (SELECT {sqltext.key('operating_airline_iata_code', 'operating_airline')} AS k, {sqltext.year('activity_period')} AS y, activity_period AS period,
             {sqltext.n('operating_airline')} AS name, {sqltext.pax()} AS pax, data_loaded_at AS loaded FROM once),
y AS (SELECT y, k, make_timestamp(y + 1, 3, 1, 0, 0, 0) AS day, sum(pax)::BIGINT AS now_pax,
             (sum(pax) FILTER (WHERE loaded < make_timestamp(y + 1, 3, 1, 0, 0, 0)))::BIGINT AS then_pax
      FROM r WHERE k IS NOT NULL GROUP BY y, k)
SELECT y AS report_year, k AS airline_key,
       CASE WHEN then_pax IS NOT NULL THEN {_NAME_SQL.format(rename=_RENAME_SQL + ' AND c.recorded_at < y.day', known='AND r.loaded < y.day')} END AS published_name,
       then_pax AS published_passengers,
       {_NAME_SQL.format(rename=_RENAME_SQL, known='')} AS current_name, now_pax AS current_passengers
FROM y"""
