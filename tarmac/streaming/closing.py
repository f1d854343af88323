"""Months that close themselves: each month's passengers per landing is published once, when its late rows are in.

Both feeds are read as streams, side by side, in load order. After every micro-batch the sums of open months, how
far each feed has got, the months that closed and the rows that came too late are written as small tables and come
into force with one record. A month closes when both feeds have got past its closing time, so one feed running
ahead changes nothing. A batch that is repeated after a stop finds its record and does nothing twice.

Spark's own watermark isn't used for this, as it forgets after a restart how far a feed without new rows had got.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import safe_divide
from tarmac.plans import sqltext
from tarmac.plans.base import non_transit_pax, operating_key
from tarmac.sources import feeds
from tarmac.sources.store import Records, TableStore
from tarmac.streaming.ingest import file_stream, state_on_disk

ALLOWANCE_DAYS = 90
GROUP = ["date_id", "operating_airline_key", "closed_at"]
OPEN = "date_id long, operating_airline_key string, closed_at timestamp, passengers_excl_transit long, landings long"
PROGRESS = "feed string, reached timestamp"


def closing_time(period: str, allowance_days: int = ALLOWANCE_DAYS) -> Column:
    """The first instant (UTC) of the month after `period`, plus the allowance for late rows."""
    year, month = F.floor(F.col(period) / 100), F.col(period) % 100
    following = F.add_months(F.lit("1970-01-01").cast("date"), ((year - 1970) * 12 + month).cast("int"))
    return F.timestamp_seconds((F.unix_date(following) + allowance_days).cast("long") * 86_400)


def both_feeds(passengers: DataFrame, landings: DataFrame, allowance_days: int = ALLOWANCE_DAYS) -> DataFrame:
    """The rows of both feeds with what they add to the sums and their month's closing time; each record once."""
    zero = F.lit(0)

    def rows(stream: DataFrame, feed: str, flown: Column, landed: Column) -> DataFrame:
        return stream.select(
            F.lit(feed).alias("feed"), "record_id", "data_loaded_at", F.col("activity_period").cast("long").alias("date_id"), operating_key().alias("operating_airline_key"),
            closing_time("activity_period", allowance_days).alias("closed_at"), flown.cast("long").alias("passengers_excl_transit"), landed.cast("long").alias("landings"))

    return rows(passengers, "passenger", non_transit_pax(), zero).unionByName(
        rows(landings, "landing", zero, F.coalesce("landing_count", zero))).dropDuplicates(["feed", "record_id"])


def _current(records: Records, name: str, schema: str) -> DataFrame:
    try:
        return records.read(name)
    except LookupError:
        return records.spark.createDataFrame([], schema)


def _closed(progress: DataFrame) -> Column:
    """Whether both feeds have got past a month's closing time."""
    reached = progress.agg(F.when(F.count(F.lit(1)) == 2, F.unix_micros(F.min("reached")))).first()[0]
    return F.coalesce(F.unix_micros("closed_at") <= F.lit(reached).cast("long"), F.lit(False))


def advance(root: str, spark: SparkSession | None = None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink that adds a batch of rows to the open months and publishes those that close with it.

    The batch is written once and summed up once; all else works on these sums. That is done in the session `spark`,
    if given, as the session of a stream can't fit the number of tasks to small tables.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        session = spark or batch.sparkSession
        records = Records(session, f"{root}/records")
        if records.all().where(F.col("path").contains(f"/batch-{batch_id}-")).limit(1).count():
            return
        store = TableStore(session, f"{root}/batches/batch-{batch_id}-{uuid.uuid4().hex}", records)
        rows = store.save(batch, "rows", "staging")
        before = _current(records, "progress", PROGRESS)
        counted = (F.col("data_loaded_at") < F.col("closed_at")) & ~_closed(before)
        measures = ["passengers_excl_transit", "landings"]
        tallies = store.save(rows.groupBy("feed", *GROUP, counted.alias("counted")).agg(
            F.max("data_loaded_at").alias("reached"), *(F.sum(c).alias(c) for c in measures)), "tallies", "staging")
        progress = store.save(before.unionByName(tallies.select("feed", "reached")).groupBy("feed").agg(F.max("reached").alias("reached")), "progress")
        due = _closed(progress)
        sums = _current(records, "open_months", OPEN).unionByName(tallies.where("counted").select(*GROUP, *measures))
        sums = sums.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in measures))
        store.save(sums.where(~due), "open_months")
        store.save(sums.where(due), "published")
        store.save(rows.where(~counted), "corrections")
        store.publish()
    return write


def _all_batches(spark: SparkSession, root: str, name: str) -> DataFrame:
    parts = Records(spark, f"{root}/records").all().where(F.col("table_name") == name).orderBy("number").collect()
    # an empty table has the columns too
    filled = [p.path for p in parts if p.row_count] or [p.path for p in parts[:1]]
    return spark.read.parquet(*filled)


def published_months(spark: SparkSession, root: str) -> DataFrame:
    """One row per published month and airline with rows in either feed."""
    return _all_batches(spark, root, "published").select(
        "date_id", "operating_airline_key", "passengers_excl_transit", "landings", safe_divide("passengers_excl_transit", "landings").alias("passengers_per_landing"), "closed_at")


def corrections(spark: SparkSession, root: str) -> DataFrame:
    """The rows that came after their month's closing time."""
    return _all_batches(spark, root, "corrections")


def close_months(spark: SparkSession, passenger_dir: str, landing_dir: str, root: str, allowance_days: int = ALLOWANCE_DAYS,
                 files_per_batch: int = 1) -> DataFrame:
    """Process all files that have arrived in both folders, in load order; returns every month published so far.

    `root` keeps the published months, the corrections, the open months and the checkpoint; call again with it
    when more files are there.
    """
    arriving = (file_stream(spark, folder, schema, files_per_batch) for folder, schema in ((passenger_dir, feeds.PASSENGER_SCHEMA), (landing_dir, feeds.LANDING_SCHEMA)))
    with state_on_disk(spark):
        query = (both_feeds(*arriving, allowance_days).writeStream.option("checkpointLocation", f"{root}/checkpoint")
                 .foreachBatch(advance(root, spark)).trigger(availableNow=True).start())
    query.awaitTermination()
    return published_months(spark, root)


# Reference SQL (DuckDB): the months that both feeds have got past, from all rows at once.
_CLOSED = f"make_timestamp(activity_period // 100, activity_period % 100, 1, 0, 0, 0) + INTERVAL 1 MONTH + INTERVAL {ALLOWANCE_DAYS} DAY"
STREAMING_MONTH_CLOSE_SQL = f"""WITH r AS (
  SELECT DISTINCT ON (record_id) activity_period::BIGINT AS date_id, {sqltext.key('operating_airline_iata_code', 'operating_airline')} AS k,
         {sqltext.pax()} AS flown, 0 AS landed, data_loaded_at AS loaded, {_CLOSED} AS closed_at FROM passenger_stats),
l AS (
  SELECT DISTINCT ON (record_id) activity_period::BIGINT AS date_id, {sqltext.key('operating_airline_iata_code', 'operating_airline')} AS k,
         0 AS flown, coalesce(landing_count, 0) AS landed, data_loaded_at AS loaded, {_CLOSED} AS closed_at FROM landing_stats),
reached AS (SELECT least((SELECT max(loaded) FROM r), (SELECT max(loaded) FROM l)) AS moment)
SELECT date_id, k AS operating_airline_key, sum(flown)::BIGINT AS passengers_excl_transit, sum(landed)::BIGINT AS landings,
       {sqltext.div('sum(flown)', 'sum(landed)')} AS passengers_per_landing, closed_at
FROM (SELECT * FROM r UNION ALL SELECT * FROM l) WHERE loaded < closed_at AND closed_at <= (SELECT moment FROM reached)
GROUP BY date_id, k, closed_at"""
