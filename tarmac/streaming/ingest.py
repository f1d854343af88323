"""Streaming ingest: feeds arrive as files in load order; running totals are kept per group.

Each stream drops re-delivered copies by record id (the de-duplication state remembers every id,
however late a copy arrives), keeps running sums in the aggregation state, and after every
micro-batch upserts the groups that changed into the output folder. Progress and state live in a
checkpoint, so a stopped query resumes where it left off without losing or double counting rows.

The de-duplication state grows with the number of distinct record ids, so it is kept on local disks and in
the checkpoint, not on the heap, unless the session names a state store of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import normalize
from tarmac.operators.aggregates import TRANSIT
from tarmac.plans.base import operating_key
from tarmac.sources import feeds
from tarmac.sources.documents import dump_entries, integer_text, live_entries, revision_number, strip_keys

PASSENGER_GROUP = ["date_id", "operating_airline_key", "geo_summary", "geo_region"]
LANDING_GROUP = ["date_id", "operating_airline_key", "aircraft_body_type"]
DOCUMENT_KEY = ["doc_id"]
STATE_STORE = "spark.sql.streaming.stateStore"
ON_DISK = {f"{STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
           f"{STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
           f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
           f"{STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false"}


def passenger_totals(rows: DataFrame) -> DataFrame:
    """Running totals per (month, airline key, geography) over rows with distinct record ids."""
    once = rows.dropDuplicates(["record_id"])
    count = F.coalesce(F.col("passenger_count"), F.lit(0))
    transit = F.coalesce(normalize("activity_type_code") == F.lit(TRANSIT), F.lit(False))
    keyed = once.select(F.col("activity_period").cast("long").alias("date_id"), operating_key().alias("operating_airline_key"),
                        normalize("geo_summary").alias("geo_summary"), normalize("geo_region").alias("geo_region"),
                        count.alias("incl"), F.when(transit, F.lit(0)).otherwise(count).alias("excl"))
    return keyed.groupBy(*PASSENGER_GROUP).agg(
        F.sum("incl").cast("long").alias("passengers_incl_transit"),
        F.sum("excl").cast("long").alias("passengers_excl_transit"),
        F.count(F.lit(1)).cast("long").alias("records"))


def landing_totals(rows: DataFrame) -> DataFrame:
    """Running landings and landed weight per (month, airline key, body type) over distinct records."""
    once = rows.dropDuplicates(["record_id"])
    keyed = once.select(F.col("activity_period").cast("long").alias("date_id"), operating_key().alias("operating_airline_key"),
                        normalize("aircraft_body_type").alias("aircraft_body_type"),
                        F.coalesce(F.col("landing_count"), F.lit(0)).alias("c"),
                        F.coalesce(F.col("total_landed_weight"), F.lit(0)).alias("w"))
    return keyed.groupBy(*LANDING_GROUP).agg(
        F.sum("c").cast("long").alias("landings"), F.sum("w").cast("long").alias("landed_weight"),
        F.count(F.lit(1)).cast("long").alias("records"))


def document_latest(pages: DataFrame) -> DataFrame:
    """Newest revision per live document id; a larger revision number, then a larger revision text, wins."""
    live = live_entries(dump_entries(pages))
    fields = live.select(F.col("id").alias("doc_id"), F.get_json_object("doc", "$._rev").alias("rev"),
                         strip_keys("doc", ()).alias("m"))
    period = F.btrim(F.col("m")["Activity Period"])
    rows = fields.select(
        "doc_id", revision_number("rev").cast("long").alias("revision"), "rev",
        F.when(period.rlike(r"^-?[0-9]+$"), period.try_cast("long")).alias("activity_period"),
        F.col("m")["GEO Region"].alias("geo_region"),
        integer_text(F.col("m")["Passenger Count"]).alias("passenger_count"))
    best = rows.groupBy("doc_id").agg(F.max(F.struct("revision", "rev", "activity_period", "geo_region",
                                                     "passenger_count")).alias("b"))
    return best.select("doc_id", "b.rev", "b.revision", "b.activity_period", "b.geo_region", "b.passenger_count")


def upsert_batches(output_dir: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink: write each micro-batch's changed groups as `batch_id=<n>` of the output.

    A batch replayed after a stop is written again beside what the stopped attempt left. Both hold the same
    totals, as a replay starts from the same state, and readers take one row per group and batch, so a
    half-written batch is made whole. Only the batch's own folder is touched.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{output_dir}/batch_id={batch_id}")
    return write


def latest_rows(spark: SparkSession, output_dir: str, keys: Sequence[str]) -> DataFrame:
    """The output table: per group, the row written by the latest batch that changed it."""
    out = spark.read.parquet(output_dir)
    values = [c for c in out.columns if c not in (*keys, "batch_id")]
    best = out.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("r"))
    return best.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state on disk; settings that the session already has stay as they are."""
    added = [] if spark.conf.get(f"{STATE_STORE}.providerClass", None) else [k for k in ON_DISK if spark.conf.get(k, None) is None]
    for k in added:
        spark.conf.set(k, ON_DISK[k])
    try:
        yield
    finally:
        for k in added:
            spark.conf.unset(k)


def run_stream(totals: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Process everything available now, in as many micro-batches as the source makes, then stop."""
    with state_on_disk(totals.sparkSession):
        query = (totals.writeStream.outputMode("update")
                 .option("checkpointLocation", checkpoint_dir)
                 .foreachBatch(upsert_batches(output_dir))
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def file_stream(spark: SparkSession, landing_dir: str, schema, files_per_batch: int = 1) -> DataFrame:
    """The files of `landing_dir` as a stream, oldest first, `files_per_batch` files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def ingest_passengers(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                      files_per_batch: int = 1) -> DataFrame:
    run_stream(passenger_totals(file_stream(spark, landing_dir, feeds.PASSENGER_SCHEMA, files_per_batch)),
               output_dir, checkpoint_dir)
    return latest_rows(spark, output_dir, PASSENGER_GROUP)


def ingest_landings(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                    files_per_batch: int = 1) -> DataFrame:
    run_stream(landing_totals(file_stream(spark, landing_dir, feeds.LANDING_SCHEMA, files_per_batch)),
               output_dir, checkpoint_dir)
    return latest_rows(spark, output_dir, LANDING_GROUP)


def ingest_documents(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                     files_per_batch: int = 1) -> DataFrame:
    run_stream(document_latest(file_stream(spark, landing_dir, feeds.DOC_PAGE_SCHEMA, files_per_batch)),
               output_dir, checkpoint_dir)
    return latest_rows(spark, output_dir, DOCUMENT_KEY)
