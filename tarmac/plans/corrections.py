"""Passengers per landing kept up to date from full extracts, by applying only what changed between them.

A new extract can correct records, withdraw them and add others. It is compared with the extract in force by
record id; old values are taken back out of the saved sums and new ones put in. Each sum carries the
number of records and of values behind it, so a group disappears with its last record and a sum without
values is null again, as if the figures had been built anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import normalize
from tarmac.plans.base import is_activity, operating_key
from tarmac.plans.conformed import KPI_GRAIN, kpi_from_sides
from tarmac.sources.store import Records, TableStore, new_run_dir

FIGURES, CHANGES = "kpi_from_extracts", "kpi_extract_changes"
SIDES = {"passenger": "passengers_excl_transit", "landing": "landings"}
ENTRY = "record_id long, date_id long, operating_airline_key string, geo_summary string, geo_region string, value long"
SUMS = "date_id long, operating_airline_key string, geo_summary string, geo_region string, total long, given long, records long"


def _entries(feed: DataFrame, value) -> DataFrame:
    """What each record adds to the figures: its group and its value. Copies of a record count once, records without an airline not at all."""
    one = feed.select("record_id", F.struct(
        F.col("activity_period").cast("long").alias("date_id"), operating_key().alias("operating_airline_key"),
        normalize("geo_summary").alias("geo_summary"), normalize("geo_region").alias("geo_region"), value.cast("long").alias("value")).alias("e"))
    return one.groupBy("record_id").agg(F.max("e").alias("e")).select("record_id", "e.*").where("operating_airline_key IS NOT NULL")


def extract_entries(passengers: DataFrame, landings: DataFrame) -> dict[str, DataFrame]:
    flown = F.when(is_activity("THRU / TRANSIT"), F.lit(0)).otherwise(F.col("passenger_count"))
    return {"passenger": _entries(passengers, flown), "landing": _entries(landings, F.col("landing_count"))}


def changed_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """The entries that differ between two extracts: `sign` -1 for a value to take out, 1 for one to put in, and `change`."""
    fields = old.columns[1:]
    a, b = (df.select("record_id", F.struct(*fields).alias(name)) for df, name in ((old, "old"), (new, "new")))
    met = a.join(b, "record_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("corrected")
    signed = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("e")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("e")))
    return met.select("record_id", change.alias("change"), F.inline(F.filter(signed, lambda s: s["e"].isNotNull()))).select("record_id", "change", "sign", "e.*")


def updated_sums(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """Sums with the changed entries taken out or put in; a group without records goes."""
    value, sign = F.coalesce("value", F.lit(0)), F.col("sign").cast("long")
    delta = changes.select(*KPI_GRAIN, (value * sign).alias("total"), F.when(F.col("value").isNull(), 0).otherwise(sign).alias("given"), sign.alias("records"))
    added = sums.unionByName(delta).groupBy(*KPI_GRAIN).agg(*(F.sum(c).alias(c) for c in ("total", "given", "records")))
    return added.where("records > 0")


def apply_extract(spark: SparkSession, passengers: DataFrame, landings: DataFrame, records: Records | None = None) -> DataFrame:
    """Bring the saved figures up to date with a full extract of both feeds and return them.

    The first extract counts as added in full. New figures, sums, changes and extract come into force with one
    record; a run that stops before it leaves the old ones, and the next run does the same work again.
    """
    records = records or Records(spark)
    store = TableStore(spark, new_run_dir(spark, "extract"), records)

    def current(name: str, schema: str) -> DataFrame:
        try:
            return records.read(name)
        except LookupError:
            return spark.createDataFrame([], schema)

    changes, sides = [], []
    for feed, entries in extract_entries(passengers, landings).items():
        new = store.save(entries, f"kpi_{feed}_extract")
        changed = changed_entries(current(f"kpi_{feed}_extract", ENTRY), new)
        changes.append(changed.select(F.lit(feed).alias("feed"), "*"))
    saved = store.save(changes[0].unionByName(changes[1]), CHANGES)
    for feed, measure in SIDES.items():
        sums = store.save(updated_sums(current(f"kpi_{feed}_sums", SUMS), saved.where(F.col("feed") == feed)), f"kpi_{feed}_sums")
        sides.append(sums.select(*KPI_GRAIN, F.when(F.col("given") > 0, F.col("total")).alias(measure)))
    figures = store.save(kpi_from_sides(*sides), FIGURES)
    store.publish()
    return figures
