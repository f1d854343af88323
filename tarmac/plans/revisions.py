"""Published figures and how they change: every build stays readable, and two builds can be compared."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import safe_divide
from tarmac.plans.conformed import KPI_GRAIN, kpi_from_sides, kpi_sides, null_safe_join
from tarmac.plans.incremental import loaded_until
from tarmac.sources import feeds
from tarmac.sources.store import Records, TableStore, new_run_dir

KPI_TABLE = "passengers_per_landing"


def publish_kpi(pax: DataFrame, land: DataFrame, records: Records) -> None:
    """Save passengers per landing as a new build, which becomes the current one when it is complete."""
    store = TableStore(records.spark, new_run_dir(records.spark, "published-kpi"), records)
    store.save(kpi_from_sides(*kpi_sides(pax, land)), KPI_TABLE, "marts")
    store.publish()


def kpi_revisions(records: Records) -> DataFrame:
    """The figures in which the current build differs from the one before it."""
    measures = ["passengers_excl_transit", "landings"]

    def build(back: int, name: str) -> DataFrame:
        return records.read(KPI_TABLE, back).select(*KPI_GRAIN, F.lit(True).alias(name), *[F.col(m).alias(f"{name}_{m}") for m in measures])

    both = null_safe_join(build(1, "previous"), build(0, "current"), KPI_GRAIN, "full_outer")
    same = [F.col(f"previous_{m}").eqNullSafe(F.col(f"current_{m}")) for m in measures]
    change = F.when(F.col("previous").isNull(), "added").when(F.col("current").isNull(), "removed").when(~(same[0] & same[1]), "changed")
    return both.withColumn("change", change).where("change is not null").select(
        *KPI_GRAIN, "change", *[f"{b}_{m}" for m in measures for b in ("previous", "current")],
        *[safe_divide(f"{b}_passengers_excl_transit", f"{b}_landings").alias(f"{b}_passengers_per_landing") for b in ("previous", "current")])


def published_kpi_revisions(spark: SparkSession, source_dir: str,
                            first_until: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Publish passengers per landing from the rows loaded until `first_until`, then from all; return what changed."""
    pax, land = feeds.passengers(spark, source_dir), feeds.landings(spark, source_dir)
    records = Records(spark, f"{new_run_dir(spark, 'published-kpi')}/records")
    publish_kpi(loaded_until(pax, first_until), loaded_until(land, first_until), records)
    publish_kpi(pax, land, records)
    return kpi_revisions(records)
