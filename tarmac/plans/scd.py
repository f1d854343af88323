"""Slowly changing dimension jobs on the airport dimensions.

Type 1 renames airlines in place, type 2 keeps the dated history of geographic regions, type 3
keeps the current and previous boarding area of each terminal member. Every job works on a copy
saved as its own demo table and writes each snapshot in full.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import month_start, normalize, period_month, period_year
from tarmac.operators.aggregates import sum_excluding
from tarmac.operators.asof import as_of
from tarmac.operators.scd import OPEN_END, OPEN_START, in_effect, scd1_apply, scd2_apply, scd2_init, scd3_apply
from tarmac.plans.base import is_activity, operating_key
from tarmac.plans.warehouse import Warehouse
from tarmac.sources import feeds
from tarmac.sources.store import TableStore, new_run_dir

EMEA = "EMEA (EUROPE+MIDDLE EAST)"


def scd1_airline_rename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1: overwrite airline names from the rename feed; the last rename of a key wins."""
    wh = Warehouse(spark, source_dir, save_raw=False)
    demo = wh.store.save(wh["dim_airline"], "demo_scd1_airline_start")
    renames = feeds.read_table(spark, source_dir, "airline_renames")
    changed = scd1_apply(demo, renames, "airline_key", "airline_name", "new_name",
                         ["effective_date", "recorded_at", "change_id"])
    return wh.store.save(changed, "demo_scd1_airline")


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def airline_name_history(pax: DataFrame, land: DataFrame, dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Type 2 history of airline names from snapshots of both feeds on `dates` (default: today, in UTC).

    A snapshot has the rows loaded before its date and names each airline as in its latest period. A name that
    differs from the snapshot before closes a version and opens the next; repeating a snapshot changes nothing.
    The feeds are read once for all dates: rows are reduced to the latest name per airline and loading interval,
    so a window holds one airline's intervals, of which there are no more than dates.
    """
    days = sorted(set(dates or [_today()]))
    starts = [F.timestamp_seconds(F.lit((d - dt.date(1970, 1, 1)).days * 86400)) for d in days]

    def latest(df: DataFrame) -> DataFrame:
        first_seen = sum(((F.col("data_loaded_at") >= s).cast("int") for s in starts), F.lit(0))  # the first snapshot having the row
        rows = df.select(operating_key().alias("airline_key"), F.struct("activity_period", normalize("operating_airline").alias("name")).alias("seen"),
                         first_seen.alias("snapshot"))
        rows = rows.where(F.col("airline_key").isNotNull() & F.col("seen.name").isNotNull() & (F.col("snapshot") < len(days)))
        return rows.groupBy("airline_key", "snapshot").agg(F.max("seen").alias("seen"))

    order = Window.partitionBy("airline_key").orderBy("snapshot")
    names = (latest(pax).unionByName(latest(land)).groupBy("airline_key", "snapshot").agg(F.max("seen").alias("seen"))
             .select("airline_key", "snapshot", F.max("seen").over(order)["name"].alias("airline_name")))
    opened = names.withColumn("before", F.lag("airline_name").over(order)).where(~F.col("airline_name").eqNullSafe(F.col("before")))
    start = F.when(F.col("snapshot") == 0, F.lit(OPEN_START)).otherwise(F.get(F.array(*[F.lit(d) for d in days]), F.col("snapshot")))
    dated = opened.withColumn("effective_start_date", start)
    end = F.lead("effective_start_date").over(order)
    return dated.select("airline_key", "airline_name", "effective_start_date",
                        F.coalesce(end, F.lit(OPEN_END)).alias("effective_end_date"), end.isNull().alias("is_current"))


NEW_YEARS = tuple(dt.date(y, 1, 1) for y in range(2000, 2027))


def scd2_airline_snapshots(spark: SparkSession, source_dir: str, dates: Sequence[dt.date] | None = NEW_YEARS) -> DataFrame:
    """Type 2 history of airline names by comparing yearly snapshots of the feeds, for when no change feed exists."""
    store = TableStore(spark, new_run_dir(spark, "airline-history"))
    history = store.save(airline_name_history(feeds.passengers(spark, source_dir), feeds.landings(spark, source_dir), dates), "airline_name_history")
    store.publish()
    return history


def geo_history_start(geo: DataFrame) -> DataFrame:
    return scd2_init(geo, "geo_id", "geo_sk").select(
        "geo_sk", "geo_id", "geo_summary", "geo_region", "effective_start_date", "effective_end_date", "is_current")


def region_changes_by_member(geo: DataFrame, changes: DataFrame) -> DataFrame:
    """Region changes matched to members by the members' original values (conformed spelling)."""
    c = changes.select(normalize("geo_summary").alias("s"), normalize("geo_region").alias("r"),
                       F.col("new_region").alias("new_value"), "effective_date", "change_id")
    g = geo.select("geo_id", "geo_summary", "geo_region")
    return c.join(g, (c["s"] == g["geo_summary"]) & (c["r"] == g["geo_region"]), "inner").select(
        "geo_id", "new_value", "effective_date", "change_id")


def _region_history(wh: Warehouse, source_dir: str) -> DataFrame:
    geo = wh["dim_geo"]
    start = wh.store.save(geo_history_start(geo), "demo_scd2_geo_start")
    changes = region_changes_by_member(geo, feeds.read_table(wh.spark, source_dir, "region_changes"))
    history = scd2_apply(start, changes, "geo_id", "geo_sk", "geo_region", ["effective_date", "change_id"])
    return wh.store.save(history, "demo_scd2_geo")


def scd2_geo_region_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 history of regions: every dated change closes the current version and opens a new one."""
    return _region_history(Warehouse(spark, source_dir, save_raw=False), source_dir)


def scd2_region_replay_idempotent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-apply the region changes to a saved history, skipping those already in effect.

    A change is skipped when its member already has a version starting on the change's date with
    the change's region; on a rerun after a stop every change is skipped and nothing changes. The
    new snapshot is saved under a new name, so the old one stays until the new one is complete.
    """
    wh = Warehouse(spark, source_dir, save_raw=False)
    history = _region_history(wh, source_dir)
    changes = region_changes_by_member(wh["dim_geo"], feeds.read_table(spark, source_dir, "region_changes"))
    done = history.select("geo_id", F.col("effective_start_date").alias("effective_date"),
                          F.col("geo_region").alias("new_value"))
    cond = ((changes["geo_id"] == done["geo_id"]) & (changes["effective_date"] == done["effective_date"])
            & changes["new_value"].eqNullSafe(done["new_value"]))
    pending = changes.join(done, cond, "left_anti")
    replayed = scd2_apply(history, pending, "geo_id", "geo_sk", "geo_region", ["effective_date", "change_id"])
    return wh.store.save(replayed, "demo_scd2_geo_replayed")


def scd2_emea_restatement_demo(spark: SparkSession, source_dir: str, as_of: dt.date | None = dt.date(2024, 6, 1)) -> DataFrame:
    """Move every member with region exactly 'EUROPE' to the EMEA region as of `as_of` (None: today)."""
    as_of = as_of or _today()
    wh = Warehouse(spark, source_dir, save_raw=False)
    geo = wh["dim_geo"]
    start = wh.store.save(geo_history_start(geo), "demo_scd2_geo_start")
    staged = wh.store.save(geo.where(F.col("geo_region") == "EUROPE").select(
        "geo_id", "geo_summary", F.lit(EMEA).alias("new_region")), "stg_geo_changes")
    changes = staged.select("geo_id", F.col("new_region").alias("new_value"), F.lit(as_of).alias("effective_date"))
    return wh.store.save(scd2_apply(start, changes, "geo_id", "geo_sk", "geo_region"), "demo_scd2_geo")


def scd3_terminal_boarding_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 3: keep the current and the previous boarding area of every terminal member."""
    wh = Warehouse(spark, source_dir, save_raw=False)
    term = wh["dim_terminal"]
    demo = wh.store.save(term.select("terminal_id", "terminal", F.col("boarding_area").alias("current_boarding_area"),
                                     F.lit(None).cast("string").alias("previous_boarding_area")),
                         "demo_scd3_terminal_start")
    gates = feeds.read_table(spark, source_dir, "gate_changes")
    c = gates.select(normalize("terminal").alias("t"), normalize("boarding_area").alias("a"),
                     F.col("new_boarding_area").alias("new_value"), "effective_date", "change_id")
    members = term.select("terminal_id", "terminal", "boarding_area")
    matched = c.join(members, (c["t"] == members["terminal"]) & (c["a"] == members["boarding_area"]), "inner")
    changes = matched.select("terminal_id", "new_value", "effective_date", "change_id")
    out = scd3_apply(demo, changes, "terminal_id", "current_boarding_area", "previous_boarding_area",
                     ["effective_date", "change_id"])
    return wh.store.save(out, "demo_scd3_terminal")


def landings_in_effect(landings: DataFrame, history: DataFrame, geo: DataFrame) -> DataFrame:
    """Monthly landings by summary and the region in effect at each month's start; unknown members keep their own region."""
    monthly = landings.groupBy(F.col("activity_period").cast("long").alias("date_id"), normalize("geo_summary").alias("geo_summary"),
                               normalize("geo_region").alias("member_region")).agg(F.sum("landing_count").alias("n"))
    monthly = monthly.withColumn("month_start", month_start(period_year("date_id"), period_month("date_id")))
    members = geo.select("geo_id", "geo_summary", F.col("geo_region").alias("member_region"))
    versions = history.drop("geo_summary").join(members, "geo_id").select("geo_summary", "member_region", "geo_region", "effective_start_date", "effective_end_date")
    found = as_of(monthly, versions, ["geo_summary", "member_region"], "month_start", "effective_start_date", "effective_end_date")
    region = F.when(F.col("version").isNotNull(), F.col("version.geo_region")).otherwise(F.col("member_region"))
    return found.groupBy("date_id", "geo_summary", region.alias("region_in_effect")).agg(F.sum("n").cast("long").alias("landings"))


def landings_by_region_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly landings by the region in effect at each month's start, looked up in the saved region history."""
    wh = Warehouse(spark, source_dir, save_raw=False)
    return landings_in_effect(feeds.landings(spark, source_dir), _region_history(wh, source_dir), wh["dim_geo"])


def passengers_by_region_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly non-transit passengers by the region in effect at each month's start (type 2 lookup).

    Passenger rows are first summed to (month, summary, region); only those few rows meet the
    history, joined by member values and filtered to the version whose interval holds the month.
    """
    wh = Warehouse(spark, source_dir, save_raw=False)
    history = _region_history(wh, source_dir)
    pax = feeds.passengers(spark, source_dir)
    monthly = pax.groupBy(
        F.col("activity_period").cast("long").alias("date_id"),
        normalize("geo_summary").alias("geo_summary"), normalize("geo_region").alias("__r")).agg(
        sum_excluding(F.col("passenger_count"), is_activity("THRU / TRANSIT")).alias("p"))
    monthly = monthly.withColumn("__ms", month_start(period_year("date_id"), period_month("date_id")))
    original = wh["dim_geo"].select("geo_id", F.col("geo_summary").alias("__s"), F.col("geo_region").alias("__o"))
    versions = history.join(original, "geo_id").select(
        "__s", "__o", F.col("geo_region").alias("__v"), "effective_start_date", "effective_end_date")
    cond = ((monthly["geo_summary"] == versions["__s"]) & (monthly["__r"] == versions["__o"])
            & in_effect(monthly["__ms"]))
    joined = monthly.join(versions, cond, "left")
    out = joined.groupBy("date_id", "geo_summary", F.when(F.col("__s").isNotNull(), F.col("__v"))
                         .otherwise(F.col("__r")).alias("region_in_effect")).agg(
        F.sum("p").cast("long").alias("passengers_excl_transit"))
    return out
