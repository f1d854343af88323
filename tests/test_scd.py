from pyspark.sql import functions as F
from pyspark.sql import Window

from tarmac.plans import scd


def test_history_laws(spark, small_dir):
    h = scd.scd2_geo_region_history(spark, small_dir)
    assert h.groupBy("geo_id").agg(F.sum(F.col("is_current").cast("int")).alias("c")).where("c != 1").count() == 0
    assert h.select("geo_sk").distinct().count() == h.count()
    w = Window.partitionBy("geo_id").orderBy("effective_start_date", "effective_end_date")
    gaps = h.withColumn("nxt", F.lead("effective_start_date").over(w)).where(
        F.col("nxt").isNotNull() & (F.col("nxt") != F.col("effective_end_date")))
    assert gaps.count() == 0


def test_replay_changes_nothing(spark, small_dir):
    first = scd.scd2_geo_region_history(spark, small_dir)
    again = scd.scd2_region_replay_idempotent(spark, small_dir)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_type1_twice_is_once(spark, small_dir):
    from tarmac.operators.scd import scd1_apply
    from tarmac.sources import feeds
    once = scd.scd1_airline_rename(spark, small_dir)
    renames = feeds.read_table(spark, small_dir, "airline_renames")
    twice = scd1_apply(once, renames, "airline_key", "airline_name", "new_name", ["effective_date", "recorded_at", "change_id"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
