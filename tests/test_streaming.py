import pytest
from pyspark.sql import functions as F

from tarmac.sources import feeds
from tarmac.streaming import ingest, lateness
from tests.oracle import assert_same, duck, rows_of_spark


def stage(spark, df, landing, slices):
    """Write `df` as arrival-ordered files, `slices` spans of load years, oldest first (test input staging)."""
    years = df.select(F.min(F.year("data_loaded_at")), F.max(F.year("data_loaded_at"))).first()
    lo, hi = years[0], years[1]
    width = max(1, (hi - lo + slices) // slices)
    tagged = df.withColumn("__s", F.floor((F.year("data_loaded_at") - lo) / width))
    for i in range(0, (hi - lo) // width + 1):
        tagged.where(F.col("__s") == i).drop("__s").coalesce(1).write.mode("append").parquet(landing)


def same(a, b):
    from collections import Counter
    return Counter(rows_of_spark(a)) == Counter(rows_of_spark(b))


def test_passenger_stream_equals_batch_and_survives_restart(spark, odd_dir, tmp_path):
    pax = feeds.passengers(spark, odd_dir)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    middle = pax.select(F.percentile_approx(F.unix_micros("data_loaded_at"), 0.5)).first()[0]
    early = F.unix_micros("data_loaded_at") <= F.lit(middle)
    half, rest = pax.where(early), pax.where(~early)
    stage(spark, half, landing, 2)
    ingest.ingest_passengers(spark, landing, out, ck)
    stage(spark, rest, landing, 2)
    stage(spark, pax.limit(50), landing, 1)  # re-delivered copies arriving late
    got = ingest.ingest_passengers(spark, landing, out, ck)
    want = ingest.passenger_totals(pax)
    assert same(got, want.select(*got.columns))


def test_landing_stream_equals_batch(spark, small_dir, tmp_path):
    land = feeds.landings(spark, small_dir)
    landing = str(tmp_path / "in")
    stage(spark, land, landing, 3)
    got = ingest.ingest_landings(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"), files_per_batch=2)
    assert same(got, ingest.landing_totals(land).select(*got.columns))


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_late_arrival_matches_reference_sql(spark, request, where):
    source = request.getfixturevalue(where)
    assert_same(lateness.late_arrival_cutoff(spark, source), duck(source), lateness.LATE_ARRIVAL_CUTOFF_SQL)


def test_stream_state_is_kept_on_disk(spark, small_dir, tmp_path):
    stage(spark, feeds.landings(spark, small_dir), str(tmp_path / "in"), 1)
    ingest.ingest_landings(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert list((tmp_path / "ck" / "state").rglob("*.changelog")) and not list((tmp_path / "ck" / "state").rglob("*.delta"))
    assert spark.conf.get(f"{ingest.STATE_STORE}.providerClass", None) is None
