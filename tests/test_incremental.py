import datetime as dt

from tarmac.plans import conformed, incremental
from tarmac.sources import feeds
from tarmac.sources.store import SegmentedTable
from tests.oracle import rows_of_spark


def same(a, b):
    from collections import Counter
    return Counter(rows_of_spark(a)) == Counter(rows_of_spark(b))


def test_fact_refresh_equals_full_build(spark, odd_dir, tmp_path):
    table = SegmentedTable(spark, str(tmp_path / "fact"))
    pax = feeds.passengers(spark, odd_dir)
    incremental.refresh_passenger_fact(table, pax)
    first = table.last_commit()
    incremental.refresh_passenger_fact(table, pax)
    full = conformed.passenger_grain(pax)
    got = table.read().select(*full.columns)
    assert same(got, full)
    before = table.last_commit()
    incremental.refresh_passenger_fact(table, pax)
    assert table.last_commit() == before and before == first + 1


def test_stopped_run_leaves_old_state(spark, small_dir, tmp_path):
    table = SegmentedTable(spark, str(tmp_path / "fact"))
    pax = feeds.passengers(spark, small_dir)
    incremental.refresh_passenger_fact(table, pax)
    _, w0 = table.state()
    before = table.read()
    n0 = before.count()
    # a segment written without its commit record, as a run stopped midway leaves it
    conformed.passenger_grain(pax).write.partitionBy("date_id").parquet(str(tmp_path / "fact/segments/seg=s99999999"))
    assert table.read().count() == n0 and table.state()[1] == w0
    incremental.refresh_passenger_fact(table, pax)
    assert same(table.read().select(*conformed.passenger_grain(pax).columns), conformed.passenger_grain(pax))


def test_kpi_refresh_equals_full_build(spark, odd_dir, tmp_path):
    got = incremental.incremental_kpi_refresh(spark, odd_dir, root=str(tmp_path / "kpi"))
    full = conformed.passengers_per_landing_conformed(spark, odd_dir)
    assert same(got, full.select(*got.columns))


def test_kpi_refresh_with_late_watermark_touches_nothing(spark, small_dir, tmp_path):
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    table = SegmentedTable(spark, str(tmp_path / "kpi"))
    pax, land = feeds.passengers(spark, small_dir), feeds.landings(spark, small_dir)
    incremental.refresh_kpi(table, pax, land, late)
    incremental.refresh_kpi(table, pax, land, late)
    assert table.last_commit() == 0


def test_touched_month_without_rows_is_emptied(spark, tmp_path):
    table = SegmentedTable(spark, str(tmp_path / "t"))
    first = spark.createDataFrame([(202301, "a", 1), (202302, "b", 2)], "date_id long, k string, v long")
    table.commit(first, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    empty = spark.createDataFrame([], "date_id long, k string, v long")
    months = spark.createDataFrame([(202301,)], "date_id long")
    table.commit(empty, dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc), months=months)
    rows = sorted(tuple(r) for r in table.read().select("date_id", "k", "v").collect())
    assert rows == [(202302, "b", 2)]
    assert table.state()[1].astimezone(dt.timezone.utc) == dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
