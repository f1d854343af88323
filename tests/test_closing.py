import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.sources import feeds
from tarmac.streaming import closing
from tests.oracle import assert_same, duck
from tests.test_trends import landing_rows, passenger_rows

CLOSED = dt.datetime(2020, 5, 1, tzinfo=dt.timezone.utc)  # 1 February 2020 and 90 days
SECOND = dt.timedelta(seconds=1)


def deliver(df, folder) -> None:
    df.coalesce(1).write.mode("append").parquet(str(folder))


def test_a_month_closes_once_both_feeds_are_past_its_time(spark, tmp_path):
    pax, land, out = tmp_path / "p", tmp_path / "l", str(tmp_path / "out")
    run = lambda: sorted((r.date_id, r.operating_airline_key or "", *tuple(r)[2:5]) for r in closing.close_months(spark, str(pax), str(land), out).collect())
    early, late = CLOSED - SECOND, CLOSED
    deliver(passenger_rows(spark, [(1, 202001, "AA", "A", 10, early), (2, 202001, None, None, 4, early), (1, 202001, "AA", "A", 10, early)]), pax)
    deliver(landing_rows(spark, [(1, 202001, "AA", "A", 4, early - SECOND)]), land)
    assert run() == []
    # another file with the same load time as the last row, then one feed runs ahead
    deliver(passenger_rows(spark, [(3, 202001, "AA", "A", 5, early)]), pax)
    deliver(passenger_rows(spark, [(4, 202001, "AA", "A", 100, late), (5, 202002, "AA", "A", 7, late)]), pax)
    assert run() == []
    deliver(landing_rows(spark, [(2, 202001, "AA", "A", 2, early)]), land)
    deliver(landing_rows(spark, [(3, 202001, "AA", "A", 50, late)]), land)
    want = [(202001, "", 4, 0, None), (202001, "AA", 15, 6, 2.5)]
    assert run() == want
    assert closing.close_months(spark, str(pax), str(land), out).first().closed_at.astimezone(dt.timezone.utc) == CLOSED
    deliver(landing_rows(spark, [(3, 202001, "AA", "A", 50, late), (4, 202001, "AA", "A", 9, late + SECOND)]), land)
    assert run() == want
    closing.advance(out)(spark.createDataFrame([], "feed string"), 0)  # a batch repeated after a stop
    assert run() == want
    assert sorted((r.feed, r.record_id) for r in closing.corrections(spark, out).collect()) == [("landing", 3), ("landing", 4), ("passenger", 4)]


@pytest.mark.parametrize("slices", [1, 4])
def test_published_months_match_reference_sql(spark, small_dir, tmp_path, slices):
    for name, read in (("p", feeds.passengers), ("l", feeds.landings)):
        rows = read(spark, small_dir)
        cuts = [rows.selectExpr(f"percentile(unix_micros(data_loaded_at), {i / slices})").first()[0] for i in range(1, slices)]
        at = F.size(F.filter(F.array(*(F.lit(c) for c in [0, *cuts])), lambda c: c < F.unix_micros("data_loaded_at"))) - 1
        for i in range(slices):
            deliver(rows.where(at == i), tmp_path / name)
    got = closing.close_months(spark, str(tmp_path / "p"), str(tmp_path / "l"), str(tmp_path / "out"))
    assert_same(got, duck(small_dir), closing.STREAMING_MONTH_CLOSE_SQL)


def test_sums_of_a_batch_are_small_tables_in_one_file(spark, tmp_path):
    pax, land, out = tmp_path / "p", tmp_path / "l", tmp_path / "out"
    deliver(passenger_rows(spark, [(i, 202001, f"A{i}", "A", 10, CLOSED - SECOND) for i in range(40)]), pax)
    deliver(landing_rows(spark, [(i, 202001, f"A{i}", "A", 2, CLOSED - SECOND) for i in range(40)]), land)
    assert closing.close_months(spark, str(pax), str(land), str(out)).count() == 0
    files = list(out.glob("batches/*/core/open_months/*.parquet"))
    assert len(files) == 1 and spark.read.parquet(str(files[0])).count() == 40
