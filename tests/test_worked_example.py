"""The warehouse, its reports and its dimension histories on a dozen invented rows, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac.operators.graph import connected_components
from tarmac.plans import incremental, models, scd
from tarmac.sources import feeds
from tarmac.sources.store import SegmentedTable

UNITED, SKY, AMERICAN = ("United Airlines", "UA"), ("Sky-Hop Air, Inc.", None), ("American Airlines", "AA")
NORTH, EUROPE = ("Domestic", "North America"), ("International", "Europe")
WHEN = dt.datetime(2023, 6, 1)

PASSENGERS = [
    (202301, UNITED, NORTH, "Enplaned", "Terminal 3", "F", 1000),
    (202301, (" united airlines ", "ua"), NORTH, "Enplaned", "Terminal 3", "F", 200),
    (202301, UNITED, NORTH, "Thru / Transit", "Terminal 3", "F", 50),
    (202301, SKY, EUROPE, "Deplaned", "International", "A", 500),
    (202201, UNITED, NORTH, "Enplaned", "Terminal 3", "F", 800),
    (202201, SKY, EUROPE, "Thru / Transit", "International", "A", 30),
    (202302, AMERICAN, ("Domestic", "US"), "Enplaned", None, "B", 300),
]
LANDINGS = [
    (202301, UNITED, NORTH, "Narrow-Body", "Boeing", "B737", "800", 8, 1200),
    (202301, UNITED, NORTH, "Wide-Body", "Boeing", "B777", None, 2, 900),
    (202301, SKY, EUROPE, "Wide-Body", "Airbus", "A330", "300", 0, 0),
    (202201, UNITED, NORTH, "Narrow-Body", "Boeing", "B737", "800", 5, 750),
    (202303, ("Ice Freight", "IF"), ("International", "Antarctica"), "Wide-Body", "Boeing", "B747", "400F", 3, 1800),
]


def write_feeds(spark, folder, passengers):
    common = lambda i, p, a, g: (i, p, f"{p // 100}/{p % 100:02d}/01", a[0], a[1], a[0], a[1], *g)
    pax = [(*common(i, p, a, g), act, "Other", t, b, n, WHEN, WHEN) for i, (p, a, g, act, t, b, n) in enumerate(passengers)]
    land = [(*common(i, p, a, g), "Passenger", *rest, WHEN, WHEN) for i, (p, a, g, *rest) in enumerate(LANDINGS)]
    spark.createDataFrame(pax, feeds.PASSENGER_SCHEMA).write.parquet(f"{folder}/passenger_stats.parquet")
    spark.createDataFrame(land, feeds.LANDING_SCHEMA).write.parquet(f"{folder}/landing_stats.parquet")
    day = dt.date(2024, 6, 1)
    renames = [(1, "UA", "UNITED AIRLINES, INC.", day, WHEN), (2, "AA", "AMERICAN AIRLINES, INC.", day, WHEN), (3, "ZZ", "NOBODY", day, WHEN)]
    spark.createDataFrame(renames, feeds.AIRLINE_RENAME_SCHEMA).write.parquet(f"{folder}/airline_renames.parquet")
    spark.createDataFrame([(1, "International", "Europe", "EMEA", day)], feeds.REGION_CHANGE_SCHEMA).write.parquet(f"{folder}/region_changes.parquet")
    gates = [(1, " terminal 3 ", "f", "G", day), (3, "Terminal 3", "F", "H", day), (2, "International", "A", "A", day), (4, "Terminal 3", None, "X", day), (5, "Nowhere", "A", "B", day)]
    spark.createDataFrame(gates, feeds.GATE_CHANGE_SCHEMA).write.parquet(f"{folder}/gate_changes.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return write_feeds(spark, tmp_path_factory.mktemp("feeds"), PASSENGERS)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_dimension_changes(spark, source):
    names = {r.airline_key: r.airline_name for r in scd.scd1_airline_rename(spark, source).collect()}
    assert names == {"UA": "UNITED AIRLINES, INC.", "AA": "AMERICAN AIRLINES, INC.", "IF": "ICE FREIGHT", "SKYHOPAIRINC": "SKY-HOP AIR, INC."}
    history = scd.scd2_geo_region_history(spark, source).collect()
    assert len(history) == 5 and sum(r.is_current for r in history) == 4
    changed = {r.geo_region: (r.effective_start_date, r.effective_end_date) for r in history if r.geo_region in ("EUROPE", "EMEA")}
    day = dt.date(2024, 6, 1)
    assert changed == {"EUROPE": (dt.date(1900, 1, 1), day), "EMEA": (day, dt.date(9999, 12, 31))}


def test_every_region_gets_twelve_months(spark):
    history = [("A", y, m, 100.0) for y in (2022, 2023, 2024) for m in range(1, 13)] + [("A", 2025, m, 100.0) for m in (1, 2, 3)]
    history += [(None, 2025, 2, 7.0), (None, 2025, 3, 7.0), ("B", 2025, 3, 5.0)]
    out = models.seasonal_forecast(spark.createDataFrame(history, "geo_region string, year long, month long, passengers double")).collect()
    assert {(r.geo_region, r.month) for r in out} == {(g, m) for g in ("A", "B", None) for m in range(1, 13)}
    assert {(r.geo_region, round(r.forecast_passengers, 6)) for r in out} == {("A", 100.0), ("B", 5.0), (None, 7.0)}


def test_long_chains_form_one_component(spark):
    chain = spark.range(300).select(F.format_string("n%03d", "id").alias("src"), F.format_string("n%03d", F.col("id") + 1).alias("dst"))
    assert {(r.component) for r in connected_components(chain).collect()} == {"n000"}


@pytest.mark.parametrize("stop", ["segment written", "committing"])
def test_a_stopped_refresh_is_completed_by_the_next(spark, source, tmp_path, monkeypatch, stop):
    pax = feeds.passengers(spark, source)
    table = SegmentedTable(spark, str(tmp_path / "fact"))
    before = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)  # earlier than all rows: the first build is empty
    incremental.refresh_passenger_fact(table, pax, before)
    with monkeypatch.context() as m:
        if stop == "segment written":
            calls = iter([table.state(), table.state()])
            m.setattr(table, "state", lambda: next(calls) if stop else None)  # the third look, after the segment, fails
        else:
            m.setattr(type(pax), "coalesce", lambda *_: 1 / 0)
        with pytest.raises((StopIteration, ZeroDivisionError)):
            incremental.refresh_passenger_fact(table, pax, before)
    incremental.refresh_passenger_fact(table, pax, before)
    schema = incremental.passenger_grain(pax).schema
    assert table.read(schema).agg(F.sum("passenger_count")).first()[0] == 2880


def test_load_time_filter_reaches_the_files(spark, source):
    plan = incremental.loaded_after(feeds.passengers(spark, source), WHEN.replace(tzinfo=dt.timezone.utc))._jdf.queryExecution().toString()
    assert "GreaterThan(data_loaded_at" in plan


def test_boarding_areas_keep_their_previous_value(spark, source):
    got = rows(scd.scd3_terminal_boarding_area(spark, source), "terminal", "current_boarding_area", "previous_boarding_area")
    assert got == [("INTERNATIONAL", "A", "A"), ("TERMINAL 3", "H", "G"), (None, "B", None)]


def test_europe_moves_to_a_wider_region(spark, source):
    got = rows(scd.scd2_emea_restatement_demo(spark, source), "geo_summary", "geo_region", "effective_start_date", "effective_end_date", "is_current")
    start, day, end = dt.date(1900, 1, 1), dt.date(2024, 6, 1), dt.date(9999, 12, 31)
    europe = [r for r in got if r[0] == "INTERNATIONAL" and r[1] != "ANTARCTICA"]
    assert europe == [("INTERNATIONAL", "EMEA (EUROPE+MIDDLE EAST)", day, end, True), ("INTERNATIONAL", "EUROPE", start, day, False)]
    assert all(r[2:] == (start, end, True) for r in got if r not in europe) and len(got) == 5
