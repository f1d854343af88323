"""Slumps, late months, changes of the KPI, backtests, published figures and name histories on invented rows."""

import datetime as dt
import random

import pytest

from tarmac.plans import incremental, models, revisions, scd, trends
from tarmac.sources import feeds
from tarmac.sources.store import Records, TableStore

UTC = dt.timezone.utc
MONTHS = "geo_region string, year long, month long, passengers double"


def passenger_rows(spark, rows):
    """Feed rows from (record_id, period, code, name, count, loaded_at)."""
    full = [(i, p, "2020/01/01", name, code, name, code, "Domestic", "US", "Enplaned", "Other", "T1", "A", n, at, at) for i, p, code, name, n, at in rows]
    return spark.createDataFrame(full, feeds.PASSENGER_SCHEMA)


def landing_rows(spark, rows):
    full = [(i, p, "2020/01/01", name, code, name, code, "Domestic", "US", "Passenger", "Wide-Body", "B", "M", None, n, 1, at, at) for i, p, code, name, n, at in rows]
    return spark.createDataFrame(full, feeds.LANDING_SCHEMA)


def slump_by_hand(series, first, last):
    """The definition, month by month."""
    total = {m: sum(series.get(k, 0) for k in range(m - 11, m + 1)) for m in range(first + 11, last + 1)}
    best, top = None, 0
    for m, s in total.items():
        top = max(top, s)
        slump = 1 - s / top if top else 0.0
        if best is None or slump > best[0]:
            best = (slump, m, top)
    slump, trough, peak = best
    if slump == 0:
        return (0.0,) + (None,) * 5
    after = [m for m, s in total.items() if m > trough and s >= peak]
    return slump, min(m for m, s in total.items() if s == peak), peak, trough, total[trough], min(after, default=None)


def test_slumps_match_their_definition(spark):
    rng = random.Random(5)
    period = lambda at: None if at is None else at // 12 * 100 + at % 12 + 1
    series = {g: {at: rng.choice([0, 1, 5, 20]) for at in range(24000 + lag, 24050) if rng.random() < 0.7} for lag, g in enumerate(["A", "B", None])}
    series["flat"] = {at: 3 for at in range(24000, 24050)}
    rows = [(g, at // 12, at % 12 + 1, float(n)) for g, s in series.items() for at, n in s.items()]
    found = {r[0]: tuple(r[1:]) for r in trends.slump_and_recovery(spark.createDataFrame(rows, MONTHS)).collect()}
    for g, s in series.items():
        slump, at, peak, trough, low, again = slump_by_hand(s, 24000, 24049)
        assert found[g] == (pytest.approx(slump), period(at), peak, period(trough), low, period(again))


def test_a_feed_shorter_than_a_year_has_no_slumps(spark):
    assert trends.slump_and_recovery(spark.createDataFrame([("A", 2020, 1, 1.0)], MONTHS)).collect() == []


def test_recent_months_are_estimated_from_older_ones(spark):
    rows = []
    for i, at in enumerate(range(2018 * 12, 2023 * 12)):  # 60 of 100 passengers arrive a month later, 40 three months later
        for late, n in ((1, 60), (3, 40)):
            y, m = divmod(at + late, 12)
            rows.append((2 * i + (late == 3), at // 12 * 100 + at % 12 + 1, "AA", "A", n, dt.datetime(y, m + 1, 15, tzinfo=UTC)))
    rows.append(rows[0])  # delivered twice
    got = {r.age: tuple(r)[3:] for r in trends.nowcast(passenger_rows(spark, rows), dt.date(2022, 1, 1)).collect()}
    assert got[0] == (0, 0.0, None, 100) and got[1] == got[2] == (60, 0.6, 100.0, 100)
    assert all(got[age] == (100, 1.0, 100.0, 100) for age in range(3, 12))


def test_effects_add_up_to_the_change(spark):
    kpi = spark.createDataFrame([(2020, "A", 100, 10), (2020, "B", 50, 1), (2021, "A", 300, 20), (2021, "C", 9, 3), (2021, "D", 7, 0), (2023, "A", 1, 1)],
                                "year long, operating_airline_key string, passengers_excl_transit long, landings long")
    rows = trends.decompose_change(kpi).collect()
    assert {(r.year, r.operating_airline_key) for r in rows} == {(2021, "A"), (2021, "B"), (2021, "C")}
    change = 309 / 23 - 150 / 11
    assert all(r.kpi_change == pytest.approx(change) for r in rows)
    assert sum(r.own_effect + r.mix_effect for r in rows) == pytest.approx(change)


def test_backtest_uses_earlier_rows_only(spark):
    history = [(g, y, m, float(100 * m + 10 * y % 70)) for g in ("A", None) for y in range(2015, 2021) for m in range(1, 13)]
    later = [(g, y, m, n * (9 if y == 2020 else 1)) for g, y, m, n in history]
    runs = [{(r.test_year, r.geo_region): r for r in models.backtest(spark.createDataFrame(h, MONTHS)).collect()} for h in (history, later)]
    assert set(runs[0]) == {(y, g) for y in range(2017, 2021) for g in ("A", None)}
    year = lambda y: [n for g, yy, _, n in history if g == "A" and yy == y]
    naive = sum(abs(a - b) for a, b in zip(year(2018), year(2017))) / sum(year(2018))
    assert runs[0][2018, "A"].naive_error == pytest.approx(naive)
    assert all(runs[0][k] == runs[1][k] for k in runs[0] if k[0] < 2020)


def test_revisions_show_what_a_new_build_changed(spark, tmp_path):
    old, new = dt.datetime(2023, 1, 1, tzinfo=UTC), dt.datetime(2024, 6, 1, tzinfo=UTC)
    pax = passenger_rows(spark, [(1, 202001, "AA", "A", 10, old), (2, 202001, "AA", "A", 5, new), (3, 202001, "BB", "B", 7, old), (4, 202001, "CC", "C", 8, new)])
    land = landing_rows(spark, [(1, 202001, "AA", "A", 5, old), (2, 202001, "BB", "B", 1, old), (3, 202001, "CC", "C", 2, old)])
    records = Records(spark, str(tmp_path / "records"))
    for until in (old, new):
        revisions.publish_kpi(incremental.loaded_until(pax, until), land, records)
        TableStore(spark, str(tmp_path / f"stopped-{until.year}"), records).save(pax, revisions.KPI_TABLE)  # a build that stopped before its record
    got = {r.operating_airline_key: (r.change, r.previous_passengers_excl_transit, r.current_passengers_per_landing) for r in revisions.kpi_revisions(records).collect()}
    assert got == {"AA": ("changed", 10, 3.0), "CC": ("added", None, 4.0)}
    revisions.publish_kpi(pax, land, records)
    assert revisions.kpi_revisions(records).count() == 0


def test_name_history_follows_snapshots(spark):
    at = lambda y: dt.datetime(y, 6, 1, tzinfo=UTC)
    pax = passenger_rows(spark, [(1, 201901, "AA", "Old", 1, at(2019)), (2, 202101, "AA", "New", 1, at(2021)), (3, 201801, "AA", "Older", 1, at(2022)),
                                 (4, 202101, "BB", "Late", 1, at(2021)), (5, 202301, "AA", "Unseen", 1, at(2023))])
    land = landing_rows(spark, [(1, 202101, "AA", "Newer", 1, at(2021))])
    days = [dt.date(y, 1, 1) for y in (2020, 2021, 2022, 2023)]
    got = sorted(tuple(r) for r in scd.airline_name_history(pax, land, days).collect())
    start, end = dt.date(1900, 1, 1), dt.date(9999, 12, 31)
    assert got == [("AA", "NEWER", days[2], end, True), ("AA", "OLD", start, days[2], False), ("BB", "LATE", days[2], end, True)]
    assert sorted(tuple(r) for r in scd.airline_name_history(pax, land, [*days, days[3]]).collect()) == got
