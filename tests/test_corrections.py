import datetime as dt
import random

import pytest

from tarmac.plans import as_known, conformed, corrections
from tarmac.sources import feeds
from tarmac.sources.store import Records, TableStore
from tests.oracle import assert_same, duck
from tests.test_trends import landing_rows, passenger_rows

AT = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def made_extract(seed: int, n: int = 120) -> list:
    """Made-up records; another seed corrects about a third of them, withdraws some and adds others."""
    rng, out = random.Random(seed), []
    for i in range(n):
        fixed = random.Random(i)
        choose = rng if fixed.random() < 0.3 or i > n - 15 else fixed
        if choose.random() < 0.9:
            out.append((i, 202001 + choose.randint(0, 2), choose.choice(["AA", "BB", None]), choose.choice(["A", "B", None]), choose.choice([None, 0, 3, 7]), AT))
    return out + out[:5]  # delivered twice


def test_figures_follow_corrected_extracts(spark, tmp_path, monkeypatch):
    records = Records(spark, str(tmp_path / "records"))
    rebuilt = lambda p, q: sorted(map(str, conformed.kpi_from_sides(*conformed.kpi_sides(p.dropDuplicates(["record_id"]), q.dropDuplicates(["record_id"]))).collect()))
    for seed in (1, 2, 2):
        pax, land = passenger_rows(spark, made_extract(seed)), landing_rows(spark, made_extract(seed + 10))
        got = corrections.apply_extract(spark, pax, land, records)
        assert sorted(map(str, got.collect())) == rebuilt(pax, land)
    assert records.read(corrections.CHANGES).count() == 0  # the same extract again
    assert {r.change for r in records.read(corrections.CHANGES, back=1).select("change").distinct().collect()} == {"added", "corrected", "withdrawn"}

    def stop(self):
        raise RuntimeError("stopped")

    before = sorted(map(str, records.read(corrections.FIGURES).collect()))
    third = passenger_rows(spark, made_extract(3)), landing_rows(spark, made_extract(13))
    with monkeypatch.context() as m:
        m.setattr(TableStore, "publish", stop)
        with pytest.raises(RuntimeError):
            corrections.apply_extract(spark, *third, records)
    assert sorted(map(str, records.read(corrections.FIGURES).collect())) == before
    assert sorted(map(str, corrections.apply_extract(spark, *third, records).collect())) == rebuilt(*third)
    empty = corrections.apply_extract(spark, third[0].limit(0), third[1], records)
    assert empty.count() == 0


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_reports_match_reference_sql(spark, request, where):
    source = request.getfixturevalue(where)
    assert_same(as_known.airline_report_as_known(spark, source), duck(source), as_known.AIRLINE_REPORT_AS_KNOWN_SQL)


def test_what_arrives_after_publication_changes_the_current_side_only(spark):
    day = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    early, late = day - dt.timedelta(microseconds=1), day
    rows = [(1, 202001, "AA", "Old", 5, early), (2, 202002, "AA", "New", 7, late), (3, 202003, "BB", "B", 9, late), (1, 202001, "AA", "Old", 5, early)]
    changes = [(1, "BB", "Bee", dt.date(2020, 12, 31), early), (2, "AA", None, dt.date(2021, 1, 1), early), (3, "AA", "Named Later", dt.date(2020, 1, 1), late)]
    renames = spark.createDataFrame(changes, feeds.AIRLINE_RENAME_SCHEMA)
    got = {r.airline_key: tuple(r)[2:] for r in as_known.reports_as_known(passenger_rows(spark, rows), renames).collect()}
    assert got == {"AA": ("OLD", 5, "Named Later", 12), "BB": (None, None, "Bee", 9)}
