import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tarmac.operators.asof import as_of
from tarmac.plans import scd
from tarmac.sources import feeds


def test_versions_match_a_search_by_hand(spark):
    rng, day = random.Random(6), dt.date(2020, 1, 1)
    versions = []
    for key in ("busy", "few", None, "gap"):
        starts = sorted(rng.sample(range(400), 3 if key == "few" else 25))
        for a, b in zip(starts, [*starts[1:], None]):
            end = None if b is None else day + dt.timedelta(b - (5 if key == "gap" and b - a > 5 else 0))
            versions.append((key, day + dt.timedelta(a), end, rng.randrange(1000)))
    rows = [(i, "busy" if rng.random() < 0.7 else rng.choice(["few", None, "gap", "unknown"]), day + dt.timedelta(rng.randrange(420))) for i in range(2000)] + [(2000, "few", None)]

    def by_hand(key, at):
        found = [v for v in versions if at and v[0] == key and v[1] <= at]
        last = max(found, key=lambda v: v[1], default=None)
        return last[3] if last and (last[2] is None or at < last[2]) else None

    known = spark.createDataFrame(versions, "member string, since date, until date, value long")
    asked = spark.createDataFrame(rows, "id long, member string, day date")
    want = {i: by_hand(k, d) for i, k, d in rows}
    for ranges in (1, 16):
        got = as_of(asked, known, ["member"], "day", "since", "until", ranges).collect()
        assert len(got) == len(rows) and {r.id: r.version and r.version.value for r in got} == want
    assert as_of(asked.limit(0), known, ["member"], "day", "since").count() == 0
    assert as_of(asked, known.limit(0), ["member"], "day", "since").where("version IS NOT NULL").count() == 0


def test_regions_follow_their_changes(spark, small_dir):
    got = scd.landings_by_region_as_of(spark, small_dir)
    total = feeds.landings(spark, small_dir).agg(F.sum("landing_count")).first()[0]
    assert got.agg(F.sum("landings")).first()[0] == total
