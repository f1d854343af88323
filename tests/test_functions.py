import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions import airline_key, normalize, parse_start_date, strip_suffix, surrogate_key
from tarmac.functions.text import WHITESPACE

ALPHABET = "aBz09 -,.'/" + WHITESPACE + "éÓōÜ"


def python_normalize(s):
    if s is None:
        return None
    return s.strip(WHITESPACE).upper()


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=30))
def test_normalize_matches_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize("v")).collect()]
    assert got == [python_normalize(v) for v in values]


def test_airline_key_rules(spark):
    rows = [("ua", "United"), ("", "Sky-Hop Air, Inc."), (None, "Sky-Hop Air, Inc."), ("  ", "Bay Charter 9"),
            (None, None), ("", "   ")]
    df = spark.createDataFrame(rows, "code string, name string")
    got = [r[0] for r in df.select(airline_key("code", "name")).collect()]
    assert got == ["UA", "SKYHOPAIRINC", "SKYHOPAIRINC", "BAYCHARTER9", None, ""]


def test_start_dates_accept_short_forms_and_fail_on_bad_text(spark):
    ok = spark.createDataFrame([("2023/07/01",), ("2023/7/1",)], "d string").select(parse_start_date("d")).collect()
    assert [r[0] for r in ok] == [dt.date(2023, 7, 1)] * 2
    bad = spark.createDataFrame([("2023-07-01",)], "d string").select(parse_start_date("d"))
    with pytest.raises(Exception):
        bad.collect()


def test_strip_suffix_is_case_sensitive(spark):
    df = spark.createDataFrame([("BAYLINE AIRWAYS - PRE 03/01/2011",), ("Bayline - pre 2011",), (None,)], "n string")
    assert [r[0] for r in df.select(strip_suffix("n")).collect()] == ["BAYLINE AIRWAYS", "Bayline - pre 2011", None]


def test_surrogate_keys_tell_nulls_from_text(spark):
    df = spark.createDataFrame([(None, "a"), ("", "a"), ("null", "a")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("t", "x", "y")).collect()]
    assert len(set(keys)) == 3
