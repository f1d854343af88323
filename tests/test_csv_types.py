import pytest
from pyspark.sql import functions as F
from tarmac.sources import feeds

# made-up fields for the test: the values of one column and the type that fits them all
COLUMNS = {
    "Whole": (["1", " 007\t", "-9223372036854775808", "+5"], "bigint"),
    "Beyond 64 Bits": (["1", "9223372036854775808", "2", "3"], "string"),
    "Beyond And Decimal": (["1.5", "9223372036854775808", "2", "3"], "string"),
    "Decimal": (["1", "1.5", ".5e-3", " 2. "], "double"),
    "Suffixed": (["1", "1.5f", "2", "3"], "string"),
    "Truth": (["True", "FALSE", "NaN", "true"], "boolean"),
    "Yes": (["True", "yes", "NA", "true"], "string"),
    "Padded Truth": ([" True", "FALSE", "true", "true"], "string"),
    "No-Break": (["1", " 2", "3", "4"], "string"),
    "Line": (["1\n", "2", "3", "4\n5"], "string"),
    "Nothing": (["", "NA", "null", "#N/A"], "string"),
    "Some": (["", "12", "n/a", "13"], "bigint"),
    "Dated": (["2020/01/01", "2020/01/02", "", ""], "string"),
}


def write(folder, rows) -> str:
    folder.mkdir()
    for i, part in enumerate(rows):
        lines = [",".join(COLUMNS)] + [",".join(f'"{COLUMNS[c][0][r]}"' for c in COLUMNS) for r in part]
        (folder / f"{i}.csv").write_text("\n".join(lines) + "\n")
    return str(folder)


@pytest.mark.parametrize("files", [[[0, 1, 2, 3]], [[3], [1, 0], [2]]])
def test_each_column_gets_the_narrowest_type_that_fits_all_values(spark, tmp_path, files):
    path = write(tmp_path / "feed", files)
    rows, report = feeds.load_fields(spark, path)
    found = {r.column_name: (r.data_type, r.missing_count) for r in report.collect()}
    assert found == {c: (t, sum(v in feeds.NULL_TOKENS for v in values)) for c, (values, t) in COLUMNS.items()}
    typed = feeds.read_csv(spark, path)
    assert typed.schema == rows.schema and sorted(map(str, typed.collect())) == sorted(map(str, rows.collect()))
    assert {feeds.column_name(c): t for c, (_, t) in COLUMNS.items()} == dict(typed.dtypes)
    assert sorted(r.whole for r in typed.collect()) == [-2**63, 1, 5, 7]
    assert sorted(r.decimal for r in typed.collect()) == [0.0005, 1.0, 1.5, 2.0]


def test_one_odd_value_widens_its_own_column_only(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("a"), F.when(F.col("id") == 777, "x").otherwise(F.col("id").cast("string")).alias("b.c"))
    assert [tuple(r) for r in feeds.column_types(df).collect()] == [("a", "bigint", 0), ("b.c", "string", 0)]
    assert [tuple(r) for r in feeds.column_types(df.limit(0)).collect()] == [("a", "string", 0), ("b.c", "string", 0)]


def test_headings_that_clash_are_refused(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("GEO Region,Geo-Region\na,b\n")
    with pytest.raises(ValueError, match="geo_region"):
        feeds.read_csv(spark, str(tmp_path / "feed.csv"))
