import os

import pytest
from pyspark.sql import functions as F

from tarmac.plans import analytics, conformed
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir, tmp_path_factory):
    """A copy of the small tables where one carrier holds well over a third of the passenger rows.

    The extra rows are made up for the test: copies of that carrier's rows with new record ids.
    """
    out = tmp_path_factory.mktemp("skewed")
    pax = spark.read.parquet(os.path.join(small_dir, "passenger_stats.parquet"))
    hot = pax.where(F.col("operating_airline_iata_code") == "BL")
    copies = [hot.withColumn("record_id", F.col("record_id") + F.lit(10_000_000 * (i + 1))) for i in range(6)]
    skewed = pax
    for c in copies:
        skewed = skewed.unionByName(c)
    skewed.write.parquet(str(out / "passenger_stats.parquet"))
    for t in ["landing_stats", "passenger_docs", "airline_renames", "region_changes", "gate_changes"]:
        spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")).write.parquet(str(out / f"{t}.parquet"))
    share = skewed.where(F.col("operating_airline_iata_code") == "BL").count() / skewed.count()
    assert share > 1 / 3
    return str(out)


@pytest.mark.parametrize("job,sql", [
    (conformed.passengers_per_landing_conformed, conformed.PASSENGERS_PER_LANDING_CONFORMED_SQL),
    (analytics.airline_monthly_rank, analytics.AIRLINE_MONTHLY_RANK_SQL),
    (analytics.airline_market_concentration, analytics.AIRLINE_MARKET_CONCENTRATION_SQL),
])
def test_hot_carrier_gives_exact_results(spark, skewed_dir, job, sql):
    assert_same(job(spark, skewed_dir), duck(skewed_dir), sql, digits=7)
