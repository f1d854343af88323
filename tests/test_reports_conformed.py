import pytest

from tarmac.plans import conformed as c
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (c.build_fact_passenger_conformed, c.FACT_PASSENGER_CONFORMED_SQL),
    (c.build_fact_landings_conformed, c.FACT_LANDINGS_CONFORMED_SQL),
    (c.passengers_per_landing_conformed, c.PASSENGERS_PER_LANDING_CONFORMED_SQL),
    (c.passenger_landing_coverage, c.PASSENGER_LANDING_COVERAGE_SQL),
])
@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_conformed_match_reference_sql(spark, request, job, sql, where):
    source = request.getfixturevalue(where)
    assert_same(job(spark, source), duck(source), sql)


def test_conformed_totals_equal_raw(spark, odd_dir):
    fact = c.build_fact_passenger_conformed(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/passenger_stats.parquet")
    assert fact.agg({"passenger_count": "sum"}).first()[0] == raw.agg({"passenger_count": "sum"}).first()[0]
