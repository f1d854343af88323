import pytest

from tarmac.plans import analytics, conformed
from tarmac.sources import feeds


def test_read_csv_with_quotes_and_null_tokens(spark, tmp_path):
    # made-up CSV rows for the test
    path = tmp_path / "feed.csv"
    path.write_text('record_id,activity_period,operating_airline,passenger_count\n'
                    '1,202301,"Sky-Hop Air, ""The"" Inc.",120\n'
                    '2,202302,NA,\n')
    schema = feeds.T.StructType([feeds.T.StructField("record_id", feeds.T.LongType()),
                                 feeds.T.StructField("activity_period", feeds.T.LongType()),
                                 feeds.T.StructField("operating_airline", feeds.T.StringType()),
                                 feeds.T.StructField("passenger_count", feeds.T.LongType())])
    rows = sorted(feeds.read_csv(spark, str(path), schema).collect())
    assert rows[0].operating_airline == 'Sky-Hop Air, "The" Inc.' and rows[0].passenger_count == 120
    assert rows[1].operating_airline is None and rows[1].passenger_count is None


SLOW_PATH = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "Window [", "WindowGroupLimit")


@pytest.mark.parametrize("job", [
    analytics.airline_monthly_rank, analytics.codeshare_passengers, analytics.impute_missing_landed_weight,
    conformed.passengers_per_landing_conformed, conformed.passenger_landing_coverage,
    
])
def test_plans_have_no_cartesian_products_or_python(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in SLOW_PATH[:4]:
        assert bad not in plan


def test_unpartitioned_windows_are_absent(spark, small_dir):
    for job in [analytics.airline_monthly_rank, analytics.terminal_share_of_month, analytics.rolling_12m_passengers_per_landing]:
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        for line in plan.splitlines():
            if "Window [" in line:
                assert "], [" in line.split("Window [", 1)[1] and not line.rstrip().endswith("[]")
