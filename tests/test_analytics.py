import math

import pytest

from tarmac.plans import analytics as a
from tarmac.plans import sqltext
from tests.oracle import assert_same, duck

CASES = [
    (a.airline_monthly_rank, a.AIRLINE_MONTHLY_RANK_SQL),
    (a.airline_mom_growth, a.AIRLINE_MOM_GROWTH_SQL),
    (a.ytd_cumulative_passengers, a.YTD_CUMULATIVE_PASSENGERS_SQL),
    (a.rolling_12m_passengers_per_landing, a.ROLLING_12M_PASSENGERS_PER_LANDING_SQL),
    (a.passenger_rollup_year_region_airline, a.PASSENGER_ROLLUP_YEAR_REGION_AIRLINE_SQL),
    (a.terminal_share_of_month, a.TERMINAL_SHARE_OF_MONTH_SQL),
    (a.terminal_area_peak_months, a.TERMINAL_AREA_PEAK_MONTHS_SQL),
    (a.transit_share_by_airline, a.TRANSIT_SHARE_BY_AIRLINE_SQL),
    (a.codeshare_passengers, a.CODESHARE_PASSENGERS_SQL),
    (a.low_fare_share_by_year, a.LOW_FARE_SHARE_BY_YEAR_SQL),
    (a.enplaned_deplaned_balance, a.ENPLANED_DEPLANED_BALANCE_SQL),
    (a.airline_share_of_region, a.AIRLINE_SHARE_OF_REGION_SQL),
    (a.airline_market_concentration, a.AIRLINE_MARKET_CONCENTRATION_SQL),
    (a.seasonality_index_by_region, a.SEASONALITY_INDEX_BY_REGION_SQL),
    (a.airline_service_span, a.AIRLINE_SERVICE_SPAN_SQL),
    (a.month_coverage_check, a.MONTH_COVERAGE_CHECK_SQL),
    (a.landed_weight_per_landing_by_model, a.LANDED_WEIGHT_PER_LANDING_BY_MODEL_SQL),
    (a.airline_fleet_mix_share, a.AIRLINE_FLEET_MIX_SHARE_SQL),
    (a.impute_missing_landed_weight, a.IMPUTE_MISSING_LANDED_WEIGHT_SQL),
    (a.landings_from_passengers_regression, a.LANDINGS_FROM_PASSENGERS_REGRESSION_SQL),
    (a.monthly_passenger_anomalies, a.MONTHLY_PASSENGER_ANOMALIES_SQL),
    (a.approx_heavy_hitter_airlines, a.APPROX_HEAVY_HITTER_AIRLINES_SQL),
]


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, where, i):
    job, sql = CASES[i]
    source = request.getfixturevalue(where)
    assert_same(job(spark, source), duck(source), sql, digits=7)


def test_distinct_airline_estimates_within_bound(spark, small_dir):
    est = {(r[0], r[1]): r[2] for r in a.approx_distinct_airlines_per_month(spark, small_dir).collect()}
    exact_sql = (f"SELECT activity_period, {sqltext.n('geo_region')}, "
                 f"count(DISTINCT {sqltext.key('operating_airline_iata_code', 'operating_airline')}) "
                 f"FROM passenger_stats GROUP BY ALL")
    exact = {(r[0], r[1]): r[2] for r in duck(small_dir).execute(exact_sql).fetchall()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(1, round(0.1 * n))


def test_quantiles_within_rank_window(spark, small_dir):
    got = {r[0]: r for r in a.approx_passenger_count_quantiles(spark, small_dir).collect()}
    key = sqltext.key("operating_airline_iata_code", "operating_airline")
    rows = duck(small_dir).execute(
        f"SELECT {key} AS k, passenger_count FROM passenger_stats WHERE passenger_count IS NOT NULL").fetchall()
    by_key: dict = {}
    for k, v in rows:
        if k is not None:
            by_key.setdefault(k, []).append(v)
    assert got.keys() == by_key.keys()
    for k, vals in by_key.items():
        vals.sort()
        n = len(vals)
        assert got[k][1] == n
        window = math.ceil(0.01 * n)
        for q, value in zip([0.5, 0.9, 0.99], got[k][2:]):
            target = math.ceil(q * n)
            first = vals.index(value) + 1
            last = n - vals[::-1].index(value)
            assert first - window <= target <= last + window


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_identity_components_match_reference_sql(spark, request, where):
    from tarmac.plans import identity
    source = request.getfixturevalue(where)
    assert_same(identity.airline_identity_components(spark, source), duck(source),
                identity.AIRLINE_IDENTITY_COMPONENTS_SQL)


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_identity_kpi_trend_matches_reference_sql(spark, request, where):
    from tarmac.plans import identity
    source = request.getfixturevalue(where)
    assert_same(identity.airline_identity_kpi_trend(spark, source), duck(source),
                identity.AIRLINE_IDENTITY_KPI_TREND_SQL, digits=7)
