import numpy as np
from pyspark.sql import functions as F

from tarmac.plans import models
from tarmac.sources import feeds


def test_forecast_beats_naive_forecasts_on_held_out_year(spark):
    import os
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    monthly = models.regional_monthly(feeds.passengers(spark, source))
    last = monthly.agg(F.max("year")).first()[0]
    fc = models.seasonal_forecast(monthly, train_until=last - 1)
    actual = monthly.where(F.col("year") == last).select("geo_region", "month", "passengers")
    before = monthly.where(F.col("year") == last - 1)
    flat = before.groupBy("geo_region").agg(F.avg("passengers").alias("flat"))
    same_month = before.select("geo_region", "month", F.col("passengers").alias("same_month"))
    joined = (fc.join(actual, ["geo_region", "month"]).join(flat, "geo_region")
              .join(same_month, ["geo_region", "month"], "left").where(F.col("passengers") > 20000))
    rows = joined.select("forecast_passengers", "passengers", "flat", "same_month").collect()
    assert len(rows) >= 24

    def mape(i):
        return np.mean([abs((r[i] or 0.0) - r[1]) / r[1] for r in rows])

    assert mape(0) < mape(2) and mape(0) < mape(3) and mape(0) < 0.3


def test_forecast_covers_every_region_month(spark, small_dir):
    fc = models.forecast_monthly_passengers_by_region(spark, small_dir)
    assert fc.where(F.col("forecast_passengers") < 0).count() == 0
    assert fc.select("geo_region", "month").distinct().count() == fc.count()


def test_clusters_assign_each_airline_to_nearest_centre(spark, small_dir):
    out = models.airline_route_profile_clusters(spark, small_dir, k=3)
    rows = out.collect()
    keys = [r.operating_airline_key for r in rows]
    assert len(keys) == len(set(keys))
    feats = [c for c in out.columns if c.startswith(("region_", "terminal_", "body_")) or c == "transit_share"]
    x = np.array([[r[c] for c in feats] for r in rows])
    labels = np.array([r.cluster for r in rows])
    centres = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    for xi, li in zip(x, labels):
        d = {c: np.sum((xi - m) ** 2) for c, m in centres.items()}
        assert d[li] <= min(d.values()) + 1e-6
