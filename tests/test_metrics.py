from pyspark.sql import functions as F

from loadcast.operators.metrics import hourly_metrics, metric_summary
from tests.helpers import approx


def test_mean_of_hourly_metrics_is_not_pooled(spark):
    # Errors 1 and -1 at hour 0, 0 and 4 at hour 1.
    df = spark.createDataFrame([([0.0, 0.0], [1.0, 0.0]), ([0.0, 0.0], [-1.0, 4.0])], "y array<double>, p array<double>")
    hourly = hourly_metrics(df, {"x": ("y", "p")}, hours=2)
    got = {r.hour: r for r in hourly.collect()}
    assert approx(got[0].rmse, 1.0) and approx(got[1].rmse, 2.828427, 1e-6)
    s = metric_summary(hourly).first()
    assert approx(s.avg_rmse, 1.914214, 1e-6) and approx(s.avg_mae, 1.5)
    pooled = hourly.agg(F.sqrt(F.sum(F.col("rows") * F.col("rmse") ** 2) / F.sum("rows"))).first()[0]
    assert approx(pooled, 2.121320, 1e-6)
