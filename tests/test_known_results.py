"""Results that follow from the definition: constant data has no correlation, new meters take the pooled forecast."""

import pytest
from pyspark.sql import functions as F

from loadcast.operators.autoregression import fit_ar1, forecast_ar1, pooled_ar1
from loadcast.plans import reports
from loadcast.session import training_path
from tests.helpers import frame, typed_row


def test_constant_side_has_no_correlation(spark, monkeypatch):
    rows = frame(spark, [typed_row(i, f"2021-01-0{d}", load=float(d * i)) for i in (1, 2) for d in range(1, 6)])
    monkeypatch.setattr(reports, "repair_and_label", lambda *_: rows)
    out = reports.weather_load_correlation(spark, "unused").collect()
    assert out and all(r.pearson is None and r.days == 5 for r in out)


def test_new_meter_takes_the_pooled_fit(spark):
    days = [f"2021-01-{d:02d}" for d in range(1, 9)]
    history = spark.createDataFrame(
        [(m, d, [float(10 * m + i % 3)] * 24) for m in (1, 2) for i, d in enumerate(days)], "mp_id long, day string, curve array<double>"
    ).withColumn("day", F.to_date("day"))
    pooled = pooled_ar1(history)
    new = spark.createDataFrame([(99, [12.0] * 24)], "mp_id long, load array<double>")
    got = forecast_ar1(new, fit_ar1(history), pooled=pooled).first().arima_tload
    c, phi = pooled[0]
    assert got[0] == pytest.approx(c + phi * 12.0) and got[0] > 9


def test_two_pairs_fit_a_line_and_a_constant_meter_takes_the_pooled_fit(spark):
    curves = {1: [1.0, 3.0, 7.0], 2: [0.1, 0.1, 0.1]}  # the first follows y = 1 + 2x
    history = spark.createDataFrame(
        [(m, f"2021-01-0{d}", [v] * 24) for m, c in curves.items() for d, v in enumerate(c, 1)], "mp_id long, day string, curve array<double>"
    ).withColumn("day", F.to_date("day"))
    fits = {r.mp_id: (r.c, r.phi) for r in fit_ar1(history, min_pairs=2).where("hour = 5").collect()}
    assert fits[1] == pytest.approx((1.0, 2.0)) and fits[2] == pytest.approx(pooled_ar1(history)[5])


def test_models_are_keyed_to_training_tables_only(spark, tmp_path):
    for name in ("meter_days.parquet", "feature_levels.parquet"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part-0").write_text("x")
    before = training_path(spark, str(tmp_path), "models")
    (tmp_path / "meter_day_feed-2.parquet").write_text("new")
    assert training_path(spark, str(tmp_path), "models") == before
    (tmp_path / "meter_days.parquet" / "part-1").write_text("more")
    assert training_path(spark, str(tmp_path), "models") != before
