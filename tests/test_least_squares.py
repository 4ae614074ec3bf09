"""Linear models from shared sums predict what separate least-squares fits predict."""

import os

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from loadcast.operators import models as mdl
from loadcast.operators.least_squares import fit_least_squares
from loadcast.plans import prepare


def frame(spark, x, y):
    rows = [(a.tolist(), *map(float, b)) for a, b in zip(x, y, strict=True)]
    names = [f"y{k}" for k in range(y.shape[1])]
    table = spark.createDataFrame(rows, "x array<double>, " + ", ".join(f"{n} double" for n in names))
    return table.withColumn("features", mdl.array_to_vector("x")), {n: f"p_{n}" for n in names}


def test_known_coefficients_come_back(spark):
    rnd = np.random.default_rng(1)
    x = rnd.normal([0, 500, -3], [1, 40, 0.01], (200, 3))
    truth = np.array([[2.0, 0.5, -7.0], [0.0, 1.0, 3.0]])
    rows, names = frame(spark, x, x @ truth.T + [4.0, -1.0])
    fitted = fit_least_squares(rows, names)
    for k, a in enumerate([4.0, -1.0]):
        assert fitted[f"y{k}"].coefficients.toArray() == pytest.approx(truth[k], rel=1e-6, abs=1e-6)
        assert fitted[f"y{k}"].intercept == pytest.approx(a, abs=1e-4)


def test_dependent_and_constant_features(spark):
    rnd = np.random.default_rng(2)
    kind = np.eye(3)[rnd.integers(0, 3, 90)]  # indicators that always add up to 1
    x = np.hstack([kind, np.full((90, 1), 7.0), np.zeros((90, 1)), rnd.normal(size=(90, 1))])
    y = (kind @ [1.0, 5.0, 9.0] + x[:, 5] * 2)[:, None]
    rows, names = frame(spark, x, y)
    model = fit_least_squares(rows, names)["y0"]
    assert model.coefficients[3] == model.coefficients[4] == 0
    assert model.transform(rows).where("abs(p_y0 - y0) > 1e-8").count() == 0
    with pytest.raises(ValueError):
        fit_least_squares(rows.where("false"), names)


def test_single_row_predicts_itself(spark):
    rows, names = frame(spark, np.array([[1.0, 2.0]]), np.array([[3.0]]))
    assert fit_least_squares(rows, names)["y0"].transform(rows).first()["p_y0"] == 3


def test_hourly_models_equal_separate_fits(spark, data_root, tmp_path):
    train = mdl.model_frame(prepare.prepared_training(spark, os.path.join(data_root, "sf0.001"))).cache()
    models, _, _ = mdl.fit_family(train, "linear")
    mdl.save_family({h: models[h] for h in (0, 17)}, str(tmp_path), "linear")
    loaded = mdl.load_family(str(tmp_path), "linear", hours=(0, 17))
    for hour in (0, 17):
        own = LinearRegression(labelCol=mdl.label_column(hour), predictionCol="own", solver="normal", tol=1e-12, maxIter=1000).fit(train)
        gap = F.abs(F.col("own") - F.col(mdl.prediction_column("linear", hour)))
        assert loaded[hour].transform(own.transform(train)).agg(F.max(gap)).first()[0] < 1e-6
    train.unpersist()
