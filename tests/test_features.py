from loadcast.operators.features import (
    Levels,
    component_columns,
    fit_components,
    fit_min_max,
    fit_z_score,
    indicator_array,
    min_max_columns,
    z_score_columns,
)
from tests.helpers import approx


def test_indicators_null_and_unknown_give_zeros(spark):
    levels = Levels([("holiday_0", "holiday", 0), ("holiday_1", "holiday", 1), ("holiday_2", "holiday", 2)])
    df = spark.createDataFrame([(2,), (0,), (None,), (7,)], "holiday int")
    got = [r.i for r in df.select(indicator_array(levels).alias("i")).collect()]
    assert got == [[0, 0, 1], [1, 0, 0], [0, 0, 0], [0, 0, 0]]


def test_min_max_and_z_score(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "windspeed double")
    mm = [r.windspeed for r in df.withColumns(min_max_columns(fit_min_max(df, ["windspeed"]), ["windspeed"])).collect()]
    assert mm == [0.0, 0.5, 1.0, None]
    z = [r.windspeed for r in df.withColumns(z_score_columns(fit_z_score(df, ["windspeed"]), ["windspeed"])).collect()]
    assert approx(z[0], -1.224745, 1e-6) and z[1] == 0.0 and approx(z[2], 1.224745, 1e-6) and z[3] is None


def test_constant_range_scales_to_null(spark):
    df = spark.createDataFrame([(4.0,), (4.0,)], "windspeed double")
    out = df.withColumns(min_max_columns(fit_min_max(df, ["windspeed"]), ["windspeed"])).collect()
    assert [r.windspeed for r in out] == [None, None]


def test_components_centre_and_sign(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0)], "a double, b double")
    comps = fit_components(df, ["a", "b"], k=1)
    scores = [r.pca_1 for r in df.withColumns(component_columns(comps)).collect()]
    assert approx(scores[0], -2.236068, 1e-6) and approx(scores[1], 0.0, 1e-9) and approx(scores[2], 2.236068, 1e-6)
    assert approx(comps.variance_ratios()[0], 1.0, 1e-9)
    assert max(comps.loadings[0], key=abs) > 0
