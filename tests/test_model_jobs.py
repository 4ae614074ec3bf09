"""Training, scoring and comparing jobs on the smallest tables. The 72 models are trained once, family by family."""

import math
import os

import pytest

from loadcast.operators import models as mdl
from loadcast.plans import models, prepare
from loadcast.session import WORK_DIR_CONF


@pytest.fixture(scope="module")
def data(spark, data_root, tmp_path_factory):
    """The smallest tables, with a work folder of this module's own."""
    before = spark.conf.get(WORK_DIR_CONF, None)
    spark.conf.set(WORK_DIR_CONF, str(tmp_path_factory.mktemp("jobs")))
    yield os.path.join(data_root, "sf0.001")
    spark.conf.unset(WORK_DIR_CONF) if before is None else spark.conf.set(WORK_DIR_CONF, before)


@pytest.fixture(scope="module")
def trained(spark, data):
    """What the three training jobs report."""
    jobs = {"linear": models.train_linear_hourly, "forest": models.train_forest_hourly, "boosted": models.train_boosted_hourly}
    return {family: job(spark, data).collect() for family, job in jobs.items()}


def test_each_family_is_trained_and_saved(spark, data, trained):
    rows = prepare.prepared_training(spark, data).count()
    root = models.models_root(spark, data)
    for family, report in trained.items():
        assert [r.hour for r in report] == list(range(24))
        assert all(r.training_rows == rows and 0 <= r.train_rmse < math.inf and r.seconds > 0 for r in report)
        assert models.family_is_saved(spark, root, family)


def test_scoring_uses_the_saved_models(spark, data, trained, monkeypatch):
    monkeypatch.setattr(mdl, "estimator", None)  # any training would fail
    rows = prepare.prepared_holdout(spark, data).count()
    table = models.prediction_table(spark, data)
    assert table.count() == rows
    for family, job in {"linear": models.score_linear, "forest": models.score_forest, "boosted": models.score_boosted}.items():
        scored = job(spark, data)
        assert scored.count() == 24 * rows
        assert scored.where("prediction IS NULL OR isnan(prediction) OR label IS NULL").count() == 0
        both = table.selectExpr("mp_id", "day", "tload[5] AS label", f"{models.PREDICTION_ARRAYS[family]}[5] AS prediction")
        assert sorted(map(tuple, both.collect())) == sorted((r.mp_id, r.day, r.label, r.prediction) for r in scored.where("hour = 5").collect())


def test_evaluation_and_csv(spark, data, trained):
    errors = models.score_and_evaluate(spark, data).collect()
    table = models.prediction_table(spark, data).collect()
    assert len(errors) == 72
    for e in errors:
        misses = [r.tload[e.hour] - r[models.PREDICTION_ARRAYS[e.family]][e.hour] for r in table]
        assert e.rows == len(table)
        assert e.rmse == pytest.approx(math.sqrt(sum(m * m for m in misses) / len(misses)))
        assert e.mae == pytest.approx(sum(map(abs, misses)) / len(misses))
    exported = models.export_predictions_csv(spark, data)
    assert exported.columns == ["mp_id", "tload", *models.PREDICTION_ARRAYS.values()] and exported.count() == len(table)
    forecasts = models.forecast_next_day(spark, data)
    assert forecasts.groupBy("mp_id", "family").count().where("count % 24 <> 0").count() == 0
    skill = models.persistence_vs_models(spark, data).collect()
    assert len(skill) == 72 and all(s.skill == pytest.approx(1 - s.model_rmse / s.persistence_rmse) for s in skill)


def test_models_of_a_broken_off_job_do_not_count(spark, data, trained, monkeypatch):
    root = models.models_root(spark, data)
    bank = {"linear": mdl.load_family(root, "linear")}

    def fail(*_):
        raise OSError("no space left")

    monkeypatch.setattr(mdl, "save_family", fail)
    with pytest.raises(OSError):
        models.save_bank(spark, bank, root, prepare.training_state(spark, data))
    assert not models.family_is_saved(spark, root, "linear") and models.family_is_saved(spark, root, "forest")
    monkeypatch.undo()
    models.save_bank(spark, bank, root, prepare.training_state(spark, data))
    assert models.family_is_saved(spark, root, "linear")
