"""Model banks: save and load give identical predictions; fits beat the mean predictor."""

import os

from pyspark.sql import functions as F

from loadcast.operators import models as mdl
from loadcast.plans import prepare


def test_fit_save_load_roundtrip_and_skill(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    prepared = prepare.prepared_training(spark, data_dir)
    train = mdl.model_frame(prepared).cache()
    assert train.count() > 100
    for family in mdl.FAMILIES:
        models, seconds, _ = mdl.fit_family(train, family, hours=[0, 12], threads=2)
        root = str(tmp_path / "bank")
        mdl.save_family(models, root, family)
        loaded = mdl.load_family(root, family, hours=[0, 12])
        before = mdl.score(train, models).select(*[mdl.prediction_column(family, h) for h in (0, 12)]).collect()
        after = mdl.score(train, loaded).select(*[mdl.prediction_column(family, h) for h in (0, 12)]).collect()
        assert before == after
        for h in (0, 12):
            p, y = mdl.prediction_column(family, h), mdl.label_column(h)
            scored = mdl.score(train, {h: models[h]})
            mse = scored.agg(F.avg((F.col(p) - F.col(y)) ** 2)).first()[0]
            var = scored.agg(F.var_pop(y)).first()[0]
            assert mse < var
    train.unpersist()
