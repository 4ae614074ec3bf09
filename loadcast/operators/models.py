"""Hourly model banks: one regressor per next-day hour in each of three families.

Every model reads the same 74-value feature vector and predicts one label column
``tload<h>``. The linear models of all hours come from one pass over the rows, and the
trees of all hours grow together, one pass per level. Families are fitted side by side,
so that small fits do not leave cores idle.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators.least_squares import fit_least_squares
from loadcast.operators.trees import TreeModel, TreeSettings, fit_trees, load_trees, predictions, save_trees
from loadcast.schema import HOURS, LABEL_FAMILY

FAMILIES = ("linear", "forest", "boosted")
PREDICTION_PREFIX = {"linear": "lr_", "forest": "rf_p_", "boosted": "gbt_p_"}
SEED = 66

FEATURES_SQL = "concat(transform(indicators, x -> CAST(x AS DOUBLE)), array(pca_1, pca_2, pca_3), dload, load)"


def label_column(hour: int) -> str:
    return f"{LABEL_FAMILY}{hour}"


def prediction_column(family: str, hour: int) -> str:
    return f"{PREDICTION_PREFIX[family]}{LABEL_FAMILY}{hour}"


def estimator(family: str) -> TreeSettings:
    """How the trees of a family are grown."""
    if family == "forest":
        return TreeSettings(trees=20, depth=8, bins=32, seed=SEED)
    if family == "boosted":
        return TreeSettings(trees=10, depth=5, step=0.1, seed=SEED)
    raise ValueError(f"unknown model family {family!r}")


def model_frame(prepared: DataFrame, hours: int = HOURS) -> DataFrame:
    """Prepared rows with the feature vector and one label column per hour.

    A null feature fails the job instead of being defaulted.
    """
    feats = F.expr(FEATURES_SQL)
    checked = F.when(F.exists(feats, lambda x: x.isNull()), F.raise_error(F.lit("null model feature"))).otherwise(
        feats
    )
    return prepared.select(
        "*",
        array_to_vector(checked).alias("features"),
        *[F.col("tload")[h].alias(label_column(h)) for h in range(hours)],
    )


def fit_hours(train: DataFrame, family: str, hours: list[int]) -> dict[int, object]:
    """The family's models of the given hours."""
    columns = {label_column(h): prediction_column(family, h) for h in hours}
    fitted = fit_least_squares(train, columns) if family == "linear" else fit_trees(train, columns, estimator(family))
    return {h: fitted[label_column(h)] for h in hours}


def fit_timed(train: DataFrame, families, hours, threads: int) -> list[tuple[str, dict[int, object], float, float]]:
    """(family, models by hour, start, end) of each family's fit; all run at once, so short ones fill the gaps of long ones."""

    def fit(family):
        start = time.perf_counter()
        models = fit_hours(train, family, list(hours))
        return family, models, start, time.perf_counter()

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        return list(pool.map(fit, families))


def fit_family(
    train: DataFrame, family: str, hours=range(HOURS), threads: int = 4
) -> tuple[dict[int, object], dict[int, float], float]:
    """Fit one model per hour; returns models, seconds of the fit that each hour comes from, and the wall seconds."""
    fits = fit_timed(train, [family], hours, threads)
    models = {h: m for _, fitted, _, _ in fits for h, m in fitted.items()}
    seconds = {h: end - start for _, fitted, start, end in fits for h in fitted}
    return models, seconds, max(f[3] for f in fits) - min(f[2] for f in fits)


def fit_bank(
    train: DataFrame, families=FAMILIES, hours=range(HOURS), threads: int = 16
) -> tuple[dict[str, dict[int, object]], dict[str, float]]:
    """Fit every (family, hour) model.

    Returns the models and, per family, the wall time from its first fit's start to its
    last fit's end.
    """
    fits = fit_timed(train, families, hours, threads)
    models = {f: {h: m for g, fitted, _, _ in fits if g == f for h, m in fitted.items()} for f in families}
    return models, {f: max(x[3] for x in fits if x[0] == f) - min(x[2] for x in fits if x[0] == f) for f in families}


def model_path(root: str, family: str, hour: int) -> str:
    return f"{root.rstrip('/')}/{family}/{label_column(hour)}"


IO_THREADS = 8


def save_family(models: dict[int, object], root: str, family: str, threads: int = IO_THREADS) -> None:
    """Save each model below <root>/<family> and its hour, overwriting."""
    if family != "linear":
        save_trees(SparkSession.active(), models, f"{root.rstrip('/')}/{family}")
        return
    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        list(pool.map(lambda hm: hm[1].write().overwrite().save(model_path(root, family, hm[0])), models.items()))


def load_family(root: str, family: str, hours=range(HOURS), session=None, threads: int = IO_THREADS) -> dict[int, object]:
    """Load a family's saved models, optionally through a given Spark session."""
    if family != "linear":
        saved = load_trees(session or SparkSession.active(), f"{root.rstrip('/')}/{family}")
        return {h: saved[h] for h in hours}

    def load(h):
        reader = LinearRegressionModel.read() if session is None else LinearRegressionModel.read().session(session)
        return h, reader.load(model_path(root, family, h))

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        return dict(pool.map(load, list(hours)))


def score(df: DataFrame, models: dict[int, object]) -> DataFrame:
    """Append each model's prediction column; those of trees come from one step for all hours."""
    trees = [models[h] for h in sorted(models) if isinstance(models[h], TreeModel)]
    out = df
    if trees:
        found = df.withColumn("tree_predictions", predictions(trees))
        out = found.select(*df.columns, *[F.col("tree_predictions")[i].alias(m.column) for i, m in enumerate(trees)])
    for h in sorted(models):
        if not isinstance(models[h], TreeModel):
            out = models[h].transform(out)
    return out


def prediction_array(family: str, hours: int = HOURS):
    return F.array(*[F.col(prediction_column(family, h)) for h in range(hours)])
