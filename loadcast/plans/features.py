"""Feature jobs: scaled weather, components, indicators and assembled model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators.cleaning import clean_noise as clean_rows
from loadcast.operators.features import (
    component_columns,
    fit_components,
    fit_min_max,
    fit_z_score,
    indicator_columns,
    observed_levels,
    min_max_columns,
    z_score_columns,
)
from loadcast.operators.models import FEATURES_SQL
from loadcast.plans.ingest import vocabulary
from loadcast.plans.prepare import prepared_training, vocabulary_levels
from loadcast.schema import CATEGORY_COLUMNS, WEATHER_COLUMNS
from loadcast.sources.meter_days import HOLDOUT_TABLE, meter_days


def _cleaned(spark: SparkSession, data_dir: str, table: str = "meter_days") -> DataFrame:
    cleaned, _ = clean_rows(meter_days(spark, data_dir, table))
    return cleaned


def min_max_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five weather columns of the cleaned rows scaled to 0..1 by global min and max."""
    cleaned = _cleaned(spark, data_dir)
    state = fit_min_max(cleaned)
    return cleaned.withColumns(min_max_columns(state)).select("mp_id", "day", *WEATHER_COLUMNS)


def z_score_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five weather columns of the cleaned rows standardised by mean and population deviation."""
    cleaned = _cleaned(spark, data_dir)
    state = fit_z_score(cleaned)
    return cleaned.withColumns(z_score_columns(state)).select("mp_id", "day", *WEATHER_COLUMNS)


def _scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, data_dir)
    return cleaned.withColumns(min_max_columns(fit_min_max(cleaned))).select("mp_id", "day", *WEATHER_COLUMNS)


def pca_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of each cleaned row's scaled weather on the first three principal components."""
    scaled = _scaled(spark, data_dir)
    comps = fit_components(scaled)
    return scaled.withColumns(component_columns(comps)).select("mp_id", "day", "pca_1", "pca_2", "pca_3")


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share and loadings of each of the three principal components."""
    comps = fit_components(_scaled(spark, data_dir))
    ratios = comps.variance_ratios()
    rows = [(i + 1, ratios[i], *comps.loadings[i]) for i in range(comps.k)]
    schema = "component int, variance_ratio double, " + ", ".join(f"{c} double" for c in WEATHER_COLUMNS)
    return spark.createDataFrame(rows, schema)


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows encoded as the indicator columns of the fixed vocabulary."""
    levels = vocabulary_levels(spark, data_dir)
    rows = meter_days(spark, data_dir, HOLDOUT_TABLE)
    return rows.select("mp_id", "day", *[expr.alias(name) for name, expr in indicator_columns(levels).items()])


def one_hot_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows encoded with one indicator per category value observed in them."""
    cleaned = _cleaned(spark, data_dir)
    levels = observed_levels(cleaned)
    names = F.array(*[F.lit(n) for n in levels.names])
    inds = F.array(*indicator_columns(levels).values())
    return cleaned.select("mp_id", "day", names.alias("level_names"), inds.alias("indicators"))


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of the cleaned hold-out rows, with counts and vocabulary membership."""
    cleaned = _cleaned(spark, data_dir, HOLDOUT_TABLE)
    pairs = F.expr(
        "array(" + ", ".join(f"named_struct('column_name', '{c}', 'value', `{c}`)" for c in CATEGORY_COLUMNS) + ")"
    )
    counts = (
        cleaned.select(F.inline(pairs))
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # The vocabulary is a fixed table of a few dozen levels: a bounded broadcast.
    vocab = vocabulary(spark, data_dir).withColumn("in_vocabulary", F.lit(True))
    return counts.join(F.broadcast(vocab), ["column_name", "value"], "left").select(
        "column_name", "value", "rows", F.coalesce("in_vocabulary", F.lit(False)).alias("in_vocabulary")
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared training row's 74 features and 24 labels as arrays."""
    prepared = prepared_training(spark, data_dir)
    features = F.expr(FEATURES_SQL)
    checked = F.when(F.exists(features, lambda x: x.isNull()), F.raise_error(F.lit("null model feature"))).otherwise(
        features
    )
    return prepared.select("mp_id", "day", checked.alias("features"), F.col("tload").alias("labels"))
