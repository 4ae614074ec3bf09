"""Training and scoring the ARIMA models of each meter and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import timeline as tl
from loadcast.operators.arima import fit_arima, forecast_arima, forecast_steps
from loadcast.operators.cleaning import clean_noise
from loadcast.operators.metrics import hourly_metrics
from loadcast.plans.models import models_root, write_accuracy_report
from loadcast.plans.prepare import prepared_holdout, training_state
from loadcast.schema import HOURS
from loadcast.session import path_exists, work_path
from loadcast.sources.meter_days import HOLDOUT_TABLE, TRAINING_TABLE, meter_days


def _clean_timeline(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The timeline of an export's rows inside the training fences."""
    cleaned, _ = clean_noise(meter_days(spark, data_dir, table), training_state(spark, data_dir).fences)
    return tl.daily_timeline(cleaned.dropDuplicates())


def _models_path(spark: SparkSession, data_dir: str) -> str:
    return f"{models_root(spark, data_dir)}/arima"


def train_arima_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ARIMA(1,1,1) model per meter and hour with at least 30 known changes, fitted on the training timeline and saved."""
    path = _models_path(spark, data_dir)
    models = fit_arima(_clean_timeline(spark, data_dir, TRAINING_TABLE))
    models.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def saved_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved models, trained first when absent."""
    path = _models_path(spark, data_dir)
    return spark.read.parquet(path) if path_exists(spark, f"{path}/_SUCCESS") else train_arima_hourly(spark, data_dir)


def score_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly errors of the saved ARIMA models on the prepared hold-out rows, beside those of 'tomorrow equals today'.

    The family is added to the accuracy report.
    """
    steps = forecast_steps(_clean_timeline(spark, data_dir, HOLDOUT_TABLE), saved_arima(spark, data_dir))
    path = work_path(spark, data_dir, "arima_forecasts")
    forecast_arima(prepared_holdout(spark, data_dir), steps).select("load", "tload", "arima_tload", "modelled").write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    errors = hourly_metrics(scored, {"arima": ("tload", "arima_tload"), "persistence": ("tload", "load")})
    with_model = scored.agg(*[F.count_if(F.col("modelled")[h]).alias(f"h{h}") for h in range(HOURS)]).first()
    found = errors.collect()
    base = {e.hour: e.rmse for e in found if e.family == "persistence"}
    own = [e for e in found if e.family == "arima"]
    report = spark.createDataFrame(
        [(e.family, e.hour, e.rmse, e.mae, None) for e in own], "family string, hour int, rmse double, mae double, seconds double"
    )
    write_accuracy_report(report, work_path(spark, data_dir, "evaluation_report"))
    return spark.createDataFrame(
        [(e.hour, e.rows, with_model[f"h{e.hour}"], e.rmse, e.mae, base[e.hour]) for e in own],
        "hour int, rows long, modelled_rows long, rmse double, mae double, persistence_rmse double",
    )
