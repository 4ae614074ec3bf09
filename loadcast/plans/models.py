"""Training, saving, loading, scoring and evaluating the hourly model banks.

Models live below the job folder of the input, one directory per family and target
hour, next to the preparation state they were trained with. Scoring jobs load them;
families without saved models are trained first.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.curves import unpack_curve
from loadcast.operators import models as mdl
from loadcast.operators import timeline as tl
from loadcast.operators.autoregression import fit_ar1, forecast_ar1, pooled_ar1
from loadcast.operators.cleaning import clean_noise as clean_rows
from loadcast.operators.cleaning import repair_input
from loadcast.operators.metrics import hourly_metrics
from loadcast.plans.prepare import (
    PREPARED_COLUMNS,
    PreparationState,
    fit_state,
    prepare_rows,
    prepared_holdout,
    prepared_training,
    training_state,
    vocabulary_levels,
)
from loadcast.schema import HOURS
from loadcast.session import checkpoint_root, path_exists, training_path, work_path, write_by_day
from loadcast.sources.meter_days import HOLDOUT_TABLE, TRAINING_TABLE, meter_days

FIT_THREADS = 16
PREDICTION_ARRAYS = {"linear": "lr_tload", "forest": "rf_p_tload", "boosted": "gbt_p_tload"}


def models_root(spark: SparkSession, data_dir: str) -> str:
    return training_path(spark, data_dir, "models")


# Target size of one training partition; each pass over the rows runs one task per partition,
# so small inputs are packed into few partitions and large ones spread over many.
TRAIN_PARTITION_BYTES = 64 * 1024 * 1024
TRAIN_ROW_BYTES = 1200


def _train_frame(prepared: DataFrame) -> DataFrame:
    rows = prepared.count()
    parts = max(1, -(-rows * TRAIN_ROW_BYTES // TRAIN_PARTITION_BYTES))
    frame = mdl.model_frame(prepared)
    if frame.rdd.getNumPartitions() > parts:
        frame = frame.coalesce(parts)
    return frame.persist(StorageLevel.MEMORY_AND_DISK)


def _train_rmse(train: DataFrame, family: str, models: dict) -> dict[int, float]:
    scored = mdl.score(train, models)
    pred = "tmp_pred"
    scored = scored.withColumn(pred, mdl.prediction_array(family))
    rows = hourly_metrics(scored, {family: ("tload", pred)}).collect()
    return {r.hour: r.rmse for r in rows}


def _mark_family(spark: SparkSession, root: str, family: str, complete: bool) -> None:
    """Note beside a family's models whether all of them belong together."""
    spark.createDataFrame([(complete,)], "complete boolean").coalesce(1).write.mode("overwrite").json(f"{root}/{family}_status")


def family_is_saved(spark: SparkSession, root: str, family: str) -> bool:
    """Whether the last job that saved models of the family came to its end."""
    path = f"{root}/{family}_status"
    return path_exists(spark, f"{path}/_SUCCESS") and spark.read.schema("complete boolean").json(path).first()["complete"]


def save_bank(spark: SparkSession, models: dict, root: str, state: PreparationState) -> None:
    """Save the models of one or more families with their preparation state.

    A family counts as saved only once its last model and the state are written, so a job that breaks off never
    leaves a mixture of old and new models in use.
    """
    for family in models:
        _mark_family(spark, root, family, complete=False)
    for family, fam_models in models.items():
        mdl.save_family(fam_models, root, family)
    state.save(spark, f"{root}/preparation_state")
    for family in models:
        _mark_family(spark, root, family, complete=True)


def train_family_job(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """Fit and save the 24 models of one family; per hour: training rows, own RMSE, seconds."""
    train = _train_frame(prepared_training(spark, data_dir))
    try:
        n = train.count()
        models, seconds, _ = mdl.fit_family(train, family, threads=FIT_THREADS)
        save_bank(spark, {family: models}, models_root(spark, data_dir), training_state(spark, data_dir))
        rmse = _train_rmse(train, family, models)
    finally:
        train.unpersist()
    return spark.createDataFrame(
        [(h, n, rmse[h], seconds[h]) for h in range(HOURS)],
        "hour int, training_rows long, train_rmse double, seconds double",
    )


def train_linear_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 linear models, one per next-day hour, fitted and saved."""
    return train_family_job(spark, data_dir, "linear")


def train_forest_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 random-forest models, one per next-day hour, fitted and saved."""
    return train_family_job(spark, data_dir, "forest")


def train_boosted_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 boosted-tree models, one per next-day hour, fitted and saved."""
    return train_family_job(spark, data_dir, "boosted")


def train_bank(prepared: DataFrame, threads: int = FIT_THREADS) -> tuple[dict, dict, int]:
    """Fit all three families on prepared rows: models, wall seconds per family, row count."""
    train = _train_frame(prepared)
    try:
        n = train.count()
        models, seconds = mdl.fit_bank(train, threads=threads)
    finally:
        train.unpersist()
    return models, seconds, n


def load_bank(root: str) -> dict:
    """The saved bank below ``root``, read from storage."""
    return {family: mdl.load_family(root, family) for family in mdl.FAMILIES}


def train_hourly_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 72 models (3 families x 24 hours), save them with the preparation state and a time report."""
    prepared = prepared_training(spark, data_dir)
    models, seconds, n = train_bank(prepared)
    root = models_root(spark, data_dir)
    save_bank(spark, models, root, training_state(spark, data_dir))
    report = spark.createDataFrame(
        [(f, len(models[f]), n, seconds[f]) for f in mdl.FAMILIES],
        "family string, models int, training_rows long, seconds double",
    )
    report.coalesce(1).write.mode("overwrite").json(f"{root}/training_report")
    return report


def saved_family(spark: SparkSession, data_dir: str, family: str) -> dict[int, object]:
    """The family's saved 24 models, trained and saved first when absent."""
    root = models_root(spark, data_dir)
    if not family_is_saved(spark, root, family):
        train_family_job(spark, data_dir, family)
    return mdl.load_family(root, family)


def saved_bank(spark: SparkSession, data_dir: str) -> dict:
    """The saved 72 models; families that no job has saved yet are trained first."""
    root = models_root(spark, data_dir)
    if not any(family_is_saved(spark, root, f) for f in mdl.FAMILIES):
        train_hourly_models(spark, data_dir)
    return {f: saved_family(spark, data_dir, f) for f in mdl.FAMILIES}


def score_bank(rows: DataFrame, bank: dict) -> DataFrame:
    """Rows with the three prediction arrays appended."""
    return score_frame(mdl.model_frame(rows), bank, rows.columns)


def score_frame(frame: DataFrame, bank: dict, columns: list[str]) -> DataFrame:
    """The given columns of rows that have a feature vector, and the three prediction arrays."""
    for family in mdl.FAMILIES:
        frame = mdl.score(frame, bank[family])
    return frame.select(
        *columns, *[mdl.prediction_array(f).alias(PREDICTION_ARRAYS[f]) for f in mdl.FAMILIES]
    )


def _family_scores(rows: DataFrame, family: str, models: dict) -> DataFrame:
    scored = mdl.score(mdl.model_frame(rows), models)
    return scored.select("mp_id", "day", "tload", mdl.prediction_array(family).alias(PREDICTION_ARRAYS[family]))


def _per_hour_rows(scored: DataFrame, family: str) -> DataFrame:
    arr = PREDICTION_ARRAYS[family]
    return scored.select(
        "mp_id",
        "day",
        F.inline(
            F.expr(
                "array("
                + ", ".join(
                    f"named_struct('hour', {h}, 'label', tload[{h}], 'prediction', {arr}[{h}])" for h in range(HOURS)
                )
                + ")"
            )
        ),
    )


def score_family_job(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    rows = prepared_holdout(spark, data_dir)
    models = saved_family(spark, data_dir, family)
    return _per_hour_rows(_family_scores(rows, family, models), family)


def score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prepared hold-out row and hour: label and the saved linear model's prediction."""
    return score_family_job(spark, data_dir, "linear")


def score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prepared hold-out row and hour: label and the saved forest model's prediction."""
    return score_family_job(spark, data_dir, "forest")


def score_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prepared hold-out row and hour: label and the saved boosted model's prediction."""
    return score_family_job(spark, data_dir, "boosted")


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual next-day curves beside all three families' predictions; written partitioned by day."""
    rows = prepared_holdout(spark, data_dir)
    scored = score_bank(rows, saved_bank(spark, data_dir)).select(
        "mp_id", "day", "tload", *PREDICTION_ARRAYS.values()
    )
    path = work_path(spark, data_dir, "predictions")
    write_by_day(scored, path)
    return spark.read.parquet(path).select("mp_id", "day", "tload", *PREDICTION_ARRAYS.values())


CSV_COLUMNS = (
    ["mp_id"]
    + [f"tload{h}" for h in range(HOURS)]
    + [f"lr_tload{h}" for h in range(HOURS)]
    + [f"rf_p_tload{h}" for h in range(HOURS)]
    + [f"gbt_p_tload{h}" for h in range(HOURS)]
)


def write_prediction_csv(predictions: DataFrame, path: str) -> None:
    """The 97-column prediction file with a header (the day is left out), replacing earlier output."""
    flat = predictions.select(
        "mp_id",
        *unpack_curve("tload", "tload"),
        *unpack_curve("lr_tload", "lr_tload"),
        *unpack_curve("rf_p_tload", "rf_p_tload"),
        *unpack_curve("gbt_p_tload", "gbt_p_tload"),
    )
    flat.write.mode("overwrite").option("header", True).csv(path)


def read_prediction_csv(spark: SparkSession, path: str) -> DataFrame:
    schema = "mp_id long, " + ", ".join(f"{c} double" for c in CSV_COLUMNS[1:])
    flat = spark.read.schema(schema).option("header", True).csv(path)
    groups = ["tload", "lr_tload", "rf_p_tload", "gbt_p_tload"]
    return flat.select(
        "mp_id", *[F.array(*[F.col(f"{g}{h}") for h in range(HOURS)]).alias(g) for g in groups]
    )


def export_predictions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prediction table as the 97-column CSV and read it back as arrays."""
    path = work_path(spark, data_dir, "predictions_csv")
    write_prediction_csv(prediction_table(spark, data_dir), path)
    return read_prediction_csv(spark, path)


def score_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the prepared hold-out rows with all 72 saved models; RMSE and MAE per family and hour.

    Each family's scoring is one cached step on top of the previous family's, timed on its
    own; metrics for all 72 models then come from one aggregate, and the prediction table,
    the CSV and the JSON report are written from the same cached rows.
    """
    bank = saved_bank(spark, data_dir)
    rows = prepared_holdout(spark, data_dir)
    # Each family scores on top of the cached result of the one before, so every model
    # runs once and each step's time is that family's scoring time.
    step = mdl.model_frame(rows).persist(StorageLevel.MEMORY_AND_DISK)
    cached = [step]
    try:
        step.count()
        seconds = {}
        for family in mdl.FAMILIES:
            t = time.perf_counter()
            step = mdl.score(step, bank[family]).withColumn(PREDICTION_ARRAYS[family], mdl.prediction_array(family))
            step = step.persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(step)
            step.count()
            seconds[family] = time.perf_counter() - t
        scored = step.select("mp_id", "day", "tload", *PREDICTION_ARRAYS.values())
        metrics = hourly_metrics(scored, {f: ("tload", PREDICTION_ARRAYS[f]) for f in mdl.FAMILIES}).collect()
        parts = [(m.family, m.hour, m.rmse, m.mae, m.rows, seconds[m.family]) for m in metrics]
        pred_path = work_path(spark, data_dir, "predictions")
        write_by_day(scored, pred_path)
        write_prediction_csv(spark.read.parquet(pred_path), work_path(spark, data_dir, "predictions_csv"))
    finally:
        for df in reversed(cached):
            df.unpersist()
    result = spark.createDataFrame(
        parts, "family string, hour int, rmse double, mae double, rows long, seconds double"
    )
    write_accuracy_report(result, work_path(spark, data_dir, "evaluation_report"))
    return result


def write_accuracy_report(hourly: DataFrame, path: str) -> None:
    """Per family: avg_rmse, avg_mae, seconds and the 24 hourly rmse and mae, as JSON; other families' entries stay."""
    report = hourly.groupBy("family").agg(
        F.avg("rmse").alias("avg_rmse"),
        F.avg("mae").alias("avg_mae"),
        F.max("seconds").alias("seconds"),
        F.expr("transform(array_sort(collect_list(struct(hour, rmse))), x -> x.rmse)").alias("rmse"),
        F.expr("transform(array_sort(collect_list(struct(hour, mae))), x -> x.mae)").alias("mae"),
    )
    writer = report.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("family").json(path)


def persistence_vs_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family's hourly RMSE beside that of 'tomorrow equals today' on the same rows."""
    rows = prepared_holdout(spark, data_dir)
    scored = score_bank(rows, saved_bank(spark, data_dir))
    pairs = {f: ("tload", PREDICTION_ARRAYS[f]) for f in mdl.FAMILIES}
    pairs["persistence"] = ("tload", "load")
    m = hourly_metrics(scored, pairs)
    models = m.where("family <> 'persistence'").select("family", "hour", F.col("rmse").alias("model_rmse"))
    base = m.where("family = 'persistence'").select("hour", F.col("rmse").alias("persistence_rmse"))
    return models.join(base, "hour").select(
        "family",
        "hour",
        "model_rmse",
        "persistence_rmse",
        F.when(F.col("persistence_rmse") != 0, 1 - F.col("model_rmse") / F.col("persistence_rmse")).alias("skill"),
    )


def long_forecasts(scored: DataFrame) -> DataFrame:
    """One row per scored row, family and hour: mp_id, forecast_day (= day + 1), family, hour, load_forecast."""
    structs = ", ".join(
        f"named_struct('family', '{f}', 'hour', {h}, 'load_forecast', {PREDICTION_ARRAYS[f]}[{h}])"
        for f in mdl.FAMILIES
        for h in range(HOURS)
    )
    return scored.select(
        "mp_id", F.date_add("day", 1).alias("forecast_day"), F.inline(F.expr(f"array({structs})"))
    )


def forecast_rows(rows: DataFrame, state: PreparationState) -> DataFrame:
    """Prepared rows whose only nulls are labels, on each meter's latest such day."""
    checkpoint_root(rows.sparkSession)  # makes sure that a checkpoint folder is set
    ready = prepare_rows(rows, state, require_labels=False).checkpoint()
    latest = ready.groupBy("mp_id").agg(F.max("day").alias("day"))
    return ready.join(latest, ["mp_id", "day"], "left_semi")


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomorrow's 24 hourly loads per meter from its latest repaired day, by each family."""
    state = training_state(spark, data_dir)
    rows = forecast_rows(meter_days(spark, data_dir, HOLDOUT_TABLE), state)
    return long_forecasts(score_bank(rows, saved_bank(spark, data_dir))).select(
        "mp_id", "forecast_day", "family", F.col("hour").cast("int").alias("hour"), "load_forecast"
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with freshly trained models, save, reload in a new session, score again and compare."""
    prepared = prepared_training(spark, data_dir)
    models, _, _ = train_bank(prepared)
    root = work_path(spark, data_dir, "roundtrip_models")
    save_bank(spark, models, root, training_state(spark, data_dir))
    rows = prepared_holdout(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        before = score_bank(rows, models).select(
            *rows.columns, *[F.col(a).alias(f"b_{a}") for a in PREDICTION_ARRAYS.values()]
        )
        fresh = spark.newSession()
        reloaded = {f: mdl.load_family(root, f, session=fresh) for f in mdl.FAMILIES}
        both = score_bank(before, reloaded)
        structs = ", ".join(
            f"named_struct('family', '{f}', 'hour', {h}, 'diff', abs(b_{a}[{h}] - {a}[{h}]))"
            for f, a in PREDICTION_ARRAYS.items()
            for h in range(HOURS)
        )
        out = (
            both.select(F.inline(F.expr(f"array({structs})")))
            .groupBy("family", F.col("hour").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max("diff").alias("max_abs_diff"))
            .collect()
        )
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(r.family, r.hour, r.rows, r.max_abs_diff) for r in out],
        "family string, hour int, rows long, max_abs_diff double",
    )


def backtest_by_date(spark: SparkSession, data_dir: str, cutoff: str = "2021-09-01") -> DataFrame:
    """Split the training export at a date; prepare, train and evaluate each side separately."""
    rows = meter_days(spark, data_dir, TRAINING_TABLE)
    cut = F.to_date(F.lit(cutoff))
    train_rows = rows.where(F.col("day") < cut)
    test_rows = rows.where(F.col("day") >= cut)
    state, _ = fit_state(train_rows, vocabulary_levels(spark, data_dir))
    base = work_path(spark, data_dir, "backtest", cutoff)
    prepare_rows(train_rows, state).write.mode("overwrite").parquet(f"{base}/train")
    prepare_rows(test_rows, state).write.mode("overwrite").parquet(f"{base}/test")
    train = spark.read.parquet(f"{base}/train").select(*PREPARED_COLUMNS)
    test = spark.read.parquet(f"{base}/test").select(*PREPARED_COLUMNS)
    models, _, n_train = train_bank(train)
    n_test = test.count()
    scored = score_bank(test, models)
    m = hourly_metrics(scored, {f: ("tload", PREDICTION_ARRAYS[f]) for f in mdl.FAMILIES})
    return m.select(
        "family", "hour", "rmse", "mae", F.lit(n_train).cast("long").alias("train_rows"),
        F.lit(n_test).cast("long").alias("test_rows"),
    )


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autoregressive next-day forecast per meter and hour, scored like the other families.

    Fitted on the training export's reconciled timeline, applied to the prepared hold-out
    rows (prediction of tload[h] from load[h]); meters without enough history use the
    pooled fit of the hour. One row per hour: family 'arima', hour, rows, rmse, mae.
    """
    timeline = tl.daily_timeline(repair_input(meter_days(spark, data_dir, TRAINING_TABLE)))
    scored = forecast_ar1(prepared_holdout(spark, data_dir), fit_ar1(timeline), pooled=pooled_ar1(timeline))
    return hourly_metrics(scored, {"arima": ("tload", "arima_tload")}).select("family", "hour", "rows", "rmse", "mae")


def arima_hourly_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomorrow's 24 hourly loads per meter from its latest repaired day, by the autoregressive family.

    Fitted on the timeline of the cleaned training export. A meter whose value of an hour never changed there, or
    that is new, takes the pooled fit of the hour.
    """
    rows = forecast_rows(meter_days(spark, data_dir, HOLDOUT_TABLE), training_state(spark, data_dir))
    timeline = tl.daily_timeline(clean_rows(meter_days(spark, data_dir, TRAINING_TABLE))[0]).checkpoint()
    scored = forecast_ar1(rows, fit_ar1(timeline, min_pairs=2), pooled=pooled_ar1(timeline))
    hourly = scored.select("mp_id", F.date_add("day", 1).alias("forecast_day"), F.posexplode("arima_tload").alias("hour", "load_forecast"))
    return hourly.select("mp_id", "forecast_day", "hour", "load_forecast")
