"""Preparing meter-day exports for the hourly models.

Training preparation: clean (sequential fences, then all-zero rows), fit weather
ranges and principal components on the cleaned rows, encode the categories with the
fixed vocabulary, then deduplicate, repair and label, keeping complete rows only.
The fitted numbers form a ``PreparationState`` saved beside the models, so the
hold-out export (or the live feed) is prepared with exactly the training features.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import timeline as tl
from loadcast.operators.cleaning import drop_all_zero
from loadcast.operators.features import (
    Components,
    SCALERS,
    Levels,
    Scaler,
    component_columns,
    fit_components,
    fit_scaler,
    indicator_array,
    levels_from_table,
    scaled_columns,
)
from loadcast.operators.fences import Fence, fence_filter, sequential_fences
from loadcast.plans.ingest import ingested_days
from loadcast.schema import WEATHER_COLUMNS
from loadcast.session import path_exists, training_path, work_path, write_by_day
from loadcast.sources.meter_days import (
    HOLDOUT_TABLE,
    LEVELS_TABLE,
    TRAINING_TABLE,
    meter_days,
    read_feature_levels,
    table_path,
)

PREPARED_COLUMNS = [
    "mp_id",
    "day",
    *WEATHER_COLUMNS,
    "dload",
    "load",
    "indicators",
    "pca_1",
    "pca_2",
    "pca_3",
    "tload",
]


@dataclass
class PreparationState:
    fences: list[Fence]
    scaler: Scaler
    components: Components
    levels: Levels

    def to_json(self) -> str:
        return json.dumps(
            {
                "fences": [f.to_dict() for f in self.fences],
                "scaling": next(mode for mode, kind in SCALERS.items() if isinstance(self.scaler, kind)),
                "scaler": asdict(self.scaler),
                "components": {
                    "columns": self.components.columns,
                    "means": self.components.means,
                    "loadings": self.components.loadings,
                    "eigenvalues": self.components.eigenvalues,
                    "fit_rows": self.components.fit_rows,
                },
                "levels": [list(e) for e in self.levels.entries],
            }
        )

    @staticmethod
    def from_json(text: str) -> "PreparationState":
        d = json.loads(text)
        return PreparationState(
            fences=[Fence.from_dict(f) for f in d["fences"]],
            scaler=SCALERS[d["scaling"]](**d["scaler"]),
            components=Components(**d["components"]),
            levels=Levels([tuple(e) for e in d["levels"]]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state as one JSON text file through Spark (any shared file system)."""
        spark.createDataFrame([(self.to_json(),)], "state string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "PreparationState":
        return PreparationState.from_json(spark.read.text(path).first()[0])


def fit_state(rows: DataFrame, levels: Levels, scaling: str = "max-min") -> tuple[PreparationState, DataFrame]:
    """Fit fences, weather scaling and components on typed rows; also return the cleaned rows."""
    fences = sequential_fences(rows)
    cleaned = drop_all_zero(fence_filter(rows, fences))
    return fit_scaling(cleaned, fences, levels, scaling), cleaned


def fit_scaling(cleaned: DataFrame, fences: list[Fence], levels: Levels, scaling: str) -> PreparationState:
    """The state of cleaned rows whose fences are known.

    Their weather is kept meanwhile, so that the wide rows are read and cleaned once for both fits.
    """
    weather = cleaned.select(*WEATHER_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler = fit_scaler(weather, scaling)
        return PreparationState(fences, scaler, fit_components(weather.withColumns(scaled_columns(scaler))), levels)
    finally:
        weather.unpersist()


def featurise(cleaned: DataFrame, state: PreparationState) -> DataFrame:
    """Scaled weather, component scores and indicators on cleaned rows (categories dropped)."""
    scaled = cleaned.withColumns(scaled_columns(state.scaler))
    scored = scaled.withColumns(component_columns(state.components))
    encoded = scored.withColumn("indicators", indicator_array(state.levels))
    return encoded.drop("area_no", "holiday", "electro_type")


def prepare_rows(
    rows: DataFrame, state: PreparationState, require_labels: bool = True, labels: dict[str, int] = tl.NEXT_DAY
) -> DataFrame:
    """Clean with the state's fences, featurise, repair and label; complete rows only.

    ``labels`` names the label columns and how many days ahead they lie. With ``require_labels=False`` a row is
    kept when its only nulls are labels, which lets the latest day of each meter be forecast.
    """
    cleaned = drop_all_zero(fence_filter(rows, state.fences))
    features = tl.keyed_rows(featurise(cleaned, state)).dropDuplicates()
    repaired = tl.repair(features, labels=labels).select(*PREPARED_COLUMNS[:-1], *labels)
    scalars = ["mp_id", "day", *WEATHER_COLUMNS, "pca_1", "pca_2", "pca_3"]
    curves = ["dload", "load", "indicators"] + (list(labels) if require_labels else [])
    return tl.complete_rows(repaired, curves, scalars).dropDuplicates()


# ---------------------------------------------------------------- persisted state and tables


def state_path(spark: SparkSession, data_dir: str) -> str:
    return training_path(spark, data_dir, "state", "training")


def prepared_path(spark: SparkSession, data_dir: str, name: str) -> str:
    place = training_path if name == "training" else work_path
    return place(spark, data_dir, "prepared", name)


def vocabulary_levels(spark: SparkSession, data_dir: str) -> Levels:
    return levels_from_table(read_feature_levels(spark, table_path(data_dir, LEVELS_TABLE)))


def fit_training_state(spark: SparkSession, data_dir: str) -> PreparationState:
    """Fit the state on the training export and save it."""
    state, _ = fit_state(meter_days(spark, data_dir, TRAINING_TABLE), vocabulary_levels(spark, data_dir))
    state.save(spark, state_path(spark, data_dir))
    return state


def training_state(spark: SparkSession, data_dir: str, refit: bool = False) -> PreparationState:
    """The saved training state, fitted and saved first when absent."""
    path = state_path(spark, data_dir)
    if not refit and path_exists(spark, f"{path}/_SUCCESS"):  # written last
        return PreparationState.load(spark, path)
    return fit_training_state(spark, data_dir)


def _write_prepared(df: DataFrame, path: str) -> None:
    write_by_day(df, path)


def _read_prepared(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*PREPARED_COLUMNS)


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, encode, scale, reduce and label the training export; save state and table."""
    rows = meter_days(spark, data_dir, TRAINING_TABLE)
    state, _ = fit_state(rows, vocabulary_levels(spark, data_dir))
    state.save(spark, state_path(spark, data_dir))
    path = prepared_path(spark, data_dir, "training")
    _write_prepared(prepare_rows(rows, state), path)
    return _read_prepared(spark, path)


def prepared_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written prepared training table, built first when absent."""
    path = prepared_path(spark, data_dir, "training")
    return _read_prepared(spark, path) if path_exists(spark, f"{path}/_SUCCESS") else prepare_training_set(spark, data_dir)


def prepare_holdout_with_training_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the hold-out export with the saved training state, so features match training."""
    state = training_state(spark, data_dir)
    rows = meter_days(spark, data_dir, HOLDOUT_TABLE)
    path = prepared_path(spark, data_dir, "holdout")
    _write_prepared(prepare_rows(rows, state), path)
    return _read_prepared(spark, path)


def prepared_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    path = prepared_path(spark, data_dir, "holdout")
    if path_exists(spark, f"{path}/_SUCCESS"):
        return _read_prepared(spark, path)
    return prepare_holdout_with_training_state(spark, data_dir)


def prepare_holdout_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the hold-out export refitting fences, ranges and components on its own rows."""
    rows = meter_days(spark, data_dir, HOLDOUT_TABLE)
    state, _ = fit_state(rows, vocabulary_levels(spark, data_dir))
    return prepare_rows(rows, state)


def prepare_day_range(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2021-11-10",
    last_day: str = "2021-11-20",
) -> DataFrame:
    """Prepare only the hold-out days in [first_day, last_day] with the saved training state.

    Only rows dated in [first_day - 1, last_day + 32] can affect those days. They are read from the ingested table,
    which is partitioned by day, so the files of other days are never opened. The written days replace their
    earlier partitions.
    """
    state = training_state(spark, data_dir)
    lo, hi = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    rows = ingested_days(spark, data_dir, HOLDOUT_TABLE).where(
        (F.col("day") >= F.date_sub(lo, 1)) & (F.col("day") <= F.date_add(hi, 32))
    )
    prepared = prepare_rows(rows, state).where((F.col("day") >= lo) & (F.col("day") <= hi))
    path = prepared_path(spark, data_dir, "holdout_days")
    write_by_day(prepared, path, replace_days_only=True)
    return _read_prepared(spark, path).where((F.col("day") >= lo) & (F.col("day") <= hi))
