"""Cleaning jobs: outlier fences in their three forms, the cleaned table, stage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import timeline as tl
from loadcast.operators.cleaning import clean_noise as clean_rows
from loadcast.operators.fences import (
    approx_fence_table,
    column_sql,
    fence_filter,
    fences_frame,
    global_fences,
    sequential_fences as fit_sequential,
)
from loadcast.plans.prepare import fit_state, prepare_rows, vocabulary_levels
from loadcast.plans.repair import repair_and_label_rows
from loadcast.schema import TYPED_COLUMNS
from loadcast.session import work_path
from loadcast.sources.meter_days import TRAINING_TABLE, meter_days, read_raw, table_path


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact one-pass fences of the 100 cleaned columns over all valid rows."""
    return fences_frame(spark, global_fences(meter_days(spark, data_dir)))


def approx_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass fences from approximate quartiles, for inputs too large for exact ones."""
    return approx_fence_table(meter_days(spark, data_dir))


def sequential_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences fitted column by column on the survivors of the columns before, with row counts."""
    return fences_frame(spark, fit_sequential(meter_days(spark, data_dir)), with_counts=True)


def clean_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving the sequential fences and the all-zero filter; writes the cleaned table."""
    cleaned, _ = clean_rows(meter_days(spark, data_dir))
    path = work_path(spark, data_dir, "cleaned", TRAINING_TABLE)
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*TYPED_COLUMNS)


def iqr_filter_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows whose every fenced value is null or inside the global one-pass fences."""
    rows = meter_days(spark, data_dir)
    return fence_filter(rows, global_fences(rows))


def iqr_filter_column(spark: SparkSession, data_dir: str, column: str = "humidity") -> DataFrame:
    """Rows whose value of one fenced column is null or within that column's fences."""
    rows = meter_days(spark, data_dir)
    kept = fence_filter(rows, global_fences(rows, [column]))
    return kept.selectExpr("mp_id", "day", f"{column_sql(column)} AS value")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each preparation stage."""
    raw_rows = read_raw(spark, table_path(data_dir, TRAINING_TABLE)).count()
    rows = meter_days(spark, data_dir).cache()
    try:
        valid = rows.count()
        state, cleaned = fit_state(rows, vocabulary_levels(spark, data_dir))
        fenced = state.fences[-1].rows_out
        cleaned = cleaned.cache()
        zero_filtered = cleaned.count()
        distinct = cleaned.dropDuplicates()
        distinct_n = distinct.count()
        timeline_days = tl.daily_timeline(distinct).count()
        labelled = repair_and_label_rows(cleaned).count()
        prepared = prepare_rows(rows, state).count()
        cleaned.unpersist()
    finally:
        rows.unpersist()
    stages = [
        ("raw", raw_rows),
        ("valid_day", valid),
        ("fences", fenced),
        ("zero_filter", zero_filtered),
        ("distinct", distinct_n),
        ("timeline_days", timeline_days),
        ("labelled", labelled),
        ("prepared", prepared),
    ]
    return spark.createDataFrame(
        [(name, i + 1, int(n)) for i, (name, n) in enumerate(stages)], "stage string, position int, rows long"
    )
