"""Jobs around the reconciled timeline: re-dated copies, repaired curves and labels.

Each job takes a ``SparkSession`` and the folder holding the exports, and returns a
lazy ``DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.curves import any_null, unpack_curve
from loadcast.operators import timeline as tl
from loadcast.operators.cleaning import clean_noise, repair_input
from loadcast.schema import CATEGORY_COLUMNS, PRIORITY_SOURCE, WEATHER_COLUMNS
from loadcast.sources.meter_days import meter_days


def _repair_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_input(meter_days(spark, data_dir))


def rebase_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null copy cell dated at the day it describes."""
    return tl.rebase_lags(_repair_rows(spark, data_dir))


def daily_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reconciled 24-hour curve per meter and calendar day."""
    return tl.timeline_table(tl.daily_timeline(_repair_rows(spark, data_dir)))


def repaired_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yesterday's, today's and tomorrow's curves of every complete row after repair."""
    return tl.repaired_curves(_repair_rows(spark, data_dir))


def _repaired_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.repair(_repair_rows(spark, data_dir))


def fill_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing previous-day cells of each row filled from the timeline of the day before."""
    return _repaired_all(spark, data_dir).select("mp_id", "day", *unpack_curve("dload", "dload"))


def fill_current_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing same-day cells of each row filled from the timeline of that day."""
    return _repaired_all(spark, data_dir).select("mp_id", "day", *unpack_curve("load", "load"))


def next_day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next calendar day's timeline curve as each row's 24 labels."""
    return _repaired_all(spark, data_dir).select("mp_id", "day", *unpack_curve("tload", "tload"))


LABELLED_COLUMNS = ["mp_id", "day", *CATEGORY_COLUMNS, *WEATHER_COLUMNS, "dload", "load", "tload"]


def repair_and_label_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows deduplicated, repaired, labelled and kept only when complete."""
    rows = tl.keyed_rows(cleaned).dropDuplicates()
    repaired = tl.repair(rows).select(*LABELLED_COLUMNS)
    scalars = ["mp_id", "day", *CATEGORY_COLUMNS, *WEATHER_COLUMNS]
    return tl.complete_rows(repaired, ["dload", "load", "tload"], scalars).dropDuplicates()


def repair_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate, repair and label the training export, keeping complete rows."""
    cleaned, _ = clean_noise(meter_days(spark, data_dir))
    return repair_and_label_rows(cleaned)


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired rows by the first kind of gap they still have, before the complete-row filter."""
    cleaned, _ = clean_noise(meter_days(spark, data_dir))
    repaired = tl.repair(cleaned.dropDuplicates())
    cat_null = F.lit(False)
    for c in CATEGORY_COLUMNS:
        cat_null = cat_null | F.col(c).isNull()
    weather_null = F.lit(False)
    for c in WEATHER_COLUMNS:
        weather_null = weather_null | F.col(c).isNull()
    reason = (
        F.when(any_null("tload"), "label")
        .when(any_null("load"), "load")
        .when(any_null("dload"), "dload")
        .when(cat_null, "category")
        .when(weather_null, "weather")
        .otherwise("complete")
    )
    return repaired.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def repair_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many timeline cells each copy family supplied, and how many stayed empty."""
    timeline = tl.daily_timeline(_repair_rows(spark, data_dir))
    name = F.lit("none")
    for p, s in sorted(PRIORITY_SOURCE.items(), reverse=True):
        name = F.when(F.col("p") == p, F.lit(s)).otherwise(name)
    src = timeline.select(F.explode("source").alias("p"))
    return src.groupBy(name.alias("source")).agg(
        F.count(F.lit(1)).alias("cells")
    )
