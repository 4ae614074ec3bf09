"""Analytical reports over repaired curves and the reconciled timeline.

All of them are grouped aggregates with map-side combining; none gathers a meter's
rows into one task, so the relay id that carries a large share of rows is combined
per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.functions.dates import month_start
from loadcast.operators import timeline as tl
from loadcast.operators.cleaning import repair_input
from loadcast.operators.metrics import hourly_metrics
from loadcast.operators.shapes import group_shapes, load_shapes
from loadcast.plans.repair import repair_and_label
from loadcast.schema import HOURS, WEATHER_COLUMNS
from loadcast.sources.meter_days import meter_days


def _hour_cells(df: DataFrame, curve: str, *keep: str) -> DataFrame:
    return df.select(*keep, F.posexplode(curve).alias("hour", "value")).withColumn("hour", F.col("hour").cast("int"))


def area_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean repaired load per supply area, day and hour."""
    cells = _hour_cells(repair_and_label(spark, data_dir), "load", "area_no", "day")
    return cells.groupBy("area_no", "day", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("value").alias("total_load"),
    ).withColumn("mean_load", F.col("total_load") / F.col("rows"))


def class_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median 24-hour load shape per usage class and day type."""
    cells = _hour_cells(repair_and_label(spark, data_dir), "load", "electro_type", "holiday")
    return cells.groupBy("electro_type", "holiday", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("value").alias("mean_load"),
        F.percentile("value", 0.5).alias("p50_load"),
    )


def _timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.daily_timeline(repair_input(meter_days(spark, data_dir)))


def load_shape_groups(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Meters in ``k`` groups by the shape of their day, to find kinds of customers that usage classes don't show."""
    return group_shapes(load_shapes(_timeline(spark, data_dir)), k).select("mp_id", "group_no", "shape", "distance")


def meter_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's hour of highest mean timeline load, that mean, its lowest hourly mean."""
    timeline = _timeline(spark, data_dir)
    hourly = (
        _hour_cells(timeline, "curve", "mp_id")
        .where(F.col("value").isNotNull())
        .groupBy("mp_id", "hour")
        .agg(F.avg("value").alias("mean"))
    )
    peaks = hourly.groupBy("mp_id").agg(
        F.max(F.struct(F.col("mean"), (-F.col("hour")).alias("neg_hour"))).alias("peak"),
        F.min("mean").alias("base_mean"),
    )
    full_days = (
        timeline.where(tl.count_known("curve") == HOURS).groupBy("mp_id").agg(F.count(F.lit(1)).alias("days"))
    )
    return peaks.join(full_days, "mp_id", "left").select(
        "mp_id",
        (-F.col("peak.neg_hour")).cast("int").alias("peak_hour"),
        F.col("peak.mean").alias("peak_mean"),
        "base_mean",
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
    )


def monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per meter and calendar month from the timeline, with how many hours are known."""
    cells = _hour_cells(_timeline(spark, data_dir), "curve", "mp_id", "day")
    per_month = cells.groupBy("mp_id", month_start("day").alias("month")).agg(
        F.sum("value").alias("energy"), F.count("value").alias("hours_known")
    )
    return per_month.withColumn(
        "hours_in_month", (F.dayofmonth(F.last_day("month")) * HOURS).cast("long")
    )


def weather_load_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each area's daily total load with each weather variable."""
    rows = repair_and_label(spark, data_dir)
    total = " + ".join(f"load[{h}]" for h in range(HOURS))
    daily = rows.groupBy("area_no", "day").agg(
        F.expr(f"sum({total}) AS total"), *[F.min(c).alias(c) for c in WEATHER_COLUMNS]
    )
    pairs = F.expr(
        "array(" + ", ".join(f"named_struct('column_name', '{c}', 'value', `{c}`)" for c in WEATHER_COLUMNS) + ")"
    )
    cells = daily.select("area_no", "total", F.inline(pairs)).where(
        F.col("value").isNotNull() & F.col("total").isNotNull()
    )
    out = cells.groupBy("area_no", "column_name").agg(
        F.count(F.lit(1)).alias("days"), F.expr("try_divide(covar_pop(total, value), stddev_pop(total) * stddev_pop(value))").alias("r")
    )
    return out.select(
        "area_no",
        "column_name",
        "days",
        F.when((F.col("days") >= 2) & ~F.isnan("r"), F.col("r")).alias("pearson"),
    )


def _repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    return tl.repaired_curves(repair_input(meter_days(spark, data_dir)))


def persistence_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE per target hour of the forecast 'tomorrow equals today'."""
    m = hourly_metrics(_repaired(spark, data_dir), {"persistence": ("tload", "load")})
    return m.select("hour", "rows", "rmse", "mae")


def persistence_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the 24 hourly RMSE and MAE of the persistence forecast, plus the pooled RMSE."""
    m = hourly_metrics(_repaired(spark, data_dir), {"persistence": ("tload", "load")})
    # The pooled RMSE follows from the hourly ones: sum of rows * mse over all rows.
    return m.agg(
        F.lit("persistence").alias("family"),
        F.avg("rmse").alias("avg_rmse"),
        F.avg("mae").alias("avg_mae"),
        F.sqrt(F.sum(F.col("rows") * F.col("rmse") * F.col("rmse")) / F.sum("rows")).alias("pooled_rmse"),
    )


def meter_forecastability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: mean absolute day-to-day change and its size relative to the mean load."""
    rows = _repaired(spark, data_dir)
    abs_err = " + ".join(f"abs(tload[{h}] - load[{h}])" for h in range(HOURS))
    lab = " + ".join(f"tload[{h}]" for h in range(HOURS))
    per = rows.groupBy("mp_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"sum({abs_err}) / (count(1) * {HOURS}) AS mae"),
        F.expr(f"sum({lab}) / (count(1) * {HOURS}) AS mean_load"),
    )
    return per.withColumn("relative_mae", F.when(F.col("mean_load") != 0, F.col("mae") / F.col("mean_load")))


def meter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: reported day span, rows, distinct days, missing days and how many copies rebuild."""
    rows = meter_days(spark, data_dir)
    span = rows.groupBy("mp_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("day").alias("days"),
    )
    row_days = rows.select("mp_id", "day").distinct()
    timeline = tl.daily_timeline(repair_input(rows))
    full = timeline.where(tl.count_known("curve") == HOURS).select("mp_id", "day")
    rebuilt = (
        full.join(row_days, ["mp_id", "day"], "left_anti")
        .join(span.select("mp_id", "first_day", "last_day"), "mp_id")
        .where(F.col("day").between(F.col("first_day"), F.col("last_day")))
        .groupBy("mp_id")
        .agg(F.count(F.lit(1)).alias("rebuilt_days"))
    )
    return span.join(rebuilt, "mp_id", "left").select(
        "mp_id",
        "first_day",
        "last_day",
        "rows",
        "days",
        (F.datediff("last_day", "first_day") + 1 - F.col("days")).cast("long").alias("missing_days"),
        F.coalesce("rebuilt_days", F.lit(0)).cast("long").alias("rebuilt_days"),
    )


def copy_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the copies of a reading differ from the meter's own reading of that day.

    Pairs are counted, never formed: per meter, day, hour and value the matching pairs
    are products of per-side counts, and the largest difference between two sets of
    values is max(max_a - min_b, max_b - min_a). A key repeated many times thus costs
    no more than its distinct values.
    """
    # Whole curves are shuffled, not their cells: everything below is grouped within a meter's day.
    curves = tl.readings(repair_input(meter_days(spark, data_dir))).repartition("mp_id", "reading_day")
    cells = tl.reading_cells(curves)
    families = ("mload", "wload", "dload")
    side_counts = [F.sum(F.when(F.col("source") == s, 1).otherwise(0)).alias(f"n_{s}") for s in ("load",) + families]
    per_value = cells.groupBy("mp_id", "reading_day", "hour", "value").agg(*side_counts)
    per_cell = per_value.groupBy("mp_id", "reading_day", "hour").agg(
        F.sum("n_load").alias("n_load"),
        F.min(F.when(F.col("n_load") > 0, F.col("value"))).alias("min_load"),
        F.max(F.when(F.col("n_load") > 0, F.col("value"))).alias("max_load"),
        *[
            agg
            for f in families
            for agg in (
                F.sum(f"n_{f}").alias(f"n_{f}"),
                F.sum(F.col("n_load") * F.col(f"n_{f}")).alias(f"eq_{f}"),
                F.min(F.when(F.col(f"n_{f}") > 0, F.col("value"))).alias(f"min_{f}"),
                F.max(F.when(F.col(f"n_{f}") > 0, F.col("value"))).alias(f"max_{f}"),
            )
        ],
    )
    totals = []
    for f in families:
        pairs = F.col("n_load") * F.col(f"n_{f}")
        diff = F.greatest(F.col("max_load") - F.col(f"min_{f}"), F.col(f"max_{f}") - F.col("min_load"))
        totals += [
            F.sum(pairs).alias(f"pairs_{f}"),
            F.sum(pairs - F.col(f"eq_{f}")).alias(f"differing_{f}"),
            F.max(F.when(pairs > 0, diff)).alias(f"diff_{f}"),
        ]
    by_family = [
        F.struct(
            F.lit(f).alias("family"),
            F.col(f"pairs_{f}").alias("pairs"),
            F.col(f"differing_{f}").alias("differing"),
            F.col(f"diff_{f}").alias("max_abs_diff"),
        )
        for f in families
    ]
    out = per_cell.agg(*totals).select(F.inline(F.array(*by_family)))
    return out.select(
        "family",
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.coalesce("differing", F.lit(0)).cast("long").alias("differing"),
        "max_abs_diff",
    )
