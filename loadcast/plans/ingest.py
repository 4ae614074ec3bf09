"""Ingest and profiling jobs over the raw exports.

These jobs type the exports, set unusable rows aside, and describe what arrives:
day texts, keys, repeats, conflicting rows, hot meter ids, weather statistics,
unknown categories and invalid readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.functions.curves import all_zero_sql, pack_curve
from loadcast.functions.dates import (
    epoch_seconds,
    meter_day_key,
    month_shift_text,
    month_start,
    padded_text,
    parse_day,
)
from loadcast.operators.fences import fences_frame, global_fences
from loadcast.schema import (
    RELAY_MP_ID,
    CATEGORY_COLUMNS,
    CURVE_FAMILIES,
    HOURS,
    WEATHER_COLUMNS,
)
from loadcast.session import path_exists, work_path
from loadcast.sources.meter_days import (
    HOLDOUT_TABLE,
    LEVELS_TABLE,
    TRAINING_TABLE,
    meter_days,
    quarantined_rows,
    read_feature_levels,
    read_raw,
    read_raw_csv,
    read_typed,
    table_path,
    type_rows,
    valid_rows,
    write_typed,
)


def ingest_export(spark: SparkSession, data_dir: str, table: str = TRAINING_TABLE) -> DataFrame:
    """Type one export, write valid rows partitioned by day and rejects to a quarantine.

    Both outputs replace earlier ones. Returns the written valid table.
    """
    raw = read_raw(spark, table_path(data_dir, table))
    return _split_and_write(raw, work_path(spark, data_dir, "typed", table), work_path(spark, data_dir, "quarantine", table))


def ingested_days(spark: SparkSession, data_dir: str, table: str = TRAINING_TABLE) -> DataFrame:
    """The typed table of one export, ingested first when absent; a filter on ``day`` reads only those days' files."""
    path = work_path(spark, data_dir, "typed", table)
    return read_typed(spark, path) if path_exists(spark, f"{path}/_SUCCESS") else ingest_export(spark, data_dir, table)


def _split_and_write(raw: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    typed = type_rows(raw)
    write_typed(valid_rows(typed), valid_path)
    quarantined_rows(typed).write.mode("overwrite").parquet(quarantine_path)
    return read_typed(raw.sparkSession, valid_path)


def import_csv_export(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """An export delivered as CSV, typed like the Parquet ones; writes ``typed`` and ``quarantine`` below ``target``."""
    return _split_and_write(read_raw_csv(spark, csv_path), f"{target}/typed", f"{target}/quarantine")


def ingest_meter_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training export typed with its declared schema; rejects quarantined with a reason."""
    return ingest_export(spark, data_dir, TRAINING_TABLE)


def quarantine(spark: SparkSession, data_dir: str, table: str = TRAINING_TABLE) -> DataFrame:
    """Rows set aside by the last ingest of ``table``: mp_id, stat_cycle, reject_reason."""
    return spark.read.parquet(work_path(spark, data_dir, "quarantine", table))


def parse_stat_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct day text of both exports with its parsed date (null when invalid)."""
    texts = read_raw(spark, table_path(data_dir, TRAINING_TABLE)).select("stat_cycle").unionByName(
        read_raw(spark, table_path(data_dir, HOLDOUT_TABLE)).select("stat_cycle")
    )
    counted = texts.groupBy("stat_cycle").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("stat_cycle", parse_day("stat_cycle").alias("day"), "rows")


def meter_day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text key '<meter>,<yyyy-MM-dd>' per valid meter-day with its row count."""
    rows = meter_days(spark, data_dir)
    return rows.groupBy(meter_day_key("mp_id", "day").alias("meter_day_key")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar helpers for each distinct valid day of the training export."""
    days = meter_days(spark, data_dir).select("day").distinct()
    return days.select(
        "day",
        epoch_seconds("day").alias("epoch_seconds"),
        month_shift_text("day", -1).alias("prev_month"),
        month_shift_text("day", 1).alias("next_month"),
        padded_text(F.date_sub("day", 7)).alias("prev_week"),
        padded_text(F.date_add("day", 7)).alias("next_week"),
        padded_text(F.date_sub("day", 1)).alias("prev_day"),
        padded_text(F.date_add("day", 1)).alias("next_day"),
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows occurring more than once (all 106 columns as written; null = null, NaN = NaN)."""
    raw = read_raw(spark, table_path(data_dir, TRAINING_TABLE))
    counted = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where("copies > 1").select("mp_id", "stat_cycle", "copies")


def _value_cells_sql() -> list[tuple[str, str]]:
    cols = [(c, f"`{c}`") for c in CATEGORY_COLUMNS + WEATHER_COLUMNS]
    cols += [(f"{fam}{h}", f"`{fam}`[{h}]") for fam in CURVE_FAMILIES for h in range(HOURS)]
    return cols


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter-days carried by several rows that differ in content.

    A column differs within a key when its minimum and maximum differ, or when it is
    null in some rows but not all. These are mergeable aggregates, so even a relay id
    with very many rows per day is combined map-side rather than gathered in a task.
    They hold hundreds of values per key, so only keys that repeat get that far.
    """
    return key_conflicts(meter_days(spark, data_dir))


def key_conflicts(rows: DataFrame) -> DataFrame:
    """The keys of typed rows that carry differing contents, see ``duplicate_key_conflicts``."""
    repeated = rows.groupBy("mp_id", "day").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mp_id", "day")
    distinct = rows.join(repeated, ["mp_id", "day"], "left_semi").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    aggs = [F.expr("sum(copies) AS rows"), F.expr("count(1) AS distinct_rows")]
    differs = []
    for i, (_, expr) in enumerate(_value_cells_sql()):
        aggs += [
            F.expr(f"min({expr}) AS mn{i}"),
            F.expr(f"max({expr}) AS mx{i}"),
            F.expr(f"count({expr}) AS nn{i}"),
        ]
        differs.append(f"CASE WHEN mn{i} <> mx{i} OR (nn{i} > 0 AND nn{i} < distinct_rows) THEN 1 ELSE 0 END")
    per_key = distinct.groupBy("mp_id", "day").agg(*aggs)
    conflicts = per_key.selectExpr("mp_id", "day", "rows", "distinct_rows", f"CAST({' + '.join(differs)} AS INT) AS differing_columns")
    return conflicts.where("differing_columns > 0")


def busiest_meters(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The metering points with the most raw rows, to expose relay or catch-all ids."""
    raw = read_raw(spark, table_path(data_dir, TRAINING_TABLE)).select("mp_id", "stat_cycle")
    total = raw.count()
    per_meter = raw.groupBy("mp_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("stat_cycle").alias("days")
    )
    ranked = per_meter.orderBy(F.desc("rows"), F.asc("mp_id")).limit(top)
    return ranked.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "mp_id",
        "rows",
        (F.col("rows") / F.lit(float(total) if total else None)).alias("share"),
        "days",
    )


def _rank_window():
    # Ranks the already-limited top rows only, so one partition holds at most ``top`` rows.
    return Window.orderBy(F.desc("rows"), F.asc("mp_id"))


def weather_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean, population deviation and null count of each weather column."""
    rows = meter_days(spark, data_dir)
    pairs = F.expr(
        "array(" + ", ".join(f"named_struct('column_name', '{c}', 'value', `{c}`)" for c in WEATHER_COLUMNS) + ")"
    )
    cells = rows.select(F.inline(pairs))
    return cells.groupBy("column_name").agg(
        F.count("value").alias("non_null"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("nulls"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev_pop"),
    )


def _category_cells(rows: DataFrame) -> DataFrame:
    pairs = F.expr(
        "array(" + ", ".join(f"named_struct('column_name', '{c}', 'value', `{c}`)" for c in CATEGORY_COLUMNS) + ")"
    )
    return rows.select("mp_id", F.inline(pairs)).where(F.col("value").isNotNull())


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed category vocabulary as (column_name, value) pairs."""
    return read_feature_levels(spark, table_path(data_dir, LEVELS_TABLE)).select(
        F.col("source_column").alias("column_name"), F.col("level").alias("value")
    )


def unseen_category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out category values the fixed vocabulary lacks, with row and meter counts."""
    cells = _category_cells(meter_days(spark, data_dir, HOLDOUT_TABLE))
    # The vocabulary is a fixed table of a few dozen levels; broadcasting it is bounded.
    unseen = cells.join(F.broadcast(vocabulary(spark, data_dir)), ["column_name", "value"], "left_anti")
    return unseen.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("mp_id").alias("meters")
    )


def invalid_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, NaN, negative, zero and out-of-fence load cells per family and hour.

    NaN is counted from the raw cells, before typing turns it into null; the fences are
    the one-pass fences of the typed rows.
    """
    raw = read_raw(spark, table_path(data_dir, TRAINING_TABLE))
    typed = raw.select(
        parse_day("stat_cycle").alias("day"),
        *[pack_curve(fam, clean_nan=False).alias(fam) for fam in CURVE_FAMILIES],
    ).where(F.col("day").isNotNull())
    cells = typed.select(
        F.inline(
            F.expr(
                "array("
                + ", ".join(
                    f"named_struct('family', '{fam}', 'hour', {h}, 'position', {4 + i * HOURS + h}, 'value', `{fam}`[{h}])"
                    for i, fam in enumerate(CURVE_FAMILIES)
                    for h in range(HOURS)
                )
                + ")"
            )
        )
    )
    fences = fences_frame(spark, global_fences(meter_days(spark, data_dir))).select("position", "lower", "upper")
    # One fence row per fenced column (100 rows): a bounded broadcast.
    joined = cells.join(F.broadcast(fences), "position", "left")
    v = F.col("value")
    real = v.isNotNull() & ~F.isnan(v)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return joined.groupBy("family", F.col("hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("cells"),
        n(v.isNull() | F.isnan(v)).alias("nulls"),
        n(F.isnan(v)).alias("nans"),
        n(real & (v < 0)).alias("negatives"),
        n(real & (v == 0)).alias("zeros"),
        n(real & (v > F.col("upper"))).alias("above_fence"),
        n(real & (v < F.col("lower"))).alias("below_fence"),
    )


def all_zero_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meter-days whose rows have all 96 load cells exactly zero (meters switched off)."""
    rows = meter_days(spark, data_dir)
    zero = rows.where(F.expr(all_zero_sql(CURVE_FAMILIES)))
    return zero.groupBy("mp_id", "day").agg(F.count(F.lit(1)).alias("rows"))


def approx_hourly_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each hour's load, for very large inputs."""
    rows = meter_days(spark, data_dir)
    cells = rows.select(F.posexplode("load").alias("hour", "value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (
        cells.groupBy(F.col("hour").cast("int").alias("hour"))
        .agg(F.count("value").alias("rows"), q.alias("q"))
        .select("hour", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_distinct_meters(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct meters per area and month over both exports (HyperLogLog++)."""
    both = meter_days(spark, data_dir, TRAINING_TABLE).select("mp_id", "day", "area_no").unionByName(
        meter_days(spark, data_dir, HOLDOUT_TABLE).select("mp_id", "day", "area_no")
    )
    return (
        both.where(F.col("area_no").isNotNull())
        .groupBy("area_no", month_start("day").alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("mp_id", rsd).alias("meters"))
    )


def relay_meter_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of both exports: rows of the relay id, and how many distinct load curves they hold."""
    rows = meter_days(spark, data_dir, TRAINING_TABLE).unionByName(meter_days(spark, data_dir, HOLDOUT_TABLE))
    curve = F.transform("load", lambda x: x + F.lit(0.0))  # makes -0.0 equal to 0.0
    return (
        rows.where(F.col("mp_id") == RELAY_MP_ID)
        .groupBy("day")
        .agg(F.count("*").alias("rows"), F.countDistinct(F.struct(curve)).alias("curves"))
    )
