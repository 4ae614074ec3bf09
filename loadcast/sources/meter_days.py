"""Reading and typing the meter-day exports.

The exports are read with their declared schema (never inferred). Typing turns the
day text into a date, NaN readings into nulls and each group of 24 hourly columns
into one array; rows whose day text names no calendar day are set aside with a
reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.functions.curves import pack_curve
from loadcast.functions.dates import day_reject_reason, parse_day
from loadcast.schema import (
    CATEGORY_COLUMNS,
    CURVE_FAMILIES,
    FEATURE_LEVELS_SCHEMA,
    RAW_FEED_SCHEMA,
    RAW_METER_DAY_SCHEMA,
    TYPED_COLUMNS,
    WEATHER_COLUMNS,
)
from loadcast.session import tune_for_wide_rows, write_by_day

TRAINING_TABLE = "meter_days"
HOLDOUT_TABLE = "meter_days_holdout"
FEED_TABLE = "meter_day_feed"
LEVELS_TABLE = "feature_levels"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, path: str, feed: bool = False) -> DataFrame:
    """A raw export with its declared schema."""
    tune_for_wide_rows(spark)
    schema = RAW_FEED_SCHEMA if feed else RAW_METER_DAY_SCHEMA
    return spark.read.schema(schema).parquet(path)


def _strict(field: T.StructField) -> Column:
    """A text column as the declared type; text that isn't of that type fails the job instead of becoming null."""
    text = F.col(field.name)
    failure = F.raise_error(F.concat(F.lit(f"not a valid {field.name}: "), text)).cast(field.dataType)
    return F.coalesce(text.try_cast(field.dataType), F.when(text.isNotNull(), failure)).alias(field.name)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A raw export delivered as CSV, one file or a folder, with its columns in any order.

    Columns are matched by header name, in either case, and others are ignored. A missing column, files whose headers differ, a
    row without a meter id and values of the wrong type are errors.
    """
    tune_for_wide_rows(spark)
    reader = spark.read.option("header", True)
    names = reader.csv(path).columns
    found = {c.lower() for c in names}
    missing = [c for c in RAW_METER_DAY_SCHEMA.names if c not in found]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    texts = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in names])).option("enforceSchema", False).csv(path)
    meter, *others = [_strict(f) for f in RAW_METER_DAY_SCHEMA]
    known = F.coalesce(meter, F.raise_error(F.lit("a row has no mp_id")).cast("long")).alias("mp_id")
    return texts.select(known, *others)


def read_feature_levels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEATURE_LEVELS_SCHEMA).parquet(path)


def typed_body(extra_before: tuple[str, ...] = (), extra_after: tuple[str, ...] = ()) -> list:
    """Projection from raw columns to the typed layout (day parsed, curves packed)."""
    cols = [F.col(c) for c in extra_before]
    cols += [F.col("mp_id"), parse_day("stat_cycle").alias("day")]
    cols += [F.col(c) for c in CATEGORY_COLUMNS]
    cols += [F.col(c) for c in WEATHER_COLUMNS]
    cols += [pack_curve(fam).alias(fam) for fam in CURVE_FAMILIES]
    cols += [F.col(c) for c in extra_after]
    return cols


def type_rows(raw: DataFrame, extra_before: tuple[str, ...] = (), extra_after: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows, with ``stat_cycle`` and a ``reject_reason`` kept for splitting."""
    cols = typed_body(extra_before, extra_after)
    return raw.select(*cols, F.col("stat_cycle"), day_reject_reason("stat_cycle").alias("reject_reason"))


def valid_rows(typed: DataFrame, extra_before: tuple[str, ...] = (), extra_after: tuple[str, ...] = ()) -> DataFrame:
    out = list(extra_before) + list(TYPED_COLUMNS) + list(extra_after)
    return typed.where(F.col("reject_reason").isNull()).select(*out)


def quarantined_rows(typed: DataFrame, extra_before: tuple[str, ...] = ()) -> DataFrame:
    return typed.where(F.col("reject_reason").isNotNull()).select(
        *extra_before, "mp_id", "stat_cycle", "reject_reason"
    )


def ingest(raw: DataFrame) -> DataFrame:
    """Valid typed rows of a raw export; repeats are kept and no range check is made."""
    return valid_rows(type_rows(raw))


def meter_days(spark: SparkSession, data_dir: str, table: str = TRAINING_TABLE) -> DataFrame:
    """Typed valid rows of one export under ``data_dir``."""
    return ingest(read_raw(spark, table_path(data_dir, table)))


def write_typed(typed_valid: DataFrame, path: str) -> None:
    """Write the typed table partitioned by day, replacing earlier output."""
    write_by_day(typed_valid, path)


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*TYPED_COLUMNS)
