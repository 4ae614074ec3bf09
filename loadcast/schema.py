"""Column layout of the meter-day exports and the names used across the library.

A meter-day row carries one metering point's readings for one day, plus copies of
the same meter's curves for earlier days. Inside the library each 24-value curve is
an ``array<double>`` (element h = hour h), which keeps plans narrow and lets
whole-stage code generation cover them.
"""

from __future__ import annotations

from pyspark.sql import types as T

HOURS = 24

KEY_COLUMNS = ("mp_id", "day")
CATEGORY_COLUMNS = ("area_no", "holiday", "electro_type")
WEATHER_COLUMNS = ("windspeed", "lapserate", "airpressure", "humidity", "precipitationraninfall")
# Precipitation is scaled and reduced, but never fenced.
FENCED_WEATHER_COLUMNS = ("windspeed", "lapserate", "airpressure", "humidity")

# Curve families in export order: the copies of days d-31, d-7, d-1 and the day itself.
CURVE_FAMILIES = ("mload", "wload", "dload", "load")

# Days between the row's own day and the day a family's curve describes.
LAG_DAYS = {"load": 0, "mload": 31, "wload": 7, "dload": 1}

# Which copy wins a timeline cell: the day's own reading first, then the month,
# week and previous-day copies.
PRIORITY = {"load": 1, "mload": 2, "wload": 3, "dload": 4}
PRIORITY_SOURCE = {v: k for k, v in PRIORITY.items()}

# Target hour labels are the next day's curve.
LABEL_FAMILY = "tload"

# Outlier fence multipliers: below p25 - 1.5 IQR or above p75 + 3 IQR is an outlier.
LOWER_FENCE_FACTOR = 1.5
UPPER_FENCE_FACTOR = 3.0

# The relay metering point that collects readings of unmapped meters.
RELAY_MP_ID = 6099000001


def hourly(prefix: str, hours: int = HOURS) -> list[str]:
    return [f"{prefix}{h}" for h in range(hours)]


def fenced_column_names(hours: int = HOURS) -> list[str]:
    """The 100 cleaned columns in the order the sequential cleaning visits them."""
    names = list(FENCED_WEATHER_COLUMNS)
    for fam in CURVE_FAMILIES:
        names += hourly(fam, hours)
    return names


def raw_meter_day_fields(hours: int = HOURS) -> list[T.StructField]:
    fields = [
        T.StructField("mp_id", T.LongType(), True),
        T.StructField("stat_cycle", T.StringType(), True),
        T.StructField("area_no", T.IntegerType(), True),
        T.StructField("holiday", T.IntegerType(), True),
        T.StructField("electro_type", T.IntegerType(), True),
    ]
    fields += [T.StructField(c, T.DoubleType(), True) for c in WEATHER_COLUMNS]
    for fam in CURVE_FAMILIES:
        fields += [T.StructField(c, T.DoubleType(), True) for c in hourly(fam, hours)]
    return fields


RAW_METER_DAY_SCHEMA = T.StructType(raw_meter_day_fields())

RAW_FEED_SCHEMA = T.StructType(
    [T.StructField("delivery_id", T.LongType(), True)]
    + raw_meter_day_fields()
    + [
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)

FEATURE_LEVELS_SCHEMA = T.StructType(
    [
        T.StructField("feature_name", T.StringType(), True),
        T.StructField("source_column", T.StringType(), True),
        T.StructField("level", T.IntegerType(), True),
        T.StructField("position", T.IntegerType(), True),
    ]
)

CURVE_TYPE = T.ArrayType(T.DoubleType(), True)

# Columns of a typed meter-day row, in output order.
TYPED_COLUMNS = (
    ("mp_id",) + ("day",) + CATEGORY_COLUMNS + WEATHER_COLUMNS + CURVE_FAMILIES
)
