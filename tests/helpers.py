"""Small typed meter-day rows built by the tests themselves (values are invented)."""

import datetime as dt

from pyspark.sql import types as T

from loadcast.schema import TYPED_COLUMNS

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("mp_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("area_no", T.IntegerType()),
        T.StructField("holiday", T.IntegerType()),
        T.StructField("electro_type", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in TYPED_COLUMNS[5:10]]
    + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in TYPED_COLUMNS[10:]]
)


def curve(v):
    return [v] * 24


def typed_row(mp_id, day, mload=None, wload=None, dload=None, load=None, weather=(1.0, 2.0, 3.0, 4.0, 5.0),
              cats=(35401, 0, 100)):
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    curves = [c if isinstance(c, list) else curve(c) for c in (mload, wload, dload, load)]
    return (mp_id, d, *cats, *weather, *curves)


def frame(spark, rows):
    return spark.createDataFrame(rows, TYPED_SCHEMA)


def approx(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
