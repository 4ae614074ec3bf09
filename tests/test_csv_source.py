"""Exports delivered as CSV: columns by name, and errors instead of silent nulls."""

import pytest
from pyspark.sql import functions as F

from loadcast.plans.ingest import import_csv_export
from loadcast.sources.meter_days import ingest, read_raw, read_raw_csv, table_path


@pytest.fixture(scope="module")
def export(spark, data_root):
    return read_raw(spark, table_path(f"{data_root}/sf0.001", "meter_days")).limit(300).cache()


def written(df, path):
    df.write.option("header", True).csv(path)
    return path


def test_columns_in_any_order(spark, export, scratch):
    turned = export.withColumn("note", F.lit("x")).select("note", *reversed(export.columns))
    back = ingest(read_raw_csv(spark, written(turned, f"{scratch}/turned")))
    want = ingest(export)
    assert back.schema == want.schema and want.count() > 0
    assert back.exceptAll(want).count() == want.exceptAll(back).count() == 0


def test_import_sets_invalid_days_aside(spark, export, scratch):
    invalid = export.limit(2).withColumn("stat_cycle", F.lit("2021/2/30"))
    upper = export.union(invalid).withColumnRenamed("load0", "LOAD0")
    valid = import_csv_export(spark, written(upper, f"{scratch}/export"), scratch)
    want = ingest(export)
    assert valid.exceptAll(want).count() == want.exceptAll(valid).count() == 0
    assert spark.read.parquet(f"{scratch}/quarantine").where("stat_cycle = '2021/2/30'").count() >= 2


def test_missing_column(spark, export, scratch):
    with pytest.raises(ValueError, match="load7"):
        read_raw_csv(spark, written(export.drop("load7"), f"{scratch}/missing"))


@pytest.mark.parametrize(
    ("column", "value", "message"),
    [("load3", "12,5", "not a valid load3: 12,5"), ("mp_id", None, "no mp_id"), ("mp_id", "meter", "not a valid mp_id")],
)
def test_bad_values_fail(spark, export, scratch, column, value, message):
    # Values damaged on purpose for this test.
    damaged = export.limit(5).withColumn(column, F.lit(value).cast("string"))
    with pytest.raises(Exception, match=message):
        read_raw_csv(spark, written(damaged, f"{scratch}/bad")).collect()
