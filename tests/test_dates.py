import datetime as dt

from pyspark.sql import functions as F

from loadcast.functions.dates import (
    day_reject_reason,
    epoch_seconds,
    meter_day_key,
    month_shift_text,
    padded_text,
    parse_day,
)


def test_parse_day_accepts_padding_and_time_suffix(spark):
    texts = ["2021/3/5", "2021/03/05", "2021/3/5 0:00", " 2021/3/5 ", "2021/2/30", "NULL", "20210405",
             "2021-06-31", "0000/0/0", " ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.d for r in df.select("t", parse_day("t").alias("d")).collect()}
    five = dt.date(2021, 3, 5)
    assert got["2021/3/5"] == got["2021/03/05"] == got["2021/3/5 0:00"] == got[" 2021/3/5 "] == five
    for bad in ["2021/2/30", "NULL", "20210405", "2021-06-31", "0000/0/0", " ", None]:
        assert got[bad] is None


def test_reject_reasons(spark):
    df = spark.createDataFrame([("2021/2/30",), ("NULL",), ("",), ("2021/3/5",)], "t string")
    got = {r.t: r.r for r in df.select("t", day_reject_reason("t").alias("r")).collect()}
    assert got["2021/3/5"] is None
    assert got["2021/2/30"] == "no such calendar day"
    assert got["NULL"] == "unrecognised format"
    assert got[""] == "blank"


def test_calendar_helpers(spark):
    days = ["2021-01-15", "2021-03-31", "2021-01-03", "2021-12-31", "2020-03-01", "2021-12-05", "2021-02-25"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "day date")
    rows = {
        r.day.isoformat(): r
        for r in df.select(
            "day",
            epoch_seconds("day").alias("e"),
            month_shift_text("day", -1).alias("pm"),
            month_shift_text("day", 1).alias("nm"),
            padded_text(F.date_sub("day", 7)).alias("pw"),
            padded_text(F.date_add("day", 7)).alias("nw"),
            padded_text(F.date_sub("day", 1)).alias("pd"),
            padded_text(F.date_add("day", 1)).alias("nd"),
            meter_day_key(F.lit(6100000013), "day").alias("k"),
        ).collect()
    }
    assert rows["2021-01-15"].pm == "2020/12/15"
    assert rows["2021-03-31"].pm == "2021/2/28"
    assert rows["2021-01-03"].pw == "2020/12/27"
    assert rows["2020-03-01"].pd == "2020/02/29"
    assert rows["2021-12-05"].nm == "2022/1/5"
    assert rows["2021-02-25"].nw == "2021/03/04"
    assert rows["2021-12-31"].nd == "2022/01/01"
    assert rows["2021-01-03"].e == 1609632000.0
    assert rows["2021-03-31"].k == "6100000013,2021-03-31"
