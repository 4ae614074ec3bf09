import datetime as dt

import pytest

from loadcast.operators import timeline as tl
from loadcast.operators.cleaning import drop_all_zero, repair_input
from tests.helpers import approx, frame, typed_row

N = None

# One meter; each curve holds the same value in all 24 hours (values invented for the test).
CASE = [
    ("2021-03-01", N, N, 0.10, N),
    ("2021-03-02", N, N, 0.21, 0.30),
    ("2021-03-04", N, N, 0.41, 0.50),
    ("2021-03-05", N, N, N, 0.60),
    ("2021-03-08", N, 0.22, 0.70, 0.80),
    ("2021-03-10", N, 0.42, 0.90, 0.95),
    ("2021-03-13", N, 0.65, N, 0.97),
    ("2021-04-01", 0.23, N, 0.11, 0.12),
]

EXPECTED = {
    "2021-03-01": (0.10, 0.23, 0.30),
    "2021-03-02": (0.21, 0.30, 0.42),
    "2021-03-04": (0.41, 0.50, 0.60),
    "2021-03-05": (0.50, 0.60, 0.65),
    "2021-03-08": (0.70, 0.80, 0.90),
}


@pytest.fixture
def case_rows(spark):
    return frame(spark, [typed_row(1, d, m, w, dl, ld) for d, m, w, dl, ld in CASE])


def test_repair_priority_and_calendar_labels(case_rows):
    got = {r.day.isoformat(): r for r in tl.repaired_curves(case_rows).collect()}
    assert set(got) == set(EXPECTED)
    for day, (dload, load, tload) in EXPECTED.items():
        r = got[day]
        assert all(approx(x, dload) for x in r.dload)
        assert all(approx(x, load) for x in r.load)
        assert all(approx(x, tload) for x in r.tload)


def test_timeline_includes_days_without_rows(case_rows):
    days = {r.day for r in tl.daily_timeline(case_rows).collect()}
    assert dt.date(2021, 3, 3) in days and dt.date(2021, 3, 1) in days
    assert dt.date(2021, 3, 12) in days  # only a previous-day copy describes it


def test_smallest_value_wins_among_equal_priority(spark):
    rows = frame(spark, [typed_row(1, "2021-03-02", N, N, N, 0.5), typed_row(1, "2021-03-02", N, N, N, 0.4)])
    t = {r.day: r.curve for r in tl.daily_timeline(rows).collect()}
    assert t[dt.date(2021, 3, 2)][0] == 0.4


def test_non_null_cells_never_change_and_order_does_not_matter(spark, case_rows):
    a = sorted(map(str, tl.repair(case_rows).collect()))
    b = sorted(map(str, tl.repair(case_rows.repartition(3).orderBy("day", ascending=False)).collect()))
    assert a == b
    own = {r.day: r for r in case_rows.collect()}
    for r in tl.repair(case_rows).collect():
        for h in range(24):
            if own[r.day].load[h] is not None:
                assert r.load[h] == own[r.day].load[h]


def test_zero_rows(spark):
    zero = [0.0] * 24
    rows = frame(spark, [
        typed_row(1, "2021-03-01", zero, zero, zero, zero),
        typed_row(2, "2021-03-01", zero, zero, zero, [-0.0] * 24),
        typed_row(3, "2021-03-01", zero, zero, zero, [None] + [0.0] * 23),
        typed_row(4, "2021-03-01", zero, zero, zero, [0.1] + [0.0] * 23),
    ])
    assert sorted(r.mp_id for r in drop_all_zero(rows).collect()) == [3, 4]


def test_rows_and_their_timeline_come_from_one_scan(spark, scratch):
    frame(spark, [typed_row(1, "2021-03-01"), typed_row(1, "2021-03-02")]).write.parquet(f"{scratch}/rows")
    rows = repair_input(spark.read.parquet(f"{scratch}/rows"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows reused exchanges only after it ran
    try:
        plan = tl.repaired_curves(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan") == 1
