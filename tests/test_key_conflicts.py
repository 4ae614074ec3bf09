"""Meter-days whose rows differ: counts of rows, distinct rows and differing values, on invented rows."""

import datetime as dt

from loadcast.plans.ingest import key_conflicts
from tests.helpers import frame, typed_row

ROWS = [
    typed_row(1, "2021-03-01", load=1.0),  # alone
    typed_row(2, "2021-03-01", load=1.0),
    typed_row(2, "2021-03-01", load=1.0),  # the same twice
    typed_row(3, "2021-03-01", load=1.0),
    typed_row(3, "2021-03-01", load=1.0),
    typed_row(3, "2021-03-01", load=[2.0, None] + [1.0] * 22),  # two hours differ, one of them by a null
    typed_row(3, "2021-03-02", load=5.0),
    typed_row(4, "2021-03-01", load=1.0, weather=(None, 2.0, 3.0, 4.0, 5.0)),
    typed_row(4, "2021-03-01", load=1.0),
]


def test_rows_and_differing_values_are_counted(spark):
    found = {tuple(r) for r in key_conflicts(frame(spark, ROWS)).collect()}
    day = dt.date(2021, 3, 1)
    assert found == {(3, day, 3, 2, 2), (4, day, 2, 2, 1)}


def test_only_repeated_keys_reach_the_wide_aggregate(spark):
    plan = key_conflicts(frame(spark, ROWS))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("AS mn0") < plan.index("Join LeftSemi")
