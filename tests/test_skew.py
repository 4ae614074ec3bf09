"""Salted joins give the same rows as plain joins, with and without hot keys."""

import datetime as dt

from loadcast.operators.skew import hot_keys, salted_lookup_join


def test_salted_join_equals_plain_join(spark):
    # Meter 1 is made hot on purpose: most rows of this small invented table carry it.
    big = spark.createDataFrame(
        [(1, dt.date(2021, 3, 1), float(i)) for i in range(200)]
        + [(2, dt.date(2021, 3, 1), 1.0), (3, dt.date(2021, 3, 2), None), (1, dt.date(2021, 3, 1), 5.0)],
        "mp_id long, day date, v double",
    )
    lookup = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "mp_id long, tag string")
    assert hot_keys(big, ["mp_id"], hot_rows=50) == [(1,)]
    for how in ("left", "inner"):
        plain = sorted(map(str, big.join(lookup, ["mp_id"], how).collect()))
        salted = sorted(map(str, salted_lookup_join(big, lookup, ["mp_id"], how, buckets=7, hot_rows=50).collect()))
        assert salted == plain
    assert salted_lookup_join(big, lookup, ["mp_id"], hot_rows=10_000).count() == big.count()
