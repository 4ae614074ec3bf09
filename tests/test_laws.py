"""Properties the jobs promise, checked on the small tables."""

import os

from pyspark.sql import functions as F

from loadcast.plans import prepare


def test_day_range_equals_full_preparation_in_pieces(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    full = prepare.prepared_holdout(spark, data_dir)
    first, mid, last = "2021-11-05", "2021-11-12", "2021-11-25"
    piece_a = prepare.prepare_day_range(spark, data_dir, first, mid).collect()
    piece_b = prepare.prepare_day_range(spark, data_dir, "2021-11-13", last).collect()
    want = full.where(F.col("day").between(F.lit(first), F.lit(last))).collect()
    assert sorted(map(str, piece_a + piece_b)) == sorted(map(str, want))
    again = prepare.prepare_day_range(spark, data_dir, first, mid).collect()
    assert sorted(map(str, again)) == sorted(map(str, piece_a))
