from loadcast.operators.fences import fence_filter, global_fences, sequential_fences
from tests.helpers import frame, typed_row


def _f(x):
    return None if x is None else float(x)


def _rows(spark, pairs):
    # Two fenced columns (windspeed, lapserate); the other weather values are constant.
    return frame(spark, [typed_row(i, "2021-03-01", 1.0, 1.0, 1.0, 1.0, weather=(_f(a), _f(b), 1.0, 1.0, 1.0))
                         for i, (a, b) in enumerate(pairs)])


def test_asymmetric_fences_keep_nulls_and_fence_values(spark):
    xs = [-3, 2, 3, 4, 5, 6, 7, 16, None]
    df = _rows(spark, [(x, 0.0) for x in xs])
    f = global_fences(df, ["windspeed"])[0]
    assert (f.p25, f.p75, f.lower, f.upper, f.non_null) == (2.75, 6.25, -2.5, 16.75, 8)
    kept = sorted((r.windspeed is None, r.windspeed) for r in fence_filter(df, [f]).collect())
    assert len(kept) == 8 and all(v != -3 for _, v in kept)


def test_sequential_order_differs_from_one_pass(spark):
    pairs = [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 16), (100, 100)]
    df = _rows(spark, pairs)
    seq = sequential_fences(df, ["windspeed", "lapserate"])
    assert seq[1].upper == 14.5
    assert fence_filter(df, seq).count() == 6
    one = global_fences(df, ["windspeed", "lapserate"])
    assert one[1].upper == 25.75
    assert fence_filter(df, one).count() == 7
    assert [f.rows_in for f in seq] == [8, 7] and seq[-1].rows_out == 6


def test_zero_iqr_drops_every_other_value(spark):
    df = _rows(spark, [(x, 0.0) for x in [5, 5, 5, 5, 6]])
    f = sequential_fences(df, ["windspeed"])
    assert fence_filter(df, f).count() == 4


def test_column_without_values_does_not_filter(spark):
    df = _rows(spark, [(None, 1.0), (None, 2.0)])
    f = global_fences(df, ["windspeed"])[0]
    assert f.p25 is None and f.lower is None
    assert fence_filter(df, [f]).count() == 2
