"""Exact quartiles and sequential fences against NumPy, from good and from useless first guesses."""

import numpy as np
import pytest

from loadcast.operators import fences, quartiles
from loadcast.operators.fences import fence_bounds, sequential_fences
from loadcast.operators.quartiles import exact_quartiles
from tests.helpers import frame, typed_row

COLUMNS = ["windspeed", "lapserate", "airpressure", "humidity", *[f"load{h}" for h in range(24)]]


def made_up_rows(n=600, seed=4):
    """Skewed values with ties, nulls and far outliers; a later column's fence depends on those before it."""
    rng = np.random.default_rng(seed)
    values = np.round(rng.lognormal(size=(n, 28)) * (1 + 5 * (rng.random((n, 28)) < 0.03)), 1)
    values[:, 3] = 7.0  # no spread: any other value is outside
    values[:5, 3] = 8.0
    values[:, 10] = np.nan
    values[rng.random((n, 28)) < 0.05] = np.nan
    return values


def as_frame(spark, values):
    cell = lambda x: None if np.isnan(x) else float(x)
    rows = []
    for i, v in enumerate(values):
        load = [cell(x) for x in v[4:]]
        rows.append(typed_row(i, "2021-03-01", 1.0, 1.0, 1.0, load, weather=(*[cell(x) for x in v[:4]], 1.0)))
    return frame(spark, rows).repartition(3)


def one_by_one(values):
    """(rows in, non-null, p25, p75) of each column over the survivors of the columns before it, and the rows left."""
    out = []
    for i in range(values.shape[1]):
        column = values[:, i]
        known = column[~np.isnan(column)]
        if not len(known):
            out.append((len(values), 0, None, None))
            continue
        p25, p75 = np.quantile(known, [0.25, 0.75])
        out.append((len(values), len(known), p25, p75))
        low, high = fence_bounds(p25, p75)
        values = values[~((column < low) | (column > high))]
    return out, len(values)


@pytest.fixture(params=["sampled", "misled"])
def first_guess(request, monkeypatch):
    if request.param == "misled":  # a sample that says nothing about the rows
        wrong = lambda values: np.tile(np.array([[100.0], [101.0], [102.0]]), (5, 28))
        monkeypatch.setattr(fences, "sample_values", wrong)
        monkeypatch.setattr(quartiles, "sample_values", wrong)


def test_sequential_fences_equal_column_by_column_fits(spark, first_guess):
    values = made_up_rows()
    want, left = one_by_one(values)
    got = sequential_fences(as_frame(spark, values), COLUMNS)
    assert [(f.rows_in, f.non_null) for f in got] == [w[:2] for w in want]
    for f, (_, _, p25, p75) in zip(got, want, strict=True):
        assert (f.p25 is None) == (p25 is None)
        assert p25 is None or (f.p25, f.p75) == pytest.approx((p25, p75), abs=1e-12)
    assert got[-1].rows_out == left and [f.rows_out for f in got[:-1]] == [f.rows_in for f in got[1:]]


def test_quartiles_equal_percentile(spark, first_guess):
    rows = as_frame(spark, made_up_rows(seed=9))
    sql = [fences.column_sql(c) for c in COLUMNS]
    want = rows.selectExpr(*[f"percentile({v}, array(0.25, 0.75)) AS q{i}" for i, v in enumerate(sql)]).first()
    for i, q in enumerate(exact_quartiles(rows, sql)):
        assert ([q.p25, q.p75] if q.non_null else None) == want[i]


def test_empty_table(spark):
    fitted = sequential_fences(frame(spark, []), ["windspeed", "load3"])
    assert [(f.rows_in, f.lower, f.rows_out) for f in fitted] == [(0, None, 0)] * 2
