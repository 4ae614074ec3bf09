"""ARIMA(1,1,1) against a plain recursion, a fine search and known parameters."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest

from loadcast.operators.arima import fit_arima, forecast_arima, forecast_steps
from loadcast.plans import arima, ingest, prepare
from loadcast.session import WORK_DIR_CONF, work_path

START = dt.date(2021, 1, 1)


def errors(x, c, ar, ma):
    """e(t) of each day of a series with gaps (None), and the number of terms."""
    out, terms, e = [], 0, 0.0
    w = [None] + [None if None in (a, b) else b - a for a, b in zip(x, x[1:])]
    for t in range(len(x)):
        known = t > 0 and w[t] is not None and w[t - 1] is not None
        e = w[t] - c - ar * w[t - 1] - ma * e if known else 0.0
        terms += known
        out.append(e)
    return out, terms


def generated(n, c, ar, ma, seed, gaps=()):
    rng = np.random.default_rng(seed)
    x, w, e = [10.0], 0.0, 0.0
    for _ in range(n - 1):
        new = rng.normal() * 0.3
        w, e = c + ar * w + ma * e + new, new
        x.append(x[-1] + w)
    return [None if i in gaps else v for i, v in enumerate(x)]


def timeline(spark, series):
    """One hour per series number; days on which a meter has no value at all are missing."""
    rows = []
    for meter, hours in series.items():
        for t in range(max(map(len, hours))):
            curve = [h[t] if t < len(h) else None for h in hours]
            if any(v is not None for v in curve):
                rows.append((meter, START + dt.timedelta(t), curve + [None] * (24 - len(curve))))
    return spark.createDataFrame(rows, "mp_id long, day date, curve array<double>").repartition(3)


def test_known_parameters_come_back(spark):
    cases = [(0.02, 0.6, -0.3), (0.0, -0.5, 0.4), (-0.1, 0.3, 0.5)]
    table = timeline(spark, {1: [generated(6000, *case, seed=i) for i, case in enumerate(cases)]})
    got = {r.hour: r for r in fit_arima(table).collect()}
    assert sorted(got) == [0, 1, 2]
    for hour, case in enumerate(cases):
        assert (got[hour].intercept, got[hour].ar, got[hour].ma) == pytest.approx(case, abs=0.08)
        assert got[hour].rmse == pytest.approx(0.3, rel=0.03)


def test_fit_is_close_to_the_best_and_reproduces_its_error(spark):
    series = {
        1: [generated(90, 0.0, 0.5, 0.3, 5, gaps={7, 8, 40}), generated(90, 0.1, -0.2, -0.8, 6), [5.0] * 60],
        2: [generated(33, 0.0, 0.2, 0.1, 7), generated(31, 0.0, 0.2, 0.1, 8)],
    }
    got = {(r.mp_id, r.hour): r for r in fit_arima(timeline(spark, series)).collect()}
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (2, 0)]  # the last series has 29 terms
    for (meter, hour), r in got.items():
        x = series[meter][hour]
        e, terms = errors(x, r.intercept, r.ar, r.ma)
        assert terms == r.terms
        assert np.sqrt(sum(v * v for v in e) / terms) == pytest.approx(r.rmse, abs=1e-9)
        grid = np.linspace(-0.95, 0.95, 20)
        best = min(sum(v * v for v in errors(x, c, ar, ma)[0]) for ar, ma in itertools.product(grid, grid) for c in (-0.05, 0.0, 0.05, 0.1))
        assert r.rmse <= 1.01 * np.sqrt(best / terms) + 1e-9


def test_forecasts_follow_the_definition(spark):
    x = generated(60, 0.0, 0.5, 0.3, 9, gaps={20})
    table = timeline(spark, {1: [x], 2: [[1.0, 2.0]]})
    models = fit_arima(table)
    r = models.first()
    rows = [(1, START + dt.timedelta(t), [x[t]] * 24, [x[t - 1]] * 24) for t in (30, 59, 59)]
    rows += [(2, START, [1.0] * 24, [0.5] * 24), (3, START, [4.0] * 24, [3.0] * 24)]
    frame = spark.createDataFrame(rows, "mp_id long, day date, load array<double>, dload array<double>")
    got = forecast_arima(frame, forecast_steps(table, models)).collect()
    assert len(got) == len(rows)
    e, _ = errors(x, r.intercept, r.ar, r.ma)
    for g in got:
        t = (g.day - START).days
        modelled = g.mp_id == 1
        assert g.modelled == [modelled] + [False] * 23
        want = g.load[0] + (r.intercept + r.ar * (g.load[0] - g.dload[0]) + r.ma * e[t] if modelled else 0.0)
        assert g.arima_tload[0] == pytest.approx(want) and g.arima_tload[1] == g.load[1]


def test_jobs_save_score_and_report(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.001")
    before = spark.conf.get(WORK_DIR_CONF, None)
    spark.conf.set(WORK_DIR_CONF, str(tmp_path))
    try:
        models = arima.train_arima_hourly(spark, data)
        assert models.count() > 0 and models.groupBy("mp_id", "hour").count().where("count > 1").count() == 0
        assert models.where("abs(ar) >= 1 OR abs(ma) >= 1 OR terms < 30 OR NOT rmse >= 0").count() == 0
        got = arima.score_arima(spark, data).collect()
        rows = prepare.prepared_holdout(spark, data).count()
        assert [r.hour for r in sorted(got)] == list(range(24))
        assert all(r.rows == rows and 0 < r.modelled_rows <= rows and 0 <= r.mae <= r.rmse for r in got)
        assert sum(r.rmse for r in got) < sum(r.persistence_rmse for r in got)
        report = spark.read.json(work_path(spark, data, "evaluation_report")).where("family = 'arima'").first()
        assert report.avg_rmse == pytest.approx(sum(r.rmse for r in got) / 24) and len(report.mae) == 24

        part = prepare.prepare_day_range(spark, data, "2021-11-10", "2021-11-12")
        whole = prepare.prepared_holdout(spark, data).where("day BETWEEN '2021-11-10' AND '2021-11-12'")
        assert sorted(map(str, part.collect())) == sorted(map(str, whole.collect())) != []
        days = ingest.ingested_days(spark, data, "meter_days_holdout").where("day < '2021-11-05'")
        plan = days._jdf.queryExecution().toString()
        assert "PartitionFilters: [isnotnull(day" in plan
    finally:
        spark.conf.unset(WORK_DIR_CONF) if before is None else spark.conf.set(WORK_DIR_CONF, before)
