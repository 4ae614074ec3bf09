"""ARIMA(1,1,1) models of each meter and hour, on calendar days.

With x(t) the reading of a day and w(t) = x(t) - x(t-1), a *term* is a day on which w(t) and w(t-1) are known. Its error is
``e(t) = w(t) - intercept - ar * w(t-1) - ma * e(t-1)``; on all other days the error is 0. Models have the least sum of
squared errors. For a given ``ma`` the errors are linear in the other two parameters, so these follow from a regression
on filtered values; the best ``ma`` is searched on a grid that narrows.

A meter's timeline has one row a day, however many rows the meter has in the exports, so groups stay small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.schema import HOURS

LEAST_TERMS = 30
LIMIT = 0.999  # of both coefficients
GRID = 41
ROUNDS = 4
MODELS = "mp_id bigint, hour int, terms bigint, intercept double, ar double, ma double, rmse double"


def differences(days: np.ndarray, curves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """w(t), w(t-1) and whether t is a term, from the first to the last day; ``curves`` has a row for each of ``days``."""
    x = np.full((int(days.max() - days.min()) + 3, curves.shape[1]), np.nan)  # two unknown days come before
    x[days - days.min() + 2] = curves
    w = np.diff(x, axis=0)
    now, before = w[1:], w[:-1]
    term = ~np.isnan(now) & ~np.isnan(before)
    return np.where(term, now, 0.0), np.where(term, before, 0.0), term


def filtered(values: np.ndarray, term: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """f(t) = value(t) - ma * f(t-1) on terms and 0 elsewhere, along the first axis."""
    out, last = np.empty(np.broadcast_shapes(values.shape, term.shape, (1, *ma.shape))), 0.0
    for t in range(len(out)):
        last = out[t] = np.where(term[t], values[t] - ma * last, 0.0)
    return out


def _regress(now: np.ndarray, before: np.ndarray, term: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least sum of squared errors with its intercept and ar, for each ``ma`` (grid by series)."""
    y, x, one = (filtered(v[:, None, :], term[:, None, :], ma) for v in (now, before, term.astype(float)))
    yy, xx, oo = ((v * v).sum(axis=0) for v in (y, x, one))
    xy, oy, ox = (x * y).sum(axis=0), (one * y).sum(axis=0), (one * x).sum(axis=0)
    oo = np.maximum(oo, 1e-300)
    spread = xx - ox * ox / oo
    free = spread > 1e-12 * np.maximum(xx, 1e-300)
    ar = np.clip(np.where(free, (xy - ox * oy / oo) / np.where(free, spread, 1.0), 0.0), -LIMIT, LIMIT)
    intercept = (oy - ar * ox) / oo
    error = yy + ar * ar * xx + intercept**2 * oo - 2 * (ar * xy + intercept * oy - ar * intercept * ox)
    return np.maximum(error, 0.0), intercept, ar


def fit_series(now: np.ndarray, before: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, ...]:
    """intercept, ar, ma and rmse of each column."""
    n = now.shape[1]
    centre, reach, columns = np.zeros(n), LIMIT, np.arange(n)
    for _ in range(ROUNDS):
        ma = np.clip(centre + np.linspace(-reach, reach, GRID)[:, None], -LIMIT, LIMIT)
        best = _regress(now, before, term, ma)[0].argmin(axis=0)
        centre, reach = ma[best, columns], 2 * reach / (GRID - 1)
    _, intercept, ar = (v[0] for v in _regress(now, before, term, centre[None, :]))
    errors = filtered(now - intercept - ar * before, term, centre)
    return intercept, ar, centre, np.sqrt((errors**2).sum(axis=0) / np.maximum(term.sum(axis=0), 1))


def _series(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    days = table["number"].to_numpy().astype(np.int64)
    curves = table["curve"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return days, curves.reshape(len(days), -1)


def _numbered(timeline: DataFrame) -> DataFrame:
    return timeline.where("mp_id IS NOT NULL AND day IS NOT NULL").select("mp_id", F.unix_date("day").alias("number"), "curve")


def fit_arima(timeline: DataFrame, least_terms: int = LEAST_TERMS) -> DataFrame:
    """One row per meter and hour with enough terms: the fitted parameters and the root of the mean squared error.

    ``timeline`` has one ``curve`` per ``mp_id`` and ``day``.
    """

    def fit(table: pa.Table) -> pa.Table:
        now, before, term = differences(*_series(table))
        terms = term.sum(axis=0)
        hours = np.flatnonzero(terms >= least_terms)
        found = fit_series(now[:, hours], before[:, hours], term[:, hours])
        meter = np.full(len(hours), table["mp_id"][0].as_py(), np.int64)
        columns = [meter, hours.astype(np.int32), terms[hours].astype(np.int64), *found]
        return pa.table(dict(zip(("mp_id", "hour", "terms", "intercept", "ar", "ma", "rmse"), columns, strict=True)))

    return _numbered(timeline).groupBy("mp_id").applyInArrow(fit, MODELS)


def forecast_steps(timeline: DataFrame, models: DataFrame, hours: int = HOURS) -> DataFrame:
    """Per meter and day: ``constant`` (intercept + ma * e(t)) and ``ar`` of each hour, null for hours without a model.

    The change to the next day is forecast as ``constant + ar * w(t)``.
    """

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left):
            return pa.table({"mp_id": [], "number": [], "constant": [], "ar": []}, schema=schema)
        days, curves = _series(left)
        now, before, term = differences(days, curves)
        intercept, ar, ma = np.full((3, hours), np.nan)
        for values, name in ((intercept, "intercept"), (ar, "ar"), (ma, "ma")):
            values[right["hour"].to_numpy()] = right[name].to_numpy()
        errors = filtered(now - intercept - ar * before, term, ma)[days - days.min()]
        lists = [pa.array(row, pa.float64(), from_pandas=True) for row in intercept + ma * errors]
        slopes = pa.array(ar, pa.float64(), from_pandas=True)
        columns = [left["mp_id"], left["number"], pa.array([x.to_pylist() for x in lists]), pa.array([slopes.to_pylist()] * len(days))]
        return pa.table(dict(zip(schema.names, columns, strict=True))).cast(schema)

    doubles = pa.list_(pa.float64())
    schema = pa.schema([("mp_id", pa.int64()), ("number", pa.int32()), ("constant", doubles), ("ar", doubles)])
    steps = _numbered(timeline).groupBy("mp_id").cogroup(models.groupBy("mp_id"))
    made = steps.applyInArrow(run, "mp_id bigint, number int, constant array<double>, ar array<double>")
    return made.select("mp_id", F.date_from_unix_date("number").alias("day"), "constant", "ar")


def forecast_arima(rows: DataFrame, steps: DataFrame, hours: int = HOURS) -> DataFrame:
    """``rows`` with ``arima_tload``, and ``modelled``: whether the meter has a model of the hour.

    The forecast adds the expected change to the row's own ``load``; hours without a model repeat it.
    """
    joined = rows.join(steps, ["mp_id", "day"], "left")
    change = [f"constant[{h}] + ar[{h}] * (load[{h}] - dload[{h}])" for h in range(hours)]
    return joined.withColumns(
        {
            "arima_tload": F.expr(f"array({', '.join(f'load[{h}] + coalesce({c}, 0D)' for h, c in enumerate(change))})"),
            "modelled": F.expr(f"array({', '.join(f'ar[{h}] IS NOT NULL' for h in range(hours))})"),
        }
    ).drop("constant", "ar")
