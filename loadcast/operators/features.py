"""Feature transforms: weather scaling, principal components and category indicators.

Every fit returns a few driver-side numbers (ranges, means, a 5x5 covariance, a level
list), and every transform is a plain projection with those numbers as literals, so
fitted transforms apply to any number of rows without another pass.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.curves import double_sql
from loadcast.schema import CATEGORY_COLUMNS, WEATHER_COLUMNS

MAX_LEVELS = 10_000


class ConstantColumnError(ValueError):
    """A column to be scaled has a zero range or deviation."""


# ---------------------------------------------------------------- min-max scaling


@dataclass
class MinMax:
    lower: dict[str, float | None]
    upper: dict[str, float | None]


def fit_min_max(rows: DataFrame, columns=WEATHER_COLUMNS, fail_on_constant: bool = False) -> MinMax:
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    r = rows.agg(*aggs).first()
    lower = {c: r[f"lo_{c}"] for c in columns}
    upper = {c: r[f"hi_{c}"] for c in columns}
    if fail_on_constant:
        for c in columns:
            if lower[c] is not None and lower[c] == upper[c]:
                raise ConstantColumnError(
                    f"weather column {c!r} is constant ({lower[c]}); min-max scaling would divide by zero"
                )
    return MinMax(lower, upper)


def min_max_sql(column: str, lo: float | None, hi: float | None) -> str:
    if lo is None or hi is None:
        return "CAST(NULL AS DOUBLE)"
    return f"try_divide(`{column}` - {double_sql(lo)}, {double_sql(hi)} - {double_sql(lo)})"


def min_max_columns(state: MinMax, columns=WEATHER_COLUMNS) -> dict[str, Column]:
    """(x - min) / (max - min); null stays null and a zero range gives null."""
    return {c: F.expr(min_max_sql(c, state.lower[c], state.upper[c])) for c in columns}


# ---------------------------------------------------------------- z-score scaling


@dataclass
class ZScore:
    mean: dict[str, float | None]
    std: dict[str, float | None]


def fit_z_score(rows: DataFrame, columns=WEATHER_COLUMNS) -> ZScore:
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    r = rows.agg(*aggs).first()
    return ZScore({c: r[f"m_{c}"] for c in columns}, {c: r[f"s_{c}"] for c in columns})


def z_score_columns(state: ZScore, columns=WEATHER_COLUMNS) -> dict[str, Column]:
    """(x - mean) / population deviation; a zero deviation gives null."""
    out = {}
    for c in columns:
        m, s = state.mean[c], state.std[c]
        if m is None or s is None:
            out[c] = F.lit(None).cast("double")
        else:
            out[c] = F.expr(f"try_divide(`{c}` - {double_sql(m)}, {double_sql(s)})")
    return out


# ---------------------------------------------------------------- either scaling, by name

Scaler = MinMax | ZScore
SCALERS = {"max-min": MinMax, "z-score": ZScore}


def fit_scaler(rows: DataFrame, mode: str = "max-min", columns=WEATHER_COLUMNS) -> Scaler:
    """What scaling by ``mode`` needs to know of the rows; an unknown mode or a constant column is an error."""
    if mode == "max-min":
        return fit_min_max(rows, columns, fail_on_constant=True)
    if mode == "z-score":
        state = fit_z_score(rows, columns)
        for c in columns:
            if state.std[c] == 0:
                raise ConstantColumnError(f"weather column {c!r} is constant ({state.mean[c]}); it has no deviation to scale by")
        return state
    raise ValueError(f"unknown scaling mode {mode!r}; known are {', '.join(SCALERS)}")


def scaled_columns(state: Scaler, columns=WEATHER_COLUMNS) -> dict[str, Column]:
    """The columns as ``state`` scales them."""
    return min_max_columns(state, columns) if isinstance(state, MinMax) else z_score_columns(state, columns)


# ---------------------------------------------------------------- principal components


@dataclass
class Components:
    columns: list[str]
    means: list[float]
    loadings: list[list[float]]  # k rows of len(columns), unit length, signed
    eigenvalues: list[float]  # all of them, descending
    fit_rows: int = 0

    @property
    def k(self) -> int:
        return len(self.loadings)

    def variance_ratios(self) -> list[float]:
        total = sum(self.eigenvalues)
        return [ev / total if total > 0 else None for ev in self.eigenvalues[: self.k]]


def fit_components(rows: DataFrame, columns=WEATHER_COLUMNS, k: int = 3) -> Components:
    """Principal components of the centred columns over rows where all are non-null.

    One aggregate yields the means and the covariance matrix; the eigen-decomposition
    of that small matrix runs on the driver. Each component is signed so that its
    loading of largest magnitude is positive.
    """
    columns = list(columns)
    complete = rows.where(" AND ".join(f"`{c}` IS NOT NULL" for c in columns))
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)]
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j >= i:
                aggs.append(F.covar_pop(a, b).alias(f"c{i}_{j}"))
    r = complete.agg(*aggs).first()
    if not r["n"]:
        raise ValueError("no row has all columns non-null; components cannot be fitted")
    d = len(columns)
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    loadings = []
    for idx in range(k):
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        loadings.append([float(x) for x in v])
    means = [float(r[f"m{i}"]) for i in range(d)]
    return Components(columns, means, loadings, [float(max(x, 0.0)) for x in values], int(r["n"]))


def component_columns(state: Components, prefix: str = "pca_") -> dict[str, Column]:
    """Scores of each row: the centred row dotted with each component (null if any input is null)."""
    out = {}
    for idx, w in enumerate(state.loadings):
        terms = [
            f"(`{c}` - {double_sql(m)}) * {double_sql(x)}" for c, m, x in zip(state.columns, state.means, w)
        ]
        out[f"{prefix}{idx + 1}"] = F.expr(" + ".join(terms))
    return out


# ---------------------------------------------------------------- category indicators


@dataclass
class Levels:
    """Indicator columns in feature order: (feature_name, source_column, level)."""

    entries: list[tuple[str, str, int]] = field(default_factory=list)

    @property
    def names(self) -> list[str]:
        return [e[0] for e in self.entries]


def levels_from_table(levels: DataFrame) -> Levels:
    """Read a fixed vocabulary table (feature_name, source_column, level, position)."""
    rows = levels.orderBy("position").limit(MAX_LEVELS + 1).collect()
    if len(rows) > MAX_LEVELS:
        raise ValueError(f"vocabulary has more than {MAX_LEVELS} levels")
    return Levels([(r.feature_name, r.source_column, int(r.level)) for r in rows])


def observed_levels(rows: DataFrame, columns=CATEGORY_COLUMNS) -> Levels:
    """Distinct non-null values per category column, ascending, columns in the given order."""
    pairs = F.expr(
        "array(" + ", ".join(f"named_struct('col', {i}, 'value', `{c}`)" for i, c in enumerate(columns)) + ")"
    )
    found = (
        rows.select(F.inline(pairs))
        .where("value IS NOT NULL")
        .distinct()
        .orderBy("col", "value")
        .limit(MAX_LEVELS + 1)
        .collect()
    )
    if len(found) > MAX_LEVELS:
        raise ValueError(f"more than {MAX_LEVELS} category levels observed")
    return Levels([(f"{columns[r.col]}_{r.value}", columns[r.col], int(r.value)) for r in found])


def indicator_sql(source_column: str, level: int) -> str:
    return f"CASE WHEN `{source_column}` = {int(level)} THEN 1 ELSE 0 END"


def indicator_columns(levels: Levels) -> dict[str, Column]:
    """One 0/1 column per level; null or unknown values give 0 in all of their column's levels."""
    return {name: F.expr(indicator_sql(src, lvl)) for name, src, lvl in levels.entries}


def indicator_array(levels: Levels) -> Column:
    return F.expr("array(" + ", ".join(indicator_sql(src, lvl) for _, src, lvl in levels.entries) + ")")
