"""Interquartile outlier fences over the 100 cleaned columns.

A value is an outlier when it lies strictly below ``p25 - 1.5 * IQR`` or strictly above
``p75 + 3 * IQR``. Nulls and values on a fence stay. Quartiles are exact and linearly
interpolated, or approximate (``percentile_approx``) where an estimate will do.

Two ways of applying them exist:

* one pass: every column's fences come from all rows at once, and a row stays when
  all its values lie inside (``global_fences`` + ``fence_filter``);
* sequential: column k's fences come from the rows that survived columns 0..k-1,
  so the column order changes the result (``sequential_fences``).

Either way only the fence values reach the driver; the filter itself is one literal
predicate that Catalyst pushes through the plan.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.functions.curves import double_sql
from loadcast.operators.quartiles import Bracket, bracket_of, count_cells, exact_quartiles, read_quartiles, sample_values, value_rows
from loadcast.schema import (
    CURVE_FAMILIES,
    FENCED_WEATHER_COLUMNS,
    LOWER_FENCE_FACTOR,
    UPPER_FENCE_FACTOR,
    fenced_column_names,
)
from loadcast.session import checkpoint_root

APPROX_ACCURACY = 100_000


@dataclass
class Fence:
    column_name: str
    position: int
    non_null: int
    p25: float | None
    p75: float | None
    lower: float | None
    upper: float | None
    rows_in: int | None = None
    rows_out: int | None = None

    def to_dict(self) -> dict:
        return asdict(self)

    @staticmethod
    def from_dict(d: dict) -> "Fence":
        return Fence(**d)


def column_sql(name: str) -> str:
    """The value a fenced column name stands for in a typed row (e.g. ``load7`` → ``load[7]``)."""
    if name in FENCED_WEATHER_COLUMNS:
        return f"`{name}`"
    for fam in sorted(CURVE_FAMILIES, key=len, reverse=True):
        if name.startswith(fam) and name[len(fam):].isdigit():
            return f"`{fam}`[{int(name[len(fam):])}]"
    raise ValueError(f"not a fenced column: {name}")


def column_expr(name: str) -> Column:
    return F.expr(column_sql(name))


def fence_bounds(p25: float | None, p75: float | None) -> tuple[float | None, float | None]:
    if p25 is None or p75 is None:
        return None, None
    iqr = p75 - p25
    return p25 - LOWER_FENCE_FACTOR * iqr, p75 + UPPER_FENCE_FACTOR * iqr


def global_fences(rows: DataFrame, columns: list[str] | None = None) -> list[Fence]:
    """Exact fences of every column from all rows at once, as small driver-side state."""
    columns = columns or fenced_column_names()
    found = exact_quartiles(rows, [column_sql(c) for c in columns])
    return [Fence(c, i, q.non_null, q.p25, q.p75, *fence_bounds(q.p25, q.p75)) for i, (c, q) in enumerate(zip(columns, found, strict=True))]


def approx_fence_table(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Fences of every column from approximate quartiles over all rows, in one pass of sketches of bounded size."""
    columns = columns or fenced_column_names()
    pairs = F.expr(
        "array("
        + ", ".join(f"named_struct('position', {i}, 'value', CAST({column_sql(c)} AS DOUBLE))" for i, c in enumerate(columns))
        + ")"
    )
    names = F.expr("array(" + ", ".join(f"'{c}'" for c in columns) + ")")
    quartiles = F.percentile_approx("value", [0.25, 0.75], APPROX_ACCURACY)
    stats = rows.select(F.inline(pairs)).groupBy("position").agg(F.count("value").alias("non_null"), quartiles.alias("q"))
    p25, p75 = F.col("q")[0], F.col("q")[1]
    iqr = p75 - p25
    return stats.select(
        F.element_at(names, F.col("position") + 1).alias("column_name"),
        F.col("position").cast("int").alias("position"),
        F.col("non_null").cast("long").alias("non_null"),
        p25.alias("p25"),
        p75.alias("p75"),
        (p25 - F.lit(LOWER_FENCE_FACTOR) * iqr).alias("lower"),
        (p75 + F.lit(UPPER_FENCE_FACTOR) * iqr).alias("upper"),
    )


def inside_sql(value_sql: str, lower: float, upper: float) -> str:
    """Null, or within [lower, upper] fence values included."""
    return f"({value_sql} IS NULL OR {value_sql} BETWEEN {double_sql(lower)} AND {double_sql(upper)})"


def fence_predicate_sql(fences: list[Fence]) -> str:
    terms = [
        inside_sql(column_sql(f.column_name), f.lower, f.upper)
        for f in fences
        if f.lower is not None and f.upper is not None
    ]
    return " AND ".join(terms) if terms else "true"


def fence_predicate(fences: list[Fence]) -> Column:
    return F.expr(fence_predicate_sql(fences))


def fence_filter(rows: DataFrame, fences: list[Fence]) -> DataFrame:
    """Rows whose every fenced value is null or inside its fence."""
    return rows.where(fence_predicate(fences))


Bounds = tuple[float | None, float | None]


def _in_any_sql(stretches: list[list[tuple[float, float]]]) -> str:
    """For each value of ``v``, whether it lies in one of its stretches: one short expression, however many columns."""
    width = max((len(x) for x in stretches), default=0)
    none = (float("inf"), float("-inf"))
    edges = ", ".join(f"array({', '.join(double_sql(e) for pair in [*x, *[none] * (width - len(x))] for e in pair)})" for x in stretches)
    inside = " OR ".join(f"(x >= e[{2 * i}] AND x <= e[{2 * i + 1}])" for i in range(width)) or "false"
    return f"zip_with(slice(v, 1, {len(stretches)}), array({edges}), (x, e) -> {inside})"


def _first_outside_sql(bounds: list[Bounds]) -> str:
    """Number, from 1 on, of the first value of ``v`` that lies outside its fence; 0 if none does."""
    kept = [[(-float("inf"), float("nan")) if b[0] is None else b] for b in bounds]  # nothing is greater than NaN
    return f"CAST(array_position({_in_any_sql(kept)}, false) AS INT)"


def _fences_of_sample(sample: np.ndarray, n: int) -> tuple[list[Bounds], list[Bracket]]:
    """Sequential fences of a sample, and where the quartiles of all rows lie almost surely."""
    bounds, brackets = [], []
    for i in range(n):
        column = sample[:, i] if len(sample) else np.zeros(0)
        values = column[~np.isnan(column)]
        lower, upper = fence_bounds(*np.quantile(values, [0.25, 0.75]).tolist()) if len(values) else (None, None)
        bounds.append((lower, upper))
        brackets.append(bracket_of(values))
        if lower is not None:
            sample = sample[~((column < lower) | (column > upper))]
    return bounds, brackets


NEAR = 0.02  # of the distance between both fences


def _slack(first: list[Bounds], second: list[Bounds]) -> list[list[tuple[float, float]]]:
    """For each column, stretches around its lower and upper fence that hold both guesses and some more."""
    out = []
    for one, two in zip(first, second, strict=True):
        ends = [(min(a, b), max(a, b)) for a, b in zip(one, two, strict=True)] if None not in (*one, *two) else []
        out.append([(a - 2 * (b - a) - NEAR * (two[1] - two[0]), b + 2 * (b - a) + NEAR * (two[1] - two[0])) for a, b in ends])
    return out


def sequential_fences(rows: DataFrame, columns: list[str] | None = None) -> list[Fence]:
    """Fences column by column, each fitted on the survivors of the columns before it.

    The fences are first guessed from a bounded sample. One pass over all rows gives the exact quartiles of all
    columns at once, each over the rows that survive the guessed fences before it, and so a better guess. A second
    pass sets aside the few rows near a fence. From then on only these can change sides, so each further guess
    corrects the counts by them alone, until the fences no longer change. That is the sequential result: the first
    column depends on no guess, and each further one only on those before it. Should a fence leave the stretch
    around it, both passes are repeated from there.
    """
    columns = columns or fenced_column_names()
    checkpoint_root(rows.sparkSession)  # makes sure that a checkpoint folder is set
    values = value_rows(rows, [column_sql(c) for c in columns])
    bounds, brackets = _fences_of_sample(sample_values(values), len(columns))
    while True:
        start, near, counts = bounds, None, count_cells(values, brackets, _first_outside_sql(bounds)).checkpoint()
        found = read_quartiles(counts, brackets)
        while not any(q.bracket for q in found):
            after = [fence_bounds(q.p25, q.p75) for q in found[:-1]]
            if after == bounds:
                return [
                    Fence(c, i, q.non_null, q.p25, q.p75, *b, rows_in=q.rows, rows_out=found[i + 1].rows)
                    for i, (c, q, b) in enumerate(zip(columns, found, bounds, strict=False))
                ]
            if near is None:
                slack = _slack(start, after)
                near = values.where(f"array_contains({_in_any_sql(slack)}, true)").checkpoint()
            bounds = after
            held = all(
                b == s or (ends and all(lo <= x <= hi for x, (lo, hi) in zip(b, ends, strict=True)))
                for b, s, ends in zip(bounds, start, slack, strict=True)
            )
            if not held:
                break
            changes = count_cells(near, brackets, _first_outside_sql(bounds), before_sql=_first_outside_sql(start))
            found = read_quartiles(counts.unionByName(changes).groupBy("position", "region", "value").agg(F.sum("n").alias("n")), brackets)
        brackets = [q.bracket or b for q, b in zip(found, brackets, strict=False)]


def fences_frame(spark, fences: list[Fence], with_counts: bool = False) -> DataFrame:
    """Driver-side fence state as a small DataFrame (at most one row per fenced column)."""
    base = "column_name string, position int, non_null long, p25 double, p75 double, lower double, upper double"
    if with_counts:
        schema = (
            "column_name string, position int, rows_in long, non_null long, p25 double, p75 double, "
            "lower double, upper double, rows_out long"
        )
        data = [
            (f.column_name, f.position, f.rows_in, f.non_null, f.p25, f.p75, f.lower, f.upper, f.rows_out)
            for f in fences
        ]
    else:
        schema = base
        data = [(f.column_name, f.position, f.non_null, f.p25, f.p75, f.lower, f.upper) for f in fences]
    return spark.createDataFrame(data, schema)
