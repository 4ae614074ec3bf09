"""Exact quartiles of many columns in few passes, without holding any column in one place.

A bounded sample first tells roughly where each quartile lies. One pass then counts single values only inside
those brackets, and plain totals between them; the value of a rank follows from the running counts. Where a rank
falls outside its bracket, the stretch that holds it becomes the bracket of the next pass.

Each row may take part in the first columns only, and counts can be corrected for rows that take part in more or
fewer than before. That lets a caller fit filters that depend on each other.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.curves import double_sql

SAMPLE_ROWS = 20_000
SEED = 66
INFINITY = float("inf")
QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class Bracket:
    """Stretches of values that are counted one by one: around the lower and around the upper quartile."""

    low: tuple[float, float] = (-INFINITY, INFINITY)
    high: tuple[float, float] = (INFINITY, INFINITY)

    @staticmethod
    def of(low: tuple[float, float], high: tuple[float, float]) -> "Bracket":
        return Bracket(low, high) if low[1] < high[0] else Bracket((min(low[0], high[0]), max(low[1], high[1])))

    def stretch(self, region: int) -> tuple[float, float]:
        """The values of a region: 0 below, 1 in, 2 between, 3 in and 4 above the brackets."""
        edges = (-INFINITY, *self.low, *self.high, INFINITY)
        return edges[region], edges[region + 1]


@dataclass(frozen=True)
class ColumnQuartiles:
    """Rows that take part, non-null values, and the quartiles; ``bracket`` is set if a rank was outside the last one."""

    rows: int = 0
    non_null: int = 0
    p25: float | None = None
    p75: float | None = None
    bracket: Bracket | None = None


def value_rows(rows: DataFrame, values_sql: list[str]) -> DataFrame:
    """The given values as one array ``v``, with a null after the last."""
    return rows.selectExpr(f"array({', '.join(f'CAST({v} AS DOUBLE)' for v in values_sql)}, CAST(NULL AS DOUBLE)) AS v")


def sample_values(values: DataFrame) -> np.ndarray:
    """The arrays of about 20,000 rows, of all if there are fewer; nulls become NaN."""
    n = values.count()
    some = values if n <= SAMPLE_ROWS else values.sample(SAMPLE_ROWS / n, seed=SEED)
    flat = some.limit(2 * SAMPLE_ROWS).toArrow()["v"].combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)[:, :-1] if len(flat) else np.zeros((0, 0))


def bracket_of(values: np.ndarray) -> Bracket:
    """Where the quartiles of all values lie almost surely, given a sample without NaN."""
    if len(values) < 2:
        return Bracket()
    margin = 4 * math.sqrt(QUARTILES[0] * QUARTILES[1] / len(values)) + 2 / len(values)
    edges = [max(0.0, min(1.0, q + side * margin)) for q in QUARTILES for side in (-1, 1)]
    a, b, c, d = np.quantile(values, edges).tolist()
    return Bracket.of((a, b), (c, d))


def _per_column(numbers: list[float]) -> str:
    return f"element_at(array({', '.join(double_sql(x) for x in numbers)}), position + 1)"


def count_cells(values: DataFrame, brackets: list[Bracket], last_sql: str = "0", before_sql: str | None = None) -> DataFrame:
    """``position``, ``region``, ``value`` and ``n``: how many values lie in each region, and of each value in the brackets.

    ``last_sql`` gives the number of the last value that a row takes part in, from 1 on, or 0 for all; the null at
    the end counts the rows that take part in all. With ``before_sql``, only what changed since then is counted:
    values that are new, and those that are gone with negative ``n``.
    """
    size = len(brackets) + 1
    last, before = (f"IF({x} = 0, {size}, {x})" for x in (last_sql, before_sql or "0"))
    part = values.selectExpr("v", f"{last} AS last", f"{before if before_sql else '0'} AS before")
    cells = part.select(
        F.expr("least(last, before)").alias("first"),
        F.expr("sign(last - before)").cast("long").alias("weight"),
        F.posexplode(F.expr("slice(v, least(last, before) + 1, abs(last - before))")).alias("position", "value"),
    ).withColumn("position", F.col("position") + F.col("first"))
    edges = [_per_column([*edge, INFINITY]) for edge in zip(*[(*b.low, *b.high) for b in brackets], strict=True)]
    region = F.expr(
        f"CASE WHEN value IS NULL THEN -1 WHEN value < {edges[0]} THEN 0 WHEN value <= {edges[1]} THEN 1 "
        f"WHEN value < {edges[2]} THEN 2 WHEN value <= {edges[3]} THEN 3 ELSE 4 END"
    )
    return (
        cells.withColumn("region", region)
        .groupBy("position", "region", F.expr("IF(region IN (1, 3), value, NULL)").alias("value"))
        .agg(F.sum("weight").alias("n"))
    )


def read_quartiles(counts: DataFrame, brackets: list[Bracket]) -> list[ColumnQuartiles]:
    """Quartiles of each value, linearly interpolated, and the rows that take part in all as one more entry."""
    known = Window.partitionBy("position", F.col("region") >= 0)
    counts = counts.withColumns(
        {
            "until": F.sum("n").over(known.orderBy("region", "value").rowsBetween(Window.unboundedPreceding, 0)),
            "all": F.sum("n").over(known),
        }
    )
    ranks = [f"{side}(({q}D) * (all - 1))" for q in QUARTILES for side in ("floor", "ceil")]
    found = [F.expr(f"max(IF(region >= 0 AND until > {r} AND until - n <= {r}, struct(region, value), NULL))").alias(f"r{i}") for i, r in enumerate(ranks)]
    totals = counts.groupBy("position").agg(F.sum("n").alias("rows"), F.sum(F.expr("IF(region >= 0, n, 0)")).alias("non_null"), *found)
    out = [ColumnQuartiles() for _ in range(len(brackets) + 1)]
    for r in totals.collect():
        ends = [r[f"r{i}"] for i in range(4)]
        if not r["non_null"]:
            out[r.position] = ColumnQuartiles(r["rows"])
        elif any(e.value is None for e in ends):
            missed = brackets[r.position]
            low, high = ((missed.stretch(a.region)[0], missed.stretch(b.region)[1]) for a, b in (ends[:2], ends[2:]))
            out[r.position] = ColumnQuartiles(r["rows"], r["non_null"], bracket=Bracket.of(low, high))
        else:
            p25, p75 = (_between(q * (r["non_null"] - 1), a.value, b.value) for q, a, b in zip(QUARTILES, ends[::2], ends[1::2], strict=True))
            out[r.position] = ColumnQuartiles(r["rows"], r["non_null"], p25, p75)
    return out


def _between(rank: float, lower: float, upper: float) -> float:
    """The value at a rank between two neighbouring ones, as Spark's ``percentile`` has it."""
    at = math.floor(rank)
    return lower if lower == upper or at == rank else (at + 1 - rank) * lower + (rank - at) * upper


def exact_quartiles(rows: DataFrame, values_sql: list[str]) -> list[ColumnQuartiles]:
    """Quartiles of each value over all rows: as a rule a count, a sample and one pass."""
    values = value_rows(rows, values_sql)
    sample = sample_values(values)
    brackets = [bracket_of(column[~np.isnan(column)]) for column in sample.T] or [Bracket() for _ in values_sql]
    while True:
        found = read_quartiles(count_cells(values, brackets), brackets)[:-1]
        if all(f.bracket is None for f in found):
            return found
        brackets = [f.bracket or b for f, b in zip(found, brackets, strict=True)]
