"""Autoregressive next-day forecast per meter and hour, fitted with grouped sums.

For each meter m and hour h the model is ``x[t+1] = c + phi * x[t]`` over the meter's
reconciled timeline (consecutive calendar days with both values known). Least squares
needs only n, sum x, sum y, sum xy and sum x^2 per group, so the fit is one aggregate
with map-side combining. Meter-hours with fewer than ``min_pairs`` pairs, or with no
spread in x, fall back to the pooled fit of that hour over all meters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.operators import timeline as tl
from loadcast.operators.skew import HOT_ROWS, salted_lookup_join
from loadcast.schema import HOURS


def _pairs(timeline: DataFrame, hours: int = HOURS) -> DataFrame:
    nb = tl.neighbour_curves(timeline, hours).where(F.col("cur").isNotNull() & F.col("next").isNotNull())
    structs = ", ".join(f"named_struct('hour', {h}, 'x', cur[{h}], 'y', next[{h}])" for h in range(hours))
    cells = nb.select("mp_id", F.inline(F.expr(f"array({structs})")))
    return cells.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def _fit(grouped) -> DataFrame:
    n = F.count(F.lit(1))
    return grouped.agg(
        n.alias("n"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        (F.min("x") < F.max("x")).alias("varied"),
    )


def _pooled_fit(pairs: DataFrame) -> DataFrame:
    return _fit(pairs.groupBy("hour")).select(
        "hour",
        F.when(F.col("varied"), F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0)).alias("p_phi"),
        "mx",
        "my",
    ).select("hour", "p_phi", (F.col("my") - F.col("p_phi") * F.col("mx")).alias("p_c"))


def pooled_ar1(timeline: DataFrame, hours: int = HOURS) -> dict[int, tuple[float, float]]:
    """Per hour, intercept and coefficient over all meters together."""
    return {r.hour: (r.p_c, r.p_phi) for r in _pooled_fit(_pairs(timeline, hours)).collect()}


def fit_ar1(timeline: DataFrame, min_pairs: int = 3, hours: int = HOURS) -> DataFrame:
    """Per (mp_id, hour): intercept c and coefficient phi, with the pooled hourly fit as fallback."""
    pairs = _pairs(timeline, hours)
    per_meter = _fit(pairs.groupBy("mp_id", "hour"))
    pooled = _pooled_fit(pairs)
    own_phi = F.col("cxy") / F.col("vx")
    usable = (F.col("n") >= min_pairs) & F.col("varied")
    # One pooled row per hour (24 rows): a bounded broadcast.
    return per_meter.join(F.broadcast(pooled), "hour").select(
        "mp_id",
        "hour",
        F.when(usable, own_phi).otherwise(F.col("p_phi")).alias("phi"),
        F.when(usable, F.col("my") - own_phi * F.col("mx")).otherwise(F.col("p_c")).alias("c"),
        F.col("n").alias("pairs"),
    )


def forecast_ar1(
    rows: DataFrame,
    params: DataFrame,
    curve: str = "load",
    hours: int = HOURS,
    hot_rows: int = HOT_ROWS,
    pooled: dict[int, tuple[float, float]] | None = None,
) -> DataFrame:
    """Rows with ``arima_tload``: per hour c + phi * today's value.

    Meters without a fit take the hour's pooled one, or null if none is given.

    The join is on the meter alone, so a meter with very many rows is split over salts.
    """
    per_meter = params.groupBy("mp_id").agg(
        *[F.max(F.when(F.col("hour") == h, F.struct("c", "phi"))).alias(f"p{h}") for h in range(hours)]
    )
    joined = salted_lookup_join(rows, per_meter, ["mp_id"], "left", hot_rows=hot_rows)
    preds = ", ".join(
        f"p{h}.c + p{h}.phi * `{curve}`[{h}]"
        if h not in (pooled or {})
        else f"coalesce(p{h}.c, {pooled[h][0]!r}D) + coalesce(p{h}.phi, {pooled[h][1]!r}D) * `{curve}`[{h}]"
        for h in range(hours)
    )
    return joined.withColumn("arima_tload", F.expr(f"array({preds})")).drop(*[f"p{h}" for h in range(hours)])
