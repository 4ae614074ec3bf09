"""Forecast error metrics per target hour, computed in one aggregate.

RMSE and MAE of every (family, hour) pair come from one pass over the scored rows:
the (label, prediction) pairs are unpivoted and grouped, so 72 metrics cost one
shuffle of 72 small buffers per task. Family summaries are plain means of the 24
hourly values, as the stored reports define them (not a pooled RMSE).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.schema import HOURS


def hourly_metrics(scored: DataFrame, pairs: dict[str, tuple[str, str]], hours: int = HOURS, by: tuple[str, ...] = ()) -> DataFrame:
    """Per family and hour, and value of the columns ``by``: rows, rmse, mae.

    ``pairs`` maps a family name to (label array column, prediction array column).
    """
    structs = ", ".join(
        f"named_struct('family', '{fam}', 'hour', {h}, 'label', `{lab}`[{h}], 'prediction', `{pred}`[{h}])"
        for fam, (lab, pred) in pairs.items()
        for h in range(hours)
    )
    cells = scored.select(*by, F.inline(F.expr(f"array({structs})")))
    err = F.col("prediction") - F.col("label")
    return cells.groupBy(*by, "family", F.col("hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
    )


def metric_summary(hourly: DataFrame) -> DataFrame:
    """Per family: plain mean of the hourly RMSE and MAE."""
    return hourly.groupBy("family").agg(F.avg("rmse").alias("avg_rmse"), F.avg("mae").alias("avg_mae"))


def persistence_scores(rows: DataFrame) -> DataFrame:
    """The naive forecast 'tomorrow equals today': prediction of tload[h] is load[h]."""
    return rows.select("*", F.col("load").alias("persistence"))
