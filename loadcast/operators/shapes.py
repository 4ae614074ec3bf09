"""Groups of meters whose days have the same shape, whatever the size of their loads."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadcast.schema import HOURS
from loadcast.session import checkpoint_root

RESTARTS = 8
SEED = 66


def load_shapes(timeline: DataFrame, hours: int = HOURS) -> DataFrame:
    """``mp_id`` and ``shape``: each hour's median load over all days, relative to the mean of these medians.

    The timeline has one curve per meter and day, so a median covers as many values as there are days. Meters without
    any value in some hour, or without a positive finite mean, are left out.
    """
    medians = timeline.groupBy("mp_id").agg(F.array(*[F.median(F.col("curve")[h]) for h in range(hours)]).alias("medians"))
    mean = F.aggregate("medians", F.lit(0.0), lambda total, x: total + x) / hours
    known = medians.withColumn("mean", mean).where("mean > 0 AND mean < double('infinity')")
    return known.select("mp_id", F.transform("medians", lambda x: x / F.col("mean")).alias("shape"))


def _nearest(centres: list[list[float]]) -> Column:
    """``distance`` (squared) and ``centre`` (its number) of the centre next to ``shape``; the first of equally near ones."""

    def squared(centre: list[float]) -> Column:
        gaps = F.zip_with("shape", F.lit(centre), lambda a, b: (a - b) * (a - b))
        return F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x)

    return F.array_min(F.array(*[F.struct(squared(c).alias("distance"), F.lit(i).alias("centre")) for i, c in enumerate(centres)]))


def first_centres(shapes: DataFrame, k: int) -> list[list[float]]:
    """All distinct shapes if there are at most ``k``, else the best centres of several runs of k-means."""
    distinct = shapes.select("shape").distinct().limit(k + 1).collect()
    if len(distinct) <= k:
        return sorted(r["shape"] for r in distinct)
    vectors = shapes.select(array_to_vector("shape").alias("features")).persist()
    try:
        models = [KMeans(k=k, seed=SEED + i, maxIter=50).fit(vectors) for i in range(RESTARTS)]
        return [c.tolist() for c in min(models, key=lambda m: m.summary.trainingCost).clusterCenters()]
    finally:
        vectors.unpersist()


def group_shapes(shapes: DataFrame, k: int = 5) -> DataFrame:
    """``shapes`` with ``group_no`` (from 1, larger groups first) and ``distance`` to the mean shape of the group.

    Shapes move to the nearest mean until none has to.
    """
    checkpoint_root(shapes.sparkSession)  # makes sure that a checkpoint folder is set
    shapes = shapes.checkpoint()
    centres = first_centres(shapes, k)
    if not centres:
        return shapes.withColumns({"group_no": F.lit(0), "distance": F.lit(0.0)})
    means = [F.avg(F.col("shape")[h]) for h in range(len(centres[0]))]
    cost = float("inf")
    while True:
        found = shapes.withColumn("near", _nearest(centres)).groupBy("near.centre").agg(
            F.count("*").alias("size"), F.array(*means).alias("mean"), F.sum("near.distance").alias("cost")
        ).collect()
        found.sort(key=lambda r: (-r["size"], r["mean"]))
        centres, before, cost = [r["mean"] for r in found], cost, sum(r["cost"] for r in found)
        if cost >= before * (1 - 1e-12):
            break
    near = shapes.withColumn("near", _nearest(centres))
    return near.select(
        *shapes.columns, (F.col("near.centre") + 1).alias("group_no"), F.sqrt("near.distance").alias("distance")
    )
