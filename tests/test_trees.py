"""Trees of several labels grown together (values are invented)."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from loadcast.operators import trees


@pytest.fixture(scope="module")
def rows(spark):
    x = np.random.default_rng(1).integers(0, 20, (5000, 6)) / 20  # few values, so that each has a bin of its own
    steps = 3.0 * (x[:, 1] > 0.5) + (x[:, 4] > 0.25)
    table = spark.createDataFrame([(a.tolist(), float(b), float(c)) for a, b, c in zip(x, steps, 10 * x[:, 0])], "x array<double>, steps double, slope double")
    return table.select(array_to_vector("x").alias("features"), "steps", "slope").repartition(3).cache()


def errors(rows, models):
    found = rows.withColumn("p", trees.predictions(list(models.values())))
    return found.agg(*[F.sqrt(F.avg((F.col("p")[i] - F.col(label)) ** 2)) for i, label in enumerate(models)]).first()


def test_boosted_trees_find_the_steps_of_each_label(spark, rows):
    models = trees.fit_trees(rows, {"steps": "a", "slope": "b"}, trees.TreeSettings(trees=10, depth=5, step=0.1))
    steps, slope = errors(rows, models)
    assert steps < 0.01 and slope < 0.01
    assert models["steps"].features[0, 0] == 1 and models["steps"].thresholds[0, 0] == 0.5


def test_forest_explains_most_of_each_label(spark, rows):
    models = trees.fit_trees(rows, {"steps": "a", "slope": "b"}, trees.TreeSettings(trees=20, depth=8))
    assert models["slope"].values.shape == (20, 256)
    steps, slope = errors(rows, models)
    assert steps < 0.8 and slope < 1.5  # deviations are 1.6 and 2.9


def test_readings_of_the_rows_do_not_grow_with_the_number_of_labels(spark, rows):
    """Each level of all labels' trees is one reading."""
    read = spark.sparkContext.accumulator(0)
    edges = trees.bin_edges(rows, 32)

    def counted(block):
        read.add(block[1].shape[1])
        return block

    settings = trees.TreeSettings(trees=3, depth=4)
    trees.grow(trees.binned_blocks(rows, ["steps", "slope"], edges).map(counted), settings, 2, 3, len(edges))
    assert read.value == 4 * 5000


def test_sums_of_blocks_are_those_of_their_rows():
    codes = np.array([[0, 1, 1, 2], [3, 3, 0, 0]], np.uint8)
    labels = np.array([[1.5, -2.0, 4.0, 0.25]], np.float32)
    settings = trees.TreeSettings(trees=1, depth=2, step=0.1, bins=4)
    (key, sums), = trees.sums_by_bin([(0, codes, labels)] * 2, settings, 0, {(0, 0): (np.zeros(0, int), np.zeros(0, int))})
    assert key == (0, 0)
    assert sums[0, :, 0].tolist() == [[2, 4, 2, 0], [4, 0, 0, 4]]
    assert sums[1, :, 0] == pytest.approx(np.array([[3, 4, 0.5, 0], [8.5, 0, 0, -1]]), abs=1e-4)
