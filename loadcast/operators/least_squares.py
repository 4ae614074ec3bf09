"""Least-squares models for many labels at once.

The best linear model of a label follows from the sums of products of its features and labels alone. One pass over
the rows adds up these sums for all labels together, so that 24 hourly models cost as much reading as one.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark import SparkContext
from pyspark.ml.common import _py2java
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel
from pyspark.ml.wrapper import JavaWrapper
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Directions in which the scaled features vary less than this share of the most varied one count as constant.
FLAT = 1e-11


def linear_model(column: str, intercept: float, coefficients: np.ndarray) -> LinearRegressionModel:
    """MLlib's model with the given numbers, which predicts ``column`` from ``features`` and is saved like any other."""
    vector = _py2java(SparkContext._active_spark_context, Vectors.dense(coefficients))
    name = f"linear_{uuid.uuid4().hex[:12]}"
    made = JavaWrapper._new_java_obj("org.apache.spark.ml.regression.LinearRegressionModel", name, vector, float(intercept))
    return LinearRegressionModel(made).setPredictionCol(column)


def sums_of_products(rows: DataFrame, labels: list[str]) -> np.ndarray:
    """Sums over all rows of the products of every two of: 1, the features, the labels."""
    first = rows.select("features").first()
    if first is None:
        raise ValueError("no rows to fit a model on")
    values = F.concat(F.array(F.lit(1.0)), vector_to_array("features"), F.array(*labels))
    vectors = MLUtils.convertVectorColumnsFromML(rows.select(array_to_vector(values).alias("values")), "values")
    return RowMatrix(vectors, numCols=1 + len(first.features) + len(labels)).computeGramianMatrix().toArray()


def solve(sums: np.ndarray, n_labels: int) -> tuple[np.ndarray, np.ndarray]:
    """Intercepts and coefficients (one row per label) that minimise the squared errors.

    Where features depend on each other, as the indicators of a category do, many solutions predict the same; this is
    the one with the smallest coefficients of scaled features. Constant features get 0.
    """
    means = sums[0, 1:] / sums[0, 0]
    spread = sums[1:, 1:] / sums[0, 0] - np.outer(means, means)
    k = len(means) - n_labels
    variance = np.diag(spread)[:k]
    varied = variance > 1e-12 * (means[:k] ** 2 + variance)
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, variance, 1)), 0)
    inverse = np.linalg.pinv(spread[:k, :k] * np.outer(scale, scale), rcond=FLAT, hermitian=True)
    coefficients = (scale[:, None] * (inverse @ (scale[:, None] * spread[:k, k:]))).T
    return means[k:] - coefficients @ means[:k], coefficients


def fit_least_squares(rows: DataFrame, columns: dict[str, str]) -> dict[str, LinearRegressionModel]:
    """A model per label column, in one pass; ``columns`` maps labels to names of predictions."""
    sums = sums_of_products(rows, list(columns))
    intercepts, coefficients = solve(sums, len(columns))
    return {
        label: linear_model(name, a, b)
        for (label, name), a, b in zip(columns.items(), intercepts, coefficients, strict=True)
    }
