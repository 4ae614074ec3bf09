"""Regression trees for many labels at once.

The trees of all labels read the same features, so they grow together, one level at a time. Features are cut into few
bins first. For each node of a level, tasks add up the labels per feature and bin over their share of the rows; these
sums are added over all tasks, and the best split of each node follows from them. A level therefore costs one reading
of the rows for many trees, and the sums depend on the size of the trees, not on the number of rows.

A tree has its full depth. A node that nothing divides sends all its rows to the left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_ROWS = 32_768
TASK_ROWS = 4_096  # fewer are not worth a task of their own
PIECES = 8  # in which a task gets its rows at least, so that all get about the same number
SUMS_BYTES = 128 * 1024 * 1024  # what a task may hold in sums at once; more labels take turns
UNDIVIDED = 255  # above every bin
ROW = 2.0**36  # what a row adds to a sum of rows and labels; a block may count 2**16 rows

# How often a row is drawn into a sample as large as the table, by 16 random bits (Poisson with mean 1).
DRAWS = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 9)])), (np.arange(65_536) + 0.5) / 65_536).astype(np.uint8)


@dataclass(frozen=True)
class TreeSettings:
    """``step`` is None for a forest, whose trees each see their own sample of rows and a third of the features per node.

    Otherwise each tree learns what the ones before it left over, and counts by ``step``.
    """

    trees: int
    depth: int
    step: float | None = None
    bins: int = 32
    seed: int = 66


@dataclass
class TreeModel:
    """The trees of one label; the prediction is the sum of the values that a row reaches."""

    column: str
    features: np.ndarray  # (trees, inner nodes)
    thresholds: np.ndarray  # (trees, inner nodes); larger values go to the right
    values: np.ndarray  # (trees, leaves)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predictions for a table of one row per feature."""
        return sum(v[reached(features, f, t)] for f, t, v in zip(self.features, self.thresholds, self.values, strict=True))


def save_trees(spark: SparkSession, models: dict[int, TreeModel], path: str) -> None:
    """Save the models of several hours, each below its own hour, instead of any saved there before."""
    rows = [
        (hour, m.column, i, *(part.tolist() for part in tree))
        for hour, m in models.items()
        for i, tree in enumerate(zip(m.features, m.thresholds, m.values, strict=True))
    ]
    table = spark.createDataFrame(rows, "hour int, column string, tree int, features array<int>, thresholds array<double>, values array<double>")
    table.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("hour").parquet(path)


def load_trees(spark: SparkSession, path: str) -> dict[int, TreeModel]:
    """The saved models by hour."""
    trees = {}
    for r in sorted(spark.read.parquet(path).collect(), key=lambda r: (r.hour, r.tree)):
        trees.setdefault(r.hour, []).append(r)
    return {h: TreeModel(rs[0].column, *(np.array([r[c] for r in rs]) for c in ("features", "thresholds", "values"))) for h, rs in trees.items()}


def predictions(models: list[TreeModel]) -> Column:
    """The array of the models' predictions for the column ``features``."""

    @F.pandas_udf("array<double>")
    def predict(features: pd.Series) -> pd.Series:
        if features.empty:
            return pd.Series([], dtype=object)
        table = np.ascontiguousarray(np.stack(features.to_numpy()).T)
        return pd.Series(list(np.stack([m.predict(table) for m in models], axis=1)))

    return predict(vector_to_array("features"))


def reached(table: np.ndarray, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The node that each row reaches below the given ones, which are listed level by level from the root."""
    n = table.shape[1]
    flat, rows, starts = table.reshape(-1), np.arange(n), features.astype(np.int64) * n
    node = np.zeros(n, np.int64)
    first = 0
    while first < len(features):
        at = node + first
        node = 2 * node + (flat.take(starts.take(at) + rows) > cuts.take(at))
        first = 2 * first + 1
    return node


# ---------------------------------------------------------------- rows in bins


def bin_edges(rows: DataFrame, bins: int) -> list[np.ndarray]:
    """Per feature the values that end its bins, at about equal numbers of rows; the last bin has no end."""
    shares = [i / (bins - 1) for i in range(bins - 1)]
    cells = rows.select(F.posexplode(vector_to_array("features")).alias("feature", "value"))
    found = cells.groupBy("feature").agg(F.percentile_approx("value", shares, 1000).alias("ends"), F.max("value").alias("top")).collect()
    return [np.unique([x for x in r.ends if x < r.top]) for r in sorted(found, key=lambda r: r.feature)]


def binned_blocks(rows: DataFrame, labels: list[str], edges: list[np.ndarray]) -> RDD:
    """The rows in blocks: (number, bins by feature, values by label)."""
    n = rows.count()
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, -(-n // TASK_ROWS))
    size = min(BLOCK_ROWS // PIECES, -(-n // (tasks * PIECES)))

    def block(number: int, batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        x, y = (np.concatenate([b.column(c).flatten().to_numpy().reshape(len(b), -1) for b in batches]).T for c in (0, 1))
        codes = np.stack([np.searchsorted(e, values) for e, values in zip(edges, x, strict=True)]).astype(np.uint8)
        return pa.RecordBatch.from_pydict({"number": [number], "rows": [x.shape[1]], "codes": [codes.tobytes()], "labels": [y.astype(np.float32).tobytes()]})

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, count = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            while len(batch):
                part = batch.slice(0, size - count)
                batch = batch.slice(len(part))
                held.append(part)
                count += len(part)
                if count == size:
                    yield block(number, held)
                    number, held, count = number + 1, [], 0
        if held:
            yield block(number, held)

    def join(pieces: Iterable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        pieces = iter(pieces)
        while held := list(islice(pieces, PIECES)):
            codes = [np.frombuffer(r.codes, np.uint8).reshape(-1, r.rows) for r in held]
            values = [np.frombuffer(r.labels, np.float32).reshape(-1, r.rows) for r in held]
            yield held[0].number, np.concatenate(codes, axis=1), np.concatenate(values, axis=1)

    cells = rows.select(vector_to_array("features").alias("features"), F.array(*labels).alias("labels"))
    packed = cells.mapInArrow(pack, "number long, rows long, codes binary, labels binary")
    return packed.repartition(tasks).rdd.mapPartitions(join)


# ---------------------------------------------------------------- growing


def node_features(settings: TreeSettings, label: int, tree: int, level: int, n_features: int) -> np.ndarray:
    """The features that each node may split by, one row per choice: all of them, or a third in a forest."""
    if settings.step is not None:
        return np.repeat(np.arange(n_features)[:, None], 2**level, axis=1)
    order = np.random.default_rng((settings.seed, label, tree, level)).random((n_features, 2**level)).argsort(axis=0)
    return order[: -(-n_features // 3)]


def sums_by_bin(blocks: Iterable, settings: TreeSettings, level: int, grown: dict) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Per label and tree: numbers of rows and sums of the label by feature, node of the level and bin.

    ``grown`` holds the features and cuts of each tree's nodes above the level. Labels are rounded to 20 bits, so that
    one double can add up rows (its upper part) and labels (its lower part) of a block without any further rounding.
    """
    nodes = 2**level
    cells = settings.bins * nodes
    found = {}
    for number, codes, labels in blocks:
        scales = np.maximum(np.abs(labels).max(axis=1), 1e-30).astype(float) / 2**19
        for tree in sorted({t for _, t in grown}):
            weights, kept, seen = 1.0, slice(None), codes
            if settings.step is None:
                random = np.random.default_rng((settings.seed, tree, number))
                weights = DRAWS.take(random.integers(0, 65_536, codes.shape[1], np.uint16))
                kept = np.flatnonzero(weights)
                weights, seen = weights[kept].astype(float), codes.take(kept, axis=1)
            flat, row = seen.reshape(-1), np.arange(seen.shape[1])
            for label in [j for j, t in grown if t == tree]:
                node = reached(seen, *grown[label, tree])
                start = node * settings.bins
                values = weights * (ROW + np.rint(labels[label][kept] / scales[label]))
                choices = node_features(settings, label, tree, level, len(codes))
                sums = np.empty((len(choices), cells))
                for k, features in enumerate(choices):
                    code = seen[k] if settings.step is not None else flat.take((features * len(row)).take(node) + row)
                    sums[k] = np.bincount(start + code, values, cells)
                counts = np.rint(sums / ROW)
                total = found.setdefault((label, tree), np.zeros((2, *sums.shape)))
                total[0] += counts
                total[1] += (sums - counts * ROW) * scales[label]
    for key, sums in found.items():
        yield key, sums.reshape(2, -1, nodes, settings.bins).astype(np.float32)


def added_up(parts: Iterable[tuple[tuple[int, int], np.ndarray]]) -> Iterator[tuple[tuple[int, int], tuple]]:
    """The best splits of each tree's nodes, from the sums of all tasks."""
    found = {}
    for key, sums in parts:
        if key in found:
            found[key] += sums
        else:
            found[key] = sums.astype(float)
    for key, sums in found.items():
        yield key, best_splits(sums)


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the choice of feature and the last bin on the left that leave the least variance, and both sides' means."""
    left = sums.cumsum(axis=3)
    whole = left[..., -1:]
    left = left[..., :-1]
    right = whole - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[1] ** 2 / left[0] + right[1] ** 2 / right[0] - whole[1] ** 2 / whole[0]
        gain = np.where((left[0] > 0) & (right[0] > 0), gain, 0).transpose(1, 0, 2)
        nodes = np.arange(len(gain))
        choice, cut = np.unravel_index(gain.reshape(len(gain), -1).argmax(axis=1), gain.shape[1:])
        divided = gain[nodes, choice, cut] > 0
        means = np.stack([(side[1] / side[0])[choice, nodes, cut] for side in (left, right)], axis=1)
        undivided = np.nan_to_num(whole[1] / whole[0])[0]
    return choice, np.where(divided, cut, UNDIVIDED), np.where(divided[:, None], means, undivided)


def grow(blocks: RDD, settings: TreeSettings, n_labels: int, n_trees: int, n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, cuts and values of the trees of every label, each an array by label, tree and node."""
    inner = 2**settings.depth - 1
    features = np.zeros((n_labels, n_trees, inner), np.int64)
    cuts = np.full((n_labels, n_trees, inner), UNDIVIDED)
    values = np.zeros((n_labels, n_trees, inner + 1))
    for level in range(settings.depth):
        above, nodes = 2**level - 1, 2**level
        at_once = max(1, SUMS_BYTES // (16 * n_trees * len(node_features(settings, 0, 0, level, n_features)) * nodes * settings.bins))
        for start in range(0, n_labels, at_once):
            labels = range(start, min(start + at_once, n_labels))
            grown = {(j, t): (features[j, t, :above], cuts[j, t, :above]) for t in range(n_trees) for j in labels}
            sums = blocks.mapPartitions(lambda part, level=level, grown=grown: sums_by_bin(part, settings, level, grown))
            for (j, t), (choice, cut, means) in sums.partitionBy(blocks.getNumPartitions()).mapPartitions(added_up).collect():
                features[j, t, above : above + nodes] = node_features(settings, j, t, level, n_features)[choice, np.arange(nodes)]
                cuts[j, t, above : above + nodes] = cut
                if level == settings.depth - 1:
                    values[j, t] = means.reshape(-1)
    return features, cuts, values


def without(block: tuple, features: np.ndarray, cuts: np.ndarray, values: np.ndarray) -> tuple:
    """A block whose labels are what one tree per label leaves over."""
    number, codes, labels = block
    known = [v[reached(codes, f, c)] for f, c, v in zip(features, cuts, values, strict=True)]
    return number, codes, (labels - np.stack(known)).astype(np.float32)


def boost(blocks: RDD, settings: TreeSettings, n_labels: int, n_features: int) -> list[np.ndarray]:
    """As ``grow``, for trees that each learn what the ones before them left over.

    The first counts in full. The others follow the slope of the squared error, which is twice what is left.
    """
    rounds = []
    left = blocks
    try:
        for i in range(settings.trees):
            features, cuts, values = grow(left, settings, n_labels, 1, n_features)
            values *= 2 * settings.step if i else 1
            rounds.append((features, cuts, values))
            tree = [x[:, 0] for x in rounds[-1]]
            after = left.map(lambda block, tree=tree: without(block, *tree)).persist(StorageLevel.MEMORY_AND_DISK)
            if i + 1 < settings.trees:
                after.count()
            if left is not blocks:
                left.unpersist()
            left = after
    finally:
        if left is not blocks:
            left.unpersist()
    return [np.concatenate(parts, axis=1) for parts in zip(*rounds, strict=True)]


def fit_trees(rows: DataFrame, columns: dict[str, str], settings: TreeSettings) -> dict[str, TreeModel]:
    """A model per label column; ``columns`` maps labels to names of predictions."""
    edges = bin_edges(rows, settings.bins)
    if not edges:
        raise ValueError("no rows to fit a model on")
    blocks = binned_blocks(rows, list(columns), edges).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if settings.step is None:
            features, cuts, values = grow(blocks, settings, len(columns), settings.trees, len(edges))
            values /= settings.trees
        else:
            features, cuts, values = boost(blocks, settings, len(columns), len(edges))
    finally:
        blocks.unpersist()
    ends = np.full((len(edges), UNDIVIDED + 1), np.inf)
    for i, e in enumerate(edges):
        ends[i, : len(e)] = e
    return {
        label: TreeModel(name, features[j], ends[features[j], cuts[j]], values[j]) for j, (label, name) in enumerate(columns.items())
    }
