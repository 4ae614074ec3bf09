"""Link embeddings of one label whose cosine reaches a threshold, and group what is linked.

Equal vectors are one throughout. The vectors of a label are dealt into tiles, and every two tiles meet in one
task. There, vectors are rounded to eight-bit integers; a product of two tiles then gives all cosines up to an
error that each vector's rounding bounds. Only pairs whose cosine may lie on either side of the threshold are
computed again in double precision. A task returns a count and one link for each linked vector, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.similar_texts import connected
from loadcast.session import checkpoint_root

TILE = 4096  # vectors
ROWS = 512  # of a tile, multiplied at once
PAIRS = 1 << 18  # computed again at once


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eight-bit codes of unit vectors, what one step of each is worth, and how far each vector moved."""
    step = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(units - codes * step[:, None], axis=1)


def near_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Whether the cosine of each row of ``left`` with each row of ``right`` is at least ``threshold``."""
    norms = [np.linalg.norm(v, axis=1) for v in (left, right)]
    (codes, step, moved), (others, other_step, other_moved) = (
        quantise(v / n[:, None]) for v, n in zip((left, right), norms, strict=True)
    )
    others = others.astype(np.float32).T
    # x.y - x'.y' = (x - x').y + x'.(y - y'), where |y| = 1 and |x'| <= 1 + |x - x'|; the last term covers float rounding.
    farthest = other_moved.max()
    error = moved + (1 + moved) * farthest + left.shape[1] * 2.0**-22
    near = np.zeros((len(left), len(right)), bool)
    for a in range(0, len(left), ROWS):
        rows = slice(a, a + ROWS)
        cosines = codes[rows].astype(np.float32) @ others
        cosines *= step[rows, None].astype(np.float32)
        cosines *= other_step[None, :].astype(np.float32)
        near[rows] = cosines >= (threshold + error[rows, None]).astype(np.float32)
        x, y = np.nonzero((cosines >= (threshold - error[rows, None]).astype(np.float32)) & ~near[rows])
        for b in range(0, len(x), PAIRS):
            i, j = x[b : b + PAIRS] + a, y[b : b + PAIRS]
            near[i, j] = np.einsum("ij,ij->i", left[i], right[j]) / (norms[0][i] * norms[1][j]) >= threshold
    return near


def least_linked(near: np.ndarray, back: np.ndarray, ids: np.ndarray, other_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of ``near``: the least id linked to it, directly or through others.

    ``back`` is ``near`` turned round. Each row and column is visited once.
    """
    least, other_least = ids.copy(), other_ids.copy()
    fresh, other_fresh = near.any(axis=1), back.any(axis=1)
    for start in np.flatnonzero(fresh):
        if not fresh[start]:
            continue
        fresh[start] = False
        rows, found, other_found = np.array([start]), [], []
        while len(rows):
            found.append(rows)
            columns = np.flatnonzero(near[rows].any(axis=0) & other_fresh)
            other_fresh[columns] = False
            other_found.append(columns)
            rows = np.flatnonzero(back[columns].any(axis=0) & fresh)
            fresh[rows] = False
        rows, columns = np.concatenate(found), np.concatenate(other_found)
        least[rows] = other_least[columns] = min(ids[rows].min(), other_ids[columns].min())
    return least, other_least


def _linked_copies(near: np.ndarray, copies: np.ndarray) -> np.ndarray:
    return np.concatenate([near[a : a + ROWS] @ copies for a in range(0, len(near), ROWS)])


def _matrix(table: pa.Table) -> np.ndarray:
    """The vectors, each scaled by a power of two, so that no square is too small or large for its type."""
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    values = values.astype(np.float64).reshape(len(table), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1))[1][:, None])


def _compare(threshold: float):
    def run(table: pa.Table) -> pa.Table:
        """Links between two tiles, or within one."""
        alone = table["low"][0] == table["high"][0]
        sides = table["side"].to_numpy()
        left = table.filter(pa.array(sides == 0))
        right = left if alone else table.filter(pa.array(sides == 1))
        if not len(left) or not len(right):
            return pa.table({name: pa.array([], pa.int64()) for name in ("a", "b", "n")})
        near = near_pairs(_matrix(left), _matrix(right), threshold)
        ids, other_ids = left["id"].to_numpy(), right["id"].to_numpy()
        if alone:
            np.fill_diagonal(near, False)
        back = np.ascontiguousarray(near.T)
        least, other_least = least_linked(near, back, ids, other_ids)
        n = _linked_copies(near, right["copies"].to_numpy())
        if alone:
            least = np.minimum(least, other_least)
        else:
            ids, least = np.concatenate([ids, other_ids]), np.concatenate([least, other_least])
            n = np.concatenate([n, _linked_copies(back, left["copies"].to_numpy())])
        some = n > 0
        return pa.table({"a": ids[some], "b": least[some], "n": n[some]})

    return run


def _usable(vector: Column) -> Column:
    """Not null, all components finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(
    vectors: DataFrame, threshold: float = 0.93, id: str = "vec_id", vector: str = "embedding", label: str = "label", tile: int = TILE
) -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and not null, they have as many components, and their
    cosine in double precision is at least ``threshold``. ``n_links`` counts the other rows linked to a row,
    equal vectors included; ``component_id`` is the least id that links lead to, its own included, and ``kept``
    tells whether that is its own. Vectors that are null, empty, zero or hold null or non-finite components,
    and rows without an id or label, are linked to nothing and kept. Rows with one id and different vectors
    count as one vector with the links of all. Existing columns with the new names are replaced.
    """
    checkpoint_root(vectors.sparkSession)  # makes sure that a checkpoint folder is set
    vectors = vectors.drop("n_links", "component_id", "kept")
    usable = _usable(F.col(vector)) & F.col(id).isNotNull() & F.col(label).isNotNull()
    keys = {"_label": F.when(usable, F.col(label)), "_vector": F.when(usable, F.col(vector))}
    distinct = (
        vectors.select(F.col(id).alias("id"), *[c.alias(k) for k, c in keys.items()])
        .where("_vector IS NOT NULL")
        .groupBy("_label", "_vector")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .withColumnRenamed("_vector", "vector")
        .withColumn("size", F.size("vector"))
        .checkpoint()
    )
    group = ["_label", "size"]
    tiles = distinct.groupBy(*group).agg(F.ceil(F.count("*") / tile).alias("tiles"))
    mine, other = F.col("mine"), F.col("other")
    dealt = (
        distinct.join(tiles, group)
        .withColumn("mine", F.pmod(F.xxhash64("vector"), F.col("tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .withColumn("side", (mine > other).cast("int"))
        .withColumns({"low": F.least(mine, other), "high": F.greatest(mine, other)})
        .select(*group, "low", "high", "side", "id", "copies", "vector")
    )
    links = dealt.groupBy(*group, "low", "high").applyInArrow(_compare(threshold), "a bigint, b bigint, n bigint").checkpoint()
    groups = connected(links.where("a <> b"))
    others = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    known = (
        distinct.select("_label", F.col("vector").alias("_vector"), "id", "copies")
        .join(others, "id", "left")
        .join(groups.withColumnRenamed("text_id", "id"), "id", "left")
        .select(
            "_label",
            "_vector",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
            F.coalesce("group_id", "id").alias("component_id"),
        )
    )
    found = vectors.withColumns(keys).join(known, ["_label", "_vector"], "left").drop("_label", "_vector")
    component = F.coalesce("component_id", F.col(id))
    return found.withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0).cast("long")),
            "component_id": component,
            "kept": F.coalesce(component == F.col(id), F.lit(True)),
        }
    )


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and verdict for every row of ``embeddings``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return link_vectors(vectors).select("vec_id", "n_links", "component_id", "kept")
