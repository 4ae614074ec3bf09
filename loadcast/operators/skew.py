"""Joins to a per-key lookup table that stay balanced when one key holds a large share of rows.

A relay meter id can carry a third of all rows. Joined on the meter alone, all of them
would meet in one task. Here the keys holding more than ``hot_rows`` rows are found
with a map-side combined count (at most total_rows / hot_rows keys, so the list is
small by construction); their rows are spread over ``buckets`` salts, and only their
lookup rows are repeated once per salt. Other keys join as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 1_000_000
MAX_HOT_KEYS = 100_000


def hot_keys(big: DataFrame, keys: list[str], hot_rows: int = HOT_ROWS) -> list[tuple]:
    """Keys with more than ``hot_rows`` rows; there are at most the row count divided by ``hot_rows``."""
    hot = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hot_rows).select(*keys)
    found = hot.limit(MAX_HOT_KEYS + 1).collect()
    if len(found) > MAX_HOT_KEYS:
        raise ValueError(f"more than {MAX_HOT_KEYS} keys hold over {hot_rows} rows; raise hot_rows")
    return [tuple(r) for r in found]


def salted_lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "left",
    buckets: int = 64,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """``big`` joined to ``lookup`` (at most one row per key) with hot keys split over salts."""
    hot = hot_keys(big, keys, hot_rows)
    if not hot:
        return big.join(lookup, keys, how)
    found = big.sparkSession.createDataFrame(hot, big.select(*keys).schema)
    marked = F.broadcast(found.withColumn("_hot", F.lit(True)))  # at most MAX_HOT_KEYS rows
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salt = F.when(F.col("_hot"), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0))
    salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_big = big.join(marked, keys, "left").withColumn("_salt", salt).drop("_hot")
    salted_lookup = lookup.join(marked, keys, "left").withColumn("_salt", F.explode(salts)).drop("_hot")
    return salted_big.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")
