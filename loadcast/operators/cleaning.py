"""Noise removal: outlier fences, then meters switched off (all 96 load cells zero)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadcast.functions.curves import all_zero
from loadcast.operators.fences import Fence, fence_filter, sequential_fences
from loadcast.schema import CURVE_FAMILIES


def all_zero_flag(families=CURVE_FAMILIES):
    """True when every load cell of the row is exactly 0; a null cell keeps it false."""
    return all_zero(list(families))


def drop_all_zero(rows: DataFrame) -> DataFrame:
    return rows.where(~all_zero_flag())


def clean_noise(rows: DataFrame, fences: list[Fence] | None = None) -> tuple[DataFrame, list[Fence]]:
    """Sequential fences (fitted on ``rows`` unless given), then the all-zero filter.

    Zero rows take part in fitting the fences. Repeats are kept.
    """
    if fences is None:
        fences = sequential_fences(rows)
    return drop_all_zero(fence_filter(rows, fences)), fences


def repair_input(rows: DataFrame) -> DataFrame:
    """Rows the repair reads: all-zero rows removed, then exact repeats removed."""
    return drop_all_zero(rows).dropDuplicates()
