"""Groups of load shapes against hand-worked cases and the best split found by trying all."""

import datetime as dt
import itertools
import math
import os

import numpy as np
import pytest

from loadcast.operators.shapes import group_shapes, load_shapes
from loadcast.plans import reports


def by_meter(df):
    return {r.mp_id: r for r in df.collect()}


def test_shapes_are_relative_medians(spark):
    days = [dt.date(2021, 3, d) for d in range(1, 5)]
    curves = {1: [[1.0, 9.0], [3.0, None], [2.0, 3.0], [2.0, 5.0]], 2: [[10.0, 90.0], [30.0, None], [20.0, 30.0], [20.0, 50.0]],
              3: [[1.0, None]], 4: [[0.0, 0.0]], 5: [[-1.0, 0.5]], 6: [[math.nan, 1.0]]}
    rows = [(m, days[i], c) for m, many in curves.items() for i, c in enumerate(many)]
    got = by_meter(load_shapes(spark.createDataFrame(rows, "mp_id long, day date, curve array<double>"), hours=2))
    assert set(got) == {1, 2} and got[1]["shape"] == got[2]["shape"] == pytest.approx([4 / 7, 10 / 7])


def test_few_distinct_shapes_are_groups_of_their_own(spark):
    rows = [(1, [1.0, 1.0]), (2, [0.5, 1.5]), (3, [1.0, 1.0])]
    shapes = spark.createDataFrame(rows, "mp_id long, shape array<double>")
    assert {m: (r.group_no, r.distance) for m, r in by_meter(group_shapes(shapes)).items()} == {1: (1, 0), 2: (2, 0), 3: (1, 0)}
    none = group_shapes(shapes.where("false"))
    assert none.columns == ["mp_id", "shape", "group_no", "distance"] and none.count() == 0


def test_split_is_about_the_best(spark):
    points = np.random.default_rng(4).normal(size=(9, 2))
    cost = lambda group: ((points[group] - points[group].mean(axis=0)) ** 2).sum()
    splits = ([np.flatnonzero(np.array(s) == g) for g in set(s)] for s in itertools.product(range(3), repeat=9))
    best = min(sum(map(cost, split)) for split in splits)
    shapes = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "mp_id long, shape array<double>")
    got = by_meter(group_shapes(shapes, k=3))
    assert sum(r.distance**2 for r in got.values()) <= 1.1 * best


def test_no_meter_is_nearer_to_another_group(spark, data_root):
    got = reports.load_shape_groups(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len({r.mp_id for r in got}) == len(got) > 0
    groups = {g: np.array([r["shape"] for r in got if r.group_no == g]) for g in {r.group_no for r in got}}
    sizes = [len(groups[g]) for g in sorted(groups)]
    assert sorted(groups) == list(range(1, len(groups) + 1)) and sizes == sorted(sizes, reverse=True)
    for r in got:
        gaps = {g: np.linalg.norm(np.array(r["shape"]) - s.mean(axis=0)) for g, s in groups.items()}
        assert r.distance == pytest.approx(gaps[r.group_no], abs=1e-9) and gaps[r.group_no] <= min(gaps.values()) + 1e-9
