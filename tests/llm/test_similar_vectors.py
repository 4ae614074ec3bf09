"""Links of embeddings against all pairs in double precision."""

import numpy as np
import pytest

from loadcast.llm.similar_vectors import link_vectors, near_pairs


def cosines(vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    return unit @ unit.T


def made_up_vectors(seed=3):
    """Random directions, a dense group, a chain in which only neighbours are alike, and pairs close to the threshold."""
    rng = np.random.default_rng(seed)
    out = list(rng.normal(size=(60, 16)))
    centre = rng.normal(size=16)
    out += [centre + rng.normal(size=16) * 0.08 for _ in range(50)]
    chain = np.linspace(0, 2.5, 12)
    out += [np.concatenate([[np.cos(t), np.sin(t)], np.zeros(14)]) for t in chain]
    for gap in (-1e-3, -1e-6, -1e-9, 1e-9, 1e-6, 1e-3):
        x = np.concatenate([np.zeros(2), rng.normal(size=14)])
        x /= np.linalg.norm(x)
        y = rng.normal(size=16)
        y -= (y @ x) * x
        c = 0.93 + gap
        out += [x, c * x + np.sqrt(1 - c * c) * y / np.linalg.norm(y)]
    return np.array(out)


@pytest.mark.parametrize("tile", [4096, 17])
def test_links_and_components(spark, tile):
    vectors = made_up_vectors()
    rows = [(i + 10, v.tolist(), i % 2, "clash") for i, v in enumerate(np.repeat(vectors, 2, axis=0))]
    copies = [(1000 + i, vectors[61].tolist(), 0, None) for i in range(5)]
    bad = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    odd = [(2000 + i, v, 0, None) for i, v in enumerate(bad)]
    odd += [(3000, vectors[61].tolist(), None, None), (3001, vectors[61][:8].tolist(), 0, None), (None, vectors[61].tolist(), 0, None)]
    table = spark.createDataFrame([*rows, *copies, *odd], "vec_id long, embedding array<double>, label int, n_links string")
    got = link_vectors(table.repartition(5), tile=tile).collect()
    assert len(got) == len(rows) + len(copies) + len(odd)
    by_id = {r.vec_id: r for r in got}
    for label in (0, 1):
        members = [r for r in [*rows, *copies] if r[2] == label]
        near = cosines(np.array([r[1] for r in members])) >= 0.93
        np.fill_diagonal(near, False)
        ids = np.array([r[0] for r in members])
        least = ids.copy()
        for _ in ids:
            least = np.minimum(least, np.where(near, least, 1 << 40).min(axis=1))
        for i, links, component in zip(ids.tolist(), near.sum(axis=1).tolist(), least.tolist(), strict=True):
            assert (by_id[i].n_links, by_id[i].component_id, by_id[i].kept) == (links, component, i == component)
    for i, *_ in odd:
        assert (by_id[i].n_links, by_id[i].component_id, by_id[i].kept) == (0, i, True)


def test_rounding_never_decides():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 24))
    y = x + rng.normal(size=x.shape) * rng.uniform(0, 0.8, size=(300, 1))
    exact = (x @ y.T) / np.linalg.norm(x, axis=1)[:, None] / np.linalg.norm(y, axis=1)
    for threshold in (0.5, 0.93, 0.99):
        assert (near_pairs(x, y, threshold) == (exact >= threshold)).all()


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
