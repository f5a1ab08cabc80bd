"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from vitrine.llm import close_vectors as close
from vitrine.llm.close_vectors import Blocks, close_vectors, unit

ODD = [(900, None), (901, []), (902, [0.0] * 40), (903, [1.0, None]), (904, [float("nan")] * 40),
       (905, [float("inf"), 1.0]), (906, [3.0]), (907, [1e-300]), (908, [2e300, 1.0]), (None, [0.0, 0.0, 5.0]),
       (909, [0.0, 0.0, 7.0]), (910, [-3.0])]


@pytest.fixture(scope="module")
def groups():
    """Singles, exact copies, tight groups, chains and pairs about as close as the threshold."""
    rng = np.random.default_rng(7)
    rows = list(rng.normal(size=(60, 40)))
    rows += [rows[3]] * 20 + [rows[4] * 2.5]
    centre = rng.normal(size=40)
    rows += [centre + 0.1 * rng.normal(size=40) for _ in range(50)]
    rows += [rows[10] + rng.normal(size=40) * 0.33 for _ in range(40)]
    steps = rng.normal(size=(2, 40))
    rows += [steps[0] * np.cos(t / 4) + steps[1] * np.sin(t / 4) for t in range(12)]
    return [(int(i) * 3, [float(x) for x in v]) for i, v in zip(rng.permutation(len(rows)), rows)]


def all_pairs(rows, cosine):
    usable = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    units = unit(np.array([v + [0.0] * (40 - len(v)) for _, v in usable]))
    linked = units @ units.T >= cosine
    component = [float("inf") if i is None else i for i, _ in usable]
    for _ in usable:
        component = [min(c for c, near in zip(component, row) if near) for row in linked]
    return sorted([(i, int(row.sum()) - 1, c) for (i, _), row, c in zip(usable, linked, component)]
                  + [(i, 0, i) for i, v in rows if (i, v) not in usable], key=str)


@pytest.mark.parametrize("cosine", [0.95, 0.8])
def test_equals_all_pairs(spark, groups, cosine, monkeypatch):
    monkeypatch.setattr(close, "PART", 30)  # strips come in several parts
    rows = groups + ODD
    df = spark.createDataFrame([(*r, 1, 2, "x") for r in rows],
                               "vec_id long, embedding array<double>, id long, n int, block string").repartition(5)
    got = close_vectors(df, cosine).collect()
    assert sorted([(r.vec_id, r.n_links, r.component_id) for r in got], key=str) == all_pairs(rows, cosine)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_close_vectors_share_a_block():
    rng = np.random.default_rng(1)
    a = unit(rng.normal(size=(2_000, 50)) * np.linspace(3, 0.1, 50))
    b = unit(a + rng.normal(size=a.shape) * 0.045)
    blocks = Blocks.of(a.T @ a, 0.95)
    near = (a * b).sum(axis=1) >= 0.95
    assert 200 < near.sum() < 1_900
    together = np.any([np.diag(blocks.within(k, blocks.rounded(a), blocks.rounded(b))) for k in range(4)], axis=0)
    assert together[near].all()


def test_repeated_ids_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    got = close_vectors(spark.createDataFrame([(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0])], schema)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 0, 1), (1, 1, 1), (2, 1, 1)]
    assert close_vectors(spark.createDataFrame([], schema)).count() == 0
