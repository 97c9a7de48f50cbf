"""Links between nearly equal vectors against brute force (vectors are made up for the tests)."""

import numpy as np
import pytest

from hourbook.llm import near_vectors
from hourbook.llm.small_worlds import build_graph, descend

SCHEMA = "vec_id bigint, embedding array<double>, root string, copies string"


def components(links):
    root = np.arange(len(links))
    while True:
        least = np.minimum(root, np.where(links, root[None], len(root)).min(axis=1))
        if (least == root).all():
            return root
        root = least


@pytest.mark.parametrize("per_shard", [16384, 700])
def test_links_equal_brute_force(spark, monkeypatch, per_shard):
    monkeypatch.setattr(near_vectors, "PER_SHARD", per_shard)
    draw = np.random.default_rng(11)
    rows = [draw.normal(size=24) for _ in range(1200)]
    rows += [row + draw.normal(size=24) * 0.15 for row in rows[:200]]
    rows += [rows[5] + draw.normal(size=24) * 0.2 for _ in range(300)] + [rows[7]] * 50 + [rows[8] * 1e200, rows[8] * 1e-200]
    order = draw.permutation(len(rows))
    rows = np.array(rows)[order]
    units = rows / np.abs(rows).max(1, keepdims=True)
    units /= np.sqrt((units**2).sum(1, keepdims=True))
    links = units @ units.T >= 0.9
    np.fill_diagonal(links, False)
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [1.0] * 3), (5005, [2.0] * 3), (None, [1.0] * 24)]
    made = spark.createDataFrame([(i, row.tolist(), None, None) for i, row in enumerate(rows)] + [(*row, None, None) for row in odd], SCHEMA)
    found = {r.vec_id: tuple(r)[1:] for r in near_vectors.near_vectors(made).collect()}
    assert len(found) == len(rows) + 6
    assert {i: found.pop(i) for i in range(5000, 5006)} == {
        **{i: (0, i, True) for i in range(5000, 5004)}, 5004: (1, 5004, True), 5005: (1, 5004, False)
    }
    counts, root = links.sum(1), components(links)
    mine = np.array([found[i][0] for i in range(len(rows))])
    assert (mine <= counts).all() and mine.sum() >= 0.98 * counts.sum()
    assert np.mean([found[i][1] == root[i] for i in range(len(rows))]) >= 0.98
    assert all(kept == (component == i) for i, (_, component, kept) in found.items())
    assert near_vectors.near_vectors(made.limit(0)).count() == 0


def test_graph_leads_to_the_nearest_vectors():
    draw = np.random.default_rng(2)
    rows = (draw.normal(size=(40, 16))[draw.integers(0, 40, 6000)] + draw.normal(size=(6000, 16)) * 0.4).astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    graph = build_graph(rows[:5500])
    assert len(graph.levels) == 2
    nearest = (rows[5500:] @ rows[:5500].T).argmax(1)
    found = descend(graph, rows[5500:], 64)[0]
    assert (found == nearest[:, None]).any(1).mean() > 0.9
