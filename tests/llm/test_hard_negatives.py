"""Hard negatives against brute force (vectors are made up for the tests)."""

import numpy as np
import pytest

from hourbook.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, dims string"


def brute_negatives(made, every):
    ids = np.array(sorted(made))
    rows, labels = np.array([np.floor(256 * np.array(made[i][0], float)) for i in ids]), np.array([made[i][1] for i in ids])
    out = set()
    for anchor in (k for k, i in enumerate(ids) if i % every == 0):
        scores = (rows @ rows[anchor]).astype(int)
        order = np.lexsort((ids, -scores))
        for positive in [k for k in order if labels[k] == labels[anchor] and k != anchor][:5]:
            limit = scores[positive]
            right = [k for k in order if labels[k] != labels[anchor] and 50 * limit <= 100 * scores[k] <= 95 * limit][:3]
            out |= {(ids[anchor], ids[positive], n, ids[k], limit, scores[k]) for n, k in enumerate(right, 1)}
    return out


@pytest.mark.parametrize("rows_per_block, first_step", [(16384, 64), (500, 16)])
def test_negatives_equal_brute_force(spark, monkeypatch, rows_per_block, first_step):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", rows_per_block)
    monkeypatch.setattr(hard_negatives, "FIRST_STEP", first_step)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", rows_per_block // 50)
    draw = np.random.default_rng(7)
    centres = draw.normal(size=(12, 8))
    made = {i: ((centres[i % 12] + draw.normal(size=8) * 0.5).astype(np.float32).tolist(), int(draw.integers(0, 4))) for i in range(1500)}
    made |= {i: (made[40][0], i % 3) for i in range(1500, 1600)} | {i: ([0.0] * 8, 1) for i in (1600, 1601)}
    # Rows without a label, a vector or a sound component take no part, and a repeated row counts once.
    odd = [(1700, None, 1), (1720, [float("nan")] * 8, 1), (1740, [None] * 8, 1), (1760, [1.0] * 8, None), (None, [1.0] * 8, 1), (0, *made[0])]
    rows = [(i, *row, None, None) for i, row in made.items()] + [(*row, None, None) for row in odd]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), anchor_every=20).collect()
    assert {tuple(r) for r in found} == brute_negatives(made, 20) and len(found) == len(set(found))


def test_few_vectors(spark):
    few = spark.createDataFrame([(0, [1.0], 1, None, None), (1, [2.0], 1, None, None), (2, [1.0], 2, None, None), (50, [1.0, 1.0], 1, None, None)], SCHEMA)
    assert [tuple(r) for r in hard_negatives.hard_negatives(few).collect()] == [(0, 1, 1, 2, 131072, 65536)]
    assert hard_negatives.hard_negatives(few.limit(0)).count() == 0
