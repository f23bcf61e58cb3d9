"""Hard negatives against the full table of scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def test_intervals_hold_the_scores():
    rng = np.random.default_rng(3)
    for dimensions in (1, 7, 64, 100):
        rows = np.floor(rng.normal(size=(300, dimensions)) * rng.choice([0, 1, 200], size=(300, 1)))
        low, high = hard_negatives.intervals(rows[:50], *hard_negatives.coded(rows))
        scores = rows[:50] @ rows.T
        assert (low <= scores).all() and (scores <= high).all()


@pytest.mark.parametrize("numbers", [1 << 19, 0])
def test_mined_rows_equal_brute_force(spark, monkeypatch, numbers):
    monkeypatch.setattr(hard_negatives, "NUMBERS", numbers)
    rng = np.random.default_rng(5)
    near = np.repeat(rng.normal(size=(30, 12)), 20, axis=0) + rng.normal(size=(600, 12)) * 0.5
    rows = [(i, [float(np.float32(x)) for x in v], i % 4) for i, v in enumerate(near)]
    rows += [(600 + i, rows[i][1], 0) for i in range(10)] + [(620, [0.0] * 12, 1)]  # ties and a zero vector
    odd = [None, [], [float("nan")] * 12, [None] * 12, [float("inf")] * 12]
    every = [*rows, *rows[:5], *((700 + i, v, 1) for i, v in enumerate(odd)), (710, rows[0][1], None), (None, rows[0][1], 1)]
    frame = spark.createDataFrame([(*r, "clash") for r in every], SCHEMA)
    got = sorted(map(tuple, hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()))
    whole = np.floor(256 * np.array([v for _, v, _ in rows])).astype(int)
    ids, labels = np.array([i for i, _, _ in rows]), np.array([x for _, _, x in rows])
    want = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [p for p in order if labels[p] == labels[a] and p != a][:5]:
            found = [n for n in order if labels[n] != labels[a] and 50 * scores[p] <= 100 * scores[n] <= 95 * scores[p]]
            want += [(ids[a], ids[p], k + 1, ids[n], scores[p], scores[n]) for k, n in enumerate(found[:3])]
    assert len(want) > 300 and got == sorted(want)


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
