"""Pairs of products in orders made up for these tests, against plain counting."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from tillroll.plans.baskets import top_pairs


@pytest.mark.parametrize("names,orders,huge", [(300, 400, 300), (8, 60, 8), (3, 2, 0)])
def test_top_pairs_equal_plain_counts(spark, names, orders, huge):
    rng = random.Random(names)
    # Some names are far more common than others, and one order holds nearly all of them.
    baskets = [{f"p{int(names * rng.random() ** 3)}" for _ in range(rng.randint(1, 6))} for _ in range(orders)]
    baskets.append({f"p{i}" for i in range(huge)})
    rows = [(i, name) for i, basket in enumerate(baskets) for name in basket]
    counts = Counter(pair for basket in baskets for pair in itertools.combinations(sorted(basket), 2))
    want = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:20]
    got = top_pairs(spark.createDataFrame(rows, "order_number long, product_name string")).orderBy("rank").collect()
    assert [((r.product_a, r.product_b), r.orders) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
