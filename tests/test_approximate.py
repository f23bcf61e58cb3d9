"""Approximate queries against their exact counterparts on the sf0.01 tables."""

from __future__ import annotations

from tillroll.plans import reports


def test_large_input_top_cities_meet_the_bounds(spark, sf001):
    exact = reports.top_cities(spark, sf001, 10).collect()
    approx = reports.top_cities_for_large_inputs(spark, sf001).collect()
    assert [(r.city, float(r.total_sales)) for r in exact] == [(r.city, r.total_sales) for r in approx]
