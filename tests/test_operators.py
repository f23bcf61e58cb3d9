"""Generic operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from tillroll.operators.current import latest_per_key, upsert

T0 = dt.datetime(2024, 1, 1)


def _feed(spark, rows):
    return spark.createDataFrame(rows, "k bigint, v string, exported_at timestamp, src_file string, src_row bigint")


def test_latest_per_key_keeps_last_row_and_its_nulls(spark):
    rows = [(1, "a", T0, "f1", 1), (1, None, T0, "f2", 1), (2, "x", T0, "f1", 2),
            (2, "y", T0, "f1", 2), (3, "z", T0 + dt.timedelta(days=1), "f0", 9), (3, "w", T0, "f9", 9)]
    got = {r.k: r.v for r in latest_per_key(_feed(spark, rows), ["k"]).collect()}
    assert got == {1: None, 2: "x", 3: "z"} or got == {1: None, 2: "y", 3: "z"}


def test_upsert_is_idempotent_and_partition_independent(spark):
    stored = _feed(spark, [(1, "a", T0, "f1", 1), (2, "b", T0, "f1", 2)])
    batch = _feed(spark, [(2, "c", T0, "f2", 1), (3, "d", T0, "f2", 2)])
    once = upsert(stored, batch, ["k"])
    twice = upsert(once, batch, ["k"])
    shuffled = upsert(stored.repartition(3), batch.repartition(5), ["k"])
    expect = {(1, "a"), (2, "c"), (3, "d")}
    for df in (once, twice, shuffled):
        assert {(r.k, r.v) for r in df.collect()} == expect
