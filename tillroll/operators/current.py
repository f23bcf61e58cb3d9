"""Latest row per key and keyed upserts.

"Current" rows are, per key, the last row in arrival order. This is computed
as one hash-partitioned aggregation with ``max_by`` over the arrival stamp
rather than a window: the aggregation combines map-side, so copies and
corrections of a hot key collapse to one row per task before the shuffle,
and no task ever has to hold or sort a whole key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.feeds import ARRIVAL_ORDER

_VAL = "__latest"


def latest_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
                   order_by: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the values of the key's last row in ``order_by`` order.

    ``columns`` limits the carried value columns (default: all others), which
    keeps the Parquet scan pruned to what the caller needs. NULL values of the
    winning row are kept: a later NULL overwrites an earlier value.
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    columns = [c for c in columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    if not columns:
        return df.select(*keys).distinct()
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias(_VAL)
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"{_VAL}.{c}").alias(c) for c in columns])


def first_and_last_per_key(df: DataFrame, keys: Sequence[str], first_columns: Sequence[str],
                           last_columns: Sequence[str],
                           order_by: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Per key, some columns from the first row and others from the last row."""
    order = F.struct(*[F.col(c) for c in order_by])
    aggs = []
    if first_columns:
        aggs.append(F.min_by(F.struct(*first_columns), order).alias("__first"))
    if last_columns:
        aggs.append(F.max_by(F.struct(*last_columns), order).alias("__last"))
    out = [*keys, *[F.col(f"__first.{c}").alias(c) for c in first_columns],
           *[F.col(f"__last.{c}").alias(c) for c in last_columns]]
    return df.groupBy(*keys).agg(*aggs).select(*out)


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str],
           order_by: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Insert or update ``batch`` into ``stored`` on ``keys``; the later row wins.

    Both inputs carry the ``order_by`` stamp, so the merge is one shuffle by
    key, independent of partitioning, and idempotent: applying a batch that
    is already stored changes nothing. Stored keys absent from the batch stay.
    """
    merged = stored.unionByName(batch.select(*stored.columns))
    values = [c for c in stored.columns if c not in keys]
    return latest_per_key(merged, keys, values, order_by)
