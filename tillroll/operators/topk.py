"""Ranked top-k and ordering helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def measure_then_label(measure: str, label: str | Sequence[str]) -> list[Column]:
    """Measure descending (NULL last), then label(s) ascending (NULL first).

    Text compares in binary (UTF-8 byte) order, Spark's default collation.
    """
    labels = [label] if isinstance(label, str) else list(label)
    return [F.desc_nulls_last(measure), *[F.asc_nulls_first(c) for c in labels]]


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a per-task top-k (TakeOrderedAndProject),
    so no global sort happens; the rank window then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def ranked_top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                         rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; the rank filter lets Spark insert a
    partial group limit before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
