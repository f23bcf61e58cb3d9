"""Joins of large tables on keys of which some hold very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPREAD = "__spread"


def join_on_skewed_key(rows: DataFrame, dimension: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join so that adaptive execution can split the rows of a hot key.

    Spark splits a partition only where both sides are shuffled for the join.
    A dimension that was just aggregated by its key would be taken as it lies;
    a hash of the key as a second key makes Spark shuffle it. Small dimensions
    are still broadcast.
    """
    spread = F.xxhash64(key)
    return (rows.withColumn(_SPREAD, spread).join(dimension.withColumn(_SPREAD, spread), [key, _SPREAD], how)
            .drop(_SPREAD))
