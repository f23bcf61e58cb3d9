"""Constraint checks: primary keys, references and ordered validation rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_on_skewed_key
from tillroll.sources.feeds import COPY_IDENTITY


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule (in order) whose condition is true, else NULL.

    A NULL condition counts as passing.
    """
    expr = None
    for name, cond in reversed(list(rules)):
        hit = F.coalesce(cond, F.lit(False))
        expr = F.when(hit, F.lit(name)) if expr is None else F.when(hit, F.lit(name)).otherwise(expr)
    return expr


def key_text(keys: Sequence[str]) -> Column:
    """Key parts as text joined by '|', NULL parts written as empty."""
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def primary_key_violations(df: DataFrame, table_name: str, keys: Sequence[str],
                           identity: Sequence[str] = COPY_IDENTITY) -> DataFrame:
    """Per key value: 'duplicate' when carried by two or more distinct rows,
    'null_key' when a key part is NULL. Exact copies (same ``identity``) count
    once; they are collapsed map-side before the per-key count."""
    keys = list(keys)
    rows = df.select(*keys, *identity).distinct()
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    null_part = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    base = per_key.select(F.lit(table_name).alias("table_name"), key_text(keys).alias("key_value"),
                          "n", null_part.alias("_null"))
    dup = base.where(F.col("n") >= 2).select("table_name", "key_value", "n", F.lit("duplicate").alias("violation"))
    nul = base.where("_null").select("table_name", "key_value", "n", F.lit("null_key").alias("violation"))
    return dup.unionByName(nul)


def foreign_key_violations(child: DataFrame, child_id: Sequence[str],
                           references: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Child rows whose non-NULL reference is missing from its parent.

    ``references`` holds (violation name, child column, parent, parent key).
    Parents are reduced to their distinct keys; a NULL reference passes.
    Skewed child keys are split by adaptive skew-join handling.
    """
    parts = []
    for name, col, parent, parent_key in references:
        keys = parent.select(F.col(parent_key).alias(col)).distinct()
        missing = join_on_skewed_key(child.where(F.col(col).isNotNull()), keys, col, "left_anti")
        parts.append(missing.select(*child_id, F.lit(name).alias("violation"),
                                    F.col(col).alias("missing_key")))
    return reduce(lambda a, b: a.unionByName(b), parts)
