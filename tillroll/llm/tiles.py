"""Compare rows of neighbouring cells tile by tile, whatever a cell's size.

A cell's rows are dealt into tiles of bounded size, and each pair of tiles from
neighbouring cells becomes a group of its own. A cell that holds a third of
all rows thus turns into many tasks of the usual size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def tile_pairs(rows: DataFrame, near: DataFrame, sizes: DataFrame, tile: int) -> DataFrame:
    """Copy each tile to every pair of tiles that it belongs to.

    ``rows`` has columns ``cell`` and ``id``; ``near`` lists each pair of cells
    to compare once as ``a`` and ``b``, pairs of a cell with itself included;
    ``sizes`` has ``cell`` and ``n``, its rows. Returns ``tile_pair``,
    ``is_left`` and ``rows``, a whole tile as a list. A tile that is paired
    with itself comes once, as the left one.
    """
    counts = sizes.select("cell", F.ceil(F.col("n") / tile).cast("long").alias("tiles"))
    tiles = (rows.join(counts, "cell").withColumn("own", F.pmod(F.xxhash64("id"), "tiles")).groupBy("cell", "own")
             .agg(F.collect_list(F.struct(*(c for c in rows.columns if c != "cell"))).alias("rows")))
    both = near.join(counts.toDF("a", "tiles_a"), "a").join(counts.toDF("b", "tiles_b"), "b")
    sides = F.explode(F.array(
        F.struct(F.col("a").alias("cell"), F.lit(True).alias("is_left"), F.col("tiles_b").alias("others")),
        F.struct(F.col("b").alias("cell"), F.lit(False).alias("is_left"), F.col("tiles_a").alias("others"))))
    partners = both.select("a", "b", sides.alias("side")).select("a", "b", "side.*")
    own, other = F.col("own"), F.col("other")
    return (tiles.join(partners, "cell")
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)))
            .withColumn("left", F.when(F.col("is_left"), own).otherwise(other))
            .withColumn("right", F.when(F.col("is_left"), other).otherwise(own))
            .where("a != b or left < right or (left = right and is_left)")
            .select(F.struct("a", "b", "left", "right").alias("tile_pair"), "is_left", "rows"))


def unpacked(group: pa.Table) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
    """The columns of a pair of tiles, and which rows to compare with which. Either tile may have no rows."""
    group = group.take(pa.array(np.argsort(~group.column("is_left").to_numpy(), kind="stable")))
    pair = group.column("tile_pair")[0].as_py()
    tiles = group.column("rows").combine_chunks()
    rows = tiles.flatten()
    names = [field.name for field in rows.type]
    lefts = tiles.value_lengths()[0].as_py() if group.column("is_left")[0].as_py() else 0
    alone = (pair["a"], pair["left"]) == (pair["b"], pair["right"])
    return dict(zip(names, rows.flatten(), strict=True)), np.arange(lefts), np.arange(0 if alone else lefts, len(rows))


def linked(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge groups along the links a-b. Each item's root is its group's smallest item."""
    while True:
        left, right = roots[a], roots[b]
        apart = left != right
        if not apart.any():
            return roots
        np.minimum.at(roots, np.maximum(left, right)[apart], np.minimum(left, right)[apart])
        while (higher := roots[roots]).tobytes() != roots.tobytes():
            roots = higher
        a, b = a[apart], b[apart]
