"""Link embeddings with a high cosine by comparing tiles of vectors of the same label.

Equal vectors are first brought down to one. The others are stored in tiles, each
once, and every task reads the tiles that it compares from there. So the number
of comparisons grows with the square of a label's vectors, but what is shuffled
and stored grows with the vectors only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.storage import stored
from tillroll.llm.tiles import linked
from tillroll.llm.vectors import has_direction, matrix

#: Products of unit vectors in 32 bits are at most this far from the exact ones.
ROUNDING = 1e-4


def _tiles(batches: Iterator[pa.RecordBatch], tile: int) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by label and size, with up to ``tile`` neighbours of one label and size in a row."""
    for batch in batches:
        changes = [pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
                   for column in (batch.column("label"), batch.column("size"))]
        runs = np.concatenate([[0], np.nonzero(changes[0] | changes[1])[0] + 1, [len(batch)]])
        begins = np.concatenate([np.arange(a, b, tile) for a, b in zip(runs[:-1], runs[1:], strict=True)])
        places = pa.array(np.append(begins, len(batch)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(places, batch.column(c)) for c in ("id", "members", "vector")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(begins)) for c in ("label", "size")), *lists],
                                         names=["label", "size", "ids", "members", "vectors"])


def vector_tiles(vectors: DataFrame, tile: int) -> DataFrame:
    """Store each different vector of a label once, with its smallest id and its number of copies (``members``)."""
    different = vectors.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("members"))
    kind = different.schema["label"].dataType.simpleString()
    tiles = different.withColumn("size", F.size("vector")).sortWithinPartitions("label", "size").mapInArrow(
        partial(_tiles, tile=tile),
        f"label {kind}, size int, ids array<long>, members array<long>, vectors array<array<float>>")
    return stored(tiles.withColumn("tile", F.monotonically_increasing_id()), "vector-tiles")


def tiles_to_compare(tiles: DataFrame) -> DataFrame:
    """Each pair of tiles of the same label and size once, as ``a`` and ``b``, without a shuffle of their vectors."""
    a, b = (tiles.select(F.struct("*").alias(side)) for side in "ab")
    alike = (F.col("a.label") == F.col("b.label")) & (F.col("a.size") == F.col("b.size"))
    return a.join(b.hint("shuffle_replicate_nl"), alike & (F.col("a.tile") <= F.col("b.tile"))).select("a", "b")


def _compared(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Of each linked vector: the vectors it is linked to in a pair of tiles, and one that stands for its group."""
    for batch in batches:
        for i in range(len(batch)):
            sides = [dict(zip(tile.type.names, tile.flatten(), strict=True))
                     for tile in (batch.column(side).slice(i, 1) for side in "ab")]
            alone = sides[0]["tile"] == sides[1]["tile"]
            sides = sides[:1] if alone else sides
            ids, members = (np.concatenate([side[c].flatten().to_numpy() for side in sides]) for c in ("ids", "members"))
            vectors = np.concatenate([matrix(side["vectors"].flatten()) for side in sides])
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            units = (vectors / norms[:, None]).astype(np.float32)
            lefts = len(sides[0]["ids"].flatten())
            first = 0 if alone else lefts
            links, roots = np.zeros(len(ids), np.int64), np.arange(len(ids))
            for at in range(0, lefts, 64):
                near = units[at:min(at + 64, lefts)] @ units[first:].T
                a, b = np.nonzero(near >= cosine - ROUNDING)
                sure = near[a, b] >= cosine + ROUNDING
                a, b = a + at, b + first
                x, y = a[~sure], b[~sure]
                sure[~sure] = (vectors[x] * vectors[y]).sum(axis=1) / (norms[x] * norms[y]) >= cosine
                sure &= a < b
                a, b = a[sure], b[sure]
                np.add.at(links, a, members[b])
                np.add.at(links, b, members[a])
                roots = linked(roots, a, b)
            found = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[found], links[found], ids[roots[found]])],
                                             names=["id", "links", "root"])


def link_near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                      label_col: str = "label", cosine: float = 0.93, tile: int = 2048) -> DataFrame:
    """Link all vectors of the same label whose cosine is ``cosine`` or more.

    Returns a row per row of ``vectors``: the id, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id that links reach) and
    ``kept`` (whether that is its own). Equal vectors are compared once and
    counted each. Rows without an id or label and vectors that are null, all
    zeros or hold a null or non-finite number link with nothing. Vectors of
    different lengths don't link.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<float>").alias("vector"))
    takes_part = F.col("id").isNotNull() & F.col("label").isNotNull() & has_direction("vector")
    links = stored(tiles_to_compare(vector_tiles(rows.where(takes_part), tile)).mapInArrow(
        partial(_compared, cosine=cosine), "id long, links long, root long"), "vector-links")
    labels = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    # 128 bits stand for a vector from here on, so that copies find their group without another shuffle of all vectors.
    same = ["label", "hash", "other_hash"]
    hashed = rows.select("id", "label", takes_part.alias("joins"), F.xxhash64("vector").alias("hash"),
                         F.xxhash64(F.lit(1), "vector").alias("other_hash"))
    groups = hashed.where("joins").groupBy(same).agg(F.min("id").alias("least"), F.count("*").alias("members"))
    links = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = (groups.join(links, groups.least == links.id, "left").join(labels, groups.least == labels.node, "left")
              .select(*same, (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "least").alias("component"), F.lit(True).alias("joins")))
    out = hashed.join(groups, ["joins", *same], "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link embeddings of the same label with a cosine of 0.93 or more, and keep one of each group."""
    return link_near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
