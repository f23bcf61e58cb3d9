"""Find the vectors with the largest inner product, by cross-polytope hashing.

Each table turns unit vectors by a fast pseudo-rotation (random signs, then a
Hadamard transform, three times) and files them under the nearest signed axis.
A query reads the buckets whose axes it leans to most, over all tables, until
it has met as many rows as ``probe_share`` of the table, and enough different
ones to fill its ranks. What it met is ranked by the exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillroll.llm.vectors import has_direction, matrix

TILE = 4096
LEANINGS = 1 << 21  # held at once


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; the length is a power of two."""
    size, width = rows.shape[1], 1
    while width < size:
        pairs = rows.reshape(len(rows), -1, 2, width)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        rows, width = rows.reshape(len(rows), size), width * 2
    return rows / np.sqrt(size)


def leanings(vectors: np.ndarray, largest: float | None, is_query: bool, tables: int) -> np.ndarray:
    """How far each unit vector leans to each signed axis of each table: rows, tables, axes.

    Where lengths differ, a last coordinate fills rows up to the ``largest``
    length, so that a larger inner product is a smaller angle.
    """
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    if largest is not None:
        last = np.zeros_like(norms) if is_query else np.sqrt(np.maximum(largest ** 2 - norms ** 2, 0))
        vectors = np.concatenate([vectors, last], axis=1)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    unit = np.zeros((len(vectors), size))
    unit[:, :vectors.shape[1]] = vectors / norms
    signs = np.random.default_rng(size).choice([-1.0, 1.0], size=(tables, 3, size))
    out = np.empty((len(vectors), tables, 2 * size))
    for table in range(tables):
        turned = unit
        for flips in signs[table]:
            turned = hadamard(turned * flips)
        out[:, table, :size], out[:, table, size:] = turned, -turned
    return out


def _parts(batch: pa.RecordBatch, tables: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the leanings of each part fit in memory, however many dimensions there are."""
    widest = max(1, pc.max(batch.column("vector").value_lengths()).as_py() or 1)
    rows = max(1, LEANINGS // (4 * tables * widest))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def _filed(batches: Iterator[pa.RecordBatch], largest: float | None, tables: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _parts(batch, tables):
            axes = leanings(matrix(part.column("vector")), largest, False, tables)
            bucket = axes.argmax(axis=2) + np.arange(tables) * axes.shape[2]
            places = pa.array(np.arange(0, bucket.size + 1, tables, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(places, pa.array(bucket.ravel().astype(np.int32)))],
                names=["id", "vector", "buckets"])


def _probing(batches: Iterator[pa.RecordBatch], largest: float | None, tables: int, held: dict[int, int],
             share: float, least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _parts(batch, tables):
            axes = leanings(matrix(part.column("vector")), largest, True, tables).reshape(part.num_rows, -1)
            sizes = np.zeros(axes.shape[1], np.int64)
            sizes[list(held)] = list(held.values())
            order = np.argsort(-axes, axis=1)
            # A bucket with very many rows counts as one of twice the usual size, or it would end the search.
            counted = np.minimum(sizes, 2 * np.median(sizes[sizes > 0])) if held else sizes
            going_on = np.cumsum(counted[order], axis=1) - counted[order] < share * counted.sum() / tables
            # A table files each row once, so what is met in one table are different rows.
            different = np.zeros(order.shape, np.int64)
            for table in range(tables):
                own = np.where(order // (axes.shape[1] // tables) == table, sizes[order], 0)
                np.maximum(different, np.cumsum(own, axis=1) - own, out=different)
            wanted = (going_on | (different < least)) & (sizes[order] > 0)
            places = pa.array(np.concatenate([[0], np.cumsum(wanted.sum(axis=1))]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.ListArray.from_arrays(places, pa.array(order[wanted].astype(np.int32)))],
                names=["id", "vector", "buckets"])


def _best(group: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best rows of this tile, by the exact product."""
    is_query = group.column("is_query").to_numpy()
    ids, vectors = group.column("id").to_numpy(), matrix(group.column("vector"))
    queries, rows = vectors[is_query], vectors[~is_query]
    query_ids, row_ids = ids[is_query], ids[~is_query]
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for at in range(0, len(queries) if len(rows) else 0, 256):
        own = queries[at:at + 256]
        score = own @ rows.T
        score[query_ids[at:at + 256, None] == row_ids] = -np.inf
        least = np.partition(score, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(own), -np.inf)
        q, r = np.nonzero((score >= (least - 1e-9 * np.abs(score).max(axis=1, where=np.isfinite(score), initial=0))[:, None])
                          & np.isfinite(score))
        exact = (own[q] * rows[r]).sum(axis=1)  # the same for equal vectors, wherever they lie
        order = np.lexsort((row_ids[r], -exact, q))
        q, r, exact = q[order], r[order], exact[order]
        first = np.arange(len(q)) - np.searchsorted(q, q) < k
        out.append((query_ids[at + q[first]], row_ids[r[first]], exact[first]))
    query, row, score = (np.concatenate(x) for x in zip(*out, strict=True))
    return pa.table({"query_id": query, "id": row, "score": score})


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
            tables: int = 8, probe_share: float = 1.0) -> DataFrame:
    """For each query, the ``k`` rows of ``vectors`` with the largest inner product among those met.

    Returns ``query_id``, ``rank`` from 1, the row's id and ``score``, in double
    precision on the vectors given; equal scores go to the smaller id. A row
    never finds its own id. Ids and vectors that are null, and vectors that are
    all zeros or hold a null or non-finite number take no part. All vectors
    have the same length. Each query gets ``k`` rows, or all others where there
    are fewer. Buckets met in several tables count each time towards
    ``probe_share``, so 1.0 reads about six rows in ten; smaller shares are
    faster and find less.
    """
    def ready(frame: DataFrame) -> DataFrame:
        rows = frame.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        return rows.where(F.col("id").isNotNull() & has_direction("vector"))

    rows, asked = ready(vectors), ready(queries)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    short, long = rows.agg(F.min(square), F.max(square)).first()
    largest = None if long is None or short >= long * (1 - 1e-5) else float(np.sqrt(long))
    kind = vectors.schema[vector_col].dataType.simpleString()
    schema = f"id long, vector {kind}, buckets array<int>"
    filed = rows.mapInArrow(partial(_filed, largest=largest, tables=tables), schema)
    # One row for each bucket: twice the dimensions for each table, whatever the input.
    held = {r.bucket: r["count"] for r in filed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
            .collect()}
    blocks = -(-asked.count() // TILE)
    tiles = F.create_map(*(F.lit(x) for b, n in held.items() for x in (b, -(-n // TILE)))) if held else \
        F.create_map().cast("map<int,int>")
    met = asked.mapInArrow(partial(_probing, largest=largest, tables=tables, held=held,
                                   share=probe_share, least=k + 1), schema)  # a query may meet itself
    own = F.xxhash64("id")

    def copies(frame: DataFrame, is_query: bool) -> DataFrame:
        frame = frame.select("id", "vector", F.explode("buckets").alias("bucket")).withColumn("tiles", tiles[F.col("bucket")])
        tile, block = F.pmod(own, F.col("tiles")), F.pmod(own, F.lit(max(blocks, 1)))
        every = F.explode(F.sequence(F.lit(0), (F.col("tiles") if is_query else F.lit(max(blocks, 1))) - 1))
        return frame.withColumn("every", every).select(
            "bucket", (F.col("every") if is_query else tile).cast("long").alias("tile"),
            (block if is_query else F.col("every")).cast("long").alias("block"),
            F.lit(is_query).alias("is_query"), "id", "vector")

    def best(group: pa.Table) -> pa.Table:
        return _best(group, k)

    found = (copies(met, True).union(copies(filed, False)).groupBy("bucket", "tile", "block")
             .applyInArrow(best, "query_id long, id long, score double").distinct())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
