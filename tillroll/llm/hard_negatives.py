"""Mine hard negatives: rows of other labels that are nearly as close to an anchor as its positives are.

Every vector is rotated and stored as one bit per dimension, with its alignment:
how far it leans to the unit vector that its bits stand for. An anchor's inner
product with that unit vector follows from counts of common bits. Only the rest
of the vector, at a right angle to it, stays unknown, and by Cauchy and Schwarz
that rest adds no more than the product of both lengths. So each pair has an
interval that holds its score for certain. Pairs whose interval misses the
wanted range go, and the others are scored exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tillroll.llm.storage import stored

PLANES = 8
NUMBERS = 1 << 19  # in the vectors of a tile
PAIRS = 1 << 16    # scored at once


def _rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits in 64-bit words."""
    data = np.packbits(bits, axis=-1)
    out = np.zeros((*data.shape[:-1], -(-data.shape[-1] // 8) * 8), np.uint8)
    out[..., :data.shape[-1]] = data
    return out.view(np.uint64)


def coded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's bits, its alignment with the unit vector of these bits, and the length of the rest."""
    turned = vectors @ _rotation(vectors.shape[1])
    alignment = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
    return packed(turned > 0), alignment, np.sqrt(np.maximum((turned ** 2).sum(axis=1) - alignment ** 2, 0))


def intervals(anchors: np.ndarray, codes: np.ndarray, alignment: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest inner product that each anchor (row) can have with each coded vector (column)."""
    dimensions = anchors.shape[1]
    turned = anchors @ _rotation(dimensions)
    # Anchors are rounded to PLANES binary digits; a plane holds one digit of all dimensions.
    low = turned.min(axis=1, keepdims=True)
    unit = np.maximum(np.ptp(turned, axis=1, keepdims=True), 1e-300) / ((1 << PLANES) - 1)
    digits = np.rint((turned - low) / unit).astype(np.int64)
    rounded = low + unit * digits
    common = np.zeros((len(anchors), len(codes)))
    for plane in range(PLANES):
        bits = packed(digits >> plane & 1)
        common += np.bitwise_count(bits[:, None] & codes).sum(axis=2, dtype=np.int64) << plane
    positive = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    leaning = (2 * (low * positive + unit * common) - rounded.sum(axis=1, keepdims=True)) / np.sqrt(dimensions)
    error = np.linalg.norm(turned - rounded, axis=1, keepdims=True)
    squares = (turned ** 2).sum(axis=1, keepdims=True)
    beside = np.sqrt(np.maximum(squares - np.maximum(np.abs(leaning) - error, 0) ** 2, 0))
    width = alignment * error + rest * beside
    width += 1e-9 * (np.sqrt(squares) * (alignment + rest) + 1)  # what floating point may have lost
    return alignment * leaning - width, alignment * leaning + width


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = batch.column("vector").value_lengths().to_numpy()
        for dimensions in np.unique(size):
            part = batch.filter(pa.array(size == dimensions))
            bits, alignment, rest = coded(whole_numbers(part.column("vector")).astype(float))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([row.tobytes() for row in bits], pa.binary()), pa.array(alignment), pa.array(rest)],
                names=[*part.schema.names, "code", "alignment", "rest"])


def whole_numbers(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _scores(anchors: np.ndarray, rows: np.ndarray, a: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Exact inner products of pairs of rows of whole numbers."""
    parts = [np.einsum("ij,ij->i", anchors[a[at:at + PAIRS]], rows[r[at:at + PAIRS]]) for at in range(0, len(a), PAIRS)]
    return np.concatenate([np.zeros(0, np.int64), *parts])


def _first(keys: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` places of each key with the highest scores, the smallest id first among equals."""
    order = np.lexsort((ids, -scores, keys))
    own = keys[order]
    return order[np.arange(len(own)) - np.searchsorted(own, own) < count]


def _compared(group: pa.Table, positives: int, negatives: int, low: int, high: int) -> pa.Table:
    """In one pair of tiles: each anchor's first positives or, where these are given, the first negatives of each."""
    is_anchor = group.column("is_anchor").to_numpy()
    vectors, ids = whole_numbers(group.column("vector")), group.column("id").to_numpy()
    labels = group.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
    others = np.flatnonzero(~is_anchor)
    codes = np.frombuffer(b"".join(group.column("code").filter(pa.array(~is_anchor)).to_pylist()), np.uint64)
    codes = codes.reshape(len(others), -1)
    alignment, rest = (group.column(c).to_numpy()[others] for c in ("alignment", "rest"))
    given = group.column("positives").combine_chunks()
    edges = np.concatenate([[0], np.cumsum(given.value_lengths().fill_null(0).to_numpy())])
    partner, bar = (given.flatten().field(c).to_numpy() for c in ("id", "score"))
    found = [np.zeros((5, 0), np.int64)]
    for at in range(0, int(is_anchor.sum()) if len(others) else 0, 64):
        own = np.flatnonzero(is_anchor)[at:at + 64]
        least, most = intervals(vectors[own].astype(float), codes, alignment, rest)
        same = labels[own, None] == labels[others]
        if positives:
            fits = same & (ids[own, None] != ids[others])
            # As many rows as are wanted are known to reach the bar, so nothing below it can be among the first.
            if len(others) > positives:
                sure = np.partition(np.where(fits, least, -np.inf), -positives, axis=1)[:, -positives]
                fits &= most >= sure[:, None]
            a, r = np.nonzero(fits)
            scores = _scores(vectors, vectors, own[a], others[r])
            keep = _first(a, scores, ids[others[r]], positives)
            a, r, scores = own[a[keep]], others[r[keep]], scores[keep]
            found.append(np.stack([ids[a], ids[r], scores, ids[r], scores]))
            continue
        bars = bar[edges[own[0]]:edges[own[-1] + 1]]
        holder = np.repeat(np.arange(len(own)), np.diff(edges)[own])
        floor, ceiling = np.full(len(own), np.inf), np.full(len(own), -np.inf)
        np.minimum.at(floor, holder, low / 100 * bars)
        np.maximum.at(ceiling, holder, high / 100 * bars)
        a, r = np.nonzero(~same & (most >= floor[:, None]) & (least <= ceiling[:, None]))
        scores = _scores(vectors, vectors, own[a], others[r])
        partners = partner[edges[own[0]]:edges[own[-1] + 1]]
        begin, end = np.searchsorted(a, holder), np.searchsorted(a, holder, "right")
        for k in range(len(bars)):
            part = slice(begin[k], end[k])
            fits = np.flatnonzero((low * bars[k] <= 100 * scores[part]) & (100 * scores[part] <= high * bars[k])) + begin[k]
            keep = fits[_first(np.zeros(len(fits), np.int64), scores[fits], ids[others[r[fits]]], negatives)]
            full = np.ones(len(keep), np.int64)
            found.append(np.stack([ids[own[holder[k]]] * full, partners[k] * full, bars[k] * full,
                                   ids[others[r[keep]]], scores[keep]]))
    columns = np.concatenate(found, axis=1)
    return pa.table(dict(zip(["anchor", "positive", "bar", "id", "score"], columns, strict=True)))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels between two shares of its score.

    Vectors count as floor(``scale`` x) in each component, and scores are their
    whole inner products, which must fit 64 bits. ``is_anchor`` picks anchors by
    the columns of ``vectors``. An anchor's positives are the ``positives`` rows
    of its label with the highest scores. For each, the ``negatives`` best rows of other
    labels are returned that have ``low`` to ``high`` hundredths of its score,
    as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Smaller ids win ties. Rows
    without an id or label and vectors that are null, empty or hold a null or
    non-finite number take no part; vectors of different lengths don't meet. Of
    rows with the same id, one counts.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & usable)
    one = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*")
    numbers = F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    kept = stored(one.withColumn("vector", numbers).mapInArrow(
        _with_codes, "id long, label string, vector array<long>, asks boolean, code binary, alignment double, rest double"),
        "coded-vectors")
    count, asking, widest = kept.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    tile = max(256, NUMBERS // (widest or 1))
    tiles, blocks = max(1, -(-count // tile)), max(1, -(-asking // tile))
    no_positives = F.lit(None).cast("array<struct<id:bigint,score:bigint>>")

    def found(anchors: DataFrame, positives: int) -> DataFrame:
        """Deal rows into tiles and anchors into blocks, and compare each tile with each block in a task of its own."""
        def copies(frame: DataFrame, asks: bool) -> DataFrame:
            own = F.pmod(F.xxhash64("id"), F.lit(blocks if asks else tiles))
            every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit((tiles if asks else blocks) - 1).cast("long")))
            return frame.withColumn("own", own).withColumn("every", every).select(
                F.col("every" if asks else "own").alias("tile"), F.col("own" if asks else "every").alias("block"),
                F.size("vector").alias("size"), F.lit(asks).alias("is_anchor"), "id", "label", "vector",
                "code", "alignment", "rest", "positives")

        def compared(group: pa.Table) -> pa.Table:
            return _compared(group, positives, negatives, low, high)

        both = copies(anchors, True).union(copies(kept.withColumn("positives", no_positives), False))
        return both.groupBy("tile", "block", "size").applyInArrow(
            compared, "anchor long, positive long, bar long, id long, score long")

    best = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    asks = kept.where("asks")
    chosen = (found(asks.withColumn("positives", no_positives), positives).withColumn("rank", best)
              .where(F.col("rank") <= positives).groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    given = stored(asks.join(chosen, asks.id == chosen.anchor).drop("anchor"), "anchors")
    best = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id"))
    return found(given, 0).withColumn("rank", best).where(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), F.col("bar").alias("positive_score"), F.col("score").alias("negative_score"))
