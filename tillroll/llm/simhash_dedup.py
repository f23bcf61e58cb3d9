"""Group documents whose SimHash fingerprints differ in few bits.

All fingerprints are compared exactly, in tiles, with exclusive-or and bit
counts. Two fingerprints differ in at least as many bits as the number of
their set bits does, and so does each quarter of them. Tiles are boxes of
such quarter counts, and two boxes that are further apart than the radius are
never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.storage import stored
from tillroll.llm.tiles import linked, tile_pairs, unpacked
from tillroll.llm.words import joined, raw_bytes, slices, words_of
from tillroll.operators.joins import join_on_skewed_key

SEED = 42
QUARTERS = [0xFFFF << shift for shift in (0, 16, 32, 48)]
MOST_BOXES = 1024


def _set_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text (from first[i] on), the bits that are set in over half of its hashes."""
    out = np.zeros(len(first) - 1, np.uint64)
    filled = np.flatnonzero(np.diff(first))
    if not len(filled):
        return out
    count = np.diff(first)[filled]
    for bit in range(64):
        ones = np.concatenate([[0], np.cumsum((hashes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        over = 2 * (ones[first[1:]] - ones[first[:-1]])[filled] > count
        out[filled] |= over.astype(np.uint64) << np.uint64(bit)
    return out


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    digest = xxhash.xxh64_intdigest
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part.column("text"))
            words = words._replace(data=lower[words.data])
            plain, places = raw_bytes(joined(words, np.ones(len(words.start), dtype=bool)))
            data, size = plain.tobytes(), words.end - words.start
            count = np.diff(words.first)
            # Words follow each other after one space, except at a text's start.
            start = np.cumsum(size + 1) - size - 1
            start += np.repeat(places[:-1] - start[np.minimum(words.first[:-1], max(0, len(start) - 1))], count) \
                if len(start) else 0
            end = start + size
            shingles = np.where(count, np.maximum(count - shingle + 1, 1), 0)
            first = np.concatenate([[0], np.cumsum(shingles)])
            left = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], shingles)
            right = np.minimum(left + shingle - 1, np.repeat(words.first[1:] - 1, shingles))
            hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(
                start[left].tolist(), end[right].tolist(), strict=True)), np.uint64, len(left))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(_set_bits(hashes, first).view(np.int64))], names=["id", "bits"])


def boxes(counts: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Deal points of ``counts`` into boxes of about ``size`` rows; returns each point's box."""
    size = max(size, -(-int(rows.sum()) // (MOST_BOXES // 2)))
    box, todo, found = np.zeros(len(counts), np.int64), [np.arange(len(counts))], 0
    while todo:
        part = todo.pop()
        spread = np.ptp(counts[part], axis=0)
        if rows[part].sum() <= size or not spread.any():
            box[part], found = found, found + 1
            continue
        values = counts[part][:, spread.argmax()]
        order = np.argsort(values, kind="stable")
        middle = values[order][np.searchsorted(np.cumsum(rows[part][order]), rows[part].sum() / 2)]
        low = values < middle if (values < middle).any() else values <= middle
        todo += [part[low], part[~low]]
    return box


def near_boxes(counts: np.ndarray, box: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs of boxes that hold points whose counts differ by ``radius`` at most in total, each box with itself too."""
    number = int(box.max()) + 1
    low, high = np.full((number, counts.shape[1]), 99), np.full((number, counts.shape[1]), -1)
    np.minimum.at(low, box, counts)
    np.maximum.at(high, box, counts)
    out = []
    for a in range(number):
        gap = np.maximum(np.maximum(low[a:] - high[a], low[a] - high[a:]), 0).sum(axis=1)
        out += [(a, a + int(b)) for b in np.flatnonzero(gap <= radius)]
    return out


def _compared(group: pa.Table, radius: int) -> pa.Table:
    """Link fingerprints within the radius; of all links, a forest with the same groups is enough."""
    rows, left, right = unpacked(group)
    bits = rows["id"].to_numpy()
    roots, values = np.arange(len(bits)), bits.view(np.uint64)
    for at in range(0, len(left), 64):
        near = np.bitwise_count(values[left[at:at + 64], None] ^ values[right]) <= radius
        if near.any():
            a, b = np.nonzero(near)
            roots = linked(roots, left[at + a], right[b])
    child = np.flatnonzero(roots != np.arange(len(bits)))
    return pa.table({"a": bits[child], "b": bits[roots[child]]})


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                          radius: int = 4, tile: int = 1 << 14) -> DataFrame:
    """Fingerprint whole texts and group those that links of ``radius`` differing bits or fewer connect.

    A to Z count as lower case. Features are runs of ``shingle`` words, repeats
    included; a shorter text is one feature, and a text without words or a null
    text has fingerprint zero. Returns a row per row of ``docs``: the id,
    ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    id of the group. ``tile`` bounds the fingerprints that a task compares with
    as many others.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(partial(_fingerprints, shingle=shingle),
                                f"id {docs.schema[id_col].dataType.simpleString()}, bits long"), "fingerprints")
    different = prints.groupBy("bits").agg(F.min("id").alias("least"))
    quarters = [F.bit_count(F.col("bits").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m))) for m in QUARTERS]
    # At most 17 to the power of 4 rows, whatever the input.
    held = different.groupBy(F.array(*quarters).alias("counts")).count().collect()
    counts, rows = np.array([r[0] for r in held]).reshape(-1, 4), np.array([r[1] for r in held], np.int64)
    box = boxes(counts, rows, tile) if len(held) else rows
    spark = docs.sparkSession
    cells = spark.createDataFrame([(r[0], int(b)) for r, b in zip(held, box, strict=True)], "counts array<int>, cell long")
    sizes = spark.createDataFrame(
        [(i, int(n)) for i, n in enumerate(np.bincount(box, rows).astype(int))] if len(held) else [], "cell long, n long")
    near = spark.createDataFrame(near_boxes(counts, box, radius) if len(held) else [], "a long, b long")
    placed = (different.select(F.col("bits").alias("id"), F.array(*quarters).alias("counts"))
              .join(F.broadcast(cells), "counts").select("id", "cell"))

    def compared(group: pa.Table) -> pa.Table:
        return _compared(group, radius)

    links = tile_pairs(placed, near, sizes, tile).groupBy("tile_pair").applyInArrow(compared, "a long, b long")
    labels = connected_components(links)
    groups = different.join(labels, different.bits == labels.node, "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component"))
    named = join_on_skewed_key(groups, groups.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    named = stored(named.select("bits", "component_id"), "groups")
    return prints.join(named, "bits").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and name the group of near copies it belongs to."""
    return group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
