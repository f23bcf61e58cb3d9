"""Pack documents into training sequences that all hold the same mixture of sources.

Each source is a queue of tokens. In every sequence, each source is due its
share of all tokens. What a source is owed beyond whole tokens is its deficit,
which the next sequence makes good. Serving queues one by one would tie every
sequence to the one before it, so the same schedule is stated in closed form:
by time t (0 to 1) a source of T tokens has sent floor(t T + its phase), and a
sequence ends when all sources together have sent its size. Any task can thus
cut any document by itself: deficits carry across sequences and partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillroll.llm.storage import stored
from tillroll.llm.tokens import byte_encoding, default_vocabulary, token_ids
from tillroll.llm.words import slices

PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
HALVINGS = 52


def _queued(batches: Iterator[pa.RecordBatch], vocabulary: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode whole texts; ``before`` counts the tokens of the same source earlier in this partition."""
    encoding = byte_encoding(vocabulary)
    width = np.uint16 if max(encoding.n_vocab, end_id) < 1 << 16 else np.uint32
    sent: dict[str | None, int] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            ids, length, before = [], [], []
            for text, source in zip(part.column("text").to_pylist(), part.column("source").to_pylist(), strict=True):
                tokens = [*token_ids(encoding, text), end_id]
                ids.append(np.array(tokens, width).tobytes())
                length.append(len(tokens))
                before.append(sent.get(source, 0))
                sent[source] = before[-1] + len(tokens)
            place = pa.array(np.full(part.num_rows, TaskContext.get().partitionId()))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("source"), place, pa.array(before, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=["id", "source", "part", "before", "length", "ids"])


def sent_before(sequence: np.ndarray, totals: np.ndarray, size: int) -> np.ndarray:
    """How many tokens each source (column) has sent before each sequence (row) begins."""
    phase = np.arange(1, len(totals) + 1) / (len(totals) + 1)
    due = np.minimum(sequence * size, totals.sum())

    def sent(time: np.ndarray) -> np.ndarray:
        return np.floor(time[:, None] * totals + phase).astype(np.int64)

    low, step = np.zeros(len(sequence)), 1.0
    for _ in range(HALVINGS):  # to the last moment at which no more than what is due was sent
        step /= 2
        low = np.where(sent(low + step).sum(axis=1) <= due, low + step, low)
    out = sent(low)
    # Tokens sent at the very next moment fill up the sequence, in the order of sources.
    more = sent(low + step) - out
    earlier = np.cumsum(more, axis=1) - more
    return out + np.clip((due - out.sum(axis=1))[:, None] - earlier, 0, more)


def _pieces(batches: Iterator[pa.RecordBatch], totals: np.ndarray, size: int, wide: bool) -> Iterator[pa.RecordBatch]:
    everything = int(totals.sum())
    slack = len(totals) // size + 2
    for batch in batches:
        for part in slices(batch, "ids"):
            rank, at, length = (part.column(c).to_numpy() for c in ("rank", "at", "length"))
            found = []
            for source in np.unique(rank):
                row = np.flatnonzero(rank == source)
                begin, end = at[row], at[row] + length[row]
                # The sequences around each document, found from its place in its queue.
                near = [np.floor(x / totals[source] * everything / size).astype(np.int64) for x in (begin, end)]
                first = np.maximum(near[0] - slack, 0)
                count = near[1] + slack + 1 - first
                around = np.unique(np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum()))
                sent = sent_before(np.append(around, around + 1), totals, size)
                here, later = sent[:len(around)], sent[len(around):]
                low = np.searchsorted(here[:, source], begin, "right") - 1
                high = np.searchsorted(here[:, source], end, "left")
                pick = np.repeat(low - np.cumsum(high - low) + high - low, high - low) + np.arange((high - low).sum())
                doc = np.repeat(np.arange(len(row)), high - low)
                start = np.maximum(here[pick, source], begin[doc])
                stop = np.minimum(later[pick, source], end[doc])
                offset = (later - here)[:, :source].sum(axis=1)[pick] + start - here[pick, source]
                some = stop > start
                found.append(np.stack([row[doc], start - begin[doc], stop - start, around[pick], offset])[:, some])
            row, start, count, sequence, offset = np.concatenate(found, axis=1)
            values = part.column("ids").to_pylist()
            values = [np.frombuffer(x, np.uint32 if wide else np.uint16).astype("<u4") for x in values]
            ids = [values[r][a:a + n].tobytes() for r, a, n in zip(
                row.tolist(), start.tolist(), count.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), pa.array(start), pa.array(count), pa.array(length[row]),
                 pa.array(sequence), pa.array(offset), pa.array(ids, pa.binary())],
                names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", size: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents into sequences of ``size`` tokens, each with the sources' shares of all tokens.

    Every document is encoded whole and closed with ``end_id``; a null text
    counts as empty. Returns a row per piece: the document's id, ``start`` (its
    tokens before the piece), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` (the piece's place there) and ``ids`` (little-endian unsigned
    32-bit). Only the last sequence can be short. Rows without a source form a
    source of their own, and each of several equal rows is packed. A vector of
    one number per source must fit in memory.
    """
    encoding = byte_encoding(vocabulary)
    queued = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                F.col(text_col).alias("text"))
                    .mapInArrow(partial(_queued, vocabulary=vocabulary, end_id=end_id),
                                f"id {docs.schema[id_col].dataType.simpleString()}, source string, part long, "
                                "before long, length long, ids binary"),
                    "token-queues", compression="zstd")
    held = queued.groupBy("part", "source").agg(F.sum("length").alias("length"))
    totals = [(r.source, r.length) for r in held.groupBy("source").agg(F.sum("length").alias("length"))
              .orderBy("source").collect()]
    ranks = docs.sparkSession.createDataFrame(
        [(source, rank) for rank, (source, _) in enumerate(totals)], "source string, rank int")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Written, so that Spark knows its size and moves it rather than the tokens, where it is small.
    begin = stored(held.withColumn("sent", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
                   .join(ranks, held.source.eqNullSafe(ranks.source))
                   .select("part", held.source, "sent", "rank"), "queue-starts")
    placed = (queued.join(begin, (queued.part == begin.part) & queued.source.eqNullSafe(begin.source))
              .select("id", "rank", (F.col("before") + F.col("sent")).alias("at"), queued.length, "ids"))
    pieces = placed.mapInArrow(
        partial(_pieces, totals=np.array([n for _, n in totals], np.int64), size=size,
                wide=max(encoding.n_vocab, end_id) >= 1 << 16),
        f"id {docs.schema[id_col].dataType.simpleString()}, {PIECES}")
    return pieces.withColumnRenamed("id", id_col)


def packed_document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(docs, default_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
