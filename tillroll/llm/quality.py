"""Score the quality of documents by co-training on their text and their metadata.

Two classifiers see different sides of a document: one what its text looks
like, the other where it comes from. In each round, both judge all unlabelled
documents, and label those that they are surest of for the other to learn from. In the end,
both are calibrated on labelled documents that neither has learnt from, and
their log odds are combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillroll.llm.logistic import Logistic, fitted, probability
from tillroll.llm.storage import stored
from tillroll.llm.vectors import matrix
from tillroll.llm.words import gram_codes, slices, word_codes, words_of
from tillroll.operators.joins import join_on_skewed_key

SOURCES, LANGUAGES = 64, 16
ROUNDS = 5


VIEWS = ("text_view", "metadata_view")
Surest = Callable[[list[Logistic]], list[tuple[np.ndarray, np.ndarray]]]


class CoTrained(NamedTuple):
    text: Logistic
    metadata: Logistic
    both: Logistic


def _counted(mask: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mask)])[places])


def text_view(texts: pa.Array) -> np.ndarray:
    """What each text looks like: kinds of characters, lengths of words, and how much repeats."""
    words = words_of(texts)
    size = np.fromiter((len(x.as_buffer()) if x.is_valid else 0 for x in texts.cast(pa.binary())), np.int64, len(texts))
    places = np.concatenate([[0], np.cumsum(size)])
    data, count = words.data, np.diff(words.first)
    upper = (data >= 65) & (data <= 90)
    lower = (data >= 97) & (data <= 122) | (data >= 128)
    digit = (data >= 48) & (data <= 57)
    mark = np.isin(data, np.frombuffer(b".,;:'\"?-()", np.uint8))
    symbol = (data > 32) & ~upper & ~lower & ~digit & ~mark
    lines = data == 10
    text = words.text_of_word()
    capital = upper[words.end - 1] if len(words.end) else np.zeros(0, dtype=bool)
    capital |= upper[words.start + (words.end - words.start) // 2] if len(words.end) else capital
    different = []
    for run in (1, 3):
        codes = gram_codes(word_codes(words), run)
        codes ^= text[:len(codes)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        new = np.zeros(len(text), dtype=bool)
        new[np.unique(codes, return_index=True)[1]] = True
        different.append(_counted(new, words.first) / np.maximum(count, 1))
    per_byte = [_counted(x, places) / np.maximum(size, 1) for x in (upper, lower, digit, mark, symbol, lines)]
    mean = size / np.maximum(count, 1)
    return np.column_stack([*per_byte, *different, np.log1p(count), np.minimum(mean, 40),
                            _counted(capital, words.first) / np.maximum(count, 1), count == 0]).astype(float)


def metadata_view(source: pa.Array, language: pa.Array, characters: pa.Array) -> np.ndarray:
    """Where each document comes from: its source and language, hashed to a few places, and its recorded length."""
    out = np.zeros((len(source), SOURCES + LANGUAGES + 2))
    rows = np.arange(len(source))
    for values, room, at in ((source, SOURCES, 0), (language, LANGUAGES, SOURCES)):
        out[rows, [at + zlib.crc32((x or "").encode()) % room for x in values.to_pylist()]] = 1
    length = np.log1p(np.maximum(characters.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False), 0))
    out[:, -2], out[:, -1] = length, length ** 2
    return out


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sides = (text_view(part.column("text")), metadata_view(*(part.column(c) for c in ("source", "lang", "size"))))
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
                     for x in sides]
            yield pa.RecordBatch.from_arrays([part.column("key"), part.column("quality"), *lists], names=["key", "quality", *VIEWS])


def _sure(batches: Iterator[pa.RecordBatch], models: list[Logistic], known: list[np.ndarray],
          wanted: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """The rows of these batches that each view is surest of, for the other one to learn from.

    Of rows that a view can't tell apart, such as copies, one is enough.
    """
    kept = {(learner, label): np.zeros(0) for learner in (0, 1) for label in (0, 1)}
    keys = {group: np.zeros(0, np.int64) for group in kept}
    for batch in batches:
        own = batch.column("key").to_numpy()
        for learner, label in kept:
            odds = models[1 - learner].log_odds(matrix(batch.column(VIEWS[1 - learner])))
            doubt = probability(odds if label == 0 else -odds)
            new = np.flatnonzero((doubt <= 0.05) & ~np.isin(own, known[learner]))
            every = np.concatenate([keys[learner, label], own[new]])
            place = np.concatenate([kept[learner, label], np.round(odds if label == 0 else -odds, 9)[new]])
            kept[learner, label], first = (x[:wanted[label]] for x in np.unique(place, return_index=True))
            keys[learner, label] = every[first]
    for (learner, label), place in kept.items():
        group = [pa.array(np.full(len(place), x, np.int32)) for x in (learner, label)]
        yield pa.RecordBatch.from_arrays([*group, pa.array(place), pa.array(keys[learner, label])],
                                         names=["learner", "label", "place", "key"])


def co_trained(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, surest: Surest, rounds: int = ROUNDS) -> CoTrained:
    """Fit both views to labelled rows, of which every fourth only calibrates, and to what ``surest`` adds in each round.

    It gets both models, and returns rows and labels for each view to learn from.
    """
    aside = np.arange(len(labels)) % 4 == 3
    own = [(view[~aside], labels[~aside]) for view in views]
    models = [fitted(*side) for side in own]
    for _ in range(rounds):
        own = [tuple(map(np.concatenate, zip(side, new, strict=True))) for side, new in zip(own, surest(models), strict=True)]
        models = [fitted(*side) for side in own]
    odds = np.column_stack([m.log_odds(v[aside]) for m, v in zip(models, views, strict=True)])
    return CoTrained(*models, fitted(odds, labels[aside]))


def _surest_of(views: DataFrame, wanted: tuple[int, int]) -> Surest:
    """Let both models judge all unlabelled rows, and pick for each the rows that the other one is surest of."""
    free = views.where("quality is null").drop("quality")
    known = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
    rank = F.row_number().over(Window.partitionBy("learner", "label").orderBy("place", "key"))

    def surest(models: list[Logistic]) -> list[tuple[np.ndarray, np.ndarray]]:
        sure = free.mapInArrow(partial(_sure, models=models, known=known, wanted=wanted),
                               "learner int, label int, place double, key long")
        one = sure.groupBy("learner", "label", "place").agg(F.min("key").alias("key")).withColumn("rank", rank)
        picked = one.where(F.col("rank") <= F.when(F.col("label") == 0, wanted[0]).otherwise(wanted[1])).toPandas()
        rows = free.join(F.broadcast(free.sparkSession.createDataFrame(
            [(int(k),) for k in picked.key.unique()], "key long")), "key").toPandas().drop_duplicates("key")
        out = []
        for learner, view in enumerate(VIEWS):
            own = picked[picked.learner == learner].merge(rows, on="key").sort_values(["label", "place", "key"])
            known[learner] = np.concatenate([known[learner], own.key.to_numpy(np.int64)])
            out.append((np.stack(own[view]) if len(own) else np.zeros((0, len(models[learner].mean))), own.label.to_numpy(int)))
        return out

    return surest


def _scored(batches: Iterator[pa.RecordBatch], model: CoTrained | None, share: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            if model is None:
                scores = [*[pa.nulls(part.num_rows, pa.float64())] * 2, pa.array(np.full(part.num_rows, share))]
            else:
                odds = [model.text.log_odds(text_view(part.column("text"))),
                        model.metadata.log_odds(metadata_view(*(part.column(c) for c in ("source", "lang", "size"))))]
                scores = [pa.array(probability(x)) for x in (*odds, model.both.log_odds(np.column_stack(odds)))]
            yield pa.RecordBatch.from_arrays([part.column("row"), *scores],
                                             names=["row", "text_score", "metadata_score", "quality_score"])


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, step: int = 1_000) -> DataFrame:
    """Add the chance that each document is of good quality.

    ``docs`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``;
    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown). At
    most ``sample`` labelled documents, drawn by a hash of their ids, are learnt
    from. In each round, all unlabelled documents are judged, and each view
    learns from the ``step`` ones that the other is surest of, in the labels'
    proportion. All documents are scored, over their whole texts. Adds
    ``text_score`` and ``metadata_score``, as each view sees it, and
    ``quality_score``. Nulls count as empty, and equal rows are scored alike.
    Where only one label occurs, or fewer than eight rows have either, every
    document gets the share of good ones, or 1 without any label, and neither
    view has a score.
    """
    ours = ("text_score", "metadata_score", "quality_score")
    sides = (F.col("text"), F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
             F.col("n_chars").cast("double").alias("size"))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    views = docs.select(F.xxhash64("doc_id").alias("key"), F.lit(None).cast("int").alias("quality"), *sides).mapInArrow(
        _views, "key long, quality int, text_view array<double>, metadata_view array<double>").drop("quality")
    views = stored(join_on_skewed_key(views, known.select(F.xxhash64("doc_id").alias("key"), "quality"), "key", "left"),
                   "document-views")
    labelled = views.where("quality is not null")
    # Every task sends its first rows to the driver. With the last key found first, these are the sample and no more.
    last = labelled.select("key").orderBy("key").limit(sample).agg(F.max("key")).first()[0]
    learnt = labelled.where(F.col("key") <= F.lit(last)).orderBy("key", *VIEWS).limit(sample).toPandas()
    marks = learnt.quality.to_numpy(int)
    good, bad = int((marks == 1).sum()), int((marks == 0).sum())
    share = good / (good + bad) if good + bad else 1.0
    model = None
    if min(good, bad) >= 8:
        wanted = (int(np.ceil(step * (1 - share))), int(np.ceil(step * share)))
        model = co_trained(tuple(np.stack(learnt[c]) for c in VIEWS), marks, _surest_of(views, wanted))
    others = [c for c in docs.columns if c not in ours]
    rows = docs.select(F.struct(*others).alias("row"), *sides)
    scored = rows.mapInArrow(partial(_scored, model=model, share=float(share)),
                             f"row {rows.schema['row'].dataType.simpleString()}, {', '.join(f'{c} double' for c in ours)}")
    return scored.select(*(F.col("row").getField(c).alias(c) for c in others), *ours)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of every document, and say which ones to keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = score_quality(docs.select("doc_id", "text", "lang", "source", "n_chars"),
                           spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.select("doc_id", "text_score", "metadata_score", "quality_score",
                         (F.col("quality_score") >= 0.5).alias("kept"))
