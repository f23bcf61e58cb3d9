"""Remove long passages that an earlier document already holds.

A passage counts when it has ``span`` words or more. Repeats are the deep
inner nodes of suffix trees. No machine could hold the tree of all suffixes,
so it is cut by prefix:

1. Every window of ``span`` words picks one suffix that begins in it, the one
   whose first ``prefix`` words have the smallest code. Equal windows pick the
   same suffix, so only about one suffix in fifteen is dealt out.
2. Suffixes whose prefix lies in one document alone can't be repeats and go.
3. The rest are dealt out by prefix. A prefix with many suffixes is lengthened
   to the whole window, which spreads its group over many.
4. Each task takes as many whole groups as fit its memory, builds their
   suffix trees from the top down, and marks windows below a node of depth
   ``span`` that a smaller id reaches too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.words import Words, gram_codes, joined, slices, word_codes, words_of

ANCHORS = "prefix long, id long, text_key long, start int, run int"
SUFFIXES = "prefix long, id long, text_key long, start int, stop int, passage binary"
REPEATS = "id long, text_key long, start int, stop int"
TREE_WORDS = 1_000_000


def _picked(words: Words, codes: np.ndarray, span: int, prefix: int) -> tuple[np.ndarray, ...]:
    """Of each picked suffix: the code of its prefix, its first window and the number of windows that picked it."""
    count = len(codes) - span + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = gram_codes(codes, prefix)
    text = words.text_of_word()
    within = np.flatnonzero(text[:count] == text[span - 1:])
    choices = np.lib.stride_tricks.sliding_window_view(grams, span - prefix + 1)
    suffix = (choices.argmin(axis=1) + np.arange(count))[within]
    new = np.flatnonzero(np.diff(suffix, prepend=-1))
    return grams[suffix[new]], within[new], np.diff(new, append=len(suffix))


def _anchors(batches: Iterator[pa.RecordBatch], span: int, prefix: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part.column("text"))
            codes, window, run = _picked(words, word_codes(words), span, prefix)
            row = words.text_of_word()[window] if len(window) else window
            yield pa.RecordBatch.from_arrays([
                pa.array(codes.view(np.int64)), part.column("id").take(pa.array(row)),
                part.column("text_key").take(pa.array(row)),
                pa.array((window - words.first[row]).astype(np.int32)), pa.array(run.astype(np.int32)),
            ], names=["prefix", "id", "text_key", "start", "run"])


def _suffixes(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[pa.RecordBatch]:
    """The passage around each suffix that other documents may share.

    For a lengthened prefix each window goes by itself. Of equal windows in the
    same slice, only the one with the smallest id needs to travel: the others
    are known repeats, and go on without a passage.
    """
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part.column("text"))
            picks = part.column("picks")
            row = np.repeat(np.arange(part.num_rows), picks.value_lengths().to_numpy())
            start, run, prefix, is_long = (picks.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(4))
            ids = part.column("id").to_numpy()[row]
            again = np.repeat(np.arange(len(row)), np.where(is_long, run, 1))
            step = np.arange(len(again)) - np.searchsorted(again, again)
            row, ids, start, prefix, is_long = row[again], ids[again], start[again] + step, prefix[again], is_long[again]
            length = span + np.where(is_long, 1, run[again]) - 1
            first = words.first[row] + start
            known = np.zeros(len(row), dtype=bool)
            if is_long.any():
                long = np.flatnonzero(is_long)
                window = gram_codes(word_codes(words), span)[first[long]].view(np.int64)
                prefix = prefix.copy()
                prefix[long] = window
                order = np.lexsort((ids[long], window))
                head = np.flatnonzero(np.diff(window[order], prepend=window[order[0]] - 1))
                least = np.repeat(ids[long][order[head]], np.diff(head, append=len(order)))
                known[long[order]] = ids[long][order] > least
            # Known repeats that follow each other go on as one, and so do equal windows of one repeated word.
            order = np.lexsort((start, row, ~known, ~is_long))
            here, last = order[1:], order[:-1]
            chain = np.zeros(len(order), dtype=bool)
            chain[1:] = ((start[here] == start[last] + 1) & (row[here] == row[last]) & is_long[here] & is_long[last]
                         & (known[here] == known[last]) & (known[here] | (prefix[here] == prefix[last])))
            head = np.flatnonzero(~chain)
            tail = np.append(head[1:], len(order)) - 1 if len(order) else head
            stop = (start + length)[order[tail]]
            row, ids, start, prefix, known, first = (x[order[head]] for x in (row, ids, start, prefix, known, first))
            length = stop - start
            data = words.data.tobytes()
            passages = [None if k else data[a:b] for k, a, b in zip(
                known, words.start[first].tolist(), words.end[first + length - 1].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.where(known, ids, prefix)), pa.array(ids), part.column("text_key").take(pa.array(row)),
                pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)), pa.array(passages, pa.binary()),
            ], names=["prefix", "id", "text_key", "start", "stop", "passage"])


def deep_nodes(codes: np.ndarray, span: int) -> np.ndarray:
    """The node at depth ``span`` that each suffix passes, for suffixes that are as long.

    The tree grows from the top: nodes of depth d joined with those d words
    further on give the nodes of twice the depth.
    """
    node, depth = np.unique(codes, return_inverse=True)[1], 1
    while depth < span:
        step = min(depth, span - depth)
        below = np.zeros_like(node)
        below[:len(node) - step] = node[step:]
        node = np.unique(node * (len(node) + 1) + below, return_inverse=True)[1]
        depth += step
    return node


def _tree_repeats(group: pa.Table, span: int) -> pa.RecordBatch:
    words = words_of(group.column("passage"))
    ids = group.column("id").to_numpy()
    row = words.text_of_word()
    count = max(0, len(row) - span + 1)
    starts = np.flatnonzero(row[:count] == row[span - 1:]) if count else np.zeros(0, np.int64)
    node = deep_nodes(word_codes(words), span)[starts]
    least = np.full(len(row) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, node, ids[row[starts]])
    found = starts[ids[row[starts]] > least[node]]
    # Neighbouring windows form one maximal repeat.
    head = np.flatnonzero((np.diff(found, prepend=-9) != 1) | (np.diff(row[found], prepend=-1) != 0))
    tail = np.append(head[1:], len(found)) - 1 if len(found) else head
    at = row[found[head]]
    offset = group.column("start").to_numpy()[at] - words.first[at]
    known = np.flatnonzero(group.column("passage").combine_chunks().is_null().to_numpy(zero_copy_only=False))
    at, begin, end = (np.concatenate(x) for x in (
        (at, known), (found[head] + offset, group.column("start").to_numpy()[known]),
        (found[tail] + offset + span, group.column("stop").to_numpy()[known])))
    return pa.RecordBatch.from_arrays([
        pa.array(ids[at]), pa.array(group.column("text_key").to_numpy()[at]),
        pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)),
    ], names=["id", "text_key", "start", "stop"])


def _trees(batches: Iterator[pa.RecordBatch], span: int, size: int) -> Iterator[pa.RecordBatch]:
    """Build the trees of whole prefix groups, as many at once as ``size`` words hold."""
    held: list[pa.RecordBatch] = []
    room = 0
    for batch in batches:
        for part in slices(batch, "passage"):
            held.append(part)
            room += part.column("passage").nbytes // 6
            if room >= size:
                table = pa.Table.from_batches(held)
                prefix = table.column("prefix").to_numpy()
                cut = int(np.searchsorted(prefix, prefix[-1]))  # the last group may go on
                if cut:
                    yield _tree_repeats(table.slice(0, cut), span)
                    held = table.slice(cut).to_batches()
                    room = sum(x.column("passage").slice(0).nbytes for x in held) // 6
    if held:
        yield _tree_repeats(pa.Table.from_batches(held), span)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part.column("text"))
            repeats = part.column("repeats")
            row = np.repeat(np.arange(part.num_rows), repeats.value_lengths().fill_null(0).to_numpy())
            start, stop = (repeats.flatten().field(i).to_numpy() for i in range(2))
            edges = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(edges, words.first[row] + start, 1)
            np.add.at(edges, words.first[row] + stop, -1)
            kept = np.cumsum(edges)[:-1] == 0
            total = np.diff(words.first)
            left = np.diff(np.concatenate([[0], np.cumsum(kept)])[words.first])
            yield pa.RecordBatch.from_arrays([
                part.column("rest"), part.column("text"), pa.array(total), pa.array(total - left), joined(words, kept),
            ], names=["rest", "text", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = 50,
                             prefix: int = 20, lengthen_above: int = 2_000) -> DataFrame:
    """Remove each word that lies in a window of ``span`` words which a document with a smaller id holds too.

    Returns the columns of ``docs`` and ``n_words``, ``n_removed`` and
    ``kept_text`` (the words left, joined by one space); these replace columns
    of the same names. Windows are judged on the input, not on what is left.
    A null or short text loses nothing. Rows with the same id don't clean each
    other. A null id counts as larger than all others. ``prefix`` and
    ``lengthen_above`` (suffixes of one prefix) steer the work, not the result.
    """
    ours = ("n_words", "n_removed", "kept_text")
    others = [c for c in docs.columns if c != text_col and c not in ours]
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
        F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"),
        F.struct(*others).alias("rest"))
    anchors = texts.select("id", "text_key", "text").mapInArrow(
        partial(_anchors, span=span, prefix=prefix), ANCHORS)
    shared = (anchors.groupBy("prefix").agg(F.min("id").alias("least"), F.max("id").alias("most"),
                                            F.count("*").alias("suffixes"))
              .where("least < most")
              .select("prefix", (F.col("prefix") > 0).alias("half"), (F.col("suffixes") > lengthen_above).alias("is_long")))
    # The second key makes Spark shuffle the counts too; only then can it split a prefix with very many suffixes.
    picks = (anchors.withColumn("half", F.col("prefix") > 0).join(shared, ["prefix", "half"]).groupBy("id", "text_key")
             .agg(F.collect_set(F.struct("start", "run", "prefix", "is_long")).alias("picks")))
    # Both joins with texts read the same columns, so that Spark shuffles these only once.
    suffixes = (texts.join(picks, ["id", "text_key"]).select("id", "text_key", "text", "rest", "picks")
                .mapInArrow(partial(_suffixes, span=span), SUFFIXES))
    repeats = (suffixes.repartition("prefix").sortWithinPartitions("prefix")
               .mapInArrow(partial(_trees, span=span, size=TREE_WORDS), REPEATS)
               .groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("repeats")))
    rest = texts.schema["rest"].dataType.simpleString()
    cut = (texts.join(repeats, ["id", "text_key"], "left").select("rest", "text", "repeats")
           .mapInArrow(_cut, f"rest {rest}, text string, n_words long, n_removed long, kept_text string"))
    return cut.select(*(F.col("text").alias(c) if c == text_col else F.col("rest").getField(c).alias(c)
                        for c in docs.columns if c not in ours), *ours)


def repeated_passage_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 words or more that earlier documents hold are gone."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
