"""Find stretches of words that repeat themselves over and over, by grammar compression.

A run is a stretch of words with smallest period q that neither neighbouring
word extends. Texts are compressed first: the most frequent pairs of
neighbouring symbols become symbols of their own (Re-Pair), until no pair is
left twice. Every run then crosses the middle of the smallest symbol that holds
it, so each different symbol is searched once, around its middle only. What is
found there is translated to all places that the symbol derives, and of runs
with the same period only the widest ones stay.

Words that can't lie in a run, because too few words around them soon come
again, are left out from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillroll.llm.words import Words, joined, slices, words_of

RUN = "struct<start:bigint,length:bigint,period:bigint>"


class Symbols(NamedTuple):
    """Where symbols made of two others begin, where their second half does, and where they end."""

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def word_numbers(words: Words) -> np.ndarray:
    """Numbers that are equal where words are."""
    inside = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(inside, words.start, 1)
    np.add.at(inside, words.end, -1)
    data = words.data[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    places = np.concatenate([[0], np.cumsum(words.end - words.start)]).astype(np.int64)
    plain = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
    return plain.dictionary_encode().indices.to_numpy().astype(np.int64)


def until_next(values: np.ndarray) -> np.ndarray:
    """How far it is from each place to the next one with the same value; beyond the end where there is none."""
    gap = np.full(len(values), 2 * len(values) + 1)
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    gap[order[:-1][same]] = np.diff(order)[same]
    return gap


def repetitive(numbers: np.ndarray, text: np.ndarray, exponent: int) -> np.ndarray:
    """Which words may lie in a run: but for the last period, each word of a run comes again within the period."""
    gap = until_next(numbers + text * (numbers.max(initial=0) + 1))
    edges = np.zeros(len(numbers) + 1, np.int64)
    longest, most = np.bincount(text).max(initial=0), 1
    while (most // 2 + 1) * exponent <= longest:  # periods above most / 2, up to most
        ends = np.flatnonzero(np.diff(np.concatenate([[0], gap <= most, [0]])))
        begin, end = ends[::2], ends[1::2]
        wide = end - begin >= (exponent - 1) * (most // 2 + 1)
        np.add.at(edges, begin[wide], 1)
        np.add.at(edges, np.minimum(end[wide] + most, len(numbers)), -1)
        most *= 2
    return np.cumsum(edges)[:-1] > 0


def compressed(symbols: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Give pairs of neighbours that occur twice or more a symbol of their own, frequent ones first.

    Pairs that overlap no more frequent one are replaced at once. Returns all
    places of all new symbols, and where the symbols left in the end begin.
    """
    at, found, fresh = np.arange(len(symbols) + 1), [np.zeros((4, 0), np.int64)], int(symbols.max(initial=0)) + 1
    while True:
        pairs, code, times = np.unique(symbols[:-1] << 31 | symbols[1:], return_inverse=True, return_counts=True)
        if times.max(initial=0) < 2:
            return Symbols(*np.concatenate(found, axis=1)), at[:-1]
        # Equally frequent pairs come in a scattered order, so that many can be replaced at once.
        rank = np.zeros(len(pairs), np.int64)
        rank[np.lexsort((pairs * 0x9E3779B97F4A7C1 & 0xFFFFFFFFFFFF, times))] = np.arange(len(pairs))
        rank = np.where(times[code] > 1, rank[code], -1)
        # A symbol that stands many times in a row gives a chain of equal pairs, of which every other one is taken.
        head = np.flatnonzero(np.diff(rank, prepend=-2))
        value = np.concatenate([[-1], rank[head], [-1]])
        top = (value[1:-1] > value[:-2]) & (value[1:-1] > value[2:])
        chain = np.repeat(np.arange(len(head)), np.diff(head, append=len(rank)))
        take = np.flatnonzero(top[chain] & ((np.arange(len(rank)) - head[chain]) % 2 == 0))
        found.append(np.stack([fresh + code[take], at[take], at[take + 1], at[take + 2]]))
        symbols[take] = fresh + code[take]
        fresh += len(pairs)
        left = np.ones(len(at), dtype=bool)
        left[take + 1] = False
        at, symbols = at[left], symbols[left[:-1]]


def crossing(numbers: np.ndarray, symbols: Symbols, exponent: int, least: int) -> tuple[np.ndarray, ...]:
    """The runs across the middle of each symbol, as far as they lie in it: symbol, start, end, period.

    For periods above half a width and up to it, grams of that width within a
    run come again after exactly one period, and one of a few grams around the
    middle lies in the run.
    """
    found = [np.zeros((4, 0), np.int64)]
    longest, width, grams = int((symbols.end - symbols.start).max(initial=0)), 1, numbers
    while (width // 2 + 1) * exponent <= longest:
        gap = until_next(grams)
        head = np.flatnonzero(np.diff(gap, prepend=-1))
        tail = np.append(head[1:], len(gap)) - 1
        stretch = np.repeat(np.arange(len(head)), tail - head + 1)
        wide = np.flatnonzero(symbols.end - symbols.start >= (width // 2 + 1) * exponent)
        step = (exponent - 1) * (width // 2 + 1) - width
        for back in range(0, 2 * width + step, step):
            place = symbols.middle[wide] - back
            fits = (place >= symbols.start[wide]) & (place < len(gap))
            own, place = wide[fits], place[fits]
            period = gap[place]
            fits = (period > width // 2) & (period <= width)
            own, place, period = own[fits], place[fits], period[fits]
            start = np.maximum(head[stretch[place]], symbols.start[own])
            end = np.minimum(tail[stretch[place]] + period + width, symbols.end[own])
            fits = (end - start >= np.maximum(least, exponent * period)) & (start < symbols.middle[own])
            found.append(np.stack([own, start, end, period])[:, fits])
        if len(grams) <= 2 * width:
            break
        grams = np.unique(grams[:-width] * (int(grams.max()) + 1) + grams[width:], return_inverse=True)[1]
        width *= 2
    return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


def runs_of(numbers: np.ndarray, text: np.ndarray, exponent: int = 4, least: int = 6) -> tuple[np.ndarray, ...]:
    """First word, word after the last one, and period of each run, by start and period; none crosses into another text."""
    kept = np.flatnonzero(repetitive(numbers, text, exponent))
    if not len(kept):
        return (np.zeros(0, np.int64),) * 3
    # Stretches of words stand apart, each between two symbols that occur nowhere else.
    new = (np.diff(kept, prepend=-2) != 1) | (np.diff(text[kept], prepend=-1) != 0)
    place = np.arange(len(kept)) + np.cumsum(new)
    own = np.arange(place[-1] + 2) + int(numbers.max()) + 1
    own[place] = numbers[kept]
    own = np.unique(own, return_inverse=True)[1]
    borders = np.setdiff1d(np.arange(len(own)), place)
    symbols, top = compressed(own.copy())
    # What is left uncompressed forms one last symbol for each stretch, with many middles.
    middle = np.setdiff1d(top, np.concatenate([borders, borders + 1]))
    stretch = np.searchsorted(borders, middle)
    last = int(symbols.rule.max(initial=0)) + 1 + np.arange(len(middle))
    symbols = Symbols(*map(np.concatenate, zip(
        symbols, (last, borders[stretch - 1] + 1, middle, borders[stretch]), strict=True)))
    order = np.argsort(symbols.rule, kind="stable")
    first = np.flatnonzero(np.diff(symbols.rule[order], prepend=-1))
    times = np.diff(first, append=len(order))
    each = Symbols(*(x[order[first]] for x in symbols))
    rule, start, end, period = crossing(own, each, exponent, least)
    # From the place that was searched to all others of the same symbol.
    again = np.repeat(np.arange(len(rule)), times[rule])
    step = np.arange(len(again)) - np.searchsorted(again, again)
    shift = symbols.start[order[first[rule[again]] + step]] - each.start[rule[again]]
    start, end, period = start[again] + shift, end[again] + shift, period[again]
    # What an edge of a symbol has cut lies in the whole run, which another symbol holds.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * len(own))
    widest = np.concatenate([[True], (end + period * len(own))[1:] > reach[:-1]])[:len(end)]
    start, end, period = start[widest], end[widest], period[widest]
    word = np.zeros(len(own), np.int64)
    word[place] = kept
    start, end = word[start], word[end - 1] + 1
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _searched(batches: Iterator[pa.RecordBatch], exponent: int, least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part.column("text"))
            text = words.text_of_word()
            start, end, period = runs_of(word_numbers(words), text, exponent, least)
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, end, -1)
            runs = pa.StructArray.from_arrays(
                [pa.array(start - words.first[text[start]]), pa.array(end - start), pa.array(period)],
                names=["start", "length", "period"])
            places = pa.array(np.searchsorted(start, words.first).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(np.diff(words.first)), pa.ListArray.from_arrays(places, runs),
                 joined(words, np.cumsum(edges)[:-1] == 0)],
                names=["id", "n_words", "runs", "collapsed_text"])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", exponent: int = 4,
              least: int = 6) -> DataFrame:
    """Find all runs of ``least`` words or more that repeat their period ``exponent`` times or more (three at least).

    Returns a row per row of ``docs``: the id, ``n_words``, ``runs`` (first word
    from 0, length and period, by start and period) and ``collapsed_text``: the
    words, joined by one space, of which each run keeps only its first period. A
    null or empty text has no runs; equal rows are searched each.
    """
    if exponent < 3:
        raise ValueError("exponent must be 3 or more")
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(partial(_searched, exponent=exponent, least=least),
                        f"id {kind}, n_words long, runs array<{RUN}>, collapsed_text string")
            .withColumnRenamed("id", id_col))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its most often repeated run, and digests of all runs and of the text without repetitions."""
    # Runs come by start and period, so the first of equals stays.
    best = F.aggregate("runs", F.lit(None).cast(RUN), lambda best, run: F.when(
        best.isNull() | (run.length * best.period > best.length * run.period), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period))
    found = find_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
