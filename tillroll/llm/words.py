"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE, _GRAM_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


class Words(NamedTuple):
    data: np.ndarray   # bytes of all texts, end to end
    start: np.ndarray  # first byte of each word
    end: np.ndarray    # byte after each word
    first: np.ndarray  # each text's first word, and the number of words at the end

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def raw_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, end to end, and where each text begins and the last one ends."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[places[0]:places[-1]], places - places[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes of text, but whole rows."""
    _, places = raw_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        stop = max(row + 1, int(np.searchsorted(places, places[row] + limit, "right")) - 1)
        yield batch.slice(row, stop - row)
        row = stop


def words_of(texts: pa.Array, is_gap: np.ndarray = _IS_SPACE) -> Words:
    """Find the words of each text; ``is_gap`` says which of the 256 bytes lie between words."""
    data, places = raw_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~is_gap[data]
    # A text's edge ends a word, as white space does.
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    filled = np.diff(places) > 0
    opens[places[:-1][filled]] |= inside[1:-1][places[:-1][filled]]
    closes[places[1:][filled] - 1] |= inside[1:-1][places[1:][filled] - 1]
    start = np.flatnonzero(opens)
    return Words(data, start, np.flatnonzero(closes) + 1, np.searchsorted(start, places))


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, out=powers)


def _mixed(code: np.ndarray) -> np.ndarray:
    code = (code ^ (code >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    code = (code ^ (code >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return code ^ (code >> np.uint64(31))


def _spans(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A 64-bit code of values[start:end] for each span, equal wherever the values are."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, _powers(base, len(values)), out=total[1:])
    np.cumsum(total[1:], out=total[1:])
    return _mixed((total[end] - total[start]) * _powers(pow(base, -1, 1 << 64), len(values))[start])


def word_codes(words: Words) -> np.ndarray:
    """A 64-bit code of each word, the same in every process."""
    return _spans(words.data.astype(np.uint64) + np.uint64(1), words.start, words.end, _BASE)


def gram_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit code of the ``size`` words from each word on, as far as these are there."""
    start = np.arange(max(0, len(codes) - size + 1))
    return _spans(codes, start, start + size, _GRAM_BASE)


def joined(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    start, length = words.start[kept], (words.end - words.start)[kept] + 1
    stop = np.cumsum(length)
    out = np.full(int(stop[-1]) if len(stop) else 0, 32, np.uint8)
    source = np.arange(len(out)) + np.repeat(start - (stop - length), length)
    is_gap = np.zeros(len(out), dtype=bool)
    is_gap[stop - 1] = True
    out[~is_gap] = words.data[source[~is_gap]]
    # The gap after a text's last word is dropped.
    counts = np.concatenate([[0], np.cumsum(kept)])[words.first]
    edge = np.concatenate([[0], stop])[counts]
    last = edge[1:][np.diff(edge) > 0] - 1
    here = np.ones(len(out), dtype=bool)
    here[last] = False
    places = edge - np.concatenate([[0], np.cumsum(np.diff(edge) > 0)])
    buffers = [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(out[here])]
    return pa.Array.from_buffers(pa.large_string(), len(places) - 1, buffers).cast(pa.string())
