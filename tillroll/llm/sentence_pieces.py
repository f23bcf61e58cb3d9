"""Encode texts into SentencePiece ids, and decode them again.

The vocabulary's scores say in which order neighbouring symbols merge. A text
starts as single characters; an agenda holds each pair of neighbours that
forms a piece, the highest score first and the leftmost of equals, until no
pair is left. What is no piece then is spelt in bytes.

A merge never crosses a place that no piece spans, so texts are cut there and
each part is worked out once. Every Arrow batch is also encoded by the
sentencepiece library, and each text tells whether both agree.
"""

from __future__ import annotations

import heapq
import itertools
import os
import re
import struct
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.words import slices

GAP = "▁"
MOST_PARTS = 1 << 20
LONGEST, AT_ONCE = 64, 4096


def default_model() -> str:
    """The 32k model of merged pieces in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def merged(text: str, cost: dict[str, float]) -> list[str]:
    """Merge neighbouring symbols that form a piece, the cheapest piece first, until no pair forms one."""
    symbols, count = [*text], len(text)
    before, after = [*range(-1, count)], [*range(1, count + 1)]
    agenda = [(price, at, at + 1, 2) for at in range(count - 1) if (price := cost.get(text[at:at + 2])) is not None]
    heapq.heapify(agenda)
    while agenda:
        _, left, right, size = heapq.heappop(agenda)
        # A symbol that has merged since has another length, or none.
        if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != size:
            continue
        symbols[left] += symbols[right]
        symbols[right] = ""
        after[left] = after[right]
        before[after[left]] = left
        for a, b in ((before[left], left), (left, after[left])):
            if a >= 0 and b < count:
                piece = symbols[a] + symbols[b]
                if (price := cost.get(piece)) is not None:
                    heapq.heappush(agenda, (price, a, b, len(piece)))
    return [s for s in symbols if s]


class PairTable:
    """What each pair of neighbouring pieces merges into, and at what cost, for many short parts at once."""

    def __init__(self, ids: dict[str, int], cost: dict[str, float]) -> None:
        self.none = max(ids.values()) + 1
        found = sorted((ids[piece[:at]] * (self.none + 1) + ids[piece[at:]], i, cost[piece]) for piece, i in ids.items()
                       for at in range(1, len(piece)) if piece[:at] in ids and piece[at:] in ids)
        keys, whole, price = zip(*found, (np.iinfo(np.int64).max, self.none, np.inf), strict=True)
        self._keys, self._whole, self._price = np.array(keys, np.int64), np.array(whole, np.int64), np.array(price)
        self._single = np.full(sys.maxunicode + 1, self.none, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self._single[ord(piece)] = i

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * (self.none + 1) + right
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, at, len(self._keys) - 1)

    def merge(self, parts: list[str]) -> Iterator[tuple[str, bytes]]:
        """The ids of each part all of whose characters are pieces.

        A row of the agenda holds the cost of each pair of one part. In each
        step every part merges its cheapest pair, the leftmost of equals.
        """
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        places = np.arange(sizes.max() + 2)
        inside = (places > 0) & (places <= sizes[:, None])
        symbols = np.full(inside.shape, self.none)
        symbols[inside] = self._single[np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)]
        known = (symbols < self.none).sum(axis=1) == sizes
        before, after = (np.tile(places + step, (len(parts), 1)) for step in (-1, 1))
        agenda = np.full(inside.shape, np.inf)
        agenda[:, :-1] = self._price[self._find(symbols[:, :-1], symbols[:, 1:])]
        rows = np.arange(len(parts))
        while len(rows):
            left = agenda[rows].argmin(axis=1)
            more = agenda[rows, left] < np.inf
            rows, left = rows[more], left[more]
            right = after[rows, left]
            symbols[rows, left] = self._whole[self._find(symbols[rows, left], symbols[rows, right])]
            symbols[rows, right], agenda[rows, right] = self.none, np.inf
            following, previous = after[rows, right], before[rows, left]
            after[rows, left], before[rows, following] = following, left
            agenda[rows, left] = self._price[self._find(symbols[rows, left], symbols[rows, following])]
            agenda[rows, previous] = self._price[self._find(symbols[rows, previous], symbols[rows, left])]
        left = symbols < self.none
        ends = 4 * np.cumsum(left.sum(axis=1))
        ids = symbols[left].astype("<i4").tobytes()
        for part, whole, start, end in zip(parts, known.tolist(), [0, *ends.tolist()], ends.tolist(), strict=False):
            if whole:
                yield part, ids[start:end]


class PieceEncoder(dict):
    """Maps parts of texts to their ids, as 32-bit numbers end to end. Parts met before are remembered."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        size = range(model.get_piece_size())
        spelt = {model.id_to_piece(i): i for i in size if model.is_byte(i)}
        if len(spelt) != 256 or any(model.is_unused(i) for i in size):
            raise ValueError("the vocabulary must have a piece for each byte, and no unused ones")
        ids = {model.id_to_piece(i): i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self._ids = {piece: struct.pack("<i", i) for piece, i in ids.items()}
        self._bytes = [struct.pack("<i", spelt[f"<0x{value:02X}>"]) for value in range(256)]
        self._cost = {piece: -model.get_score(i) for piece, i in ids.items()}
        self._pairs = PairTable(ids, self._cost)
        self._normalized = model.normalize
        self._neighbours = {piece[at:at + 2] for piece in self._ids for at in range(len(piece) - 1)}
        joining = set().union(*self._neighbours)
        if any(GAP in piece.lstrip(GAP) for piece in self._ids):
            self._parts = re.compile(r"(?s).+")
        else:
            letters = "".join(map(re.escape, sorted(joining - {GAP})))
            self._parts = re.compile(f"(?s){GAP}*[{letters}]+|{GAP}+|.")

    def __missing__(self, part: str) -> bytes:
        cuts = [0, *(at for at in range(1, len(part)) if part[at - 1:at + 1] not in self._neighbours), len(part)]
        if len(cuts) > 2:
            out = b"".join([self[part[a:b]] for a, b in itertools.pairwise(cuts)])
        else:
            known = self._ids.get
            out = b"".join([known(piece) or b"".join([self._bytes[b] for b in piece.encode()])
                            for piece in merged(part, self._cost)])
        if len(part) <= LONGEST:
            if len(self) >= MOST_PARTS:
                self.clear()
            self[part] = out
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Parts not met before are worked out together."""
        cut = [self._parts.findall(text) for text in self._normalized(texts)]
        if len(self) >= MOST_PARTS:
            self.clear()
        new = sorted((part for part in set().union(*cut) - self.keys() if 1 < len(part) <= LONGEST), key=len)
        for start in range(0, len(new), AT_ONCE):
            self.update(self._pairs.merge(new[start:start + AT_ONCE]))
        return [np.frombuffer(b"".join(map(self.__getitem__, parts)), np.int32) for parts in cut]


_ENCODERS: dict[str, tuple[SentencePieceProcessor, PieceEncoder]] = {}


def _loaded(model: bytes) -> tuple[SentencePieceProcessor, PieceEncoder]:
    """One encoder for all batches and tasks of a worker process, as long as the model stays the same."""
    if model not in _ENCODERS:
        library = SentencePieceProcessor(model_proto=model)
        _ENCODERS.clear()
        _ENCODERS[model] = library, PieceEncoder(library)
    return _ENCODERS[model]


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    library, encoder = _loaded(model)
    for batch in batches:
        for part in slices(batch, "text"):
            texts = [text or "" for text in part.column("text").to_pylist()]
            ids = encoder.encode(texts)
            lists = [x.tolist() for x in ids]
            agrees = [own == other for own, other in zip(lists, library.encode(texts, num_threads=1), strict=True)]
            places = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate(ids))),
                 pa.array(library.decode(lists), pa.string()), pa.array(agrees)],
                names=["id", "ids", "decoded", "agrees"])


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts with the SentencePiece model file at ``model``, and decode them.

    Returns a row per row of ``docs``: the id, ``ids``, ``decoded`` (the text
    that the ids stand for) and ``agrees`` (whether the sentencepiece library
    finds the same ids). A null text counts as empty; each of several equal rows
    is encoded. The model must be of the merging type and spell unknown
    characters in bytes.
    """
    with open(model, "rb") as file:
        content = file.read()
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(partial(_encoded, model=content), f"id {kind}, ids array<int>, decoded string, agrees boolean")
            .withColumnRenamed("id", id_col))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many pieces every document has, with digests of its ids and of what they decode to."""
    pieces = encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_model())
    return pieces.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")
