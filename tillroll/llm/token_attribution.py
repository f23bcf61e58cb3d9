"""Count the tokens of each part of a document while encoding the document only once.

Encoding the parts one by one would cut tokens at their borders, and give
counts that don't add up to the document's. Here the whole text is encoded,
the tokens' spans are joined with the parts' spans, and a token that crosses a
border goes to one part by an explicit rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm.tokens import byte_encoding, default_vocabulary, token_ids
from tillroll.llm.words import raw_bytes, slices

COUNTS = "section int, start long, bytes long, tokens long, crossing long"
RULES = ("first", "last", "most")


def attributed(ends: np.ndarray, borders: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """The section of each token, and whether the token crosses a border.

    Tokens follow each other and end at ``ends``. Section i reaches from
    borders[i] to borders[i + 1].
    """
    starts = np.concatenate([[0], ends]).astype(np.int64)[:-1]
    first = np.searchsorted(borders, starts, "right") - 1
    last = np.searchsorted(borders, ends, "left") - 1
    if rule == "first":
        owner = first
    elif rule == "last":
        owner = last
    else:  # the section with most of the token's bytes, the earliest of equals
        owner = first.copy()
        for token in np.flatnonzero(first < last):
            edges = np.clip(borders[first[token]:last[token] + 2], starts[token], ends[token])
            owner[token] += np.diff(edges).argmax()
    return owner, first < last


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: str, rule: str) -> Iterator[pa.RecordBatch]:
    encoding = byte_encoding(vocabulary)
    width = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)], np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            data, places = raw_bytes(part.column("text"))
            out: list[tuple[np.ndarray, ...]] = []
            for row, text in enumerate(part.column("text").to_pylist()):
                ends = np.cumsum(width[token_ids(encoding, text)])
                own = data[places[row]:places[row + 1]]
                borders = np.unique(np.concatenate([[0], np.flatnonzero(own == 10) + 1, [len(own)]]))
                sections = max(1, len(borders) - 1)
                owner, crosses = attributed(ends, borders, rule)
                out.append((np.full(sections, row), np.arange(sections), borders[:sections],
                            np.diff(borders) if len(borders) > 1 else np.zeros(1, np.int64),
                            np.bincount(owner, minlength=sections), np.bincount(owner[crosses], minlength=sections)))
            row, section, *numbers = (np.concatenate(x) for x in zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(row)), pa.array(section.astype(np.int32)),
                 *(pa.array(x.astype(np.int64)) for x in numbers)],
                names=["id", "section", "start", "bytes", "tokens", "crossing"])


def section_token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                         rule: str = "first") -> DataFrame:
    """Count the tokens of each line of each text; a line holds the line feed that ends it.

    Returns a row per section: its number from 0, its first byte, its bytes,
    its tokens, and how many of these cross into another section. ``rule`` says
    who gets such a token: the ``first`` or the ``last`` section it touches, or
    the one with ``most`` of its bytes (the earliest of equals). A document's
    counts add up to its tokens. An empty or null text has one section without
    tokens; each of several equal rows is counted.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(partial(_counted, vocabulary=vocabulary, rule=rule), f"id {kind}, {COUNTS}")
            .withColumnRenamed("id", id_col))


def document_section_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of every line of every document, for budgets by part of a text."""
    return section_token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_vocabulary())
