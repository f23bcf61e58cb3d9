"""Byte-pair encoding with a vocabulary file of byte ranks."""

from __future__ import annotations

import base64
import os
import re

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Runs of white space that the split pattern can't get through, because it would go back one by one.
LONG = 100_000
LONG_GAP = re.compile(rf"[^\S\x1c-\x1f]{{{LONG},}}")


def default_vocabulary() -> str:
    """The 50k byte-level vocabulary in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def byte_encoding(path: str) -> tiktoken.Encoding:
    """Read lines of a base64 token and its rank. The marker for a text's end gets the first free id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """The ids of a whole text, however long. A null text has none."""
    ids, at = [], 0
    for gap in LONG_GAP.finditer(text) if text and len(text) >= LONG else ():
        # The last white space of a run goes with the word after it.
        stop = gap.end() - (gap.end() < len(text) and not text.startswith(END_OF_TEXT, gap.end()))
        ids += encoding.encode(text[at:gap.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[gap.start():stop])
        at = stop
    return ids + encoding.encode((text or "")[at:], allowed_special="all")
