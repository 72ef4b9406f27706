"""Byte-level BPE encoding and decoding as a tree reduction.

A long text is encoded in halves, recursively.  Two neighbours are joined by
encoding a window around their border again.  The window grows on both sides
until it ends where no token can reach across: between a character that isn't
white space and a white-space character.  No match of the split pattern spans
such a place, so the tokens outside the window are those of the whole text.
Decoding concatenates the bytes of the parts up the same kind of tree.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from demandkit.llm import words
from demandkit.llm.workers import extended_schema, map_arrow, with_columns

# Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 4096
FIRST_WINDOW = 64
_CUT = re.compile(r"\S(?=[ \t\n])")


@lru_cache(maxsize=4)
def vocabulary(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file; loaded once in each Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _last_cut(text: str) -> int:
    """The last place in ``text`` that no token can span, looked for in growing windows; 0 if there is none."""
    size = FIRST_WINDOW
    while True:
        start = max(0, len(text) - size)
        cut = None
        for cut in _CUT.finditer(text, start):
            pass
        if cut:
            return cut.end()
        if not start:
            return 0
        size *= 4


def _first_cut(text: str) -> int:
    """The first place in ``text`` that no token can span; its end if there is none."""
    cut = _CUT.search(text)
    return cut.end() if cut else len(text)


def encode_text(text: str, vocab: tiktoken.Encoding, leaf: int = LEAF_CHARS) -> list[int]:
    """Token ids of a whole text, equal to encoding it in one go."""
    if len(text) <= leaf:
        return vocab.encode_ordinary(text)
    half = len(text) // 2
    left, right = text[:half], text[half:]
    begin, end = _last_cut(left), _first_cut(right)
    before, after = encode_text(left, vocab, leaf), encode_text(right, vocab, leaf)
    gone_left = len(encode_text(left[begin:], vocab, leaf)) if begin else len(before)
    gone_right = len(encode_text(right[:end], vocab, leaf)) if end < len(right) else len(after)
    window = left[begin:] + right[:end]
    # A window as long as the text itself can't be halved again: no cut lies anywhere in it.
    middle = vocab.encode_ordinary(window) if len(window) == len(text) else encode_text(window, vocab, leaf)
    return before[:len(before) - gone_left] + middle + after[gone_right:]


def decode_ids(ids: list[int], vocab: tiktoken.Encoding, leaf: int = LEAF_CHARS) -> bytes:
    """The bytes of a run of token ids."""
    if len(ids) <= leaf:
        return vocab.decode_bytes(ids)
    half = len(ids) // 2
    return decode_ids(ids[:half], vocab, leaf) + decode_ids(ids[half:], vocab, leaf)


def _packed(ids: list[list[int]]) -> dict[str, pa.Array]:
    return {"n_tokens": pa.array([len(x) for x in ids], pa.int64()),
            "ids": pa.array([np.array(x, "<u4").tobytes() for x in ids], pa.binary())}


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit numbers.

    ``ranks`` is the path of a rank file that every worker can read.  A null
    text has no tokens.  Columns that already bear these names are replaced.
    """
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        vocab = vocabulary(ranks)
        ids = [encode_text(text or "", vocab) for text in part.column("text").to_pylist()]
        return with_columns(part, _packed(ids))

    return map_arrow(docs, words.map_text(work), extended_schema(docs, "n_tokens long, ids binary"))


def encode_checked(docs: DataFrame, ranks: str) -> DataFrame:
    """``docs`` with token ids in place of ``text``, and ``exact``: whether they decode to its bytes.

    Each text is encoded and decoded by the same worker, so a task holds the
    vocabulary once.  A null text has no tokens, which are exact.
    """
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        vocab = vocabulary(ranks)
        texts = [text or "" for text in part.column("text").to_pylist()]
        ids = [encode_text(text, vocab) for text in texts]
        exact = [decode_ids(x, vocab) == text.encode() for x, text in zip(ids, texts)]
        return with_columns(part.drop_columns("text"), _packed(ids) | {"exact": pa.array(exact)})

    return map_arrow(docs, words.map_text(work), extended_schema(docs.drop("text"), "n_tokens long, ids binary, exact boolean"))


def decode(tokens: DataFrame, ranks: str) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes that the token ids in ``ids`` stand for (none for null)."""
    def work(batches):
        vocab = vocabulary(ranks)
        for part in batches:
            text = [decode_ids(np.frombuffer(x or b"", "<u4").tolist(), vocab) for x in part.column("ids").to_pylist()]
            yield with_columns(part, {"decoded": pa.array(text, pa.binary())})

    return map_arrow(tokens, work, extended_schema(tokens, "decoded binary"))
