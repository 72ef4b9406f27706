"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Each text is tokenised in full by a byte-level BPE vocabulary (A) and by a
SentencePiece model (B).  Where both begin a token with a space at the same
byte, what comes before is closed on both sides; these anchors cut a text into
windows of about a word.  The same windows come back all the time, so a worker
remembers the alignment of each by its token ids.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm import words
from demandkit.llm.bpe import PATTERN
from demandkit.llm.workers import extended_schema, map_arrow, with_columns

REMEMBERED = 200_000  # windows that a worker keeps for sure; it forgets those not met since as many others


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, then from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokenizers:
    """Both vocabularies and the windows seen so far; loaded once in each Python worker."""

    def __init__(self, bpe_file: str, piece_file: str):
        letters = _byte_letters()
        with open(bpe_file, encoding="utf-8") as source:
            content = json.load(source)
        special = {x["content"] for x in content.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
        # Ids follow the order of merges, so they serve as ranks.
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        piece = self.b.id_to_piece
        self.b_bytes = [bytes([int(piece(i)[3:-1], 16)]) if self.b.is_byte(i) else piece(i).replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size())]
        self.a_size, self.b_size = (np.array([len(x) for x in t]) for t in (self.a_bytes, self.b_bytes))
        self.a_space, self.b_space = (np.array([x.startswith(b" ") for x in t]) for t in (self.a_bytes, self.b_bytes))
        self.spelled = [f"{i}{mark}" for side in (self.a_bytes, self.b_bytes) for i in range(len(side)) for mark in (",", "|", ";", "\n")]
        self.pair_type = "<u4" if len(self.a_bytes) * len(self.b_bytes) <= 1 << 32 else "<u8"
        self.latest: dict[bytes, tuple[str, bytes]] = {}
        self.older: dict[bytes, tuple[str, bytes]] = {}

    def align_windows(self, windows: list[bytes]) -> list[tuple[str, bytes]]:
        """For each window, groups of tokens between the places where tokens of both end, as text, and the pairs that end there.

        A window holds the ids of A, then the complements of those of B; both have the same bytes.
        """
        ids = np.frombuffer(b"".join(windows), np.int32)
        of_b = ids < 0
        a, b = ids[~of_b], ~ids[of_b]
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        shared = np.intersect1d(a_end, b_end, assume_unique=True)
        a_last, b_last = np.searchsorted(a_end, shared), np.searchsorted(b_end, shared)
        pairs = a[a_last].astype(np.int64) * len(self.b_size) + b[b_last]
        # Each token's text ends with what follows it: a comma, the bar, the end of the group or of the window.
        a_text, b_text = 4 * a, 4 * (b + len(self.a_size))
        a_text[a_last] += 1
        b_text[b_last] += 2
        ends = np.cumsum(of_b)[np.cumsum([len(x) // 4 for x in windows]) - 1] - 1
        b_text[ends] += 1
        order = np.argsort(np.concatenate([2 * np.searchsorted(shared, a_end), 2 * np.searchsorted(shared, b_end) + 1]), kind="stable")
        text = "".join(map(self.spelled.__getitem__, np.concatenate([a_text, b_text])[order].tolist())).split("\n")
        stop = (np.searchsorted(b_last, ends, "right") * np.dtype(self.pair_type).itemsize).tolist()
        packed = pairs.astype(self.pair_type).tobytes()
        return [(groups, packed[i:j]) for groups, i, j in zip(text, [0, *stop], stop)]

    def recall(self, windows: list[bytes]) -> list[tuple[str, bytes]]:
        """The alignments of windows: from the latest or the older ones, or made anew."""
        found = list(map(self.latest.get, windows))
        if None not in found:
            return found
        new = {window: self.older.get(window) for window, known in zip(windows, found) if not known}
        if unknown := [window for window, known in new.items() if not known]:
            new.update(zip(unknown, self.align_windows(unknown)))
        if len(self.latest) + len(new) > REMEMBERED:
            self.latest, self.older = {}, self.latest
        self.latest.update(new)
        return [known or new[window] for known, window in zip(found, windows)]

    def align(self, text: str, b: list[int]) -> tuple[int, int, str, bytes]:
        """Token numbers, groups and pairs of one text; nothing if its tokens don't spell it with a space before it."""
        spelled = b" " + text.encode()
        a = self.a.encode_ordinary(" " + text) if text else []
        if not text or self.a.decode_bytes(a) != spelled or b"".join(map(self.b_bytes.__getitem__, b)) != spelled:
            return 0, 0, "", b""
        a_ids, b_ids = np.array(a, np.int32), np.array(b, np.int32)
        a_begin, b_begin = (np.concatenate([[0], np.cumsum(size[ids])]) for size, ids in ((self.a_size, a_ids), (self.b_size, b_ids)))
        anchors = np.intersect1d(a_begin[:-1][self.a_space[a_ids]], b_begin[:-1][self.b_space[b_ids]], assume_unique=True)
        anchors = np.concatenate([anchors, [len(spelled)]])  # the first is the space before the text
        a_cut, b_cut = np.searchsorted(a_begin, anchors), np.searchsorted(b_begin, anchors)
        # The ids of both, window by window.
        ids = np.empty(len(a) + len(b), np.int32)
        ids[np.arange(len(a)) + np.repeat(b_cut[:-1], np.diff(a_cut))] = a_ids
        ids[np.arange(len(b)) + np.repeat(a_cut[1:], np.diff(b_cut))] = ~b_ids
        packed, cut = ids.tobytes(), (4 * (a_cut + b_cut)).tolist()
        groups, pairs = zip(*self.recall([packed[begin:end] for begin, end in zip(cut, cut[1:])]))
        return len(a), len(b), ";".join(groups), b"".join(pairs)


@lru_cache(maxsize=2)
def tokenizers(bpe_file: str, piece_file: str) -> Tokenizers:
    return Tokenizers(bpe_file, piece_file)


def align(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """``docs`` with the alignment of each ``text``, by two vocabulary files that every worker can read.

    Adds ``n_a`` and ``n_b``, the numbers of tokens; ``groups``, such as
    ``318,11|338;25|29``: ids of A and of B between the places where tokens of
    both end; and ``links``: the pairs of tokens that end together, packed as
    numbers (``unpack_links`` reads them).

    A text that is null, empty or not spelled exactly by its tokens has none.
    Repeated rows stay repeated.  Columns that already bear these names are
    replaced.
    """
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        both = tokenizers(bpe_file, piece_file)
        texts = [text or "" for text in part.column("text").to_pylist()]
        n_a, n_b, groups, links = zip(*map(both.align, texts, both.b.encode(texts, num_threads=1)))
        return with_columns(part, {"n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()),
                                   "groups": pa.array(groups, pa.large_string()).cast(pa.string()), "links": pa.array(links, pa.binary())})

    return map_arrow(docs, words.map_text(work), extended_schema(docs, "n_a long, n_b long, groups string, links binary"))


def _flat_links(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of a column of links, and the first of each row (one more than rows)."""
    data, offsets = words.flat_bytes(column.fill_null(b""))
    return np.frombuffer(data.tobytes(), kind), offsets // np.dtype(kind).itemsize


def count_links(aligned: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """How often tokens ``a`` and ``b`` end together in all texts: ``a``, ``b``, ``n``.

    The shorter token of a pair ends the longer one, so there are at most as
    many pairs as the tokens of both vocabularies have bytes, in any corpus.
    """
    def work(batches):
        both = tokenizers(bpe_file, piece_file)
        for batch in batches:
            pairs, n = np.unique(_flat_links(batch.column(0), both.pair_type)[0], return_counts=True)
            a, b = np.divmod(pairs.astype(np.int64), len(both.b_bytes))
            yield pa.record_batch([pa.array(a), pa.array(b), pa.array(n.astype(np.int64))], names=["a", "b", "n"])

    return map_arrow(aligned.select("links"), work, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, counts: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """``aligned`` with ``n_links``, ``count_sum`` and ``n_best`` in place of ``links``.

    ``count_sum`` adds up how often each link's pair occurs in ``counts``;
    ``n_best`` is the number of links whose pair is the most common one of its
    token of B, ties included.  The counts are bounded by the vocabularies, so
    every worker gets them all.
    """
    table = counts.toArrow()
    a, b, n = (table.column(name).to_numpy() for name in ("a", "b", "n"))
    most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b, n)
    order = np.lexsort((b, a))
    a, b, n = a[order], b[order], n[order]
    best = n == most[b]

    def work(batches):
        both = tokenizers(bpe_file, piece_file)
        known = a * len(both.b_bytes) + b
        for batch in batches:
            pairs, first = _flat_links(batch.column("links"), both.pair_type)
            at = np.searchsorted(known, pairs.astype(np.int64))
            sums = (np.concatenate([[0], np.cumsum(x[at], dtype=np.int64)]) for x in (n, best))
            count_sum, n_best = (s[first[1:]] - s[first[:-1]] for s in sums)
            yield with_columns(batch.drop_columns("links"), {
                "n_links": pa.array(np.diff(first)), "n_best": pa.array(n_best), "count_sum": pa.array(count_sum)})

    return map_arrow(aligned, work, extended_schema(aligned.drop("links"), "n_links long, n_best long, count_sum long"))
