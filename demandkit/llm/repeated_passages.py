"""Remove passages that already stand in an earlier document, byte by byte.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id.  Three steps find these strings without sorting
every suffix of the corpus in one place:

1. The smallest hash of the short substrings of a string is its anchor, so equal
   strings have equal anchors.  Only anchors seen in two documents matter.
2. Stretches of text whose strings share such an anchor meet in one group, each
   different stretch once, however many documents have it.  Where an anchor stands
   in very many documents, each of its strings is a stretch with an anchor of its
   own, so that no group holds all the different texts around a common passage.
3. Within a group, backward extension over the Burrows-Wheeler transform finds
   the borders between different prefixes by increasing length.  It stops at
   ``length``: suffixes without a border between them start with the same string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm import words
from demandkit.llm.sorted_arrays import Ranges, counted, new_folder, ranges_of, received, save
from demandkit.llm.workers import map_arrow
from demandkit.session import bounded_broadcast, materialize

GRAM = 32
MOST_STARTS = 60  # of one stretch: their marks fit in one 64-bit number
RANGE_BYTES = 32_000_000  # of text behind each range of anchors
BLOCK_BYTES = 100_000  # of stretches in one transform
CROWD = 10_000  # documents with one anchor, from which on its strings go separate ways
_ODD = np.uint64(0x9E3779B97F4A7C15)


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with the same anchor: anchor, document, first start, number of starts.

    Together the runs hold every string of ``length`` bytes of every document once.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none
    eight = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,))
    count = len(data) - GRAM + 1
    grams = eight[:count].copy()
    for k in range(8, GRAM, 8):
        grams = grams * _ODD + eight[k:k + count]
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xFF51AFD7ED558CCD)
    grams ^= grams >> np.uint64(29)
    width, least, size = length - GRAM + 1, grams, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[:len(grams) - width + 1], least[width - size:])
    # A run ends where the anchor changes, and where a document has no room for another string.
    room = np.maximum(np.diff(offsets) - length + 1, 0)
    new = np.concatenate([[True], least[1:] != least[:-1], [True]])
    full = np.flatnonzero(room)
    new[offsets[full]] = True
    new[offsets[full] + room[full]] = True
    run = np.flatnonzero(new)
    count, run = np.diff(run), run[:-1]
    doc = np.searchsorted(offsets, run, "right") - 1
    inside = run < offsets[doc] + room[doc]
    run, count, doc = run[inside], count[inside], doc[inside]
    anchor = words.mix(least[run])  # minima crowd at the low end; mixed, they spread over all ranges
    parts = -(-count // MOST_STARTS)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.minimum(np.repeat(count, parts) - step * MOST_STARTS, MOST_STARTS)
    return np.repeat(anchor, parts), np.repeat(doc, parts), np.repeat(run, parts) + step * MOST_STARTS, starts


def single_strings(data: np.ndarray, start: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of some stretches: a hash of its bytes, the number of its stretch and its first byte."""
    of = np.repeat(np.arange(len(start)), starts)
    at = start[of] + np.arange(len(of)) - np.repeat(np.cumsum(starts) - starts, starts)
    eight = np.ndarray((max(len(data) - 7, 0),), "<u8", data.tobytes(), strides=(1,))
    hashes = np.zeros(len(at), np.uint64)
    for k in [*range(0, length - 8, 8), length - 8]:
        hashes = words.mix(hashes * _ODD + eight[at + k])
    return hashes, of, at


def common_prefixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``text`` in the order of their suffixes, and where a different prefix of ``length`` bytes begins.

    The text counts as a circle.  Suffixes are ordered by at least ``length``
    bytes.  Between two neighbours that follow the same byte, a border of prefix
    length n becomes one of length n + 1 in front of that byte; so each round
    extends all borders found so far by one byte.
    """
    n, known = len(text), 8
    ring = np.concatenate([text, np.resize(text, known)]).tobytes()
    key = np.ndarray((n,), ">u8", ring, strides=(1,)).astype(np.uint64)
    order = np.argsort(key)
    while known < length:
        step = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[0], step[1:] != step[:-1]])).astype(np.uint64)
        key = rank * np.uint64(n) + np.roll(rank, -known)
        order = np.argsort(key)
        known *= 2
    transform = text[order - 1]
    by_byte = np.argsort(transform, kind="stable").astype(np.int32)  # place of each row once its byte is put in front
    border = np.zeros(n, bool)
    border[0] = True
    border[1:] = transform[by_byte[1:]] != transform[by_byte[:-1]]
    open_ = np.flatnonzero(~border[1:])
    before, after = by_byte[open_], by_byte[open_ + 1]
    for known in range(1, length):
        passed = np.cumsum(border, dtype=np.int32)
        border[open_ + 1] = passed[after] > passed[before]
        if known % 8 == 0:  # rows whose border is found stay so; now and then they are set aside
            still = ~border[open_ + 1]
            open_, before, after = open_[still], before[still], after[still]
        if not len(open_):
            break
    return order, border


def _first_holders(length: int):
    """For each stretch of a group: the smallest document id that has each of its strings."""
    def block(table: pa.Table) -> pa.Table:
        data, offsets = words.flat_bytes(table.column("stretch").combine_chunks())
        size = np.diff(offsets)
        order, border = common_prefixes(data, length)
        place = np.arange(len(data)) - np.repeat(offsets[:-1], size)
        whole = place <= np.repeat(size, size) - length
        holder = np.where(whole, np.repeat(table.column("first").to_numpy(), size), np.iinfo(np.int64).max)
        least = np.minimum.reduceat(holder[order], np.flatnonzero(border))
        out = np.empty(len(data), np.int64)
        out[order] = least[np.cumsum(border) - 1]
        at = np.concatenate([[0], np.cumsum(size - length + 1)]).astype(np.int32)
        return pa.table({"x": table.column("x"), "y": table.column("y"), "holders": pa.ListArray.from_arrays(at, out[whole])})

    def work(table: pa.Table) -> pa.Table:
        # Only stretches with one anchor can share a string, so a transform takes whole anchors, few enough for the cache.
        table = table.sort_by("anchor")
        anchor = table.column("anchor").to_numpy()
        ends = np.cumsum(pc.binary_length(table.column("stretch")).to_numpy().astype(np.int64))
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        of = (ends[first] // BLOCK_BYTES)
        cut = [*first[np.concatenate([[True], of[1:] != of[:-1]])], len(anchor)]
        return pa.concat_tables(block(table.slice(a, b - a)) for a, b in zip(cut[:-1], cut[1:]))

    return work


def _shared_anchors(texts: DataFrame, length: int, ranges: int, folder: str) -> Ranges:
    """Write the anchors that at least two documents have."""
    width = np.uint64(min(2**64 // ranges + 1, 2**64 - 1))

    def anchors(column: pa.Array) -> np.ndarray:
        anchor, doc, _, _ = stretches(*words.flat(column), length)
        order = np.lexsort((doc, anchor))
        anchor, doc = anchor[order], doc[order]
        return anchor[np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])])[:len(anchor)]]

    def gather(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        keys, counts = received(table)
        keys, counts = keys[counts > 1], counts[counts > 1]
        save(folder, f"anchors-{part}", keys)
        save(folder, f"crowded-{part}", counts > CROWD)
        return pa.table({"part": [part], "least": [str(int(part * width))], "size": [len(keys)]})

    sent = map_arrow(texts.select("text"), lambda batches: counted(batches, anchors, lambda keys: keys // width),
                     "part int, keys binary, counts binary")
    rows = sent.groupBy("part").applyInArrow(gather, "part long, least string, size long").collect()
    return ranges_of("anchors", [r for r in rows if r["size"]])


def find_repeats(docs: DataFrame, length: int = 50, ranges: int | None = None) -> DataFrame:
    """Strings of ``length`` bytes that start in an earlier document, per document that has any.

    ``doc`` and ``marks``: an array of ``at`` (first byte), ``n`` (number of
    neighbouring starts) and ``bits`` (whose lowest n bits tell which of them
    repeat, the first start in the highest).
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "anchors")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), "text")
    ranges = ranges or 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    shared = _shared_anchors(texts, length, ranges, folder)

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = words.flat(part.column("text"))
        anchor, doc, start, starts = stretches(data, offsets, length)
        distinct, back = np.unique(anchor, return_inverse=True)
        place = shared.find(folder, distinct)
        crowded = np.zeros(len(distinct), bool)
        crowded[place >= 0] = shared.take(folder, "crowded", place[place >= 0])
        keep, split = (place >= 0)[back] & ~crowded[back], crowded[back]
        if split.any():
            hashes, of, at = single_strings(data, start[split], starts[split], length)
            anchor, doc = np.concatenate([anchor[keep], hashes]), np.concatenate([doc[keep], doc[split][of]])
            start, starts = np.concatenate([start[keep], at]), np.concatenate([starts[keep], np.ones(len(at), starts.dtype)])
        else:
            anchor, doc, start, starts = anchor[keep], doc[keep], start[keep], starts[keep]
        raw = data.tobytes()
        return pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(part.column("doc").to_numpy()[doc]),
                                pa.array(start - offsets[doc]), pa.array(starts.astype(np.int32)),
                                pa.array([raw[a:a + n + length - 1] for a, n in zip(start.tolist(), starts.tolist())], pa.binary())],
                               names=["anchor", "doc", "at", "n", "stretch"])

    found = map_arrow(texts, words.map_text(cut), "anchor long, doc long, at long, n int, stretch binary").select(
        "*", F.xxhash64("stretch").alias("x"), F.xxhash64(F.lit(1), "stretch").alias("y"))
    distinct = found.groupBy("anchor", "x", "y", "stretch").agg(F.min("doc").alias("first"))
    groups = F.pmod(F.xxhash64("anchor"), F.lit(4 * ranges))
    ship = distinct.select(groups.alias("part"), "anchor", "x", "y", "stretch", "first")
    holders = materialize(ship.groupBy("part").applyInArrow(_first_holders(length), "x long, y long, holders array<long>"), "holders")
    bits = F.aggregate("holders", F.lit(0).cast("long"), lambda bits, h: bits * 2 + (h < F.col("doc")).cast("long"))
    return (found.select("x", "y", "doc", "at", "n").join(holders, ["x", "y"]).select("doc", "at", "n", bits.alias("bits"))
            .where("bits <> 0").groupBy("doc").agg(F.collect_list(F.struct("at", "n", "bits")).alias("marks")))


def _later_copies(texts: DataFrame) -> DataFrame:
    """``copy_id`` and ``copy_of`` (a hash of the text) of documents whose whole text an earlier one has."""
    rows = texts.where("doc_id is not null").select("doc_id", "same", F.xxhash64(F.lit(1), "text").alias("also"))
    groups = rows.groupBy("same", "also").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first")
    return materialize(rows.join(groups, ["same", "also"]).where("doc_id > first")
                       .select(F.col("doc_id").alias("copy_id"), F.col("same").alias("copy_of")).distinct(), "copies")


def _covered(size: int, marks: list, length: int) -> np.ndarray:
    """Which bytes of a document lie in a repeated string."""
    edge = np.zeros(size + 1, np.int32)
    for m in marks:
        at = m["at"] + np.flatnonzero([b == "1" for b in f"{m['bits']:0{m['n']}b}"])
        np.add.at(edge, at, 1)
        np.add.at(edge, at + length, -1)
    return np.cumsum(edge[:-1]) > 0


def drop_repeated_passages(docs: DataFrame, length: int = 50, ranges: int | None = None) -> DataFrame:
    """What remains of every document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    Strings are judged on the texts as given, not on what is left of them.  A
    null text has no bytes.  Rows without an id are left whole and count for no
    other; rows that repeat an id are one document, whose parts don't count
    against each other.  ``kept`` may end within a character.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                out = []
                for text, marks, copy in zip(*(part.column(c).to_pylist() for c in ("text", "marks", "copy"))):
                    raw = (text or "").encode()
                    gone = _covered(len(raw), marks or [], length)
                    if copy and len(raw) >= length:
                        gone[:] = True
                    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes() if spans else raw
                    out.append((len(raw), int(gone.sum()), spans, kept))
                columns = list(zip(*out))
                yield pa.record_batch([part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
                                       pa.array(columns[3], pa.binary())],
                                      names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("same"))
    # Whole copies of an earlier document need no search: every string of theirs stands in it.
    copies = bounded_broadcast(_later_copies(texts))
    texts = texts.join(copies, (F.col("doc_id") == F.col("copy_id")) & (F.col("same") == F.col("copy_of")), "left").select(
        "doc_id", "text", F.col("copy_id").isNotNull().alias("copy"))
    marks = find_repeats(texts.where("not copy"), length, ranges)
    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = texts.join(marks, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "copy", "marks")
    return map_arrow(joined, work, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
