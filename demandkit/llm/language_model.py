"""Bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word pairs; the result is a folder of sorted arrays that
scoring tasks map into memory, so a worker holds only the pages it touches:

* ``words-N``: hashes of the training words in ascending order, with running
  counts.  A word's id is its place in this order.
* ``pairs-N``: (first id, second id) as one number in ascending order, and how
  often each pair occurs.
* ``ids-N``: per id, the number of different words before it, and the total and
  reserved mass of the pairs that it begins.

Tasks send each other sorted arrays, a range of the order at a time, instead of
a row per word.  A frequent word's pairs spread over several ranges.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandkit.llm import words
from demandkit.llm.sorted_arrays import Ranges, add_up, counted, load, new_folder, pack, ranges_of, received, save, unpack
from demandkit.llm.workers import map_arrow
from demandkit.session import materialize

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text; no word is the end
_LOW = np.uint64(0xFFFFFFFF)
_UP = np.uint64(32)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and the end of every text, and the first of each text (one more than rows)."""
    data, offsets = words.flat(column)
    data = words.LOWER[data]
    starts, ends, first = words.find_words(data, offsets)
    found = np.insert(words.hash_words(data, starts, ends), first[1:], END)
    return found, first + np.arange(len(first))


def discounts(of: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many entries have the counts 1 to 4.

    Where a small corpus gives no usable estimate, the usual stand-ins 0.5, 1 and 1.5 hold.
    """
    n1, n2, n3, n4 = (float(x) for x in of)
    out = np.array([0, 0.5, 1.0, 1.5])
    if min(n1, n2, n3, n4) > 0:
        y = n1 / (n1 + 2 * n2)
        found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
        if (found[1:] > 0).all() and (found[1:] < [1, 2, 3]).all():
            return found
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Where the arrays of a trained model lie, and its few overall numbers."""

    folder: str
    vocabulary: Ranges
    pairs: Ranges
    total: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    reserved: float

    def score(self, column: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, tokens known from training, log10 probability by plain counts and by the model."""
        found, first = tokens(column)
        distinct, back = np.unique(found, return_inverse=True)
        ids = self.vocabulary.find(self.folder, distinct)
        known = ids >= 0
        size = self.vocabulary.size
        counts, variety = np.zeros(len(ids)), np.zeros(len(ids))
        if known.any():
            counts[known] = self.vocabulary.take(self.folder, "counts", ids[known])
            variety[known] = self.vocabulary.take(self.folder, "variety", ids[known])
        plain = np.log10((counts + 1) / (self.total + size + 1))
        share = (variety - self.word_discounts[np.minimum(variety, 3).astype(int)]) / max(self.pairs.size, 1)
        share = np.where(variety > 0, share, 0) + self.reserved / (size + 1)
        chance = self._after(first, ids[back], share[back])

        def per_text(x: np.ndarray) -> np.ndarray:
            return np.add.reduceat(x, first[:-1]) if len(x) else np.zeros(0, x.dtype)

        return {"n_tokens": np.diff(first), "n_known": per_text(known[back].astype(np.int64)),
                "base_score": per_text(plain[back]), "score": per_text(np.log10(chance))}

    def _after(self, first: np.ndarray, ids: np.ndarray, share: np.ndarray) -> np.ndarray:
        """Probability of each token after the one before it; ``share`` is its probability anywhere."""
        size = self.vocabulary.size
        before = np.concatenate([[size], ids[:-1]])
        before[first[:-1]] = size  # the start of a text
        contexts, back = np.unique(before[before >= 0], return_inverse=True)
        if not self.pairs.files or not len(contexts):
            return share
        mass, rest = np.zeros(len(ids)), np.ones(len(ids))
        mass[before >= 0] = self._context("mass", contexts)[back]
        rest[before >= 0] = self._context("rest", contexts)[back]
        both = np.flatnonzero((before >= 0) & (ids >= 0))
        pairs, again = np.unique(before[both].astype(np.uint64) << _UP | ids[both].astype(np.uint64), return_inverse=True)
        at = self.pairs.find(self.folder, pairs)
        seen = np.zeros(len(pairs))
        seen[at >= 0] = self.pairs.take(self.folder, "times", at[at >= 0])
        seen -= self.pair_discounts[np.minimum(seen, 3).astype(int)]
        out = np.where(mass > 0, rest / np.maximum(mass, 1), 1) * share
        out[both] += seen[again] / np.maximum(mass[both], 1)
        return out

    def _context(self, name: str, ids: np.ndarray) -> np.ndarray:
        """Numbers of the words that begin pairs; the start of a text comes after all words."""
        inside = ids < self.vocabulary.size
        start = load(self.folder, f"{name}-start")
        return np.concatenate([self.vocabulary.take(self.folder, name, ids[inside]), np.repeat(start, (~inside).sum())])


def train(docs: DataFrame, ranges: int | None = None) -> LanguageModel:
    """Count the texts of ``docs`` and write the model to a new folder in the shared one.

    A-Z count as lower case; a text is its words and one end; a null text is
    only an end.  ``ranges`` is the number of files per array (by default the
    session's shuffle partitions), which bounds what one task holds.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_folder(spark, "language-model")
    texts = docs.select("text")
    vocabulary, total, ends = _count_words(texts, folder, ranges)
    if not total:
        none = ranges_of("pairs", [])
        return LanguageModel(folder, vocabulary, none, 0, discounts(np.zeros(4)), discounts(np.zeros(4)), 1.0)
    found = _count_pairs(texts, folder, ranges, vocabulary, total, ends)
    stats = found.where("least is not null").select("part", "least", "size", "of").collect()
    pairs = ranges_of("pairs", stats)
    pair_discounts = discounts(np.sum([r["of"] for r in stats], 0))
    of = _finish_words(found, folder, vocabulary, pair_discounts)
    word_discounts = discounts(of[:4])
    reserved = float(word_discounts[1:] @ [of[0], of[1], vocabulary.size - of[0] - of[1]]) / max(pairs.size, 1)
    return LanguageModel(folder, vocabulary, pairs, total, pair_discounts, word_discounts, reserved)


def _count_words(texts: DataFrame, folder: str, ranges: int) -> tuple[Ranges, int, int]:
    width = np.uint64(2**64 // ranges + 1)

    def count(batches):
        return counted(batches, lambda column: tokens(column)[0], lambda keys: keys // width)

    def gather(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        keys, counts = received(table)
        save(folder, f"words-{part}", keys)
        save(folder, f"counts-{part}", counts)
        save(folder, f"up-to-{part}", np.cumsum(counts) - counts)
        ends = counts[keys == END].sum()
        return pa.table({"part": [part], "least": [str(int(part * width))], "size": [len(keys)],
                         "total": [int(counts.sum())], "ends": [int(ends)]})

    sent = map_arrow(texts, count, "part int, keys binary, counts binary")
    rows = sent.groupBy("part").applyInArrow(
        gather, "part long, least string, size long, total long, ends long").collect()
    vocabulary = ranges_of("words", rows)
    totals = [r["total"] for r in sorted(rows, key=lambda r: r["part"])]
    with open(os.path.join(folder, "totals.json"), "w") as out:
        json.dump(np.concatenate([[0], np.cumsum(totals)]).astype(int).tolist(), out)
    return vocabulary, sum(totals), sum(r["ends"] for r in rows)


@lru_cache(maxsize=2)
def _totals(folder: str) -> np.ndarray:
    with open(os.path.join(folder, "totals.json")) as lines:
        return np.array(json.load(lines), np.int64)


def _count_pairs(texts: DataFrame, folder: str, ranges: int, vocabulary: Ranges, total: int, ends: int) -> DataFrame:
    """Write the pair arrays; give a row of figures per range, and what each range knows of single words."""
    size = vocabulary.size

    def pairs_of(column: pa.Array) -> np.ndarray:
        found, first = tokens(column)
        distinct, back = np.unique(found, return_inverse=True)
        ids = vocabulary.find(folder, distinct)[back]
        before = np.concatenate([[size], ids[:-1]])
        before[first[:-1]] = size
        return before.astype(np.uint64) << _UP | ids.astype(np.uint64)

    def range_of(keys: np.ndarray) -> np.ndarray:
        """Ranges of about equal numbers of tokens, in the order of the keys."""
        first, second = (keys >> _UP).astype(np.int64), (keys & _LOW).astype(np.int64)
        start = np.full(len(keys), float(total))
        width = np.full(len(keys), float(ends))
        inside = first < size
        if inside.any():
            place = np.searchsorted(vocabulary.before, first[inside], "right") - 1
            start[inside] = vocabulary.take(folder, "up-to", first[inside]) + _totals(folder)[place]
            width[inside] = vocabulary.take(folder, "counts", first[inside])
        return ((start + width * (second / size)) * (ranges / (total + ends))).astype(np.int64)

    def gather(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        keys, counts = received(table)
        save(folder, f"pairs-{part}", keys)
        save(folder, f"times-{part}", counts.astype(np.uint32) if counts.max() < 2**32 else counts)
        first, *mass = add_up(keys >> _UP, counts, *(((counts == n) if n < 3 else (counts > 2)).astype(np.uint64)
                                                     for n in (1, 2, 3)))
        second, variety = add_up(keys & _LOW, np.ones(len(keys), np.uint64))
        rows = [{"part": part, "least": str(int(keys[0])), "size": len(keys), "of": [int((counts == n).sum()) for n in (1, 2, 3, 4)]}]
        for kind, ids, values in (("before", first, mass), ("after", second, [variety])):
            cut = np.searchsorted(ids, np.append(vocabulary.before, size + 1).astype(np.uint64))
            for file, a, b in zip((*vocabulary.files, -1), cut[:-1], cut[1:]):
                if a < b:
                    rows.append({"part": file, "kind": kind, "ids": pack(ids[a:b]),
                                 "values": [pack(np.cumsum(v[a:b], dtype=np.uint64)) for v in values]})
        return pa.Table.from_pylist(rows, pa.schema([
            ("part", pa.int32()), ("least", pa.string()), ("size", pa.int64()), ("of", pa.list_(pa.int64())),
            ("kind", pa.string()), ("ids", pa.binary()), ("values", pa.list_(pa.binary()))]))

    sent = map_arrow(texts, lambda batches: counted(batches, pairs_of, range_of), "part int, keys binary, counts binary")
    return materialize(sent.groupBy("part").applyInArrow(
        gather, "part int, least string, size long, of array<long>, kind string, ids binary, values array<binary>"),
        "pair-figures")


def _finish_words(found: DataFrame, folder: str, vocabulary: Ranges, cut: np.ndarray) -> np.ndarray:
    """Write, per word, its variety of predecessors and the mass of the pairs it begins; count varieties of 1 to 4."""
    def gather(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        place = vocabulary.files.index(part) if part >= 0 else len(vocabulary.files)
        size = int(vocabulary.before[place + 1] - vocabulary.before[place]) if part >= 0 else 1
        variety, mass, rest = np.zeros(size, np.uint32), np.zeros(size), np.zeros(size)
        for row in table.select(["kind", "ids", "values"]).to_pylist():
            at = unpack(row["ids"]).astype(np.int64) - vocabulary.before[place]
            values = [np.diff(unpack(v), prepend=np.uint64(0)) for v in row["values"]]
            if row["kind"] == "after":
                variety[at] += values[0].astype(np.uint32)
            else:
                mass[at] += values[0]
                rest[at] += cut[1] * values[1] + cut[2] * values[2] + cut[3] * values[3]
        name = part if part >= 0 else "start"
        for kind, array in (("variety", variety), ("mass", mass), ("rest", rest.astype(np.float32))):
            save(folder, f"{kind}-{name}", array)
        return pa.table({"of": pa.array([[int((variety == n).sum()) for n in (1, 2, 3, 4)]], pa.list_(pa.int64()))})

    rows = (found.where("kind is not null").select("part", "kind", "ids", "values")
            .groupBy("part").applyInArrow(gather, "of array<long>").collect())
    return np.sum([r["of"] for r in rows], 0)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Tokens and log10 probabilities of every document: a row per input row, with its ``doc_id``.

    ``score`` is the model's, ``base_score`` that of plain word counts with one
    added to each.  The perplexity of a text is 10 to the power -score/n_tokens.
    """
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = model.score(part.column("text"))
        return pa.record_batch([part.column("doc_id"), *map(pa.array, found.values())], names=["doc_id", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), words.map_text(work),
                     f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
