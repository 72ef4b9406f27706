"""Quality rules: simple counts with fixed limits, then a learned and calibrated score.

The score is a logistic regression over hashed word and character n-grams,
trained on labelled rows and calibrated on labelled rows that it hasn't seen.
Documents are measured and scored in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm import words
from demandkit.llm.labelled import labelled_histograms
from demandkit.llm.workers import map_arrow

BUCKETS = 2048
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
LABELLED_ROWS = 8000

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityModel:
    """Weights of the n-gram buckets, and the line that turns a raw score into a calibrated one."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw = words.histograms(data, offsets, BUCKETS) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> QualityModel | None:
    """Fit and calibrate the score on at most ``most`` labelled documents, picked by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Four fifths of
    the picked rows train the weights, the rest set the calibration.  Without
    labelled documents of both kinds in both parts there is no model (None).
    """
    rows = (labelled_histograms(docs, labels, most, BUCKETS)
            .select("label", "part", array_to_vector("grams").alias("features")).cache())
    try:
        kinds = {(r["held"], r["label"]) for r in rows.select((F.col("part") == 0).alias("held"), "label").distinct().collect()}
        if len(kinds) < 4:
            return None
        fitted = LogisticRegression(regParam=1e-5, maxIter=40, standardization=False).fit(rows.where("part > 0"))
        weights, bias = fitted.coefficients.toArray(), float(fitted.intercept)
        held = fitted.transform(rows.where("part = 0")).select("label", "rawPrediction").toPandas()
    finally:
        rows.unpersist()
    raw = np.array([v[1] for v in held["rawPrediction"]])
    slope, shift = calibrate(raw, held["label"].to_numpy())
    return QualityModel(weights, bias, slope, shift)


def calibrate(raw: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels of held-out scores (Platt's method).

    The targets are drawn in slightly from 0 and 1, so that the curve stays
    finite when the scores separate the labels.
    """
    good, bad = label.sum(), (1 - label).sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    scale = max(float(np.abs(raw).max()), 1e-9)
    x = np.column_stack([raw / scale, np.ones(len(raw))])
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (target - p))
        line += step * min(1.0, 4 / max(float(np.abs(step).max()), 1e-9))
        if np.abs(step).max() < 1e-8:
            break
    return float(line[0]) / scale, float(line[1])


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line of the same text."""
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(" \t\x0b\x0c\r"):
            again += line in seen
            seen.add(line)
    return again


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts behind the fixed limits, for every text of a column."""
    data, offsets = words.flat(column)
    starts, ends, first = words.find_words(data, offsets)
    hashes = words.hash_words(data, starts, ends)
    at = words.runs_within(first, 3)
    within = words.owners(first)[at].astype(np.uint64)
    triples = words.mix(words.roll(hashes, 3)[at] ^ words.mix(within + np.uint64(1)))
    order = np.argsort(triples)
    same = triples[order][1:] == triples[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[at[twice] + k] = True

    def per_doc(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    return {
        "n_words": np.diff(first),
        "word_chars": per_doc(~words.SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_doc(SYMBOLS[data], offsets),
        "n_dup_lines": np.array([_repeated_lines(t) for t in column.to_pylist()], np.int64),
        "n_repeat_words": per_doc(covered, first),
    }


def _judge(column: pa.Array, model: QualityModel | None, threshold: float) -> dict[str, np.ndarray]:
    out = measure(column)
    out["base_failed"] = ((out["n_words"] < MIN_WORDS)
                          | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"]))
    out["score"] = model.probability(*words.flat(column)) if model else np.ones(len(column))
    out["kept"] = ~out["base_failed"] & (out["score"] >= threshold)
    return out


def judge(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5) -> DataFrame:
    """Counts, score and verdict of every document: a row per input row, with its ``doc_id``.

    A text fails the fixed limits with fewer than 50 words, or if more than
    half of its words stand in three-word runs that occur again.  It is kept if
    it passes them and its calibrated probability of being good reaches
    ``threshold``.  A null text has no words.  Without a model the fixed limits
    decide alone (score 1).
    """
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        found = _judge(part.column("text"), model, threshold)
        return pa.record_batch([part.column("doc_id"), *map(pa.array, found.values())], names=["doc_id", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), words.map_text(work),
                     f"doc_id {kind}, {COUNTS}, base_failed boolean, score double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        return part.filter(pa.array(_judge(part.column("text"), model, threshold)["kept"]))

    return map_arrow(docs, words.map_text(work), docs.schema)
