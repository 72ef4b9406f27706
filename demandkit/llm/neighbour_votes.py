"""Quality by nearest neighbours: labelled documents vote, weighted by their likeness.

A bounded set of labelled documents gives a latent-semantic space (the leading
singular vectors of their n-gram histograms) and reference vectors in it.  Both
have a fixed greatest size, so they are broadcast.  Every document is projected
and compared with all references by exact cosine products, a block at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from demandkit.llm import words
from demandkit.llm.labelled import labelled_histograms
from demandkit.llm.workers import map_arrow

BUCKETS = 2048
DIMENSIONS = 64
LABELLED_ROWS = 6000
NEIGHBOURS = 15
BLOCK_ROWS = 512


@dataclass(frozen=True)
class NeighbourModel:
    """The latent space (``scale``, ``centre``, ``basis``) and the labelled vectors in it."""

    scale: np.ndarray
    centre: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, grams: np.ndarray) -> np.ndarray:
        """Unit vectors of n-gram histograms in the latent space."""
        found = (grams * self.scale - self.centre) @ self.basis
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)

    def vote(self, grams: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Share of label 1 among the most similar labelled documents, weighted by cosine likeness (0 to 1)."""
        if not len(self.labels):
            return np.full(len(grams), 0.5)
        out, most = np.zeros(len(grams)), min(neighbours, len(self.labels))
        for row in range(0, len(grams), BLOCK_ROWS):
            near = self.project(grams[row:row + BLOCK_ROWS]) @ self.vectors.T
            best = np.argpartition(near, len(self.labels) - most, axis=1)[:, -most:]
            weight = np.clip(np.take_along_axis(near, best, 1), 1e-6, 1)
            out[row:row + BLOCK_ROWS] = (weight * self.labels[best]).sum(1) / weight.sum(1)
        return np.clip(out, 0, 1)


def fit_space(grams: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> NeighbourModel:
    """Latent space and reference vectors of labelled histograms.

    Buckets count by how far apart their means are for the two labels, in units
    of their spread, so that the space keeps what tells the labels apart rather
    than only what varies most (such as the language).
    """
    good, bad = grams[labels == 1], grams[labels == 0]
    scale = np.ones(grams.shape[1], np.float32)
    if len(good) and len(bad):
        spread = np.sqrt(good.var(0) + bad.var(0)) + 1e-3
        scale = (np.abs(good.mean(0) - bad.mean(0)) / spread).astype(np.float32)
    scaled = grams * scale
    centre = scaled.mean(0) if len(scaled) else np.zeros(grams.shape[1], np.float32)
    scaled = scaled - centre
    # Randomised subspace iteration: a few products find the leading directions.
    basis = np.random.default_rng(0).normal(size=(grams.shape[1], dimensions + 16)).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(scaled.T @ (scaled @ basis))
    _, _, turn = np.linalg.svd(scaled @ basis, full_matrices=False)
    basis = (basis @ turn.T[:, :dimensions]).astype(np.float32)
    model = NeighbourModel(scale, centre, basis, np.zeros((0, basis.shape[1]), np.float32), labels.astype(np.float32))
    return NeighbourModel(scale, centre, basis, model.project(grams).astype(np.float32), model.labels)


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> NeighbourModel:
    """Fit the space on at most ``most`` labelled documents (the bound on what is broadcast).

    ``labels`` has ``doc_id`` and ``quality``.  One task gathers the bounded
    rows as histograms of fixed length; the driver receives the finished model.
    Without labelled documents the model gives every text a score of one half.
    """
    names = ("scale", "centre", "basis", "vectors", "labels")

    def fit(batches):
        rows = [(b.column("grams").flatten().to_numpy(), b.column("label").to_numpy()) for b in batches if b.num_rows]
        if rows:
            grams = np.concatenate([g.astype(np.float32) for g, _ in rows]).reshape(-1, BUCKETS)
            model = fit_space(grams, np.concatenate([label for _, label in rows]))
            yield pa.record_batch([pa.array([np.ascontiguousarray(getattr(model, n), np.float32).tobytes()])
                                   for n in names], names=list(names))

    rows = labelled_histograms(docs, labels, most, BUCKETS).repartition(1).sortWithinPartitions("label", "part", "grams")
    found = map_arrow(rows, fit, ", ".join(f"{n} binary" for n in names)).collect()
    if not found:
        none = np.zeros((0,), np.float32)
        return NeighbourModel(none, none, none, none, none)
    scale, centre, basis, vectors, marks = (np.frombuffer(found[0][n], np.float32) for n in names)
    return NeighbourModel(scale, centre, basis.reshape(BUCKETS, -1), vectors.reshape(len(marks), -1), marks)


def score(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every document; a null text counts as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        grams = words.histograms(*words.flat(part.column("text")), BUCKETS)
        return pa.record_batch([part.column("doc_id"), pa.array(shared.value.vote(grams).astype(np.float64))],
                               names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_arrow(docs.select("doc_id", "text"), words.map_text(work), f"doc_id {kind}, score double")
