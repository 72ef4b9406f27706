"""A feed-forward neural network that forecasts numbers, trained on all rows at once.

Spark reads the rows in every step and each task adds up their gradients; only
those sums, one number for each weight and task, reach the driver.  The size of
the network depends on neither the number of rows nor the size of the forecast
numbers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Gradients travel as whole numbers of this fraction: their sum then doesn't depend on the order of tasks.
UNIT = 2.0 ** -40


def _passes(sizes: Sequence[int]):
    """Functions that run a network forwards, and that give its summed gradient of half the squared error."""
    cuts = np.cumsum([0] + [(a + 1) * b for a, b in zip(sizes, sizes[1:])])

    def layers(weights):
        return [weights[i:j].reshape(a + 1, b) for i, j, a, b in zip(cuts, cuts[1:], sizes, sizes[1:])]

    def forward(weights, x):
        outputs, last = [x], len(sizes) - 2
        for i, layer in enumerate(layers(weights)):
            z = outputs[-1] @ layer[:-1] + layer[-1]
            outputs.append(z if i == last else np.tanh(z))
        return outputs

    def gradient(weights, x, wanted):
        outputs = forward(weights, x)
        error, parts = outputs[-1] - wanted, []
        for layer, inputs in zip(reversed(layers(weights)), reversed(outputs[:-1])):
            parts.append(np.vstack([inputs.T @ error, error.sum(0)]).ravel())
            error = (error @ layer[:-1].T) * (1 - inputs * inputs)
        return np.concatenate(parts[::-1])

    return forward, gradient


@dataclass(frozen=True)
class Network:
    """Layer sizes, inputs first, and all weights in one array."""

    sizes: tuple[int, ...]
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the network as one row, replacing an earlier one."""
        spark.createDataFrame([(list(self.sizes), self.weights.tolist())], "sizes array<int>, weights array<double>").write.mode(
            "overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Network:
        """Read a saved network."""
        row = spark.read.parquet(path).head()
        return Network(tuple(row["sizes"]), np.array(row["weights"]))

    def unscaled(self, means: Sequence[float], spreads: Sequence[float], scales: Sequence[float]) -> Network:
        """The same network for inputs and outputs that are not standardised."""
        weights, n, outs = self.weights.copy(), self.sizes[0], self.sizes[-1]
        first = weights[:(n + 1) * self.sizes[1]].reshape(n + 1, -1)
        first[:-1] /= np.array(spreads)[:, None]
        first[-1] -= np.array(means) @ first[:-1]
        weights[-(self.sizes[-2] + 1) * outs:].reshape(-1, outs)[:] *= np.array(scales)
        return Network(self.sizes, weights)

    def predict(self, rows: DataFrame, inputs: str, output: str) -> DataFrame:
        """Add the forecast numbers of each row as array ``output``; ``inputs`` names an array column."""
        forward, _ = _passes(self.sizes)
        weights, width = self.weights, self.sizes[-1]

        def work(batches):
            for batch in batches:
                x = batch.column(inputs).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                found = forward(weights, x)[-1] if batch.num_rows else np.zeros((0, width))
                ends = np.arange(0, found.size + 1, width, dtype=np.int32)
                column = pa.ListArray.from_arrays(ends, found.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, output])

        return rows.mapInArrow(work, rows.withColumn(output, F.array(F.lit(0.0))).schema)


def fit_network(rows: DataFrame, inputs: str, wanted: str, n_inputs: int, n_outputs: int, hidden: Sequence[int] = (16, 8),
                steps: int = 30, rate: float = 0.04, seed: int = 1234) -> Network:
    """Train on every row, with arrays of standardised numbers in ``inputs`` and ``wanted``.

    ``rows`` are read once and kept as blocks of numbers; each step is one pass
    over those.  The step sizes follow Adam.  The last layer starts at zero, and so does the
    forecast; without rows it stays there.  The same rows in the same files and
    the same seed give the same network.
    """
    return fit_networks([rows], inputs, wanted, n_inputs, n_outputs, hidden, steps, rate, seed)[0]


def fit_networks(sets: Sequence[DataFrame], inputs: str, wanted: str, n_inputs: int, n_outputs: int, hidden: Sequence[int] = (16, 8),
                 steps: int = 30, rate: float = 0.04, seed: int = 1234) -> list[Network]:
    """One network for each of several sets of rows, each the same as :func:`fit_network` gives.

    They learn side by side: a step is one Spark job for all of them, however
    many there are.
    """
    sizes = (n_inputs, *hidden, n_outputs)
    draw = np.random.default_rng(seed)
    starts = [np.vstack([draw.normal(0, a ** -0.5, (a, b)), np.zeros(b)]) for a, b in zip(sizes, sizes[1:])]
    starts[-1][:] = 0
    weights = np.tile(np.concatenate([s.ravel() for s in starts]), (len(sets), 1))
    _, gradient = _passes(sizes)
    slope, spread = np.zeros_like(weights), np.zeros_like(weights)
    blocks = reduce(DataFrame.unionAll, [_blocks(rows, i, inputs, wanted) for i, rows in enumerate(sets)]).rdd.persist(StorageLevel.MEMORY_AND_DISK)
    counts = blocks.map(lambda b: (b.network, b.n)).reduceByKey(int.__add__).collectAsMap()

    def sums(current):
        def work(part):
            totals = {}
            for b in part:
                x, y = np.frombuffer(b.x).reshape(b.n, -1), np.frombuffer(b.wanted).reshape(b.n, -1)
                totals[b.network] = totals.get(b.network, 0.0) + gradient(current[b.network], x, y)
            return [(i, np.rint(total / counts[i] / UNIT).astype(np.int64)) for i, total in totals.items()]

        return blocks.mapPartitions(work)

    for step in range(1, steps + 1 if counts else 1):
        found = np.zeros(weights.shape, np.int64)
        for i, part in sums(weights).collect():
            found[i] += part
        found = found * UNIT
        slope, spread = 0.9 * slope + 0.1 * found, 0.99 * spread + 0.01 * found * found
        weights = weights - rate * (slope / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    blocks.unpersist()
    return [Network(sizes, own) for own in weights]


def _blocks(rows: DataFrame, network: int, inputs: str, wanted: str) -> DataFrame:
    """The numbers of some thousand rows at a time as bytes, so that no step has to convert each row again."""
    def work(batches):
        for batch in batches:
            if batch.num_rows:
                x, y = (batch.column(c).flatten().to_numpy(zero_copy_only=False).tobytes() for c in (inputs, wanted))
                yield pa.RecordBatch.from_pydict({"network": pa.array([network], pa.int32()), "n": pa.array([batch.num_rows], pa.int64()),
                                                  "x": pa.array([x], pa.binary()), "wanted": pa.array([y], pa.binary())})

    return rows.select(inputs, wanted).mapInArrow(work, "network int, n long, x binary, wanted binary")
