"""The forecast network: it learns, repeats exactly, survives saving and copes with no rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandkit.operators.network import Network, _passes, fit_network, fit_networks


def test_gradient_equals_differences_of_the_error():
    forward, gradient = _passes((3, 4, 2, 2))
    draw = np.random.default_rng(0)
    weights, x, y = draw.normal(size=4 * 4 + 5 * 2 + 3 * 2), draw.normal(size=(5, 3)), draw.normal(size=(5, 2))
    error = lambda w: ((forward(w, x)[-1] - y) ** 2).sum() / 2
    steps = np.eye(len(weights)) * 1e-6
    assert gradient(weights, x, y) == pytest.approx([(error(weights + s) - error(weights - s)) / 2e-6 for s in steps], abs=1e-5)


def test_learns_a_curve_and_repeats(spark, tmp_path):
    rows = spark.range(0, 2000, numPartitions=4).select(((F.col("id") - 1000) / 500).alias("a")).select(
        F.array("a").alias("x"), F.array(F.abs("a") - 1, -F.col("a")).alias("y")).cache()
    network = fit_network(rows, "x", "y", 1, 2, steps=80, rate=0.05)
    network.save(spark, str(tmp_path / "network"))
    again = Network.load(spark, str(tmp_path / "network"))
    assert np.array_equal(again.weights, fit_network(rows, "x", "y", 1, 2, steps=80, rate=0.05).weights)
    errors = again.predict(rows, "x", "found").select([F.avg((F.col("found")[i] - F.col("y")[i]) ** 2) for i in (0, 1)]).head()
    assert errors[0] < 0.1 and errors[1] < 0.1  # a constant forecast has 0.33 and 1.33


def test_several_networks_learn_in_the_same_jobs(spark):
    rows = spark.range(0, 300, numPartitions=2).select((F.col("id") / 300).alias("a"))
    sets = [rows.select(F.array("a").alias("x"), F.array(F.col("a") * slope).alias("y")) for slope in (1.0, -2.0, 0.5)]
    sets.insert(1, sets[0].limit(0))
    spark.sparkContext.setJobGroup("side-by-side", "networks")
    try:
        together = fit_networks(sets, "x", "y", 1, 1, steps=10)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("side-by-side")) <= 10 + 3
    for found, own in zip(together, sets):
        assert np.array_equal(found.weights, fit_network(own, "x", "y", 1, 1, steps=10).weights)


def test_without_rows_the_forecast_stays_zero(spark):
    none = spark.createDataFrame([], "x array<double>, y array<double>")
    network = fit_network(none, "x", "y", 2, 1)
    assert network.predict(none, "x", "found").count() == 0
    one = spark.createDataFrame([([1.0, 2.0],)], "x array<double>")
    assert network.predict(one, "x", "found").head()["found"] == [0.0]


def test_unscaled_network_takes_raw_numbers():
    forward, _ = _passes((2, 3, 2))
    draw = np.random.default_rng(1)
    network, raw = Network((2, 3, 2), draw.normal(size=3 * 3 + 4 * 2)), draw.normal(5, 3, (6, 2))
    means, spreads, scales = [5.0, 4.0], [3.0, 2.0], [10.0, 0.5]
    wanted = forward(network.weights, (raw - means) / spreads)[-1] * scales
    assert forward(network.unscaled(means, spreads, scales).weights, raw)[-1] == pytest.approx(wanted)
