"""Scan and buyer jobs: statistics against DuckDB, model quality laws, clustering laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from demandkit.operators import clustering, stats


def test_known_statistics(spark):
    # Small vectors x = 1..4 and y = 5, 6, 6, 6 with known answers.
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 6.0), (3.0, 6.0), (4.0, 6.0)], "x double, y double")
    s = {r["column"]: r for r in stats.column_stats(df, ["x"]).collect()}["x"]
    assert (s["max"], s["min"], s["mean"], s["l1"]) == (4.0, 1.0, 2.5, 10.0)
    assert s["variance"] == pytest.approx(1.666667, abs=1e-6) and s["l2"] == pytest.approx(5.477226, abs=1e-6)
    p = {(r["row_col"], r["col_col"]): r["value"] for r in stats.pearson_matrix(df, ["x", "y"]).collect()}
    assert p[("x", "y")] == pytest.approx(0.774597, abs=1e-6) and p[("y", "x")] == p[("x", "y")]
    sp = {(r["row_col"], r["col_col"]): r["value"] for r in stats.spearman_matrix(df, ["x", "y"]).collect()}
    assert sp[("x", "y")] == pytest.approx(0.774597, abs=1e-6)


def test_spearman_differs_from_pearson_and_ignores_monotone_maps(spark):
    rows = [(float(i), float(i) ** 3) for i in range(1, 8)]
    df = spark.createDataFrame(rows, "x double, y double")
    sp = {(r["row_col"], r["col_col"]): r["value"] for r in stats.spearman_matrix(df, ["x", "y"]).collect()}
    pe = {(r["row_col"], r["col_col"]): r["value"] for r in stats.pearson_matrix(df, ["x", "y"]).collect()}
    assert sp[("x", "y")] == pytest.approx(1.0) and pe[("x", "y")] < 0.99


def test_constant_column_gives_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, c double")
    p = {(r["row_col"], r["col_col"]): r["value"] for r in stats.pearson_matrix(df, ["x", "c"]).collect()}
    assert p[("x", "c")] is None and p[("c", "c")] is None and p[("x", "x")] == 1.0


def test_chi_square_known_value(spark):
    # Observed 43 of "a" and 9 of "b" against expected weights 44 and 4.
    rows = [("a",)] * 43 + [("b",)] * 9
    df = spark.createDataFrame(rows, "c string")
    r = stats.chi_square_fit(df, "c", {"a": 44.0, "b": 4.0}).head()
    assert r["statistic"] == pytest.approx(5.482517, abs=1e-6)
    assert r["dof"] == 1 and r["p_value"] == pytest.approx(0.019208, abs=1e-6)


def test_chi_square_unexpected_category_fails(spark):
    df = spark.createDataFrame([("a",), ("z",)], "c string")
    with pytest.raises(Exception):
        stats.chi_square_fit(df, "c", {"a": 1.0}).collect()


def _accuracy(df, label="label"):
    n = df.count()
    return df.where(F.col(label) == F.col("prediction")).count() / n


def _majority_share(df, label):
    n = df.count()
    return df.groupBy(label).count().agg(F.max("count")).head()[0] / n
