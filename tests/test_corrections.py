"""Results that small, tidy tables don't tell apart: many scores, repeated rows, reruns, empty input, exact times."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from demandkit.functions.timeslots import parse_time
from demandkit.operators import metrics
from demandkit.plans import rides
from demandkit.sources import rides as src


def test_roc_area_of_a_million_distinct_scores(spark):
    draw = F.pmod(F.xxhash64("id"), F.lit(1000))
    scored = spark.range(1_000_000).select((F.col("id") * 1.0).alias("score"), (draw * 1000 < F.col("id")).cast("int").alias("label"))
    label = scored.orderBy("score").toPandas()["label"].to_numpy()
    below = np.cumsum(1 - label)
    exact = below[label == 1].sum() / (label.sum() * (1 - label).sum())
    assert [metrics.area_under_roc(scored).head()["auc"] for _ in range(2)] == pytest.approx([exact] * 2, abs=1e-12)


def test_times_and_prices_end_where_they_should(spark):
    rows = spark.createDataFrame([("2025-02-03 10:00:00",), ("2025-02-03 10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_time("t")).collect()] == [False, True]
    assert [r[0] for r in rows.select(F.lit("1.5\n").rlike(src.DECIMAL_PATTERN)).collect()] == [False, False]


def test_tables_without_a_valid_order(spark, tiny, tmp_path):
    spark.read.parquet(f"{tiny}/ride_requests.parquet").withColumn("order_time", F.lit("")).write.parquet(str(tmp_path / "ride_requests.parquet"))
    for job in (rides.load_ride_requests, rides.upsert_current_orders):
        empty = job(spark, str(tmp_path))
        assert empty.count() == 0 and empty.schema == job(spark, tiny).schema


def test_a_rerun_with_fewer_days_replaces_the_table(spark, tiny, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "x int, day string")
    src.write_partitioned(rows, str(tmp_path / "t"), whole=True)
    src.write_partitioned(rows.where("x = 1"), str(tmp_path / "t"), whole=True)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 1
