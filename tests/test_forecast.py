"""Slot features and forecasts: DuckDB statements and the forecast quality law."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from demandkit.operators import forecast as fc
from demandkit.operators import order_risk
from demandkit.operators.metrics import area_under_roc
from demandkit.plans import forecast
from tests.oracle import assert_same

CASES = [
    ("slot_features", forecast.slot_features, forecast.SLOT_FEATURES_SQL),
    ("forecast_baseline", forecast.forecast_baseline, forecast.FORECAST_BASELINE_SQL),
    ("district_weekly_profile", forecast.district_weekly_profile, forecast.DISTRICT_WEEKLY_PROFILE_SQL),
    ("congestion_gap_correlation", forecast.congestion_gap_correlation, forecast.CONGESTION_GAP_CORRELATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_model_not_worse_than_baseline(spark, sf):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    preds = forecast.forecast_demand_supply(spark, folder)
    base = forecast.forecast_baseline(spark, folder)
    m = preds.agg(fc.rmse_of(preds, "demand", "pred_demand")).head()[0]
    b = base.agg(fc.rmse_of(base, "demand", "pred_demand")).head()[0]
    assert preds.where((F.col("pred_demand") < 0) | (F.col("pred_supply") < 0)).count() == 0
    assert preds.count() == base.count()
    assert m <= 1.05 * b


def test_neural_forecast_laws(spark, sf001):
    preds = forecast.forecast_neural_network(spark, sf001).cache()
    base = forecast.forecast_baseline(spark, sf001)
    assert preds.count() == base.count()
    assert preds.where((F.col("pred_demand") < 0) | (F.col("pred_supply") < 0)).count() == 0
    for target in ("demand", "supply"):
        m, b = (rows.agg(fc.rmse_of(rows, target, f"pred_{target}")).head()[0] for rows in (preds, base))
        assert m <= 1.05 * b, target


def test_new_days_use_nothing_from_those_days(spark, sf001, tmp_path):
    preds = forecast.forecast_new_days(spark, sf001, out_path=str(tmp_path / "out")).cache()
    districts = spark.read.parquet(f"{sf001}/district_map.parquet").select("district_hash").distinct().count()
    assert preds.count() == preds.select("district_id", "day", "slot").distinct().count() == districts * 5 * 144
    assert preds.where((F.col("pred_demand") < 0) | (F.col("pred_supply") < 0)).count() == 0
    assert preds.agg(F.sum("demand")).head()[0] > 0
    error = {(r["forecaster"], r["target"]): r["rmse"] for r in spark.read.json(str(tmp_path / "out" / "test_error")).collect()}
    for target in ("demand", "supply"):
        assert error["model", target] <= 1.05 * error["baseline", target]
    for name in ("ride_requests", "district_map"):
        os.symlink(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{sf001}/test_requests.parquet").limit(0).write.parquet(str(tmp_path / "test_requests.parquet"))
    blind = forecast.forecast_new_days(spark, str(tmp_path))
    assert blind.agg(F.sum("demand")).head()[0] == 0
    columns = ["district_id", "day", "slot", F.round("pred_demand", 9), F.round("pred_supply", 9)]
    assert preds.select(*columns).exceptAll(blind.select(*columns)).count() == 0


def test_risk_of_orders_in_unknown_districts(spark, sf001, tmp_path):
    risks = forecast.predict_unanswered_orders(spark, sf001, str(tmp_path / "out")).cache()
    assert risks.count() == risks.select("order_id").distinct().count() > 5000
    assert area_under_roc(risks, score="probability").head()[0] >= 0.57
    assert (tmp_path / "out" / "model").exists()
    # The later orders again, without drivers and from a district that no earlier order knows.
    for name in ("ride_requests", "district_map", "district_poi", "traffic_jams", "weather_log", "test_jams", "test_weather"):
        os.symlink(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    later = spark.read.parquet(f"{sf001}/test_requests.parquet")
    new = F.when(F.xxhash64("order_id") % 2 == 0, F.lit("nowhere")).otherwise(F.col("start_district"))
    later.withColumns({"driver_id": F.lit(None).cast("string"), "start_district": new}).write.parquet(str(tmp_path / "test_requests.parquet"))
    blind = forecast.predict_unanswered_orders(spark, str(tmp_path))
    assert blind.count() == risks.count() and blind.where("label = 0 or probability is null").count() == 0


def test_chosen_forecaster_comes_closest(spark, sf001, tmp_path):
    found = forecast.choose_forecast_model(spark, sf001, days=1, out_path=str(tmp_path)).cache()
    names = [f"{f}_{t}" for f in forecast.FORECASTERS for t in ("demand", "supply")]
    assert found.where(" OR ".join(f"{n} IS NULL OR {n} < 0" for n in names)).count() == 0
    assert found.count() == found.select("district_hash", "slot").distinct().count()
    errors = found.agg(*[fc.rmse_of(found, n.split("_")[1], n).alias(n) for n in names]).head().asDict()
    for name in names:
        assert errors[name] <= 1.05 * errors["mean_" + name.split("_")[1]]
    sums = {f: errors[f"{f}_demand"] + errors[f"{f}_supply"] for f in forecast.FORECASTERS}
    assert {r.chosen for r in found.select("chosen").distinct().collect()} == {min(sums, key=sums.get)}
    assert (tmp_path / "model").exists() and spark.read.json(str(tmp_path / "errors")).count() == 1


def test_no_task_learns_from_a_whole_file(spark):
    texts = [F.lit("x").alias(c) for c in order_risk.CATEGORIES]
    orders = spark.range(0, 10_000, 1, 1).select(F.lit(1.0).alias("label"), *texts, *[F.col("id").cast("double").alias(c) for c in order_risk.NUMBERS])
    tasks = order_risk.dealt_out(orders, 500).groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).head()
    assert tasks[0] == 10_000 and tasks[1] <= 600


def test_orders_are_read_once_for_counts_and_days(spark, tmp_path):
    rows = [("a", None, "d1", "2025-03-01 00:05:00"), ("a", "x", "d1", "2025-03-01 00:06:00"), ("b", None, "d2", "2025-03-04 12:00:00")]
    orders = spark.createDataFrame(rows, "order_id string, driver_id string, start_district string, at string").selectExpr(
        "order_id", "driver_id", "start_district", "to_date(at) AS day", "hour(at) * 6 + 1 AS slot")
    orders.write.parquet(str(tmp_path / "orders"))
    districts = spark.createDataFrame([("d1", "1")], "district_hash string, district_id string")
    gaps, first, last = forecast._slot_counts(spark.read.parquet(str(tmp_path / "orders")), districts)
    assert (str(first), str(last)) == ("2025-03-01", "2025-03-04")
    assert {(r.district_hash, r.slot, r.demand, r.supply) for r in gaps.collect()} == {("d1", 1, 1, 1), ("d2", 73, 1, 0)}
    assert not [f for f in gaps.inputFiles() if str(tmp_path / "orders") in f]
