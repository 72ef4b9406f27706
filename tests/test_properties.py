"""Properties that hold whatever the data: count totals, row preservation, split stability, no look-ahead."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demandkit.operators import features as feat
from demandkit.operators import forecast as fc
from demandkit.operators import relational
from demandkit.operators import rides as ride_ops
from demandkit.plans import rides
from demandkit.session import read_table
from demandkit.sources import rides as src


def test_demand_totals(spark, odd):
    valid = src.valid_orders(read_table(spark, odd, "ride_requests"))
    assert rides.demand_per_slot(spark, odd).agg(F.sum("demand")).head()[0] == valid.count()
    gaps = rides.district_slot_gap(spark, odd)
    distinct = valid.select("start_district", "day", "slot", "order_id").distinct().count()
    assert gaps.agg(F.sum("demand")).head()[0] == distinct
    assert gaps.where((F.col("supply") < 0) | (F.col("supply") > F.col("demand"))).count() == 0


def test_lookups_keep_row_counts(spark, odd):
    valid_count = src.valid_orders(read_table(spark, odd, "ride_requests")).count()
    assert rides.orders_with_weather(spark, odd).count() == valid_count
    flat = rides.flat_orders(spark, odd)
    assert flat.count() == flat.select("order_id").distinct().count()
    assert flat.count() == src.valid_orders(read_table(spark, odd, "ride_requests")).select("order_id").distinct().count()


def test_features_never_read_their_own_slot(spark, odd):
    raw = read_table(spark, odd, "ride_requests")
    orders = src.clean_orders(raw)
    districts = src.district_lookup(read_table(spark, odd, "district_map"))
    traffic = src.traffic_readings(read_table(spark, odd, "traffic_jams"))
    weather = src.weather_per_slot(read_table(spark, odd, "weather_log"))
    first, last = fc.order_day_range(orders)
    day, slot = orders.where("slot = 100").select("day", "slot").head()
    # Drop every order, traffic reading and weather reading of one slot.
    keep = ~((F.col("day") == F.lit(day)) & (F.col("slot") == slot))
    full = fc.slot_features(ride_ops.district_slot_gap(orders, districts), districts, traffic, weather, first, last)
    cut = fc.slot_features(ride_ops.district_slot_gap(orders.where(keep), districts), districts,
                           traffic.where(keep), weather.where(keep), first, last)
    cols = ["district_id", "weekday", "demand_lag1", "demand_lag2", "demand_lag3", "supply_lag1", "supply_lag2",
            "supply_lag3", "weather", "temperature", "level1_roads"]
    row_filter = (F.col("day") == F.lit(day)) & (F.col("slot") == slot)
    a = sorted(tuple(r) for r in full.where(row_filter).select(*cols).collect())
    b = sorted(tuple(r) for r in cut.where(row_filter).select(*cols).collect())
    assert a == b
    assert cut.where(row_filter).agg(F.sum("demand")).head()[0] == 0


def test_unknown_join_kind_raises(spark, odd):
    d = read_table(spark, odd, "district_map")
    with pytest.raises(ValueError):
        relational.join_on_key(d, d, "district_hash", "cross")


def test_dictionary_codes_are_dense(spark, odd):
    codes = feat.dictionary(read_table(spark, odd, "flight_legs"), ["carrier", "origin", "dest"])
    per = codes.groupBy("field").agg(F.count(F.lit(1)).alias("n"), F.max("code").alias("top"), F.min("code").alias("low"))
    assert all(r["low"] == 0 and r["top"] == r["n"] - 1 for r in per.collect())


def test_remove_own_folder_refuses_foreign_paths(spark, odd):
    from demandkit.session import remove_own_folder
    with pytest.raises(ValueError):
        remove_own_folder(spark, odd)


def test_broadcast_only_within_bound(spark):
    from demandkit.session import bounded_broadcast
    small = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    assert bounded_broadcast(small, max_rows=2) is small
    hinted = bounded_broadcast(small, max_rows=3)
    assert hinted is not small and hinted.collect() == small.collect()
