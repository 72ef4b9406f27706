"""Order history, driver moves and completed readings against plain recounts and on small tables with odd rows."""

from __future__ import annotations

import datetime
import random

import pytest

from demandkit.operators import drift, readings
from demandkit.operators.relocations import driver_relocations
from demandkit.plans import forecast, rides
from demandkit.session import read_table
from tests.oracle import assert_same

MONDAY = datetime.datetime(2025, 2, 3, 22)
RAW = ("order_id string, driver_id string, passenger_id string, start_district string, dest_district string, "
       "price string, order_time string, ingested_at timestamp_ntz")


@pytest.mark.parametrize("folder", ["tiny", "odd"])
@pytest.mark.parametrize("job, sql", [
    (rides.driver_relocations, rides.DRIVER_RELOCATIONS_SQL), (rides.order_history, rides.ORDER_HISTORY_SQL),
    (forecast.order_drift, forecast.ORDER_DRIFT_SQL), (forecast.complete_readings, forecast.COMPLETE_READINGS_SQL)])
def test_jobs_match_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert assert_same(job(spark, path), sql, path) > 0


def test_moves_equal_a_walk_through_the_rides(spark):
    """Made-up rides: equal times, pauses over several hours, one driver with most rides."""
    pick = random.Random(3)
    rows = [(f"o{i:03}", pick.choice(["a", "a", "a", "b", None]), MONDAY + datetime.timedelta(minutes=20 * pick.randrange(40)),
             pick.choice("NS"), pick.choice("NSX")) for i in range(120)]
    found = driver_relocations(
        spark.createDataFrame(rows, "order_id string, driver_id string, order_ts timestamp_ntz, start_district string, dest_district string"),
        spark.createDataFrame([("N", "1"), ("S", "2")], "district_hash string, district_id string"))
    moves, last = {}, {}
    for _, driver, at, start, dest in sorted((r for r in rows if r[1]), key=lambda r: (r[2], r[0])):
        if driver in last:
            moves.setdefault((last[driver][0], start), []).append((driver, (at - last[driver][1]).total_seconds()))
        last[driver] = (dest, at)
    ids = {"N": "1", "S": "2", "X": None}
    expected = {(a, b, ids[a], ids[b], len(m), len({d for d, _ in m}), sum(p for _, p in m) / len(m)) for (a, b), m in moves.items()}
    assert {tuple(r) for r in found.collect()} == expected


def delivery(order, driver, minutes, price="5"):
    return order, driver, "p", "N", "S", price, "2025-02-03 10:00:00", MONDAY + datetime.timedelta(minutes=minutes)


def test_readings_last_until_the_next_value(spark):
    jams = [("N", "1:7", ["2:x", " 3:4 ", "3:9"], "2025-01-01 00:00:00"), ("N", None, None, "2025-02-03 00:15:00"),
            ("N", "1:2", [], "2025-02-03 00:25:00"), ("N", "1:8", [], "2025-02-05 00:00:00"), ("N", "1:1", [], "not a time")]
    sky = [("2025-02-03 00:11:00", 3, float("nan"), None), ("2025-02-03 00:11:00", 2, 1.5, None)]
    day = datetime.date(2025, 2, 3)
    found = readings.complete_readings(
        spark.createDataFrame([("N", "1")], "district_hash string, district_id string"),
        spark.createDataFrame(jams, "district_hash string, tj_level string, more_levels array<string>, tj_time string"),
        spark.createDataFrame(sky, "report_time string, weather int, temperature double, pm25 double"), day, day)
    rows = {r.slot: r for r in found.collect()}
    assert len(rows) == 144
    month = 33 * 144
    assert [(rows[s].level1_roads, rows[s].level1_age, rows[s].level2_roads, rows[s].level3_roads) for s in (1, 2, 3, 144)] == [
        (7, month, None, 9), (7, month + 1, None, 9), (2, 0, None, 9), (2, 141, None, 9)]
    assert [(rows[s].weather, rows[s].weather_age, rows[s].temperature, rows[s].pm25) for s in (1, 2, 4)] == [
        (None, None, None, None), (3, 0, 1.5, None), (3, 2, 1.5, None)]


def test_drift_of_small_tables(spark):
    types = "kind string, size double"
    known = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", float("nan")), (None, None)], types)
    later = spark.createDataFrame([("a", 2.0), ("c", 3.0)], types)
    found = {r.column: tuple(r)[1:] for r in drift.column_drift(known, later, ["kind"], ["size"]).collect()}
    assert found["kind"] == (pytest.approx(0.5), 0.5, 0.25, 0.0)
    assert found["size"] == (0.5, 0.5, 0.5, 0.0)
    nothing = {r.column: tuple(r)[1:] for r in drift.column_drift(known, later.limit(0), ["kind"], ["size"]).collect()}
    assert nothing == {"kind": (None, None, 0.25, None), "size": (None, None, 0.5, None)}
