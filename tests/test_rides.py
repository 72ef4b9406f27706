"""Ride jobs against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from demandkit.plans import rides
from tests.oracle import assert_same

CASES = [
    ("time_slot", rides.time_slot, rides.TIME_SLOT_SQL),
    ("load_ride_requests", rides.load_ride_requests, rides.LOAD_RIDE_REQUESTS_SQL),
    ("quarantine_bad_orders", rides.quarantine_bad_orders, rides.QUARANTINE_BAD_ORDERS_SQL),
    ("upsert_current_orders", rides.upsert_current_orders, rides.UPSERT_CURRENT_ORDERS_SQL),
    ("load_district_map", rides.load_district_map, rides.LOAD_DISTRICT_MAP_SQL),
    ("load_district_poi", rides.load_district_poi, rides.LOAD_DISTRICT_POI_SQL),
    ("load_traffic_jams", rides.load_traffic_jams, rides.LOAD_TRAFFIC_JAMS_SQL),
    ("load_weather_log", rides.load_weather_log, rides.LOAD_WEATHER_LOG_SQL),
    ("demand_per_slot", rides.demand_per_slot, rides.DEMAND_PER_SLOT_SQL),
    ("supply_per_slot", rides.supply_per_slot, rides.SUPPLY_PER_SLOT_SQL),
    ("demand_supply", rides.demand_supply, rides.DEMAND_SUPPLY_SQL),
    ("filter_answered", rides.filter_answered, rides.FILTER_ANSWERED_SQL),
    ("district_slot_gap", rides.district_slot_gap, rides.DISTRICT_SLOT_GAP_SQL),
    ("top_gap_slots", rides.top_gap_slots, rides.TOP_GAP_SLOTS_SQL),
    ("district_daily_report", rides.district_daily_report, rides.DISTRICT_DAILY_REPORT_SQL),
    ("late_arrivals", rides.late_arrivals, rides.LATE_ARRIVALS_SQL),
    ("unknown_district_orders", rides.unknown_district_orders, rides.UNKNOWN_DISTRICT_ORDERS_SQL),
    ("districts_without_traffic", rides.districts_without_traffic, rides.DISTRICTS_WITHOUT_TRAFFIC_SQL),
    ("district_traffic", rides.district_traffic, rides.DISTRICT_TRAFFIC_SQL),
    ("orders_with_weather", rides.orders_with_weather, rides.ORDERS_WITH_WEATHER_SQL),
    ("weather_answer_rate", rides.weather_answer_rate, rides.WEATHER_ANSWER_RATE_SQL),
    ("flatten_orders", rides.flatten_orders, rides.FLATTEN_ORDERS_SQL),
    ("passenger_retries", rides.passenger_retries, rides.PASSENGER_RETRIES_SQL),
    ("write_gap_csv", rides.write_gap_csv, rides.WRITE_GAP_CSV_SQL),
    ("join_left", rides.join_left, rides.JOIN_LEFT_SQL),
    ("join_right", rides.join_right, rides.JOIN_RIGHT_SQL),
    ("join_inner", rides.join_inner, rides.JOIN_INNER_SQL),
    ("join_full", rides.join_full, rides.JOIN_FULL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_flagship_in_legacy_numbering(spark, request, which):
    folder = request.getfixturevalue(which)
    assert rides.LEGACY_DISTRICT_SLOT_GAP_SQL != rides.DISTRICT_SLOT_GAP_SQL
    assert_same(rides.district_slot_gap(spark, folder, legacy=True), rides.LEGACY_DISTRICT_SLOT_GAP_SQL, folder)


def test_known_slot_numbers(spark):
    from pyspark.sql import functions as F

    from demandkit.functions.timeslots import legacy_slot_of, parse_time, slot_of
    times = ["00:00:00", "00:09:59", "00:10:00", "11:59:59", "12:00:00", "12:10:00", "12:59:59", "13:00:00", "23:59:59"]
    df = spark.createDataFrame([(f"2025-02-03 {t}",) for t in times], "t string").withColumn("ts", parse_time("t"))
    got = [(r[0], r[1]) for r in df.select(slot_of("ts"), legacy_slot_of("ts")).collect()]
    assert got == [(1, 0), (1, 0), (2, 2), (72, 72), (73, 0), (74, 2), (78, 6), (79, 79), (144, 144)]
    bad = spark.createDataFrame([("2025-02-30 10:00:00",), ("2025-02-03T10:00:00",), ("",), (None,), ("2025-02-03 24:00:00",)], "t string")
    assert bad.select(parse_time("t").alias("ts")).where(F.col("ts").isNotNull()).count() == 0


def test_prepare_ride_tables_counts_and_rerun(spark, odd):
    import tempfile
    out = tempfile.mkdtemp(prefix="prepared-")
    first = {r[0]: r[1] for r in rides.prepare_ride_tables(spark, odd, out).collect()}
    expected = {
        "ride_requests": rides.load_ride_requests(spark, odd).count(),
        "orders_quarantine": rides.quarantine_bad_orders(spark, odd).count(),
        "district_map": rides.load_district_map(spark, odd).count(),
        "district_poi": rides.load_district_poi(spark, odd).count(),
        "traffic_jams": rides.load_traffic_jams(spark, odd).count(),
        "weather_log": rides.load_weather_log(spark, odd).count(),
    }
    assert first == expected
    second = {r[0]: r[1] for r in rides.prepare_ride_tables(spark, odd, out).collect()}
    assert second == first


def test_approx_distinct_passengers_error_bound(spark, sf001):
    from tests.oracle import duck_rows
    exact_sql = rides.VALID_ORDERS_SQL.join(["WITH ", """
        SELECT start_district, day, count(DISTINCT passenger_id), count(DISTINCT order_id) FROM slotted GROUP BY ALL"""])
    _, rows = duck_rows(exact_sql, sf001)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    got = {(r[0], r[1]): (r[2], r[3]) for r in rides.approx_distinct_passengers(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for key, (p, o) in got.items():
        ep, eo = exact[key]
        assert o == eo
        assert p == ep if ep <= 10 else abs(p - ep) <= 0.05 * ep


def test_approx_price_quantiles_rank_bound(spark, sf001):
    import math
    from tests.oracle import duck_rows
    sql = rides.VALID_ORDERS_SQL.join(["WITH ", " SELECT start_district, price_num FROM slotted WHERE price_num IS NOT NULL"])
    prices: dict[str, list[float]] = {}
    for d, p in duck_rows(sql, sf001)[1]:
        prices.setdefault(d, []).append(p)
    got = {r[0]: r for r in rides.approx_price_quantiles(spark, sf001).collect()}
    assert got.keys() == prices.keys()
    for d, values in prices.items():
        values.sort()
        n = len(values)
        assert got[d]["n_prices"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[d][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_export_flat_text_round_trip(spark, odd):
    lines = rides.export_flat_text(spark, odd)
    flat = rides.flat_orders(spark, odd).drop("day")
    parsed = spark.read.schema(flat.schema).option("escape", '"').csv(lines.rdd.map(lambda r: r[0]))
    a = sorted(tuple(r) for r in parsed.collect())
    b = sorted(tuple(r) for r in flat.collect())
    assert a == b
