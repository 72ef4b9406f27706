"""Hot keys: one order id repeated thousands of times and one district holding most rows.

The tables are made up for the test: hex-like ids, a few malformed times and
prices, answered and unanswered copies of the same order.
"""

from __future__ import annotations

import datetime
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from demandkit.plans import rides
from tests.oracle import assert_same


def _h(i: int) -> str:
    return f"{i:032x}"


@pytest.fixture(scope="module")
def hot_tables() -> str:
    rng = random.Random(7)
    folder = tempfile.mkdtemp(prefix="hot-")
    start = datetime.datetime(2025, 2, 3)
    rows = []
    hot_order_time = "2025-02-04 08:15:00"
    for i in range(3000):
        # One order delivered again and again, unanswered then answered.
        rows.append((_h(1), "NULL" if i % 2 else _h(900), _h(50), _h(100), _h(101), " 12.5 ",
                     hot_order_time, start + datetime.timedelta(days=1, hours=8, minutes=20, seconds=i)))
    for i in range(4000):
        t = start + datetime.timedelta(minutes=rng.randrange(0, 14 * 24 * 60), seconds=rng.randrange(60))
        district = _h(100) if rng.random() < 0.7 else _h(100 + rng.randrange(1, 6))
        driver = rng.choice([None, "NULL", _h(2000 + rng.randrange(50))])
        price = rng.choice(["17.4", "", "n/a", "0", "  9.9", "31"])
        text = t.strftime("%Y-%m-%d %H:%M:%S") if rng.random() > 0.01 else t.strftime("%Y-%m-%dT%H:%M:%S")
        rows.append((_h(10_000 + i), driver, _h(60 + rng.randrange(30)), district, _h(100 + rng.randrange(0, 9)),
                     price, text, t + datetime.timedelta(minutes=rng.randrange(1, 30))))
    cols = list(zip(*rows))
    names = ["order_id", "driver_id", "passenger_id", "start_district", "dest_district", "price", "order_time",
             "ingested_at"]
    pq.write_table(pa.table({n: list(c) for n, c in zip(names, cols)}), os.path.join(folder, "ride_requests.parquet"))
    pq.write_table(pa.table({"district_hash": [_h(100 + k) for k in range(6)], "district_id": [str(k) for k in range(6)]}),
                   os.path.join(folder, "district_map.parquet"))
    return folder


CASES = [
    ("district_slot_gap", rides.district_slot_gap, rides.DISTRICT_SLOT_GAP_SQL),
    ("upsert_current_orders", rides.upsert_current_orders, rides.UPSERT_CURRENT_ORDERS_SQL),
    ("demand_supply", rides.demand_supply, rides.DEMAND_SUPPLY_SQL),
    ("district_daily_report", rides.district_daily_report, rides.DISTRICT_DAILY_REPORT_SQL),
    ("unknown_district_orders", rides.unknown_district_orders, rides.UNKNOWN_DISTRICT_ORDERS_SQL),
    ("quarantine_bad_orders", rides.quarantine_bad_orders, rides.QUARANTINE_BAD_ORDERS_SQL),
    ("top_gap_slots", rides.top_gap_slots, rides.TOP_GAP_SLOTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_hot_keys_match_sql(spark, hot_tables, name, job, sql):
    assert_same(job(spark, hot_tables), sql, hot_tables)


def test_hot_order_counts_once(spark, hot_tables):
    gaps = rides.district_slot_gap(spark, hot_tables)
    row = gaps.where("day = DATE'2025-02-04' AND slot = 50 AND district_hash = '%s'" % _h(100)).head()
    assert row is not None and row["supply"] <= row["demand"]
