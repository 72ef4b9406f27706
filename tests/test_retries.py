"""Wishes for a ride against a plain recount, order by order."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest

from demandkit.operators.retries import passenger_retries

START = datetime.datetime(2025, 2, 3, 22)
COLUMNS = "order_id string, passenger_id string, driver_id string, start_district string, day date, order_ts timestamp_ntz"


def orders(seed, n):
    """Made-up orders around midnight: few passengers, equal times, chains over several hours."""
    pick, rows = random.Random(seed), []
    for i in range(n):
        at = START + datetime.timedelta(minutes=5 * pick.randrange(60))
        rows.append((f"o{i:04}", pick.choice(["a", "b", "c", "d", None]), pick.choice([None, None, None, "x"]), pick.choice("NS"), at.date(), at))
    return rows


def recount(rows, within):
    totals, last, wish = Counter(), {}, {}
    for order, passenger, driver, district, day, at in sorted(rows, key=lambda r: (r[5], r[0])):
        before = last.get(passenger)
        if not (before and before[0] and at - before[1] <= datetime.timedelta(seconds=within)):
            wish[passenger] = (district, day)
            totals[wish[passenger], "wishes"] += 1
        elif before[0]:
            totals[wish[passenger], "unmet"] -= 1
        last[passenger] = (driver is None, at)
        for name, more in (("orders", 1), ("unanswered", driver is None), ("unmet", driver is None)):
            totals[wish[passenger], name] += more
    return {(*key, *(totals[key, n] for n in ("wishes", "orders", "unanswered", "unmet"))) for key, _ in totals}


@pytest.mark.parametrize("seed, n, within", [(1, 200, 600), (2, 40, 600), (3, 60, 3 * 3600), (4, 100, 0), (5, 50, -1), (6, 1, 600), (7, 0, 600)])
def test_equals_a_recount(spark, seed, n, within):
    rows = orders(seed, n)
    found = passenger_retries(spark.createDataFrame(rows, COLUMNS), within)
    assert {tuple(r) for r in found.collect()} == recount(rows, within)
