"""Demand, supply and gap over ride orders, and the joins around them.

*Demand* is the number of ride requests, *supply* the number answered by a
driver, and the *gap* their difference: the unanswered requests.  Counts are
per ten-minute slot, city-wide or per start district.

Scale notes
-----------
* Derived lookup tables (for example traffic per district slot) are not
  forced into a broadcast: adaptive query execution measures them at run
  time and switches to a broadcast join only when they are small.
* Every aggregation is a hash aggregate with a partial (map-side) step, so a
  district holding a large share of the rows never lands whole in one task.
* Distinct counts are two-level aggregates keyed by ``order_id`` first, which
  spreads even a hot district evenly over the shuffle.
* Dimension tables (district map, points of interest, weather, traffic per
  slot) are broadcast only after :func:`bounded_broadcast` counted them;
  above the bound the planner falls back to a shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.timeslots import slot_key, slot_of
from demandkit.operators.repeats import reduce_repeated
from demandkit.session import bounded_broadcast
from demandkit.sources.rides import CLEAN_ORDER_COLUMNS, answered, latest_traffic_per_slot, parse_price


# Days of districts whose traffic levels are broadcast, each with up to 144 levels.
MOST_DISTRICT_DAYS = 50_000


def demand_per_slot(valid: DataFrame) -> DataFrame:
    """City-wide number of valid order rows per slot; repeats count every time."""
    return (
        valid.groupBy("day", "slot")
        .agg(F.count(F.lit(1)).alias("demand"))
        .select(F.concat_ws("-", F.date_format("day", "yyyy-MM-dd"), F.col("slot").cast("string")).alias("time_slot"),
                "day", "slot", "demand")
    )


def supply_per_slot(valid: DataFrame) -> DataFrame:
    """City-wide number of answered valid order rows per slot (slots with none are absent)."""
    return demand_per_slot(valid.where(answered("driver_id"))).withColumnRenamed("demand", "supply")


def demand_supply(valid: DataFrame) -> DataFrame:
    """Demand and supply side by side per slot in one aggregate; supply is 0, never null."""
    agg = valid.groupBy("day", "slot").agg(
        F.count(F.lit(1)).alias("demand"),
        F.count(F.when(answered("driver_id"), 1)).alias("supply"),
    )
    return agg.select(
        F.concat_ws("-", F.date_format("day", "yyyy-MM-dd"), F.col("slot").cast("string")).alias("time_slot"),
        "day", "slot", "demand", "supply", (F.col("demand") - F.col("supply")).alias("gap"),
    )


def district_slot_gap(orders: DataFrame, districts: DataFrame) -> DataFrame:
    """Distinct requests, answered requests and gap per (start district, day, slot).

    ``orders`` are clean orders (``driver_id`` null when unanswered).  A
    request repeated or re-sent counts once, and counts as answered when any
    of its rows has a driver.
    """
    per_order = orders.groupBy("start_district", "day", "slot", "order_id").agg(
        F.max(F.col("driver_id").isNotNull().cast("int")).alias("answered")
    )
    gaps = per_order.groupBy("start_district", "day", "slot").agg(
        F.count(F.lit(1)).alias("demand"),
        F.sum("answered").cast("long").alias("supply"),
    )
    lookup = bounded_broadcast(districts.select("district_hash", "district_id"))
    return (
        gaps.withColumnRenamed("start_district", "district_hash")
        .join(lookup, "district_hash", "left")
        .select("district_hash", "district_id", "day", "slot", "demand", "supply",
                (F.col("demand") - F.col("supply")).alias("gap"))
    )


def top_gap_slots(gaps: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` district slots with the largest gap, ranked 1..k with full tie-breaks.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one
    small merge, so no task sees more than ``k`` rows per partition.
    """
    top = gaps.orderBy(F.desc("gap"), "district_hash", "day", "slot").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("gap"), "district_hash", "day", "slot"))
    return top.select(rank.cast("int").alias("rank"), "district_hash", "district_id", "day", "slot",
                      "demand", "supply", "gap")


def latest_versions(orders: DataFrame, by: Sequence[str] = ("order_id",)) -> DataFrame:
    """The latest of the order versions: one row per ``order_id``, or per combination of the columns ``by``.

    The greatest ``ingested_at`` wins; ties prefer an answered row, then the
    greatest driver id, then the greatest raw price, passenger, start district,
    destination and order time.  The choice is a ``max`` over one struct, in
    which nulls are lowest: a commutative and idempotent reduction, so the
    result does not depend on row order or batching, and merging a batch twice
    changes nothing.

    ``orders`` has the columns of :func:`~demandkit.sources.current_table.versions`.
    What follows from them is left to :func:`typed_versions`, so that it is not
    shuffled.
    """
    rank = F.struct("ingested_at", "driver_id", "raw_price", "passenger_id", "start_district", "dest_district", "order_ts")
    best = orders.groupBy(*by).agg(F.max(rank).alias("r"))
    return best.select("order_id", "r.driver_id", "r.passenger_id", "r.start_district", "r.dest_district",
                       "r.raw_price", "r.order_ts", "r.ingested_at")


def typed_versions(orders: DataFrame) -> DataFrame:
    """Order versions as clean orders: with their price as a number, day and slot."""
    return (orders.withColumn("price", parse_price("raw_price")).withColumn("day", F.to_date("order_ts"))
            .withColumn("slot", slot_of("order_ts")).withColumn("time_slot", slot_key("day", "slot")).select(*CLEAN_ORDER_COLUMNS))


def latest_orders(orders: DataFrame) -> DataFrame:
    """The :func:`latest_versions`, one row per order, for tables that are written: orders sent only once are not shuffled."""
    return reduce_repeated(orders, ["order_id"], latest_versions)


def current_orders(orders: DataFrame, by: Sequence[str] = ("order_id",)) -> DataFrame:
    """The clean order of each of the :func:`latest_versions`."""
    return typed_versions(latest_versions(orders, by))


def district_daily_report(current: DataFrame, districts: DataFrame) -> DataFrame:
    """Requests, answered requests, answer rate, mean fare and distinct passengers per district and day."""
    agg = current.groupBy("start_district", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("driver_id").alias("answered"),
        F.avg("price").alias("mean_price"),
        F.count_distinct("passenger_id").alias("passengers"),
    )
    lookup = bounded_broadcast(districts.select("district_hash", "district_id"))
    return (
        agg.withColumnRenamed("start_district", "district_hash")
        .join(lookup, "district_hash", "left")
        .select("district_hash", "district_id", "day", "orders", "answered",
                (F.col("answered") / F.col("orders")).alias("answer_rate"), "mean_price", "passengers")
    )


def approx_distinct_passengers(valid: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct passengers and exact distinct orders per (start district, day).

    Passengers are counted with a mergeable HyperLogLog sketch (relative
    standard error about 0.8% at ``lg_config_k=14``; small counts are kept
    exactly by the sketch's list mode).  Orders use an exact distinct count.
    """
    return (
        valid.groupBy("start_district", "day")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("passenger_id", lg_config_k)).alias("passengers"),
            F.count_distinct("order_id").alias("orders"),
        )
        .withColumnRenamed("start_district", "district_hash")
    )


def approx_price_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile fare per start district.

    ``percentile_approx`` returns an actual fare whose rank is within
    ``n / accuracy`` of the exact rank; it aggregates partially on each
    executor, so a hot district is no problem.
    """
    priced = orders.where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        priced.groupBy("start_district")
        .agg(F.count(F.lit(1)).alias("n_prices"), q.alias("q"))
        .select(F.col("start_district").alias("district_hash"), "n_prices",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def late_arrivals(valid: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Rows, rows arriving later than the limit, and the largest lag (whole seconds) per order day."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("ingested_at"))
    return valid.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag_us > F.lit(limit_seconds * 1_000_000), 1)).alias("late_rows"),
        F.floor(F.max(lag_us) / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
    )


def unknown_district_orders(raw_orders: DataFrame, districts: DataFrame) -> DataFrame:
    """District hashes used by orders (start or destination) that the lookup does not know.

    One scan emits two (role, hash) rows per order; the anti-join runs
    against the broadcast lookup when it is small enough.
    """
    uses = raw_orders.select(
        "order_id",
        F.explode(F.array(
            F.struct(F.lit("start").alias("role"), F.col("start_district").alias("district_hash")),
            F.struct(F.lit("dest").alias("role"), F.col("dest_district").alias("district_hash")),
        )).alias("u"),
    ).select("u.role", "u.district_hash", "order_id")
    known = bounded_broadcast(districts.select("district_hash").distinct())
    return (
        uses.join(known, "district_hash", "left_anti")
        .groupBy("role", "district_hash")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"))
    )


def districts_without_traffic(districts: DataFrame, raw_traffic: DataFrame) -> DataFrame:
    """Known districts never named by a traffic reading.

    The traffic side is first reduced to its distinct hashes (a partial
    aggregate), so the big table is never shuffled whole.
    """
    seen = raw_traffic.select("district_hash").distinct()
    return (
        districts.select("district_hash", "district_id").distinct()
        .join(seen, "district_hash", "left_anti")
    )


def district_traffic(districts: DataFrame, raw_traffic: DataFrame) -> DataFrame:
    """Left join of the district map to raw traffic readings.

    Written as (readings joined to the broadcast map) union (districts with
    no reading), so the large traffic table streams through a map-side join
    instead of being shuffled to meet the small preserved side.
    """
    cols = ["district_hash", "district_id", "tj_level", "more_levels", "tj_time"]
    lookup = bounded_broadcast(districts.select("district_hash", "district_id"))
    matched = raw_traffic.join(lookup, "district_hash", "inner").select(*cols)
    missing = districts_without_traffic(districts, raw_traffic).select(
        "district_hash", "district_id",
        F.lit(None).cast("string").alias("tj_level"),
        F.lit(None).cast("array<string>").alias("more_levels"),
        F.lit(None).cast("string").alias("tj_time"),
    )
    return matched.unionByName(missing)


def orders_with_weather(valid: DataFrame, weather_slots: DataFrame) -> DataFrame:
    """Each valid order row with its slot's weather reading; the row count never changes."""
    w = bounded_broadcast(weather_slots.select("day", "slot", "weather", "temperature", "pm25"))
    return valid.join(w, ["day", "slot"], "left").select(
        "order_id",
        F.when(answered("driver_id"), F.col("driver_id")).alias("driver_id"),
        "start_district", "day", "slot", "weather", "temperature", "pm25",
    )


def flatten_orders(current: DataFrame, districts: DataFrame, poi: DataFrame,
                   traffic: DataFrame, weather_slots: DataFrame) -> DataFrame:
    """One wide row per current order: district ids and congestion at both ends, weather, facility.

    ``traffic`` holds typed readings (see ``traffic_readings``); the reading
    of a district's slot is the latest, ties to the largest trimmed level.
    Every lookup is a left join against a table with one row per key, so
    orders are never dropped or duplicated.  The result keeps ``day`` for
    partitioned writes.
    """
    lookup = bounded_broadcast(districts.select("district_hash", "district_id"))
    # One row per district and day, with the levels by slot: small enough to be
    # broadcast for many more districts than a row per slot, so that the wide
    # order rows need not be shuffled to meet them.
    day_levels = bounded_broadcast(latest_traffic_per_slot(traffic).groupBy("district_hash", "day").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "tj_level"))).alias("levels")), MOST_DISTRICT_DAYS)
    w = bounded_broadcast(weather_slots.select("day", "slot", "weather", "temperature", "pm25"))
    facility = bounded_broadcast(poi.select("district_hash", "poi_class"))

    def ends(df: DataFrame, side: str) -> DataFrame:
        hash_col = f"{side}_district"
        ids = lookup.select(F.col("district_hash").alias(hash_col), F.col("district_id").alias(f"{side}_region_id"))
        lv = day_levels.select(F.col("district_hash").alias(hash_col), "day", "levels")
        return (df.join(ids, hash_col, "left").join(lv, [hash_col, "day"], "left")
                .withColumn(f"{side}_region_tj_level", F.col("levels")[F.col("slot")]).drop("levels"))

    out = ends(ends(current, "start"), "dest")
    out = out.join(w, ["day", "slot"], "left")
    out = out.join(facility.withColumnRenamed("district_hash", "start_district"), "start_district", "left")
    return out.select(
        "order_id", "driver_id", "passenger_id",
        F.col("start_district").alias("start_region"), "start_region_id", "start_region_tj_level",
        F.col("dest_district").alias("dest_region"), "dest_region_id", "dest_region_tj_level",
        "price", "weather", "temperature", F.col("pm25").alias("pm2p5"), "poi_class", "time_slot", "day",
    )


def answer_rate_by_weather(orders_weather: DataFrame) -> DataFrame:
    """Orders, answered orders and answer rate per weather code of the order's slot (null: no reading)."""
    return orders_weather.groupBy("weather").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("driver_id").alias("answered"),
    ).select("weather", "orders", "answered", (F.col("answered") / F.col("orders")).alias("answer_rate"))
