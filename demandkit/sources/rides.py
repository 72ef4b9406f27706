"""Ride tables: validation, typing and slotting of the five raw inputs.

Raw inputs (one table each):

* orders: ``order_id, driver_id, passenger_id, start_district, dest_district,
  price (text), order_time (text), ingested_at``.  ``driver_id`` is the text
  ``NULL`` (or a real null) when nobody answered.
* district map: ``district_hash, district_id``.
* points of interest: ``district_hash, poi_class, more_classes``.
* traffic: ``district_hash, tj_level, more_levels, tj_time``.
* weather: ``report_time, weather, temperature, pm25``.

The functions here are pure DataFrame transformations; the writers put the
results on storage partitioned by day so later jobs prune by date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.functions.timeslots import legacy_slot_of, parse_time, slot_key, slot_of

# Raw order columns, in table order.
ORDER_COLUMNS = [
    "order_id", "driver_id", "passenger_id", "start_district", "dest_district",
    "price", "order_time", "ingested_at",
]

# Clean order columns, in table order.
CLEAN_ORDER_COLUMNS = [
    "order_id", "driver_id", "passenger_id", "start_district", "dest_district",
    "price", "order_ts", "day", "slot", "time_slot", "ingested_at",
]

CLEAN_ORDER_TYPES = (
    "order_id string, driver_id string, passenger_id string, start_district string, dest_district string, "
    "price double, order_ts timestamp_ntz, day date, slot int, time_slot string, ingested_at timestamp_ntz"
)

# A price is a plain decimal number once spaces are trimmed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def answered(driver_id: Column | str = "driver_id") -> Column:
    """True when the raw driver id names a driver (neither null nor the text ``NULL``)."""
    c = F.col(driver_id) if isinstance(driver_id, str) else driver_id
    return c.isNotNull() & (c != F.lit("NULL"))


def parse_price(price: Column | str = "price") -> Column:
    """Fare as double: the trimmed text when it is a decimal number, else null."""
    c = F.trim(F.col(price) if isinstance(price, str) else price)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def order_time(raw: DataFrame, time_col: str = "order_time") -> Column:
    """The time named by ``time_col``, null when it is not valid; rows with a column ``order_ts`` were parsed before."""
    return F.col("order_ts") if "order_ts" in raw.columns else parse_time(time_col)


def with_order_time(raw: DataFrame, time_col: str = "order_time", legacy: bool = False) -> DataFrame:
    """Add ``order_ts`` (null when the text is not a valid time), ``day``, ``slot`` and ``time_slot``.

    ``legacy=True`` numbers slots the legacy way (see
    :func:`demandkit.functions.timeslots.legacy_slot_of`).
    """
    ts = order_time(raw, time_col)
    slot = legacy_slot_of if legacy else slot_of
    return (
        raw.withColumn("order_ts", ts)
        .withColumn("day", F.to_date("order_ts"))
        .withColumn("slot", slot("order_ts"))
        .withColumn("time_slot", slot_key("day", "slot"))
    )


def valid_orders(raw: DataFrame, legacy: bool = False) -> DataFrame:
    """Raw order rows whose ``order_time`` is a valid time, with the slot columns added.

    Raw columns are kept unchanged; only rows are filtered.  Used by the
    jobs that count every delivered row, repeats included.
    """
    return with_order_time(raw, legacy=legacy).where(F.col("order_ts").isNotNull())


def clean_orders(raw: DataFrame, legacy: bool = False) -> DataFrame:
    """Validate and type raw orders: one row per row with a valid order time, repeats kept.

    ``driver_id`` becomes null for ``NULL``; ``price`` is parsed (null when
    empty or not a number); the slot columns are added.
    """
    return valid_orders(raw, legacy).select(
        "order_id",
        F.when(answered("driver_id"), F.col("driver_id")).alias("driver_id"),
        "passenger_id",
        "start_district",
        "dest_district",
        parse_price("price").alias("price"),
        "order_ts",
        "day",
        "slot",
        "time_slot",
        "ingested_at",
    )


def quarantine_orders(raw: DataFrame) -> DataFrame:
    """Raw order rows failing a check, with the first failing check as ``reason``.

    ``bad_time``: the order time is not ``yyyy-MM-dd HH:mm:ss`` naming a real
    time.  ``bad_price``: the trimmed price is non-empty and not a decimal
    number.  Empty prices pass.
    """
    price = F.trim(F.col("price"))
    reason = (
        F.when(order_time(raw).isNull(), F.lit("bad_time"))
        .when(price.isNotNull() & (price != "") & ~price.rlike(DECIMAL_PATTERN), F.lit("bad_price"))
    )
    return (
        raw.select(*ORDER_COLUMNS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def district_lookup(raw_map: DataFrame) -> DataFrame:
    """One row per district hash; the smallest id (as text) wins when a hash repeats."""
    return raw_map.groupBy("district_hash").agg(F.min("district_id").alias("district_id"))


def poi_per_district(raw_poi: DataFrame) -> DataFrame:
    """One facility row per district.

    When a district has differing rows the smallest ``poi_class`` wins, then
    the smallest ``more_classes`` joined by tab.  ``n_classes`` counts the
    facility fields of the kept row.
    """
    pick = F.min(
        F.struct(
            F.col("poi_class").alias("poi_class"),
            F.array_join("more_classes", "\t").alias("joined"),
            F.col("more_classes").alias("more_classes"),
        )
    )
    return (
        raw_poi.groupBy("district_hash")
        .agg(pick.alias("p"))
        .select(
            "district_hash",
            F.col("p.poi_class").alias("poi_class"),
            F.col("p.more_classes").alias("more_classes"),
            (F.size("p.more_classes") + 1).cast("int").alias("n_classes"),
        )
    )


def traffic_readings(raw_traffic: DataFrame) -> DataFrame:
    """Traffic rows with a valid reading time, typed and slotted; repeats kept.

    ``tj_level`` is trimmed; ``level1_roads`` is the count after the colon.
    """
    ts = parse_time("tj_time")
    level = F.trim(F.col("tj_level"))
    roads = F.regexp_extract(level, r"^[^:]*:\s*([0-9]+)$", 1)
    return (
        raw_traffic.select(
            "district_hash",
            level.alias("tj_level"),
            F.when(roads != "", roads.try_cast("int")).alias("level1_roads"),
            "more_levels",
            ts.alias("tj_ts"),
        )
        .where(F.col("tj_ts").isNotNull())
        .withColumn("day", F.to_date("tj_ts"))
        .withColumn("slot", slot_of("tj_ts"))
    )


def weather_per_slot(raw_weather: DataFrame) -> DataFrame:
    """One weather reading per (day, slot): the latest, ties to the largest values.

    The pick is a single ``max`` over a struct ordered (time, weather,
    temperature, pm25); struct ordering puts nulls lowest, which is the tie
    rule.  ``n_readings`` counts every row of the slot, repeats included.
    """
    ts = parse_time("report_time")
    readings = (
        raw_weather.select(ts.alias("report_ts"), "weather", "temperature", "pm25")
        .where(F.col("report_ts").isNotNull())
        .withColumn("day", F.to_date("report_ts"))
        .withColumn("slot", slot_of("report_ts"))
    )
    best = F.max(F.struct("report_ts", "weather", "temperature", "pm25"))
    return (
        readings.groupBy("day", "slot")
        .agg(best.alias("r"), F.count(F.lit(1)).alias("n_readings"))
        .select("day", "slot", "r.report_ts", "r.weather", "r.temperature", "r.pm25", "n_readings")
    )


def latest_traffic_per_slot(traffic: DataFrame) -> DataFrame:
    """One reading per (district, day, slot): the latest, ties to the largest trimmed level."""
    best = F.max(F.struct("tj_ts", "tj_level", "level1_roads"))
    return (
        traffic.groupBy("district_hash", "day", "slot")
        .agg(best.alias("r"))
        .select("district_hash", "day", "slot", "r.tj_level", "r.level1_roads")
    )


def read_clean_orders(spark: SparkSession, path: str) -> DataFrame:
    """A written table of clean orders; without any order it is empty, with the same columns."""
    return spark.read.schema(CLEAN_ORDER_TYPES).parquet(path).select(*CLEAN_ORDER_COLUMNS)


def write_partitioned(df: DataFrame, path: str, partition_col: str = "day", whole: bool = False) -> None:
    """Write Parquet partitioned by ``partition_col``, replacing only the partitions present.

    Dynamic partition overwrite makes a rerun over the same days replace
    those days instead of appending duplicates.  With ``whole`` the table is
    replaced entirely, so days that are no longer in the input go.  The rows are rebalanced by
    the partition column first, so each day gets a few well-sized files
    instead of one small file per task; adaptive execution splits a hot day.
    """
    (
        df.hint("rebalance", partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if whole else "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
