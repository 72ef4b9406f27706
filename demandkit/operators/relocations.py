"""Moves of drivers between two rides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.operators.sequences import with_neighbour
from demandkit.session import bounded_broadcast


def driver_relocations(current: DataFrame, districts: DataFrame) -> DataFrame:
    """Moves, drivers and mean pause in seconds from the end of one ride to the start of the driver's next.

    ``current`` has one row per order; orders without a driver are no rides.  A
    driver's rides follow each other by time, then order id.  Districts missing
    from ``districts`` keep their hash and get a null id.
    """
    rides = current.where(F.col("driver_id").isNotNull()).select(
        "driver_id", "order_id", "order_ts", "start_district", "dest_district")
    moves = with_neighbour(rides, "driver_id", "order_ts", F.struct("order_ts", "dest_district"), "before", ["order_id"])
    pause = F.timestamp_diff("SECOND", F.col("before.order_ts"), F.col("order_ts"))
    # First per driver, so that a busy pair of districts is spread over many tasks.
    per_driver = moves.where(F.col("before").isNotNull()).groupBy(
        F.col("before.dest_district").alias("from_hash"), F.col("start_district").alias("to_hash"), "driver_id"
    ).agg(F.count(F.lit(1)).alias("moves"), F.sum(pause).alias("pause"))
    pairs = per_driver.groupBy("from_hash", "to_hash").agg(
        F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("drivers"), F.sum("pause").alias("pause"))
    ids = bounded_broadcast(districts.select("district_hash", "district_id"))
    for end in ("from", "to"):
        pairs = pairs.join(ids.toDF(f"{end}_hash", f"{end}_id"), f"{end}_hash", "left")
    return pairs.select("from_hash", "to_hash", "from_id", "to_id", "moves", "drivers",
                        (F.col("pause") / F.col("moves")).alias("mean_pause"))
