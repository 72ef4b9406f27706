"""Wishes for a ride: a passenger's order and the orders with which it was asked again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def passenger_retries(current: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Wishes, orders, unanswered orders and unmet wishes per district and day of a wish's first order.

    ``current`` has one row per order.  An order is a retry if the passenger's
    order before it (by time, then id) was unanswered and placed at most
    ``within_seconds`` earlier; every other order opens a wish.  A wish is
    unmet if its last order is unanswered.

    Orders are chained within each passenger's hours, and the hours to each
    other afterwards.  So a task holds an hour of one passenger at most, or one
    row for each of their hours, however many orders share a passenger id.
    """
    orders = current.select(
        "passenger_id", F.date_trunc("hour", "order_ts").alias("hour"), "order_ts", "order_id", "start_district", "day",
        F.col("driver_id").isNull().cast("long").alias("open"))
    in_hour = Window.partitionBy("passenger_id", "hour").orderBy("order_ts", "order_id")
    before = F.lag(F.struct("order_ts", "open")).over(in_hour)

    def is_retry(last_open, last_ts, ts):
        gap = F.timestamp_diff("MICROSECOND", last_ts, ts)
        return F.coalesce((last_open == 1) & (gap <= F.lit(within_seconds * 1_000_000)), F.lit(False))

    marked = orders.withColumn("_before", before).withColumn(
        "starts", (~is_retry(F.col("_before.open"), F.col("_before.order_ts"), F.col("order_ts"))).cast("long"))
    # Each hour's orders in runs; the first run may go on from an earlier hour.
    runs = marked.withColumn("run", F.sum("starts").over(in_hour)).groupBy("passenger_id", "hour", "run").agg(
        F.min(F.struct("order_ts", "order_id", "start_district", "day")).alias("first"),
        F.max(F.struct("order_ts", "order_id", "open")).alias("last"),
        F.count(F.lit(1)).alias("orders"), F.sum("open").alias("unanswered"))
    # The ids have settled ties; without them less goes on to the next shuffle.
    runs = runs.withColumn("first", F.col("first").dropFields("order_id")).withColumn("last", F.col("last").dropFields("order_id"))

    hours = runs.groupBy("passenger_id", "hour").agg(
        F.min(F.struct("run", "first", "last", "orders", "unanswered")).alias("head"),
        F.max(F.struct("run", "first", "last")).alias("tail"))
    by_hour = Window.partitionBy("passenger_id").orderBy("hour")
    previous = F.lag("tail.last").over(by_hour)
    hours = hours.withColumn("_previous", previous).withColumn(
        "goes_on", is_retry(F.col("_previous.open"), F.col("_previous.order_ts"), F.col("head.first.order_ts")))
    # The last wish that an hour opened; hours that only go on with an earlier one opened none.
    opened = F.when(~F.col("goes_on") | (F.col("tail.run") > F.col("head.run")), F.col("tail.first"))
    earlier = F.last(opened, ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    heads = hours.withColumn("_wish", F.when(F.col("goes_on"), earlier).otherwise(F.col("head.first"))).select(
        F.col("_wish.start_district").alias("start_district"), F.col("_wish.day").alias("day"),
        (~F.col("goes_on")).cast("long").alias("wishes"), F.col("head.orders").alias("orders"), F.col("head.unanswered").alias("unanswered"),
        # The part before left the wish unmet, so going on can only change that.
        (F.col("head.last.open") - F.col("goes_on").cast("long")).alias("unmet"))
    others = runs.where("run > 1").select(
        "first.start_district", "first.day", F.lit(1).cast("long").alias("wishes"), "orders", "unanswered", F.col("last.open").alias("unmet"))
    sums = [F.sum(c).alias(c) for c in ("wishes", "orders", "unanswered", "unmet")]
    return heads.unionByName(others).groupBy(F.col("start_district").alias("district_hash"), "day").agg(*sums)
