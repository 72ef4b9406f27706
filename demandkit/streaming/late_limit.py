"""Demand and supply per district slot from an endless order stream, with state that stays bounded.

Deliveries that come more than the limit after their order time are late and
left out.  So once deliveries are later than a slot's end by more than the
limit, nothing can change the slot any more: its order ids are dropped from the
streaming state.  Until then every batch that changes a slot writes its counts
anew.  Counts only grow, so the largest are the final ones, whatever the
batches were and however often one was repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from demandkit.session import bounded_broadcast
from demandkit.sources import rides as src
from demandkit.sources.current_table import write_batch
from demandkit.streaming.orders import order_stream

SLOT_MS = 600_000
COUNTS = "slot_ms long, bucket int, start_district string, demand long, supply long"
SEEN = "districts array<string>, orders array<string>, answered array<boolean>"


def _millis(time):
    """Milliseconds since 1970 of a time without a zone."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)


def timely_orders(raw: DataFrame, limit_seconds: int) -> DataFrame:
    """Clean orders whose delivery came at most ``limit_seconds`` after the order time (or before it)."""
    lag = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("ingested_at"))
    return src.clean_orders(raw).where(F.coalesce(lag <= F.lit(limit_seconds * 1_000_000), F.lit(True)))


def slot_counts(stream: DataFrame, limit_seconds: int, disorder_seconds: int = 0, buckets: int = 4) -> DataFrame:
    """A stream of the counts of each slot and district that a batch changed, for ``COUNTS``.

    State is kept for each slot and ``bucket``, a share of the orders by a hash
    of their ids: raise ``buckets`` with the number of orders in ten minutes.
    ``disorder_seconds`` is how far deliveries may be out of order.
    """
    rows = timely_orders(stream, limit_seconds).select(
        F.timestamp_millis(_millis(F.col("ingested_at"))).alias("seen_at"),
        (F.floor(_millis(F.col("order_ts")) / SLOT_MS) * SLOT_MS).cast("long").alias("slot_ms"),
        F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int").alias("bucket"),
        "start_district", "order_id", F.col("driver_id").isNotNull().alias("answered"))
    rows = rows.withWatermark("seen_at", f"{disorder_seconds} seconds")

    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        orders: dict = {}
        if state.exists:
            districts, ids, answered = state.get
            orders = dict(zip(zip(districts, ids), answered))
        changed = set()
        for batch in batches:
            for district, order, answer in zip(batch["start_district"], batch["order_id"], batch["answered"]):
                orders[district, order] = bool(answer) or orders.get((district, order), False)
                changed.add(district)
        state.update(([d for d, _ in orders], [o for _, o in orders], list(orders.values())))
        closes = int(key[0]) + SLOT_MS + limit_seconds * 1000
        state.setTimeoutTimestamp(max(closes, state.getCurrentWatermarkMs() + 1))
        counts = {district: [0, 0] for district in changed}
        for (district, _), answer in orders.items():
            if district in counts:
                counts[district][0] += 1
                counts[district][1] += answer
        yield pd.DataFrame([(*key, d, n, m) for d, (n, m) in counts.items()],
                           columns=["slot_ms", "bucket", "start_district", "demand", "supply"])

    return rows.groupBy("slot_ms", "bucket").applyInPandasWithState(
        count, COUNTS, SEEN, "update", GroupStateTimeout.EventTimeTimeout)


def run_late_limit(spark: SparkSession, source: str, counts_path: str, checkpoint: str, limit_seconds: int = 3600,
                   max_files_per_trigger: int | None = None, file_glob: str | None = None, disorder_seconds: int = 0):
    """Process every available delivery, in the order of the files, then stop; returns the finished query.

    Restarting with the same checkpoint goes on after the last finished batch.
    """
    counts = slot_counts(order_stream(spark, source, max_files_per_trigger, file_glob), limit_seconds, disorder_seconds)
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(lambda rows, batch: write_batch(rows, counts_path, batch))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def read_slot_gaps(spark: SparkSession, counts_path: str, districts: DataFrame) -> DataFrame:
    """Demand, supply and gap per district, day and slot, from the counts written so far."""
    latest = spark.read.schema(COUNTS).parquet(counts_path).groupBy("slot_ms", "bucket", "start_district").agg(
        F.max("demand").alias("demand"), F.max("supply").alias("supply"))
    slots = latest.groupBy("slot_ms", F.col("start_district").alias("district_hash")).agg(
        F.sum("demand").alias("demand"), F.sum("supply").alias("supply"))
    lookup = bounded_broadcast(src.district_lookup(districts))
    day_ms = 144 * SLOT_MS
    return slots.join(lookup, "district_hash", "left").select(
        "district_hash", "district_id", F.date_from_unix_date(F.floor(F.col("slot_ms") / day_ms).cast("int")).alias("day"),
        (F.pmod("slot_ms", F.lit(day_ms)) / SLOT_MS + 1).cast("int").alias("slot"),
        "demand", "supply", (F.col("demand") - F.col("supply")).alias("gap"))
