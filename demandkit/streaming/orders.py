"""Streaming ingestion of order deliveries and streaming demand/supply/gap counts.

Both jobs read new order files with Structured Streaming and process each
micro-batch with ``foreachBatch``.  Progress lives in the stream checkpoint.
What a batch brings is written to a folder of its own, which a replay replaces;
the results are reduced from all batches.  A stop at any point therefore loses
nothing, and batch boundaries never change the results.  No lateness limit
applies: a late row updates its own day.

Why tables rather than the streaming state store: the counts must accept
rows arriving days late, so no watermark may expire state, and distinct
counting needs two chained aggregations (per order, then per slot), which
Structured Streaming only allows in append mode behind a watermark.  Keeping
per-order facts in a partitioned table gives unbounded lateness with state
that lives on shared storage; only the counts of touched hours are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandkit.operators.repeats import reduce_repeated
from demandkit.session import bounded_broadcast
from demandkit.sources import rides as src
from demandkit.sources.current_table import merge_batches, merge_into_current, read_batches, versions, write_batch

RAW_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("passenger_id", T.StringType()),
    T.StructField("start_district", T.StringType()),
    T.StructField("dest_district", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("order_time", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# Per-order facts and slot counts are stored by day and hour, so a batch
# recounts only the hours it touches (the current hour plus late arrivals).
PARTITIONS = ["day", "hour"]
FACT_TYPES = "start_district string, slot int, order_id string, answered int, day date, hour int"
GAP_TYPES = "district_hash string, district_id string, slot int, demand long, supply long, gap long, day date, hour int"


def order_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """Streaming DataFrame of raw order deliveries from the Parquet files in folder ``source``.

    ``file_glob`` limits the files read (for example one table's file name).
    """
    reader = spark.readStream.schema(RAW_ORDER_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str) -> None:
    """Quarantine failing rows (one folder per batch, overwritten on replay) and merge the rest.

    Times are parsed once and kept with the batch, as every later pass needs them.
    """
    batch = batch.withColumn("order_ts", src.order_time(batch)).persist()
    src.quarantine_orders(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
    merge_into_current(versions(batch), table_path, batch_id)
    batch.unpersist()


def run_ingest(spark: SparkSession, source: str, table_path: str, quarantine_path: str, checkpoint: str,
               max_files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
    """Process every available delivery into the current-order table, then stop.

    Restarting with the same checkpoint resumes after the last committed
    batch.
    """
    query = (
        order_stream(spark, source, max_files_per_trigger, file_glob).writeStream
        .foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, table_path, quarantine_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def order_facts(batch: DataFrame) -> DataFrame:
    """Start district, day, hour, slot and order of each delivery, and whether it was answered; :func:`merged_facts` joins repeats."""
    return src.clean_orders(batch).select("start_district", "day", ((F.col("slot") - 1) / 6).cast("int").alias("hour"), "slot", "order_id",
                                          F.col("driver_id").isNotNull().cast("int").alias("answered"))


def merged_facts(facts: DataFrame) -> DataFrame:
    """One row per order and slot, answered if any of its deliveries was, from the facts of one or several batches."""
    keys = ["start_district", "day", "hour", "slot", "order_id"]
    return reduce_repeated(facts, keys, lambda rows: rows.groupBy(*keys).agg(F.max("answered").alias("answered")))


def merge_facts(spark: SparkSession, facts_path: str) -> None:
    """Merge the order facts that many batches left, so that later ones read few files; counts stay the same."""
    merge_batches(spark, facts_path, FACT_TYPES, lambda facts: merged_facts(facts).hint("rebalance", *PARTITIONS), PARTITIONS)


def gap_batch(spark: SparkSession, batch: DataFrame, batch_id: int, facts_path: str, gaps_path: str,
              districts: DataFrame) -> None:
    """Store a batch's order facts, then recount demand, supply and gap for the hours it touched.

    The counts are made from the facts of all batches, so replaying a batch
    also restores hours that a stop while writing them left incomplete.
    """
    write_batch(order_facts(batch).hint("rebalance", *PARTITIONS), facts_path, batch_id, PARTITIONS)
    facts = read_batches(spark, facts_path, FACT_TYPES)
    # A batch touches few hours; as literals they limit the scan to their folders.
    hours = facts.where(F.col("batch") == batch_id).select(*PARTITIONS).distinct().collect()
    key = F.concat_ws("|", *(F.col(c).cast("string") for c in PARTITIONS))
    touched = facts.where(key.isin([f"{h['day']}|{h['hour']}" for h in hours]))
    counts = merged_facts(touched).groupBy("start_district", "day", "hour", "slot").agg(
        F.count(F.lit(1)).alias("demand"), F.sum("answered").cast("long").alias("supply"))
    gaps = (counts.withColumnRenamed("start_district", "district_hash")
            .join(districts, "district_hash", "left")
            .select("district_hash", "district_id", "slot", "demand", "supply",
                    (F.col("demand") - F.col("supply")).alias("gap"), "day", "hour"))
    (gaps.hint("rebalance", *PARTITIONS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(gaps_path))


def read_gaps(spark: SparkSession, gaps_path: str) -> DataFrame:
    """The slot counts written so far."""
    return spark.read.schema(GAP_TYPES).parquet(gaps_path).select(
        "district_hash", "district_id", "day", "slot", "demand", "supply", "gap")


def run_gaps(spark: SparkSession, source: str, districts: DataFrame, facts_path: str, gaps_path: str,
             checkpoint: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> None:
    """Maintain per-district slot counts from every available delivery, then stop."""
    lookup = bounded_broadcast(src.district_lookup(districts).cache())
    query = (
        order_stream(spark, source, max_files_per_trigger, file_glob).writeStream
        .foreachBatch(lambda df, bid: gap_batch(spark, df, bid, facts_path, gaps_path, lookup))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    lookup.unpersist()
