"""Streaming jobs run to completion over the order table's files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.plans.rides import DISTRICT_SLOT_GAP_SQL, GAPS_SQL, UPSERT_CURRENT_ORDERS_SQL, VALID_ORDERS_SQL
from demandkit.session import read_table, table_pattern, work_path
from demandkit.sources.current_table import merge_current, read_current
from demandkit.streaming import late_limit
from demandkit.streaming import orders as stream


def ingest_orders_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream every order delivery into a current-state table; return that table."""
    out_dir = out_dir or work_path(spark, "order_stream")
    table = f"{out_dir}/current_orders"
    stream.run_ingest(spark, table_pattern(folder, "ride_requests"), table, f"{out_dir}/quarantine", f"{out_dir}/checkpoint")
    return read_current(spark, table)


def stream_district_gap(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stream every order delivery into per-district slot counts; return the counts table."""
    out_dir = out_dir or work_path(spark, "gap_stream")
    gaps = f"{out_dir}/gaps"
    stream.run_gaps(spark, table_pattern(folder, "ride_requests"), read_table(spark, folder, "district_map"), f"{out_dir}/facts",
                    gaps, f"{out_dir}/checkpoint")
    return stream.read_gaps(spark, gaps)


def stream_late_limit(spark: SparkSession, folder: str, limit_seconds: int = 3600, out_dir: str | None = None) -> DataFrame:
    """Stream every order delivery into slot counts, leaving out those later than the limit; return the gaps.

    State is released as soon as only late deliveries could still change it.
    """
    out_dir = out_dir or work_path(spark, "late_limit")
    late_limit.run_late_limit(spark, table_pattern(folder, "ride_requests"), f"{out_dir}/counts", f"{out_dir}/checkpoint", limit_seconds)
    return late_limit.read_slot_gaps(spark, f"{out_dir}/counts", read_table(spark, folder, "district_map"))


STREAM_LATE_LIMIT_SQL = ("WITH " + VALID_ORDERS_SQL + "," + GAPS_SQL + """
SELECT * FROM gaps
""").replace("FROM slotted GROUP BY ALL", "FROM slotted WHERE epoch_us(ingested_at) - epoch_us(order_ts) <= 3600000000 GROUP BY ALL")


def compact_order_tables(spark: SparkSession, current_path: str, facts_path: str, gaps_path: str) -> DataFrame:
    """Merge the batches of the stored order tables; return each table's rows, orders and answered orders per day.

    The content stays the same, so the counts also serve to compare the tables
    before and after merging.
    """
    merge_current(spark, current_path)
    stream.merge_facts(spark, facts_path)
    rows = F.count(F.lit(1)).alias("rows")
    current = read_current(spark, current_path).groupBy(F.lit("current_orders").alias("table_name"), "day").agg(
        rows, F.count(F.lit(1)).alias("orders"), F.count("driver_id").alias("answered"))
    gaps = stream.read_gaps(spark, gaps_path).groupBy(F.lit("district_gap").alias("table_name"), "day").agg(
        rows, F.sum("demand").alias("orders"), F.sum("supply").alias("answered"))
    return current.unionByName(gaps)


COMPACT_ORDER_TABLES_SQL = f"""
SELECT 'current_orders' AS table_name, day, count(*) AS rows, count(*) AS orders, count(driver_id) AS answered
FROM ({UPSERT_CURRENT_ORDERS_SQL}) GROUP BY day
UNION ALL
SELECT 'district_gap', day, count(*), sum(demand)::BIGINT, sum(supply)::BIGINT FROM ({DISTRICT_SLOT_GAP_SQL}) GROUP BY day
"""
