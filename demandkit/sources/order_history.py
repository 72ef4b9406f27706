"""Every state that an order has had, kept by batch and read as spans of time.

Batches are kept as in :mod:`demandkit.sources.current_table`: each in a folder
of its own, which a replay replaces.  Spans are derived when the table is read,
so late deliveries and another split into batches give the same history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandkit.operators.rides import current_orders, latest_versions
from demandkit.operators.sequences import with_neighbour
from demandkit.sources.current_table import VERSION_TYPES, write_batch
from demandkit.sources.rides import CLEAN_ORDER_COLUMNS

STATE_COLUMNS = [c for c in CLEAN_ORDER_COLUMNS if c != "ingested_at"]
DELIVERY = ("order_id", "ingested_at")

# Orders are counted in so many groups; those of a group with more deliveries than the limit may be too many for one task.
GROUPS, CROWD = 1 << 16, 1_000_000


def merge_into_history(deliveries: DataFrame, table_path: str, batch: int) -> None:
    """Add a batch of order versions (``current_table.versions``) to the history at ``table_path``."""
    write_batch(latest_versions(deliveries, DELIVERY), table_path, batch)


def order_spans(deliveries: DataFrame, crowd: int = CROWD) -> DataFrame:
    """One row per order and unbroken span in which its state stays the same.

    A span lasts from ``valid_from`` to just before ``valid_to``, null for the
    present state.  Of deliveries at the same time the one counts that
    :func:`~demandkit.operators.rides.current_orders` picks; those without a
    time of arrival are left out.

    The deliveries of an order go to one task, which needs a single shuffle.
    Only orders that may have more than ``crowd`` of them are dealt out by day.
    """
    deliveries = deliveries.where(F.col("ingested_at").isNotNull())
    group = F.pmod(F.xxhash64("order_id"), F.lit(GROUPS))
    crowded = [row.group for row in deliveries.groupBy(group.alias("group")).count().where(F.col("count") > crowd).collect()]
    if not crowded:
        return _spans(deliveries.repartition("order_id"), _neighbour)
    return _spans(deliveries.where(~group.isin(crowded)).repartition("order_id"), _neighbour).unionByName(
        _spans(deliveries.where(group.isin(crowded)), with_neighbour))


def _neighbour(rows: DataFrame, key: str, time: str, value: Column, name: str, following: bool = False) -> DataFrame:
    """As :func:`~demandkit.operators.sequences.with_neighbour`, for keys with few rows."""
    return rows.withColumn(name, (F.lead if following else F.lag)(value).over(Window.partitionBy(key).orderBy(time)))


def _spans(deliveries: DataFrame, neighbour: Callable[..., DataFrame]) -> DataFrame:
    states = current_orders(deliveries, DELIVERY)
    state = F.struct(*STATE_COLUMNS)
    changed = neighbour(states, "order_id", "ingested_at", state, "_before").where(~state.eqNullSafe(F.col("_before")))
    return neighbour(changed.drop("_before"), "order_id", "ingested_at", F.col("ingested_at"), "valid_to", following=True).select(
        *STATE_COLUMNS, F.col("ingested_at").alias("valid_from"), "valid_to")


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The spans of every order in the table."""
    return order_spans(spark.read.schema(VERSION_TYPES).parquet(table_path))
