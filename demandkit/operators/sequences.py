"""The row before or after each row of the same key, also where one key holds most rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(rows: DataFrame, key: str, time: str, value: Column, name: str, ties: Sequence[str] = (),
                   following: bool = False) -> DataFrame:
    """Add ``value`` of the previous row of the same ``key`` as ``name`` (of the next one if ``following``).

    Rows are ordered by ``time``, then ``ties``, which together must be unique
    within a key.  Without such a row the column is null.  Neighbours are found
    within each day first; then only the first row of each day looks for its
    neighbour in another day.  So a task holds one day of a key at most, or one
    row for each day.
    """
    # Backwards in time, the next row is the previous one.
    turn = F.desc if following else F.asc
    days = rows.withColumn("_day", F.date_trunc("day", time)).repartition(key, "_day").withColumn("_value", value)
    in_day = Window.partitionBy(key, "_day").orderBy(turn(time), *map(turn, ties))
    whole_day = in_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    near = days.select("*", F.lag("_value").over(in_day).alias("_near"), F.row_number().over(in_day).alias("_place"),
                       F.last("_value").over(whole_day).alias("_edge"))
    beyond = F.lag("_edge").over(Window.partitionBy(key).orderBy(turn("_day")))
    first = near.where("_place = 1").select(*rows.columns, beyond.alias(name))
    return near.where("_place > 1").select(*rows.columns, F.col("_near").alias(name)).unionByName(first)
