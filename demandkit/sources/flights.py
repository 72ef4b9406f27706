"""Flight legs: declared schema and the zero-filling the delay experiment expects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLIGHT_SCHEMA = T.StructType([
    T.StructField("day_of_month", T.StringType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("tail_num", T.StringType()),
    T.StructField("flight_num", T.IntegerType()),
    T.StructField("origin_id", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest_id", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("sched_dep", T.DoubleType()),
    T.StructField("dep_time", T.DoubleType()),
    T.StructField("dep_delay", T.DoubleType()),
    T.StructField("sched_arr", T.DoubleType()),
    T.StructField("arr_time", T.DoubleType()),
    T.StructField("arr_delay", T.DoubleType()),
    T.StructField("sched_elapsed", T.DoubleType()),
    T.StructField("distance", T.IntegerType()),
])

# Numeric fields whose empty cells become 0 before the delay experiment.
ZERO_FILLED = ["flight_num", "sched_dep", "dep_time", "dep_delay", "sched_arr", "arr_time",
               "arr_delay", "sched_elapsed", "distance"]


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read flight legs with the declared schema (no inference)."""
    return spark.read.schema(FLIGHT_SCHEMA).parquet(path)


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless comma-separated flight legs with the declared schema; empty cells are null."""
    return spark.read.schema(FLIGHT_SCHEMA).option("header", False).csv(path)


def zero_filled(flights: DataFrame) -> DataFrame:
    """Empty numeric cells become 0; text fields keep their nulls."""
    return flights.select(*[
        F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType)).alias(f.name) if f.name in ZERO_FILLED else F.col(f.name)
        for f in FLIGHT_SCHEMA.fields
    ])
