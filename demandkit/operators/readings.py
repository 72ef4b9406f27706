"""Last known traffic and weather values for every district and slot."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.timeslots import SLOTS_PER_DAY, parse_time, slot_of
from demandkit.operators.forecast import slot_grid
from demandkit.session import bounded_broadcast

LEVELS = (1, 2, 3, 4)


def level_roads(level: int) -> Column:
    """Roads at a congestion level: the largest count that a reading's texts give as ``level:count``."""
    texts = F.concat(F.array(F.trim("tj_level")), F.transform(F.coalesce("more_levels", F.array().cast("array<string>")), lambda t: F.trim(t)))
    fits = F.filter(texts, lambda t: t.rlike(rf"^{level}:[0-9]{{1,9}}\z"))
    return F.array_max(F.transform(fits, lambda t: F.substring_index(t, ":", -1).cast("int")))


def complete_readings(districts: DataFrame, traffic: DataFrame, weather: DataFrame, first: datetime.date,
                      last: datetime.date) -> DataFrame:
    """Each slot's latest traffic and weather values, read in it or earlier, and their age in slots.

    ``traffic`` and ``weather`` are raw readings; those without a valid time
    are left out.  Each column keeps its own last value, since a reading may
    lack some; of values read at the same time the largest counts.  Before the
    first value of a column it is null, as is its age.
    """
    start = first - datetime.timedelta(days=1)  # One day ahead of the result takes up all older readings.
    slots = ((last - start).days + 1) * SLOTS_PER_DAY

    def slot_index(ts: Column) -> Column:
        return F.datediff(F.to_date(ts), F.lit(start)) * SLOTS_PER_DAY + slot_of(ts) - 1

    def latest(readings: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
        rows = readings.where(F.col("ts").isNotNull()).select(*keys, "ts", *[v.alias(n) for n, v in values.items()])
        rows = rows.withColumn("t", F.greatest(slot_index(F.col("ts")), F.lit(0))).where(F.col("t") < slots)
        return rows.groupBy(*keys, "t").agg(*[
            F.max(F.when(F.col(n).isNotNull(), F.struct("ts", F.col(n).alias("value")))).alias(n) for n in values])

    roads = latest(traffic.withColumn("ts", parse_time("tj_time")), ["district_hash"],
                   {f"level{k}_roads": level_roads(k) for k in LEVELS})
    sky = latest(weather.withColumn("ts", parse_time("report_time")), [], {
        "weather": F.col("weather"), **{n: F.when(~F.isnan(n), F.col(n)) for n in ("temperature", "pm25")}})
    rows = slot_grid(districts, start, last).join(roads, ["district_hash", "t"], "left").join(bounded_broadcast(sky), "t", "left")
    so_far = Window.partitionBy("district_hash").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    columns = [*[f"level{k}_roads" for k in LEVELS], "weather", "temperature", "pm25"]
    rows = rows.select("district_hash", "district_id", "day", "slot", "t",
                       *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in columns]).where(F.col("day") >= F.lit(first))

    def age(column: str) -> Column:
        return (F.col("t") - slot_index(F.col(f"{column}.ts"))).cast("int")

    values = {c: F.col(f"{c}.value").alias(c) for c in columns}
    return rows.select("district_hash", "district_id", "day", "slot", *[values[f"level{k}_roads"] for k in LEVELS],
                       age("level1_roads").alias("level1_age"), values["weather"], values["temperature"], values["pm25"],
                       age("weather").alias("weather_age"))
