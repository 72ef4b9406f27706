"""Slot features and demand/supply forecasts per district and ten-minute slot.

The feature grid is every known district times every slot between the first
and last order day, so empty slots are explicit zeros and lags never skip a
slot.  The grid is generated from the district table with ``sequence`` and
``explode`` (a generator, not a join).  Lags are windows partitioned by
district, ordered by slot index: a district's partition holds one row per
slot of the time range, so partition size is bounded by the calendar, not by
order volume.  Weather and traffic come from the previous slot only, so no
feature reads the row's own slot except the targets.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.timeslots import SLOTS_PER_DAY
from demandkit.operators.network import Network, fit_networks
from demandkit.session import bounded_broadcast, materialize

LAGS = (1, 2, 3)


def order_day_range(orders: DataFrame) -> tuple[datetime.date, datetime.date]:
    """First and last day holding a valid order (two scalars), from the orders or from their counts per slot."""
    r = orders.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).head()
    return r["lo"], r["hi"]


def _previous(day: Column, slot: Column) -> tuple[Column, Column]:
    prev_day = F.when(slot == 1, F.date_sub(day, 1)).otherwise(day)
    prev_slot = F.when(slot == 1, F.lit(SLOTS_PER_DAY)).otherwise(slot - 1)
    return prev_day, prev_slot


def slot_grid(districts: DataFrame, first: datetime.date, last: datetime.date) -> DataFrame:
    """Every district times every (day, slot) from ``first`` to ``last`` inclusive, with slot index ``t``."""
    n = ((last - first).days + 1) * SLOTS_PER_DAY
    grid = districts.select("district_hash", "district_id",
                            F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("t"))
    return grid.select(
        "district_hash", "district_id", "t",
        F.date_add(F.lit(first), (F.col("t") / SLOTS_PER_DAY).cast("int")).alias("day"),
        (F.col("t") % SLOTS_PER_DAY + 1).cast("int").alias("slot"),
    )


def slot_features(gaps: DataFrame, districts: DataFrame, traffic: DataFrame, weather_slots: DataFrame,
                  first: datetime.date, last: datetime.date) -> DataFrame:
    """Zero-filled per-district slot rows with lagged counts, weekday, and previous-slot weather and traffic.

    ``gaps`` holds ``(district_hash, day, slot, demand, supply)``; ``traffic``
    typed readings; ``weather_slots`` one reading per slot.
    """
    grid = slot_grid(districts, first, last)
    counts = gaps.select("district_hash", "day", "slot", "demand", "supply")
    g = (grid.join(counts, ["district_hash", "day", "slot"], "left")
         .withColumn("demand", F.coalesce("demand", F.lit(0)).cast("long"))
         .withColumn("supply", F.coalesce("supply", F.lit(0)).cast("long")))
    w = Window.partitionBy("district_hash").orderBy("t")
    for k in LAGS:
        g = g.withColumn(f"demand_lag{k}", F.lag("demand", k).over(w)).withColumn(f"supply_lag{k}", F.lag("supply", k).over(w))
    prev_day, prev_slot = _previous(F.col("day"), F.col("slot"))
    g = g.withColumn("prev_day", prev_day).withColumn("prev_slot", prev_slot)
    weather = bounded_broadcast(weather_slots.select(
        F.col("day").alias("prev_day"), F.col("slot").alias("prev_slot"), "weather", "temperature"))
    roads = (traffic.groupBy("district_hash", "day", "slot")
             .agg(F.max(F.struct("tj_ts", "level1_roads")).alias("r"))
             .select("district_hash", F.col("day").alias("prev_day"), F.col("slot").alias("prev_slot"),
                     F.col("r.level1_roads").alias("level1_roads")))
    g = g.join(weather, ["prev_day", "prev_slot"], "left").join(roads, ["district_hash", "prev_day", "prev_slot"], "left")
    weekday = (F.dayofweek("day") + 5) % 7 + 1
    return g.select(
        "district_id", "day", "slot", weekday.cast("int").alias("weekday"), "demand", "supply",
        *[f"demand_lag{k}" for k in LAGS], *[f"supply_lag{k}" for k in LAGS],
        "weather", "temperature", "level1_roads",
    )


def historical_means(features: DataFrame, test_day: datetime.date) -> DataFrame:
    """Training-day means per (district, slot, weekday) and per (district, slot), attached to every row."""
    train = features.where(F.col("day") < F.lit(test_day))
    dsw = train.groupBy("district_id", "slot", "weekday").agg(
        F.avg("demand").alias("mean_demand_dsw"), F.avg("supply").alias("mean_supply_dsw"))
    ds = train.groupBy("district_id", "slot").agg(
        F.avg("demand").alias("mean_demand_ds"), F.avg("supply").alias("mean_supply_ds"))
    return (features.join(dsw, ["district_id", "slot", "weekday"], "left")
            .join(ds, ["district_id", "slot"], "left"))


def baseline_forecast(features: DataFrame, test_day: datetime.date) -> DataFrame:
    """Historical-mean forecast for rows on or after ``test_day``: same weekday, else any day, else 0."""
    m = historical_means(features, test_day).where(F.col("day") >= F.lit(test_day))
    return m.select(
        "district_id", "day", "slot", "demand", "supply",
        F.coalesce("mean_demand_dsw", "mean_demand_ds", F.lit(0.0)).alias("pred_demand"),
        F.coalesce("mean_supply_dsw", "mean_supply_ds", F.lit(0.0)).alias("pred_supply"),
    )


MODEL_INPUTS = ["base_demand", "base_supply", "demand_lag1", "demand_lag2", "demand_lag3",
                "supply_lag1", "supply_lag2", "supply_lag3", "weather", "temperature", "level1_roads"]


def model_frame(features: DataFrame, test_day: datetime.date) -> DataFrame:
    """Features with historical means (training days only) and nulls filled, ready for a regressor."""
    m = historical_means(features, test_day)
    m = (m.withColumn("base_demand", F.coalesce("mean_demand_dsw", "mean_demand_ds", F.lit(0.0)))
         .withColumn("base_supply", F.coalesce("mean_supply_dsw", "mean_supply_ds", F.lit(0.0))))
    return m.fillna(0, subset=MODEL_INPUTS[2:])


def regression_forecast(features: DataFrame, test_day: datetime.date, reg_param: float = 0.01):
    """Fit one linear model per target on training days; predict test days (clipped at 0).

    Returns ``(predictions, {"demand": model, "supply": model})``.
    """
    frame = model_frame(features, test_day)
    frame = VectorAssembler(inputCols=MODEL_INPUTS, outputCol="x").transform(frame.withColumn(
        "weather", F.col("weather").cast("double")).withColumn("level1_roads", F.col("level1_roads").cast("double")))
    train = frame.where(F.col("day") < F.lit(test_day)).cache()
    test = frame.where(F.col("day") >= F.lit(test_day))
    fitted = {}
    for target in ("demand", "supply"):
        lr = LinearRegression(featuresCol="x", labelCol=target, predictionCol=f"raw_{target}", regParam=reg_param,
                              solver="normal")
        fitted[target] = Pipeline(stages=[lr]).fit(train.withColumn(target, F.col(target).cast("double")))
        test = fitted[target].transform(test)
    train.unpersist()
    out = test.select(
        "district_id", "day", "slot", "demand", "supply",
        F.greatest(F.col("raw_demand"), F.lit(0.0)).alias("pred_demand"),
        F.greatest(F.col("raw_supply"), F.lit(0.0)).alias("pred_supply"),
    )
    return out, fitted


PROFILE_INPUTS = ("same_weekday", "same_slot", "whole_district")


def profile_frame(gaps: DataFrame, districts: DataFrame, first: datetime.date, last: datetime.date,
                  ahead: int) -> DataFrame:
    """Counts from ``first`` to ``last`` and ``ahead`` later days without counts, with means over the other days.

    For each target there is a mean over the same district, slot and weekday
    (over all weekdays if there is no other such day), the same district and
    slot, and the whole district.  A row's own count is left out of its means,
    so a model learns from them what they tell about a day not yet seen.
    """
    weekday = (F.dayofweek("day") + 5) % 7 + 1
    rows = (slot_grid(districts, first, last + datetime.timedelta(days=ahead))
            .join(gaps.select("district_hash", "day", "slot", "demand", "supply"), ["district_hash", "day", "slot"], "left")
            .withColumn("weekday", weekday.cast("int")))
    keys = dict(zip(PROFILE_INPUTS, (["district_hash", "slot", "weekday"], ["district_hash", "slot"], ["district_hash"])))
    for target in ("demand", "supply"):
        rows = rows.withColumn(target, F.when(F.col("day") <= F.lit(last), F.coalesce(target, F.lit(0)).cast("double")))
        own = F.coalesce(target, F.lit(0.0))
        for name, key in reversed(keys.items()):
            w = Window.partitionBy(*key)
            others = F.count(target).over(w) - F.col(target).isNotNull().cast("int")
            mean = F.try_divide(F.sum(target).over(w) - own, others)
            wider = F.col(f"{target}_same_slot") if name == "same_weekday" else F.lit(0.0)
            rows = rows.withColumn(f"{target}_{name}", F.coalesce(mean, wider))
    return rows


def fit_profile_model(frame: DataFrame, target: str):
    """Linear model of one target from its means, fitted on the days with counts."""
    inputs = [f"{target}_{name}" for name in PROFILE_INPUTS]
    stages = [VectorAssembler(inputCols=inputs, outputCol=f"x_{target}"),
              LinearRegression(featuresCol=f"x_{target}", labelCol=target, predictionCol=f"raw_{target}", solver="normal")]
    return Pipeline(stages=stages).fit(frame.where(F.col(target).isNotNull()))


def rmse_of(preds: DataFrame, actual: str, predicted: str) -> Column:
    """Root mean squared error aggregate."""
    return F.sqrt(F.avg(F.pow(F.col(actual) - F.col(predicted), 2)))


TARGETS = ("demand", "supply")
NETWORK_INPUTS = [*[f"{t}_{name}" for t in TARGETS for name in ("weekday_mean", "slot_mean", "lag1", "lag2", "lag3")],
                  "weather", "temperature", "level1_roads"]


def network_frame(features: DataFrame, test_day: datetime.date) -> DataFrame:
    """Features with the means of training days, nulls filled, ready for the network.

    A training row's own count is left out of its means, so that they tell as
    much about it as about a row of a later day.
    """
    rows = features.withColumn("known", (F.col("day") < F.lit(test_day)).cast("long"))
    sums = [F.sum(t).alias(f"{t}_sum") for t in TARGETS] + [F.count(F.lit(1)).alias("n")]
    for name, keys in (("slot_mean", ["district_id", "slot"]), ("weekday_mean", ["district_id", "slot", "weekday"])):
        rows = rows.join(rows.where("known = 1").groupBy(*keys).agg(*sums), keys, "left")
        for t in TARGETS:
            wider = F.lit(0.0) if name == "slot_mean" else F.col(f"{t}_slot_mean")
            others = F.try_divide(F.col(f"{t}_sum") - F.col(t) * F.col("known"), F.col("n") - F.col("known"))
            rows = rows.withColumn(f"{t}_{name}", F.coalesce(others, wider))
        rows = rows.drop("n", *[f"{t}_sum" for t in TARGETS])
    return rows.select("district_id", "day", "slot", *TARGETS, "known",
                       *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NETWORK_INPUTS])


def neural_forecast(features: DataFrame, test_day: datetime.date, seed: int = 1234) -> tuple[DataFrame, Network]:
    """Neural-network forecast of demand and supply for rows on or after ``test_day``.

    One network learns by how much both counts depart from the mean of the same
    district, slot and weekday, in standard deviations of that difference.
    Returns ``(predictions, network)``; forecasts are 0 or more and rounded to
    six places, so that runs agree.
    """
    return neural_forecasts([(features, test_day)], seed)[0]


def neural_forecasts(tests: Sequence[tuple[DataFrame, datetime.date]], seed: int = 1234) -> list[tuple[DataFrame, Network]]:
    """The :func:`neural_forecast` of each pair of features and test day; their networks are trained side by side."""
    frames, sets, scalings = [], [], []
    for features, test_day in tests:
        frame = materialize(network_frame(features, test_day).repartition("district_id", "day").sortWithinPartitions(
            "district_id", "day", "slot"), "network-rows")
        train = frame.where("known = 1")
        off = {t: F.col(t) - F.col(f"{t}_weekday_mean") for t in TARGETS}
        stats = train.agg(*[F.round(F.avg(c), 9).alias(f"{c}_mean") for c in NETWORK_INPUTS],
                          *[F.round(F.stddev_pop(c), 9).alias(f"{c}_sd") for c in NETWORK_INPUTS],
                          *[F.round(F.sqrt(F.avg(d * d)), 9).alias(f"{t}_off") for t, d in off.items()]).head()
        means, spreads = [stats[f"{c}_mean"] or 0.0 for c in NETWORK_INPUTS], [stats[f"{c}_sd"] or 1.0 for c in NETWORK_INPUTS]
        scales = [stats[f"{t}_off"] or 1.0 for t in TARGETS]
        x = F.array(*[(F.col(c) - m) / sd for c, m, sd in zip(NETWORK_INPUTS, means, spreads)])
        frames.append(frame)
        sets.append(train.select(x.alias("x"), F.array(*[d / scale for d, scale in zip(off.values(), scales)]).alias("wanted")))
        scalings.append((means, spreads, scales))
    networks = [network.unscaled(*scaling) for network, scaling in zip(
        fit_networks(sets, "x", "wanted", len(NETWORK_INPUTS), len(TARGETS), seed=seed), scalings)]

    def forecast(frame: DataFrame, network: Network) -> DataFrame:
        found = network.predict(frame.where("known = 0").withColumn("x", F.array(*NETWORK_INPUTS)), "x", "found")
        return found.select("district_id", "day", "slot", *TARGETS, *[
            F.round(F.greatest(F.col(f"{t}_weekday_mean") + F.col("found")[i], F.lit(0.0)), 6).alias(f"pred_{t}")
            for i, t in enumerate(TARGETS)])

    return [(forecast(frame, network), network) for frame, network in zip(frames, networks)]


def cluster_profiles(features: DataFrame, test_day: datetime.date, clusters: int = 4, seed: int = 1234) -> tuple[DataFrame, DataFrame]:
    """Districts with their cluster and mean counts, and each cluster's course of the week in multiples of those means.

    Districts whose orders spread alike over the hours of the day share a cluster.
    """
    train = features.where(F.col("day") < F.lit(test_day))
    orders = F.col("demand") + F.col("supply")
    hours = [F.coalesce(F.try_divide(F.sum(F.when(F.floor((F.col("slot") - 1) / 6) == h, orders)), F.sum(orders)), F.lit(0.0))
             for h in range(24)]
    districts = materialize(train.groupBy("district_id").agg(
        *[F.avg(t).alias(f"{t}_level") for t in TARGETS], array_to_vector(F.array(*hours)).alias("hours")).orderBy("district_id"), "day-courses")
    model = KMeans(k=clusters, seed=seed, featuresCol="hours", predictionCol="cluster").fit(districts)
    districts = materialize(model.transform(districts).drop("hours"), "clusters")
    course = [F.coalesce(F.try_divide(F.sum(t), F.sum(F.round(f"{t}_level", 9).cast("decimal(28,9)")).cast("double")), F.lit(0.0)).alias(f"{t}_course")
              for t in TARGETS]
    return districts, train.join(bounded_broadcast(districts), "district_id").groupBy("cluster", "weekday", "slot").agg(*course)


def cluster_forecast(features: DataFrame, test_day: datetime.date, seed: int = 1234) -> DataFrame:
    """Forecast from ``test_day`` on: a district's mean count times its cluster's course of the week.

    A weekday not seen before has the mean course of the other days.
    """
    districts, courses = cluster_profiles(features, test_day, seed=seed)
    courses = materialize(courses, "courses")
    any_day = courses.groupBy("cluster", "slot").agg(*[F.avg(f"{t}_course").alias(f"{t}_any") for t in TARGETS])
    rows = (features.where(F.col("day") >= F.lit(test_day)).join(bounded_broadcast(districts), "district_id", "left")
            .join(F.broadcast(courses), ["cluster", "weekday", "slot"], "left").join(F.broadcast(any_day), ["cluster", "slot"], "left"))
    return rows.select("district_id", "day", "slot", *TARGETS, *[
        F.round(F.coalesce(F.col(f"{t}_level") * F.coalesce(f"{t}_course", f"{t}_any"), F.lit(0.0)), 6).alias(f"pred_{t}") for t in TARGETS])


def weekly_profile(features: DataFrame) -> DataFrame:
    """Mean demand, supply and gap per district, weekday and slot over all grid days."""
    return features.groupBy("district_id", "weekday", "slot").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("demand").alias("mean_demand"),
        F.avg("supply").alias("mean_supply"),
        F.avg(F.col("demand") - F.col("supply")).alias("mean_gap"),
    )
