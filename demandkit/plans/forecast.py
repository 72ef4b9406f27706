"""Forecast jobs: slot features, the historical-mean baseline and a trained forecast."""

from __future__ import annotations

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators import forecast as fc
from demandkit.operators import drift, order_risk, readings
from demandkit.operators import rides as ride_ops
from demandkit.plans import rides as rides_plans
from demandkit.session import materialize, read_table, work_path
from demandkit.sources import rides as src


def _inputs(spark: SparkSession, folder: str):
    orders = src.clean_orders(read_table(spark, folder, "ride_requests"))
    districts = src.district_lookup(read_table(spark, folder, "district_map"))
    return orders, districts


def _slot_counts(orders: DataFrame, districts: DataFrame) -> tuple[DataFrame, datetime.date, datetime.date]:
    """Stored counts per district and slot with the range of their days: the orders are read once for both."""
    gaps = materialize(ride_ops.district_slot_gap(orders, districts), "slot-counts")
    return gaps, *fc.order_day_range(gaps)


def feature_table(spark: SparkSession, folder: str, by_hash: bool = False) -> tuple[DataFrame, datetime.date, datetime.date]:
    """Slot features over the order day range, with that range; ``by_hash`` puts district hashes into ``district_id``."""
    orders, districts = _inputs(spark, folder)
    if by_hash:
        districts = districts.withColumn("district_id", F.col("district_hash"))
    gaps, first, last = _slot_counts(orders, districts)
    traffic = src.traffic_readings(read_table(spark, folder, "traffic_jams"))
    weather = src.weather_per_slot(read_table(spark, folder, "weather_log"))
    return fc.slot_features(gaps, districts, traffic, weather, first, last), first, last


def slot_features(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Per district and slot feature rows; written partitioned by day and returned read back."""
    out_path = out_path or work_path(spark, "slot_features")
    features, _, _ = feature_table(spark, folder)
    src.write_partitioned(features, out_path, whole=True)
    return spark.read.parquet(out_path).select(*features.columns)


def district_weekly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Typical demand, supply and gap per district, weekday and slot: the profile behind the baseline."""
    features, _, _ = feature_table(spark, folder)
    return fc.weekly_profile(features)


def congestion_gap_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per district: how the previous slot's congestion (level-1 roads) moves with the unanswered gap.

    Over the zero-filled slot grid; rows without a traffic reading are left
    out.  ``pearson`` is null when either side is constant or fewer than two
    rows remain.
    """
    features, _, _ = feature_table(spark, folder)
    rows = features.where(F.col("level1_roads").isNotNull()).withColumn("gap", F.col("demand") - F.col("supply"))
    return rows.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp("level1_roads", "gap"),
                     F.stddev_samp("level1_roads") * F.stddev_samp("gap")).alias("pearson"),
    )


def forecast_baseline(spark: SparkSession, folder: str, test_day: datetime.date | None = None) -> DataFrame:
    """Historical-mean forecast of demand and supply for the held-out days (default: the last order day)."""
    features, _, last = feature_table(spark, folder)
    # The baseline reads the features three times (rows and two mean tables).
    return fc.baseline_forecast(materialize(features, "slot-features"), test_day or last)


def forecast_demand_supply(spark: SparkSession, folder: str, test_day: datetime.date | None = None,
                           out_path: str | None = None) -> DataFrame:
    """Linear forecast from lags, previous-slot conditions and training-day means.

    The two fitted models are saved under ``out_path`` and the test RMSE of
    the model and of the historical-mean baseline are written beside them.
    """
    out_path = out_path or work_path(spark, "forecast")
    features, _, last = feature_table(spark, folder)
    test_day = test_day or last
    features = materialize(features, "slot-features")
    preds, fitted = fc.regression_forecast(features, test_day)
    for target, model in fitted.items():
        model.write().overwrite().save(f"{out_path}/model_{target}")
    _report(spark, preds, fc.baseline_forecast(features, test_day), f"{out_path}/test_error")
    return preds


def forecast_neural_network(spark: SparkSession, folder: str, test_day: datetime.date | None = None,
                            out_path: str | None = None) -> DataFrame:
    """Neural-network forecast of demand and supply for the held-out days (default: the last order day).

    The fitted network is saved under ``out_path`` and the test RMSE is
    written beside the historical-mean baseline's.
    """
    out_path = out_path or work_path(spark, "neural_forecast")
    features, _, last = feature_table(spark, folder)
    test_day = test_day or last
    features = materialize(features, "slot-features")
    preds, network = fc.neural_forecast(features, test_day)
    network.save(spark, f"{out_path}/model")
    _report(spark, preds, fc.baseline_forecast(features, test_day), f"{out_path}/test_error")
    return preds


FORECASTERS = ("mean", "network", "cluster")
SLOT_KEY = ["district_id", "day", "slot"]


def choose_forecast_model(spark: SparkSession, folder: str, days: int = 3, out_path: str | None = None) -> DataFrame:
    """Forecasts of the last ``days`` days by three methods, and which of them comes closest.

    Each day is forecast from the days before it: by the historical mean, by a
    neural network and by clusters of districts.  The method with the smallest
    sum of both root mean squared errors is trained on all days and saved as
    ``<out_path>/model``; the errors for each day lie beside it.
    """
    out_path = out_path or work_path(spark, "forecast-choice")
    features, first, last = feature_table(spark, folder, by_hash=True)
    features = materialize(features, "slot-features")
    forecasts = features.limit(0).select(*SLOT_KEY, *fc.TARGETS, *[F.lit(0.0).alias(f"{f}_{t}") for f in FORECASTERS for t in fc.TARGETS])
    test_days = [last - datetime.timedelta(days=back) for back in reversed(range(min(days, (last - first).days)))]
    tests = [(features.where(F.col("day") <= F.lit(day)), day) for day in test_days]
    for (known, day), (by_network, _) in zip(tests, fc.neural_forecasts(tests)):
        found = (fc.baseline_forecast(known, day), by_network, fc.cluster_forecast(known, day))
        rows = known.where(F.col("day") == F.lit(day)).select(*SLOT_KEY, *fc.TARGETS)
        for name, preds in zip(FORECASTERS, found):
            rows = rows.join(preds.select(*SLOT_KEY, *[F.col(f"pred_{t}").alias(f"{name}_{t}") for t in fc.TARGETS]), SLOT_KEY)
        forecasts = forecasts.unionByName(rows)
    forecasts = materialize(forecasts, "forecasts")

    errors = [fc.rmse_of(forecasts, t, f"{f}_{t}").alias(f"{f}_{t}") for f in FORECASTERS for t in fc.TARGETS]
    forecasts.groupBy("day").agg(*errors).coalesce(1).write.mode("overwrite").json(f"{out_path}/errors")
    total = forecasts.agg(*errors).head()
    chosen = min(FORECASTERS, key=lambda f: sum(total[f"{f}_{t}"] or 0.0 for t in fc.TARGETS))
    after = last + datetime.timedelta(days=1)
    if chosen == "network":
        fc.neural_forecast(features, after)[1].save(spark, f"{out_path}/model")
    elif chosen == "cluster":
        for name, table in zip(("districts", "courses"), fc.cluster_profiles(features, after)):
            table.write.mode("overwrite").parquet(f"{out_path}/model/{name}")
    else:
        fc.weekly_profile(features).write.mode("overwrite").parquet(f"{out_path}/model")
    ids = _inputs(spark, folder)[1].select(F.col("district_hash"), F.col("district_id").alias("id"))
    return forecasts.withColumnRenamed("district_id", "district_hash").join(ids, "district_hash", "left").select(
        "district_hash", F.col("id").alias("district_id"), "day", "slot", *fc.TARGETS,
        *[f"{f}_{t}" for f in FORECASTERS for t in fc.TARGETS], F.lit(chosen).alias("chosen"))


def forecast_new_days(spark: SparkSession, folder: str, days: int = 5, out_path: str | None = None) -> DataFrame:
    """Forecast the ``days`` days after the last order day, beside the counts of the orders that came in later.

    The models know the orders up to the last day only.  They are saved under
    ``out_path`` and loaded again for the forecast; the error of the forecast
    and of the historical mean are written beside them.  Later orders
    (``test_requests``) give the real counts, 0 where there are none.
    """
    out_path = out_path or work_path(spark, "new-days")
    orders, districts = _inputs(spark, folder)
    gaps, first, last = _slot_counts(orders, districts)
    frame = materialize(fc.profile_frame(gaps, districts, first, last, days), "profiles")
    ahead = frame.where(F.col("day") > F.lit(last)).drop("demand", "supply")
    for target in ("demand", "supply"):
        fc.fit_profile_model(frame, target).write().overwrite().save(f"{out_path}/model_{target}")
        ahead = PipelineModel.load(f"{out_path}/model_{target}").transform(ahead)
    later = ride_ops.district_slot_gap(src.clean_orders(read_table(spark, folder, "test_requests")), districts)
    both = materialize(ahead.join(later.select("district_hash", "day", "slot", "demand", "supply"),
                                  ["district_hash", "day", "slot"], "left").fillna(0, ["demand", "supply"]), "forecast")
    key = ["district_id", "day", "slot", "demand", "supply"]
    preds = both.select(*key, *[F.greatest(f"raw_{t}", F.lit(0.0)).alias(f"pred_{t}") for t in ("demand", "supply")])
    means = both.select(*key, *[F.col(f"{t}_same_weekday").alias(f"pred_{t}") for t in ("demand", "supply")])
    _report(spark, preds, means, f"{out_path}/test_error")
    return preds


def predict_unanswered_orders(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """The risk of each order of the later days to stay unanswered, learnt from all earlier orders.

    Both sets of orders are flattened with the traffic and weather of their
    own days.  The fitted model is saved as ``<out_path>/model`` and loaded
    again to score.
    """
    out_path = out_path or work_path(spark, "order-risk")
    known = materialize(order_risk.order_features(rides_plans.flat_orders(spark, folder)), "known-orders")
    order_risk.fit_order_risk(known).write().overwrite().save(f"{out_path}/model")
    later = rides_plans.flat_orders(spark, folder, "test_requests", "test_jams", "test_weather")
    return order_risk.order_risk(PipelineModel.load(f"{out_path}/model"), order_risk.order_features(later))


DRIFT_CATEGORIES = ("start_region", "dest_region", "start_region_tj_level", "dest_region_tj_level", "poi_class", "weather", "answered")
DRIFT_NUMBERS = ("price", "temperature", "pm2p5", "slot")


def order_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the orders of later days differ from the earlier ones that a saved model has learnt from, column by column."""
    def orders(*tables: str) -> DataFrame:
        return rides_plans.flat_orders(spark, folder, *tables).withColumn("answered", F.col("driver_id").isNotNull()).withColumn(
            "slot", F.substring_index("time_slot", "-", -1))

    return drift.column_drift(orders(), orders("test_requests", "test_jams", "test_weather"), DRIFT_CATEGORIES, DRIFT_NUMBERS)


def complete_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The last known traffic and weather values of each district and slot, and their age: features without holes."""
    orders, districts = _inputs(spark, folder)
    return readings.complete_readings(districts, read_table(spark, folder, "traffic_jams"), read_table(spark, folder, "weather_log"),
                                      *fc.order_day_range(orders))


def _report(spark: SparkSession, preds: DataFrame, base: DataFrame, path: str) -> None:
    model_err = preds.agg(fc.rmse_of(preds, "demand", "pred_demand"), fc.rmse_of(preds, "supply", "pred_supply")).head()
    base_err = base.agg(fc.rmse_of(base, "demand", "pred_demand"), fc.rmse_of(base, "supply", "pred_supply")).head()
    report = [("model", "demand", model_err[0]), ("model", "supply", model_err[1]),
              ("baseline", "demand", base_err[0]), ("baseline", "supply", base_err[1])]
    spark.createDataFrame(report, "forecaster string, target string, rmse double").write.mode("overwrite").json(path)


SLOT_FEATURES_SQL = ("WITH " + rides_plans.VALID_ORDERS_SQL + "," + rides_plans.GAPS_SQL + "," + rides_plans.TRAFFIC_SQL
                     + "," + rides_plans.WEATHER_SQL + """,
bounds AS (SELECT min(day) AS lo, max(day) AS hi FROM slotted),
dmap AS (SELECT district_hash, min(district_id) AS district_id FROM district_map GROUP BY 1),
ticks AS (SELECT unnest(range(0, (hi - lo + 1) * 144)) AS t, lo FROM bounds),
grid AS (
  SELECT d.district_hash, d.district_id, k.t, CAST(k.lo + CAST(k.t // 144 AS INTEGER) AS DATE) AS day,
         CAST(k.t % 144 + 1 AS INTEGER) AS slot
  FROM dmap d, ticks k
),
filled AS (
  SELECT g.*, coalesce(x.demand, 0) AS demand, coalesce(x.supply, 0) AS supply,
         CASE WHEN g.slot = 1 THEN CAST(g.day - 1 AS DATE) ELSE g.day END AS prev_day,
         CASE WHEN g.slot = 1 THEN 144 ELSE g.slot - 1 END AS prev_slot
  FROM grid g LEFT JOIN gaps x ON x.district_hash = g.district_hash AND x.day = g.day AND x.slot = g.slot
),
roads AS (
  SELECT district_hash, day, slot, level1_roads FROM (
    SELECT *, row_number() OVER (PARTITION BY district_hash, day, slot
                                 ORDER BY tj_ts DESC, level1_roads DESC NULLS LAST) AS rn
    FROM traffic_slotted) WHERE rn = 1
)
SELECT f.district_id, f.day, f.slot, CAST(isodow(f.day) AS INTEGER) AS weekday, f.demand, f.supply,
       lag(f.demand, 1) OVER w AS demand_lag1, lag(f.demand, 2) OVER w AS demand_lag2,
       lag(f.demand, 3) OVER w AS demand_lag3, lag(f.supply, 1) OVER w AS supply_lag1,
       lag(f.supply, 2) OVER w AS supply_lag2, lag(f.supply, 3) OVER w AS supply_lag3,
       ws.weather, ws.temperature, r.level1_roads
FROM filled f
LEFT JOIN weather_slots ws ON ws.day = f.prev_day AND ws.slot = f.prev_slot
LEFT JOIN roads r ON r.district_hash = f.district_hash AND r.day = f.prev_day AND r.slot = f.prev_slot
WINDOW w AS (PARTITION BY f.district_hash ORDER BY f.t)
""")

FORECAST_BASELINE_SQL = "WITH feats AS (" + SLOT_FEATURES_SQL + """),
test_day AS (SELECT max(day) AS td FROM feats),
train AS (SELECT f.* FROM feats f, test_day WHERE f.day < td),
dsw AS (SELECT district_id, slot, weekday, avg(demand) AS md, avg(supply) AS ms FROM train GROUP BY ALL),
ds AS (SELECT district_id, slot, avg(demand) AS md, avg(supply) AS ms FROM train GROUP BY ALL)
SELECT f.district_id, f.day, f.slot, f.demand, f.supply,
       coalesce(a.md, b.md, 0.0) AS pred_demand, coalesce(a.ms, b.ms, 0.0) AS pred_supply
FROM feats f CROSS JOIN test_day
LEFT JOIN dsw a ON a.district_id = f.district_id AND a.slot = f.slot AND a.weekday = f.weekday
LEFT JOIN ds b ON b.district_id = f.district_id AND b.slot = f.slot
WHERE f.day >= td
"""

DISTRICT_WEEKLY_PROFILE_SQL = "WITH feats AS (" + SLOT_FEATURES_SQL + """)
SELECT district_id, weekday, slot, count(*) AS days, avg(demand) AS mean_demand, avg(supply) AS mean_supply,
       avg(demand - supply) AS mean_gap
FROM feats GROUP BY district_id, weekday, slot
"""

CONGESTION_GAP_CORRELATION_SQL = "WITH feats AS (" + SLOT_FEATURES_SQL + """)
SELECT district_id, count(*) AS n,
       CASE WHEN stddev_samp(level1_roads) > 0 AND stddev_samp(demand - supply) > 0
            THEN covar_samp(level1_roads, demand - supply) / (stddev_samp(level1_roads) * stddev_samp(demand - supply))
       END AS pearson
FROM feats WHERE level1_roads IS NOT NULL GROUP BY district_id
"""

ORDER_DRIFT_SQL = ("WITH known AS (" + rides_plans.FLATTEN_ORDERS_SQL + "), later AS (" + rides_plans.FLATTEN_ORDERS_SQL.replace(
    "ride_requests", "test_requests").replace("traffic_jams", "test_jams").replace("weather_log", "test_weather") + """),
both_sides AS (SELECT *, 'known' AS side FROM known UNION ALL SELECT *, 'later' AS side FROM later),
orders AS (SELECT *, driver_id IS NOT NULL AS answered, string_split(time_slot, '-')[-1] AS slot FROM both_sides),
cells AS (""" + " UNION ALL ".join(
    [f"SELECT side, '{c}' AS name, CAST({c} AS VARCHAR) AS text, NULL AS number FROM orders" for c in DRIFT_CATEGORIES]
    + [f"SELECT side, '{c}' AS name, NULL AS text, CAST({c} AS DOUBLE) AS number FROM orders" for c in DRIFT_NUMBERS]) + """),
counts AS (
  SELECT name, text, number, count(*) FILTER (side = 'known') AS a, count(*) FILTER (side = 'later') AS b,
         text IS NOT NULL OR number IS NOT NULL AS given
  FROM cells GROUP BY ALL
),
shares AS (
  SELECT *, a / sum(a) OVER w AS p, b / sum(b) OVER w AS q FROM counts WHERE given WINDOW w AS (PARTITION BY name)
),
sums AS (SELECT *, sum(p - q) OVER (PARTITION BY name ORDER BY number) AS ahead FROM shares),
distances AS (
  SELECT name, CASE WHEN any_value(text) IS NULL THEN max(abs(ahead)) ELSE sum(abs(p - q)) / 2 END AS distance,
         coalesce(sum(q) FILTER (a = 0), 0) AS unseen
  FROM sums GROUP BY name
)
SELECT name AS "column", any_value(distance) AS distance, any_value(unseen) AS unseen,
       coalesce(sum(a) FILTER (NOT given), 0) / sum(a) AS missing_train, coalesce(sum(b) FILTER (NOT given), 0) / sum(b) AS missing_later
FROM counts LEFT JOIN distances USING (name) GROUP BY name
""")

COMPLETE_READINGS_SQL = ("WITH " + rides_plans.VALID_ORDERS_SQL + r""",
bounds AS (SELECT min(day) AS lo, max(day) AS hi FROM slotted),
dmap AS (SELECT district_hash, min(district_id) AS district_id FROM district_map GROUP BY 1),
grid AS (
  SELECT district_hash, district_id, CAST(till - INTERVAL 10 MINUTE AS DATE) AS day, till
  FROM dmap, (SELECT unnest(generate_series(lo + INTERVAL 10 MINUTE, hi + INTERVAL 1 DAY, INTERVAL 10 MINUTE)) AS till FROM bounds)
),
texts AS (
  SELECT district_hash, try_strptime(tj_time, '%Y-%m-%d %H:%M:%S') AS ts, trim(unnest(list_prepend(tj_level, more_levels)), ' ') AS text
  FROM traffic_jams WHERE regexp_full_match(tj_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
),
roads AS (
  SELECT district_hash, ts, text[1] AS level, max(CAST(text[3:] AS INTEGER)) AS n
  FROM texts WHERE ts IS NOT NULL AND regexp_full_match(text, '[1-4]:[0-9]{1,9}') GROUP BY ALL
),
sky AS (
  SELECT *, try_strptime(report_time, '%Y-%m-%d %H:%M:%S') AS ts
  FROM weather_log WHERE regexp_full_match(report_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT g.district_hash, g.district_id, g.day, CAST((epoch(g.till) - epoch(g.day)) / 600 AS INTEGER) AS slot,
       r1.n AS level1_roads, r2.n AS level2_roads, r3.n AS level3_roads, r4.n AS level4_roads,
       CAST(epoch(g.till) / 600 - 1 - floor(epoch(r1.ts) / 600) AS INTEGER) AS level1_age, w.v AS weather, c.v AS temperature,
       p.v AS pm25, CAST(epoch(g.till) / 600 - 1 - floor(epoch(w.ts) / 600) AS INTEGER) AS weather_age
FROM grid g
""" + "\n".join(f"""ASOF LEFT JOIN (SELECT * FROM roads WHERE level = '{k}') r{k}
  ON g.district_hash = r{k}.district_hash AND g.till > r{k}.ts""" for k in readings.LEVELS) + "\n" + "\n".join(
    f"""ASOF LEFT JOIN (SELECT ts, max({c}) AS v FROM sky WHERE {c} IS NOT NULL AND ts IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)) GROUP BY ts) {a}
  ON g.till > {a}.ts""" for a, c in (("w", "weather"), ("c", "temperature"), ("p", "pm25"))))
