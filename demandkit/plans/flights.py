"""Flight-delay experiment jobs: typed load, reports, dictionary codes, features, rebalancing and the delay tree."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.operators import features as feat
from demandkit.operators import relational
from demandkit.operators import models, sampling, stats
from demandkit.session import work_path
from demandkit.sources import flights as src

CODED_FIELDS = ["carrier", "origin", "dest"]
DELAY_THRESHOLD = 40.0
SEED = 12345


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return src.read_flights(spark, f"{folder.rstrip('/')}/flight_legs.parquet")


def _loaded(spark: SparkSession, folder: str) -> DataFrame:
    return src.zero_filled(_raw(spark, folder))


def load_flight_legs(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Typed flight legs with empty numeric fields set to 0; written as Parquet and read back."""
    out_path = out_path or work_path(spark, "flight_legs")
    _loaded(spark, folder).write.mode("overwrite").parquet(out_path)
    return src.read_flights(spark, out_path)


LOAD_FLIGHT_LEGS_SQL = """
SELECT day_of_month, day_of_week, carrier, tail_num, coalesce(flight_num, 0) AS flight_num,
       origin_id, origin, dest_id, dest,
       coalesce(sched_dep, 0) AS sched_dep, coalesce(dep_time, 0) AS dep_time, coalesce(dep_delay, 0) AS dep_delay,
       coalesce(sched_arr, 0) AS sched_arr, coalesce(arr_time, 0) AS arr_time, coalesce(arr_delay, 0) AS arr_delay,
       coalesce(sched_elapsed, 0) AS sched_elapsed, coalesce(distance, 0) AS distance
FROM flight_legs
"""


def count_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Flights with a flight number, and all rows, per (day of month, destination)."""
    return relational.count_by_keys(_loaded(spark, folder), ["day_of_month", "dest"], "flight_num")


COUNT_BY_KEYS_SQL = """
SELECT day_of_month, dest, count(coalesce(flight_num, 0)) AS total, count(*) AS rows
FROM flight_legs GROUP BY day_of_month, dest
"""


def flight_counts_top(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five busiest (day of month, destination) groups."""
    counts = relational.count_by_keys(_loaded(spark, folder), ["day_of_month", "dest"], "flight_num")
    return relational.top_by(counts, "total", ["day_of_month", "dest"], k).select("day_of_month", "dest", "total")


FLIGHT_COUNTS_TOP_SQL = """
SELECT day_of_month, dest, count(coalesce(flight_num, 0)) AS total
FROM flight_legs GROUP BY day_of_month, dest
ORDER BY total DESC, day_of_month, dest LIMIT 5
"""


def average_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Mean departure delay (empty delays as 0) and flights per origin."""
    return _loaded(spark, folder).groupBy("origin").agg(
        F.avg("dep_delay").alias("avg_dep_delay"), F.count(F.lit(1)).alias("flights"))


AVERAGE_BY_KEY_SQL = """
SELECT origin, avg(coalesce(dep_delay, 0)) AS avg_dep_delay, count(*) AS flights
FROM flight_legs GROUP BY origin
"""


def origin_delay_top(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five origins with the highest mean departure delay."""
    means = average_by_key(spark, folder)
    return relational.top_by(means, "avg_dep_delay", ["origin"], k).select("origin", "avg_dep_delay")


ORIGIN_DELAY_TOP_SQL = """
SELECT origin, avg(coalesce(dep_delay, 0)) AS avg_dep_delay
FROM flight_legs GROUP BY origin ORDER BY avg_dep_delay DESC, origin LIMIT 5
"""


def dictionary_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Dense codes from 0 for carriers, origins and destinations, in text order per field."""
    return feat.dictionary(_raw(spark, folder), CODED_FIELDS)


DICTIONARY_ENCODE_SQL = """
SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT 'carrier' AS field, carrier AS value FROM flight_legs WHERE carrier IS NOT NULL
      UNION SELECT DISTINCT 'origin', origin FROM flight_legs WHERE origin IS NOT NULL
      UNION SELECT DISTINCT 'dest', dest FROM flight_legs WHERE dest IS NOT NULL)
"""


def _truncate(name: str):
    """Drop the fraction (toward zero), as a double."""
    c = F.col(name)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("double")


def delay_rows(flights: DataFrame, codes: DataFrame) -> DataFrame:
    """Delay label and the eight model features of each (zero-filled) flight, repeats kept.

    Features in order: day of month - 1, weekday - 1, scheduled departure and
    arrival truncated, carrier code, scheduled duration, origin code and
    destination code.
    """
    coded = flights
    for field in CODED_FIELDS:
        coded = feat.encode_with(coded, codes, field, f"{field}_code")
    label = F.when(F.col("dep_delay") > F.lit(DELAY_THRESHOLD), 1.0).otherwise(0.0)
    parts = [
        F.col("day_of_month").try_cast("double") - 1,
        F.col("day_of_week").try_cast("double") - 1,
        _truncate("sched_dep"),
        _truncate("sched_arr"),
        F.col("carrier_code").cast("double"),
        F.col("sched_elapsed").cast("double"),
        F.col("origin_code").cast("double"),
        F.col("dest_code").cast("double"),
    ]
    return coded.select(label.alias("label"), F.array(*parts).alias("features"))


def delay_features(spark: SparkSession, folder: str) -> DataFrame:
    """Delay label and features of every flight."""
    raw = _raw(spark, folder)
    return delay_rows(src.zero_filled(raw), feat.dictionary(raw, CODED_FIELDS))


CODES_SQL = """
codes AS (
  SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS code
  FROM (SELECT DISTINCT 'carrier' AS field, carrier AS value FROM flight_legs WHERE carrier IS NOT NULL
        UNION SELECT DISTINCT 'origin', origin FROM flight_legs WHERE origin IS NOT NULL
        UNION SELECT DISTINCT 'dest', dest FROM flight_legs WHERE dest IS NOT NULL)
)"""

DELAY_FEATURES_SQL = "WITH " + CODES_SQL + """
SELECT CASE WHEN coalesce(f.dep_delay, 0) > 40 THEN 1.0 ELSE 0.0 END AS label,
       [TRY_CAST(f.day_of_month AS DOUBLE) - 1, TRY_CAST(f.day_of_week AS DOUBLE) - 1,
        CAST(trunc(coalesce(f.sched_dep, 0)) AS DOUBLE), CAST(trunc(coalesce(f.sched_arr, 0)) AS DOUBLE),
        CAST(c.code AS DOUBLE), CAST(coalesce(f.sched_elapsed, 0) AS DOUBLE),
        CAST(o.code AS DOUBLE), CAST(d.code AS DOUBLE)] AS features
FROM flight_legs f
LEFT JOIN codes c ON c.field = 'carrier' AND c.value = f.carrier
LEFT JOIN codes o ON o.field = 'origin' AND o.value = f.origin
LEFT JOIN codes d ON d.field = 'dest' AND d.value = f.dest
"""


def categorical_arity(spark: SparkSession, folder: str) -> DataFrame:
    """Categorical delay features and their category counts: 0 (31), 1 (7), 4, 6, 7 from the data."""
    raw = _raw(spark, folder)
    distinct = raw.agg(*[F.count_distinct(c).alias(c) for c in CODED_FIELDS])
    return distinct.select(F.explode(F.array(
        F.struct(F.lit(0).alias("feature"), F.lit(31).alias("categories")),
        F.struct(F.lit(1).alias("feature"), F.lit(7).alias("categories")),
        F.struct(F.lit(4).alias("feature"), F.col("carrier").cast("int").alias("categories")),
        F.struct(F.lit(6).alias("feature"), F.col("origin").cast("int").alias("categories")),
        F.struct(F.lit(7).alias("feature"), F.col("dest").cast("int").alias("categories")),
    )).alias("a")).select("a.feature", "a.categories")


CATEGORICAL_ARITY_SQL = """
SELECT * FROM (VALUES (0, 31), (1, 7)) t(feature, categories)
UNION ALL SELECT 4, CAST(count(DISTINCT carrier) AS INTEGER) FROM flight_legs
UNION ALL SELECT 6, CAST(count(DISTINCT origin) AS INTEGER) FROM flight_legs
UNION ALL SELECT 7, CAST(count(DISTINCT dest) AS INTEGER) FROM flight_legs
"""


def undersample_majority(spark: SparkSession, folder: str, fraction: float = 0.15, seed: int = SEED) -> DataFrame:
    """Every delayed flight and about 15% of on-time ones, decided per row by a seeded hash."""
    rows = delay_features(spark, folder)
    return sampling.undersample(rows, "label", 0.0, fraction, seed)


def train_test_split(spark: SparkSession, folder: str, train: float = 0.7, seed: int = SEED) -> DataFrame:
    """Rebalanced delay rows, each labelled ``train`` or ``test`` (70/30) by a seeded hash."""
    rows = undersample_majority(spark, folder, seed=seed)
    parted = sampling.split_parts(rows, {"train": train, "test": 1.0 - train}, seed, cols=["label", "features"])
    return parted.select("part", "label", "features")


MAX_BINS = 7000


def arity_metadata(arity: dict[int, int], width: int) -> dict:
    """ML attribute metadata declaring which vector slots are categorical and their category counts."""
    nominal = [{"idx": i, "name": f"f{i}", "num_vals": int(n)} for i, n in sorted(arity.items())]
    numeric = [{"idx": i, "name": f"f{i}"} for i in range(width) if i not in arity]
    return {"ml_attr": {"attrs": {"nominal": nominal, "numeric": numeric}, "num_attrs": width}}


def delay_tree(spark: SparkSession, folder: str, out_path: str | None = None, seed: int = SEED,
               leaf_share: float = 0.1) -> DataFrame:
    """Fit a gini tree (depth 9, at most 7,000 bins) with categorical splits on the training part.

    The fitted tree and its test error are saved under ``out_path``; the
    result holds the label and prediction of every test row.  The delay signal
    is weak: a leaf holds at least ``leaf_share`` of the training rows, which
    keeps the tree from memorising noise.  A feature with more categories than
    bins is an error.
    """
    out_path = out_path or work_path(spark, "delay_tree")
    arity = {r["feature"]: r["categories"] for r in categorical_arity(spark, folder).collect()}
    most = max(arity.values(), default=0)
    if most > MAX_BINS:
        raise ValueError(f"a categorical feature has {most} categories; the tree splits at most {MAX_BINS}")
    split = train_test_split(spark, folder, seed=seed).cache()
    parts = split.select("part", "label",
                         array_to_vector("features").alias("features", metadata=arity_metadata(arity, 8)))
    test = parts.where(F.col("part") == "test")
    # Spark wants a row per category at least, so a smaller training part is
    # repeated evenly, each copy with its share of the row's weight.
    copies = -(-most // max(1, split.where(F.col("part") == "train").count())) or 1
    train = (parts.where(F.col("part") == "train").withColumn("weight", F.lit(1.0 / copies))
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))))
    tree = DecisionTreeClassifier(impurity="gini", maxDepth=9, maxBins=MAX_BINS, minWeightFractionPerNode=leaf_share,
                                  weightCol="weight", minInfoGain=0.01, seed=seed)
    model = tree.fit(train)
    model.write().overwrite().save(f"{out_path}/model")
    scored = model.transform(test).select("label", "prediction").cache()
    error = scored.agg(F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("error"),
                       F.count(F.lit(1)).alias("n"))
    error.write.mode("overwrite").json(f"{out_path}/test_error")
    split.unpersist()
    return scored


def pearson_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of departure and arrival delay over flights with both."""
    rows = _raw(spark, folder).dropna(subset=["dep_delay", "arr_delay"])
    return stats.pearson_pair(rows, "dep_delay", "arr_delay")


PEARSON_PAIR_SQL = """
SELECT count(*) AS n,
       CASE WHEN stddev_samp(dep_delay) > 0 AND stddev_samp(arr_delay) > 0
            THEN covar_samp(dep_delay, arr_delay) / (stddev_samp(dep_delay) * stddev_samp(arr_delay)) END AS pearson
FROM flight_legs WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
"""

REGRESSORS = ["dep_delay", "sched_elapsed", "distance"]


def regression_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flights with arrival delay and the three regressors all present."""
    return models.with_vector(_raw(spark, folder).dropna(subset=["arr_delay", *REGRESSORS]), REGRESSORS)


def linear_regression(spark: SparkSession, folder: str, reg_param: float = 0.0,
                      elastic_net: float = 0.0) -> DataFrame:
    """Least-squares fit of arrival delay with intercept; one row per coefficient.

    With no penalty the normal-equation solver gives the exact least-squares
    solution from one distributed pass of sufficient statistics.
    """
    solver = "normal" if elastic_net == 0.0 else "auto"
    lr = LinearRegression(labelCol="arr_delay", regParam=reg_param, elasticNetParam=elastic_net,
                          fitIntercept=True, solver=solver, standardization=False)
    model = lr.fit(regression_rows(spark, folder))
    terms = [("intercept", float(model.intercept))] + [
        (name, float(w)) for name, w in zip(REGRESSORS, model.coefficients.toArray())]
    return spark.createDataFrame(terms, "term string, coefficient double")


def tune_holdout(spark: SparkSession, folder: str, out_path: str | None = None, seed: int = SEED) -> DataFrame:
    """Choose regularisation, intercept and elastic-net mixing on an 80/20 holdout by lowest RMSE.

    The twelve settings are fit on the seeded 80% and scored on the rest, one after
    another; the best setting (first listed on ties) is refit on all rows
    and saved under ``out_path``.
    """
    out_path = out_path or work_path(spark, "tuned_regression")
    base = regression_rows(spark, folder)
    rows = base.withColumn("_val", sampling.uniform(seed, base.columns[:17], "holdout") >= 0.8).cache()
    lr = LinearRegression(labelCol="arr_delay")
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.1, 0.01]).addGrid(lr.fitIntercept, [True, False])
            .addGrid(lr.elasticNetParam, [0.0, 0.5, 1.0]).build())
    train, valid = rows.where(~F.col("_val")), rows.where(F.col("_val"))
    evaluator = RegressionEvaluator(labelCol="arr_delay", metricName="rmse")
    fitted = [(pm, lr.copy(pm).fit(train)) for pm in grid]
    results = [(float(pm[lr.regParam]), bool(pm[lr.fitIntercept]), float(pm[lr.elasticNetParam]),
                float(evaluator.evaluate(m.transform(valid)))) for pm, m in fitted]
    best_i = min(range(len(results)), key=lambda i: (results[i][3], i))
    lr.copy(grid[best_i]).fit(rows).write().overwrite().save(f"{out_path}/model")
    rows.unpersist()
    return spark.createDataFrame([(*r, i == best_i) for i, r in enumerate(results)],
                                 "reg_param double, fit_intercept boolean, elastic_net double, rmse double, best boolean")


def encode_by_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Mark carrier, origin and distance categorical (and the delay as label) and encode the marked columns."""
    table = _raw(spark, folder).select("carrier", "origin", "distance", "dep_delay")
    marked = feat.mark(table, enum_cols=["carrier", "origin", "distance", "dep_delay"], label_cols=["dep_delay"])
    return feat.encode_by_metadata(marked)


ENCODE_BY_METADATA_SQL = """
WITH base AS (SELECT carrier, origin, distance, dep_delay FROM flight_legs
              WHERE carrier IS NOT NULL AND origin IS NOT NULL AND distance IS NOT NULL),
ci AS (SELECT carrier, CAST(row_number() OVER (ORDER BY count(*) DESC, carrier) - 1 AS DOUBLE) AS idx FROM base GROUP BY carrier),
oi AS (SELECT origin, CAST(row_number() OVER (ORDER BY count(*) DESC, origin) - 1 AS DOUBLE) AS idx FROM base GROUP BY origin),
di AS (SELECT distance, CAST(row_number() OVER (ORDER BY count(*) DESC, distance) - 1 AS DOUBLE) AS idx FROM base GROUP BY distance),
k AS (SELECT (SELECT count(*) FROM ci) AS kc, (SELECT count(*) FROM oi) AS ko, (SELECT count(*) FROM di) AS kd)
SELECT ci.idx AS carrier_index,
       list_transform(range(0, k.kc), lambda j: CASE WHEN j = CAST(ci.idx AS BIGINT) THEN 1.0 ELSE 0.0 END) AS carrier_vector,
       oi.idx AS origin_index,
       list_transform(range(0, k.ko), lambda j: CASE WHEN j = CAST(oi.idx AS BIGINT) THEN 1.0 ELSE 0.0 END) AS origin_vector,
       di.idx AS distance_index,
       list_transform(range(0, k.kd), lambda j: CASE WHEN j = CAST(di.idx AS BIGINT) THEN 1.0 ELSE 0.0 END) AS distance_vector,
       b.dep_delay
FROM base b JOIN ci USING (carrier) JOIN oi USING (origin) JOIN di USING (distance), k
"""
