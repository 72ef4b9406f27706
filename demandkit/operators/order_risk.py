"""The risk that a ride request stays unanswered, learnt from flattened orders."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIES = ["start_region", "dest_region", "start_slot", "slot", "weekday", "hour_of_week", "weather_code", "facility"]
NUMBERS = ["price", "temperature", "pm2p5", "start_roads", "dest_roads"]
BUCKETS = 1 << 15

# A task keeps the vectors of so many orders, about 80 MB, and reads them in every iteration.
ORDERS_PER_TASK = 500_000


def order_features(flat: DataFrame) -> DataFrame:
    """Flattened orders (with ``day``) as ``order_id``, ``label`` (1.0 unanswered) and the model's inputs.

    Nothing comes from the driver, the order's id or its delivery.
    """
    slot = F.substring_index("time_slot", "-", -1)
    hour = F.floor((slot.cast("int") - 1) / 6).cast("string")
    weekday = F.weekday("day").cast("string")
    roads = lambda level: F.regexp_extract(level, r":\s*([0-9]+)$", 1).try_cast("double")
    return flat.select(
        "order_id", F.col("driver_id").isNull().cast("double").alias("label"), "start_region", "dest_region",
        F.concat_ws("@", "start_region", hour).alias("start_slot"), slot.alias("slot"), weekday.alias("weekday"),
        F.concat_ws("@", weekday, hour).alias("hour_of_week"), F.col("weather").cast("string").alias("weather_code"),
        F.col("poi_class").alias("facility"), "price", "temperature", "pm2p5",
        roads(F.col("start_region_tj_level")).alias("start_roads"), roads(F.col("dest_region_tj_level")).alias("dest_roads"))


def dealt_out(features: DataFrame, most: int = ORDERS_PER_TASK) -> DataFrame:
    """The model's inputs in tasks of about ``most`` orders or fewer.

    Files don't bound that: their size says little about the number of orders in them.
    """
    inputs = features.select("label", *CATEGORIES, *NUMBERS)
    orders = features.count()
    if orders <= most:
        return inputs
    return inputs.repartition(max(-(-orders // most), features.sparkSession.sparkContext.defaultParallelism))


def fit_order_risk(features: DataFrame, penalty: float = 0.01, iterations: int = 10) -> PipelineModel:
    """Logistic regression of the label on hashed categories and numbers.

    Categories get a place by their hash, without a list of known values: one
    that training never saw has no weight of its own, and its order is still
    scored.  Missing values count as no information.
    """
    return Pipeline(stages=[
        FeatureHasher(inputCols=[*CATEGORIES, *NUMBERS], outputCol="inputs", numFeatures=BUCKETS),
        LogisticRegression(featuresCol="inputs", regParam=penalty, maxIter=iterations),
    ]).fit(dealt_out(features))


def order_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``order_id``, ``label`` and the ``probability`` that the order stays unanswered."""
    return model.transform(features).select("order_id", "label", vector_to_array("probability")[1].alias("probability"))
