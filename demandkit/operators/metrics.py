"""Evaluation of predictions: error rate, accuracy, confusion matrix, per-class and weighted metrics,
ROC area and RMSE.

Inputs are any DataFrame with ``label`` and ``prediction`` (or ``score``)
columns.  Every metric is an aggregate over the whole table; classes are
small, so the per-class tables are tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.operators.stats import running_total


def error_rate(preds: DataFrame) -> DataFrame:
    """Rows and share of rows whose prediction differs from the label (null for no rows)."""
    return preds.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("error"))


def accuracy(preds: DataFrame) -> DataFrame:
    """Accuracy; micro-averaged precision, recall and F1 all equal it."""
    acc = F.avg((F.col("label") == F.col("prediction")).cast("double"))
    return preds.agg(acc.alias("accuracy")).select(
        "accuracy", F.col("accuracy").alias("precision"), F.col("accuracy").alias("recall"),
        F.col("accuracy").alias("f1"))


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """Rows per (label, prediction) over all class pairs, 0 where none.

    The pair counts are one partial aggregate.  Their small table (one row
    per observed pair) is folded into a single row holding the class list and
    a map from pair to count; the full grid is generated by exploding the
    class list twice and the counts are looked up in the map.
    """
    counts = preds.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("count"))
    one = counts.agg(
        F.array_union(F.collect_set("label"), F.collect_set("prediction")).alias("c"),
        F.map_from_entries(F.collect_list(F.struct(F.struct("label", "prediction"), "count"))).alias("m"),
    )
    grid = (one.select(F.explode("c").alias("label"), "c", "m")
            .select("label", F.explode("c").alias("prediction"), "m"))
    found = F.col("m")[F.struct(F.col("label").alias("label"), F.col("prediction").alias("prediction"))]
    return grid.select("label", "prediction", F.coalesce(found, F.lit(0)).cast("long").alias("count"))


def per_label_metrics(preds: DataFrame) -> DataFrame:
    """Precision, recall, false-positive rate and F1 for each class present as a label.

    Never-predicted classes have precision 0; F1 is 0 when precision and
    recall are both 0; the false-positive rate is 0 with no negatives.
    """
    counts = preds.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("c"))
    actual = counts.groupBy("label").agg(F.sum("c").alias("support"),
                                         F.sum(F.when(F.col("label") == F.col("prediction"), F.col("c")).otherwise(0)).alias("tp"))
    predicted = counts.groupBy(F.col("prediction").alias("label")).agg(F.sum("c").alias("predicted"))
    # One row per class, so the row total is a window over that small table.
    m = actual.join(predicted, "label", "left").withColumn("n", F.sum("support").over(Window.partitionBy()))
    tp, sup = F.col("tp"), F.col("support")
    pred_n = F.coalesce(F.col("predicted"), F.lit(0))
    fp = pred_n - tp
    negatives = F.col("n") - sup
    precision = F.when(pred_n > 0, tp / pred_n).otherwise(0.0)
    recall = tp / sup
    fpr = F.when(negatives > 0, fp / negatives).otherwise(0.0)
    m = m.select("label", "support", precision.alias("precision"), recall.alias("recall"), fpr.alias("fpr"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return m.select("label", "precision", "recall", "fpr", f1.alias("f1"), "support")


def weighted_metrics(preds: DataFrame) -> DataFrame:
    """Per-class metrics averaged with each class's share of rows as weight."""
    per = per_label_metrics(preds)
    w = F.col("support")
    return per.agg(*[(F.sum(F.col(m) * w) / F.sum(w)).alias(m) for m in ["precision", "recall", "fpr", "f1"]])


def area_under_roc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Probability that a random positive scores above a random negative, ties counting half.

    Rows are first reduced to one row per distinct score with its positive
    and negative counts (a partial aggregate).  Negatives below each score
    come from a range-partitioned running sum: each range partition sums
    locally and adds the totals of the partitions before it, so no single
    task holds all distinct scores.  Null when either class is empty.
    """
    per_score = scored.groupBy(F.col(score).alias("s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("double").alias("neg"),
    )
    cum = running_total(per_score, "s", "neg", "below")
    return cum.agg(
        F.try_divide(F.sum(F.col("pos") * F.col("below") + 0.5 * F.col("pos") * F.col("neg")),
                     F.sum("pos") * F.sum("neg")).alias("auc"))


def regression_rmse(preds: DataFrame) -> DataFrame:
    """Rows and root mean squared error of prediction against label."""
    return preds.agg(F.count(F.lit(1)).alias("n"),
                     F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).alias("rmse"))
