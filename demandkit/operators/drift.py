"""How far new rows differ from those that a model has learnt from, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.operators.stats import running_totals
from demandkit.session import materialize


def column_drift(known: DataFrame, later: DataFrame, categories: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """Distance, share of unseen values and shares of missing values for each column.

    The distance of categories is half the sum of the differences between a
    value's shares (total variation); that of numbers is the largest difference
    between the shares of values up to any number (Kolmogorov-Smirnov).  Null
    and NaN are missing and count only in the last two columns.  Shares of no
    rows, and distances from them, are null.
    """
    def cells(df: DataFrame, side: int) -> DataFrame:
        texts = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("text"), F.lit(None).cast("double").alias("number"))
                 for c in categories]
        values = [(c, F.col(c).cast("double")) for c in numbers]
        figures = [F.struct(F.lit(c).alias("column"), F.lit(None).cast("string").alias("text"),
                            F.when(~F.isnan(v), v + 0.0).alias("number")) for c, v in values]  # -0.0 and 0.0 are one value
        return df.select(F.explode(F.array(*texts, *figures)).alias("c")).select("c.*", F.lit(side).alias("side"))

    both = cells(known, 0).unionByName(cells(later, 1))
    counts = materialize(both.groupBy("column", "text", "number").agg(
        F.count(F.when(F.col("side") == 0, 1)).alias("known"), F.count(F.when(F.col("side") == 1, 1)).alias("later")), "value-counts")
    given = F.col("text").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy("column").agg(
        *[F.sum(c).alias(f"{c}_rows") for c in ("known", "later")],
        *[F.coalesce(F.sum(F.when(given, F.col(c))), F.lit(0)).alias(f"{c}_given") for c in ("known", "later")],
        F.coalesce(F.sum(F.when(given & (F.col("known") == 0), F.col("later"))), F.lit(0)).alias("new"))

    def difference(a: str, b: str):
        return F.abs(F.try_divide(F.col(a), F.col("known_given")) - F.try_divide(F.col(b), F.col("later_given")))

    texts = counts.where(F.col("text").isNotNull()).join(F.broadcast(totals), "column").groupBy("column").agg(
        (F.sum(difference("known", "later")) / 2).alias("distance"))
    below = running_totals(counts.where(F.col("number").isNotNull()), ["number"],
                           {"known_below": "known", "later_below": "later"}, within="column")
    upto = below.withColumn("known_upto", F.col("known_below") + F.col("known")).withColumn(
        "later_upto", F.col("later_below") + F.col("later"))
    figures = upto.join(F.broadcast(totals), "column").groupBy("column").agg(
        F.max(difference("known_upto", "later_upto")).alias("distance"))
    names = known.sparkSession.createDataFrame([(c,) for c in (*categories, *numbers)], "column string")
    return (names.join(F.broadcast(totals), "column", "left").join(F.broadcast(texts.unionByName(figures)), "column", "left")
            .select("column", "distance", F.try_divide("new", "later_given").alias("unseen"),
                    *[(1 - F.try_divide(f"{side}_given", f"{side}_rows")).alias(f"missing_{name}")
                      for side, name in (("known", "train"), ("later", "later"))]))
