"""Column statistics, correlation matrices and the chi-square goodness-of-fit test.

All statistics are single-pass aggregates (partial on every executor, one
small merge), returned as long DataFrames: one row per column or per pair.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.session import materialize


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: max, min, mean, sample variance (null below 2 rows), L1 and L2 norms, rows."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.max(x).alias(f"{c}__max"), F.min(x).alias(f"{c}__min"), F.avg(x).alias(f"{c}__mean"),
                 F.var_samp(x).alias(f"{c}__var"), F.sum(F.abs(x)).alias(f"{c}__l1"),
                 F.sqrt(F.sum(x * x)).alias(f"{c}__l2")]
    one = df.agg(F.count(F.lit(1)).alias("n"), *aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__max").alias("max"), F.col(f"{c}__min").alias("min"),
                     F.col(f"{c}__mean").alias("mean"),
                     F.when(F.col("n") >= 2, F.col(f"{c}__var")).alias("variance"),
                     F.col(f"{c}__l1").alias("l1"), F.col(f"{c}__l2").alias("l2"), F.col("n").alias("n"))
            for c in cols]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _pearson(x, y):
    """Pearson correlation as an aggregate; null when either side is constant or fewer than 2 rows."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(row_col, col_col, value)`` for every ordered pair, from one aggregate pass.

    The diagonal is 1 unless the column is constant (then null); the matrix
    is symmetric by construction.
    """
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.when(F.stddev_samp(a) > 0, F.lit(1.0)).alias(f"{a}__{a}"))
        for b in cols[i + 1:]:
            aggs.append(_pearson(F.col(a), F.col(b)).alias(f"{a}__{b}"))
    one = df.agg(*aggs)

    def cell(a, b):
        name = f"{a}__{b}" if cols.index(a) <= cols.index(b) else f"{b}__{a}"
        return F.struct(F.lit(a).alias("row_col"), F.lit(b).alias("col_col"), F.col(name).alias("value"))

    return one.select(F.explode(F.array(*[cell(a, b) for a in cols for b in cols])).alias("r")).select("r.*")


def pearson_pair(df: DataFrame, x: str, y: str) -> DataFrame:
    """Row count and Pearson correlation of two aligned columns (null if constant or n < 2)."""
    return df.agg(F.count(F.lit(1)).alias("n"), _pearson(F.col(x), F.col(y)).alias("pearson"))


def running_totals(counts: DataFrame, by: Sequence[Column | str], numbers: Mapping[str, str], within: str | None = None) -> DataFrame:
    """Add to each row the sums of columns over the rows before it; ``numbers`` maps each new name to its column.

    ``by`` must order the rows without ties.  With ``within``, sums start anew
    for each value of that column (few values, numbers of 0 or more).  The rows
    are cut into ranges; each range sums up on its own and adds the totals of
    the ranges before it, so no task holds them all.
    """
    order = [within, *by] if within else list(by)
    # Written once: both branches below must see the same range borders, which are drawn from a sample.
    ranged = materialize(counts.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_total_{n}") for n, c in numbers.items()])
    before = totals.select("_range", *[(F.sum(f"_total_{n}").over(Window.orderBy("_range")) - F.col(f"_total_{n}")).alias(f"_before_{n}")
                                       for n in numbers])
    earlier = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_local_{n}") for n, c in numbers.items()])
    out = local.join(F.broadcast(before), "_range").select(
        *[c for c in counts.columns], *[(F.col(f"_local_{n}") + F.col(f"_before_{n}")).alias(n) for n in numbers])
    if within:
        starts = out.groupBy(within).agg(*[F.min(n).alias(f"_start_{n}") for n in numbers])
        out = out.join(F.broadcast(starts), within).select(
            *counts.columns, *[(F.col(n) - F.col(f"_start_{n}")).alias(n) for n in numbers])
    return out


def running_total(counts: DataFrame, by: str, number: str, name: str) -> DataFrame:
    """Add to each row the sum of ``number`` over the rows with a smaller value of ``by``, which must be unique."""
    return running_totals(counts, [by], {name: number})


def mean_ranks(df: DataFrame, col: str) -> DataFrame:
    """Each distinct value of a column (``value``) with the mean rank of its rows (``rank``, from 1).

    Equal values are counted before they move, so even a value that most rows
    share is one row here.
    """
    counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("_n"))
    return running_total(counts, "value", "_n", "_below").select(
        "value", (F.col("_below") + (F.col("_n") + 1) / 2).alias("rank"))


def spearman_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Spearman rank correlation of every ordered pair; tied values share their mean rank.

    Ranks come from the counts of distinct values and are joined to the rows;
    adaptive execution broadcasts short lists of values and splits the rows of
    a very common one.  Constant columns give null.
    """
    values = df.select(*[(F.col(c).cast("double") + 0.0).alias(c) for c in cols])  # -0.0 and 0.0 are one value
    ranked = values
    for c in cols:
        ranks = mean_ranks(values.where(F.col(c).isNotNull()), c)
        ranked = ranked.join(ranks.select(F.col("value").alias(c), F.col("rank").alias(f"{c}__rank")), c, "left")
    return pearson_matrix(ranked.select(*[F.col(f"{c}__rank").alias(c) for c in cols]), cols)


def chi_square_fit(observed: DataFrame, category: str, expected_shares: Mapping[str, float]) -> DataFrame:
    """Goodness of fit of observed category counts to expected shares.

    Expected shares are rescaled to the observed total.  Categories with an
    expected share but no rows count 0; observed categories without a share
    raise an error inside the job.  Returns ``statistic``, ``dof`` (number of
    expected categories minus one) and ``p_value`` (upper tail of the
    chi-square distribution, from the regularized incomplete gamma function).
    """
    spark = observed.sparkSession
    total_share = float(sum(expected_shares.values()))
    shares = spark.createDataFrame(
        [(k, float(v) / total_share) for k, v in expected_shares.items()], f"{category} string, share double")
    counts = observed.groupBy(category).agg(F.count(F.lit(1)).alias("o"))
    joined = shares.join(counts, category, "full")
    unexpected = F.max(F.when(F.col("share").isNull(), F.col(category)))
    agg = joined.agg(
        F.sum(F.coalesce(F.col("o"), F.lit(0))).alias("n"),
        unexpected.alias("unexpected"),
        F.collect_list(F.struct(F.col("share"), F.coalesce(F.col("o"), F.lit(0)).alias("o"))).alias("cells"),
        F.count("share").alias("k"),
    )
    stat = F.aggregate(
        F.col("cells"), F.lit(0.0),
        lambda acc, c: acc + F.when(
            c["share"] * F.col("n") > 0,
            F.pow(c["o"] - c["share"] * F.col("n"), 2) / (c["share"] * F.col("n"))).otherwise(0.0),
    )
    checked = agg.select(
        F.when(F.col("unexpected").isNotNull(),
               F.raise_error(F.concat(F.lit("category without expected share: "), F.col("unexpected"))))
        .otherwise(stat).cast("double").alias("statistic"),
        (F.col("k") - 1).cast("int").alias("dof"),
    )
    p = F.call_function("reflect", F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
                        (F.col("dof") / 2.0).cast("double"), (F.col("statistic") / 2.0).cast("double"))
    return checked.select("statistic", "dof", p.cast("double").alias("p_value"))
