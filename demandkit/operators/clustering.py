"""k-means clustering, nearest-centre assignment and clustering cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _dist2(point: Sequence[Column], centre: Sequence[float]) -> Column:
    total = None
    for x, c in zip(point, centre):
        term = F.pow(x - F.lit(float(c)), 2)
        total = term if total is None else total + term
    return total


def assign_clusters(points: DataFrame, coords: Sequence[str], centres: Sequence[tuple[int, Sequence[float]]]) -> DataFrame:
    """Nearest centre of each point by Euclidean distance (ties to the smaller cluster) and squared distance.

    Centres are a short parameter list, so each point is compared with every
    centre inside one projection: no join and no shuffle.
    """
    if not centres:
        raise ValueError("at least one centre is required")
    point = [F.col(c).cast("double") for c in coords]
    cands = [F.struct(_dist2(point, centre).alias("dist2"), F.lit(int(cid)).alias("cluster"))
             for cid, centre in sorted(centres, key=lambda c: c[0])]
    best = cands[0] if len(cands) == 1 else F.least(*cands)
    return points.withColumn("_best", best).withColumn("cluster", F.col("_best.cluster")) \
        .withColumn("dist2", F.col("_best.dist2")).drop("_best")


def centres_from_table(centres: DataFrame, coords: Sequence[str]) -> list[tuple[int, list[float]]]:
    """Read a small centre table ``(cluster, coords...)`` into a list."""
    return [(int(r["cluster"]), [float(r[c]) for c in coords]) for r in centres.select("cluster", *coords).collect()]


def clustering_cost(assigned: DataFrame) -> DataFrame:
    """Points and sum of squared distances to their nearest centre."""
    return assigned.agg(F.count(F.lit(1)).alias("n"), F.sum("dist2").alias("cost"))


def fit_kmeans(points: DataFrame, coords: Sequence[str], k: int, max_iter: int, seed: int):
    """Fit k-means (k-means|| initialisation) on the given coordinate columns."""
    vec = points.withColumn("features", array_to_vector(F.array(*[F.col(c).cast("double") for c in coords])))
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(vec)


def kmeans_best_of_n(points: DataFrame, coords: Sequence[str], k: int, max_iter: int, seeds: Sequence[int]):
    """Fit once per seed and keep the model whose centres give the lowest cost.

    Each candidate's cost is recomputed from its final centres, so the
    reported cost is exactly the clustering cost of the returned centres.
    Returns ``(model, centres, cost)``.
    """
    points = points.cache()
    best = None
    for seed in seeds:
        model = fit_kmeans(points, coords, k, max_iter, seed)
        centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
        cost = clustering_cost(assign_clusters(points, coords, centres)).head()["cost"]
        if best is None or cost < best[2]:
            best = (model, centres, cost)
    points.unpersist()
    return best
