"""Flight jobs against DuckDB statements, plus the sampling laws."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from demandkit.operators import features as feat
from demandkit.plans import flights
from tests.oracle import assert_same

CASES = [
    ("load_flight_legs", flights.load_flight_legs, flights.LOAD_FLIGHT_LEGS_SQL),
    ("count_by_keys", flights.count_by_keys, flights.COUNT_BY_KEYS_SQL),
    ("flight_counts_top", flights.flight_counts_top, flights.FLIGHT_COUNTS_TOP_SQL),
    ("average_by_key", flights.average_by_key, flights.AVERAGE_BY_KEY_SQL),
    ("origin_delay_top", flights.origin_delay_top, flights.ORIGIN_DELAY_TOP_SQL),
    ("dictionary_encode", flights.dictionary_encode, flights.DICTIONARY_ENCODE_SQL),
    ("delay_features", flights.delay_features, flights.DELAY_FEATURES_SQL),
    ("categorical_arity", flights.categorical_arity, flights.CATEGORICAL_ARITY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


def test_undersample_keeps_delayed_and_about_fifteen_percent(spark, sf001):
    rows = flights.delay_features(spark, sf001)
    kept = flights.undersample_majority(spark, sf001)
    n0 = rows.where("label = 0").count()
    k0 = kept.where("label = 0").count()
    assert kept.where("label = 1").count() == rows.where("label = 1").count()
    assert abs(k0 - 0.15 * n0) <= 3 * math.sqrt(0.1275 * n0) + 1


def test_undersample_ignores_partitioning(spark, sf001):
    a = flights.undersample_majority(spark, sf001)
    b = flights.sampling.undersample(flights.delay_features(spark, sf001).repartition(7), "label", 0.0, 0.15,
                                     flights.SEED)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_split_is_complete_and_near_seventy_percent(spark, sf001):
    parted = flights.train_test_split(spark, sf001)
    n = parted.count()
    assert n == flights.undersample_majority(spark, sf001).count()
    train = parted.where(F.col("part") == "train").count()
    assert abs(train - 0.7 * n) <= 3 * math.sqrt(0.21 * n) + 1


def test_delay_tree_with_fewer_rows_than_categories(spark, tiny):
    most = flights.categorical_arity(spark, tiny).agg(F.max("categories")).head()[0]
    parts = flights.train_test_split(spark, tiny)
    assert parts.where("part = 'train'").count() < most
    assert flights.delay_tree(spark, tiny).count() == parts.where("part = 'test'").count()


def test_delays_are_more_frequent_where_the_tree_predicts_them(spark):
    scored = flights.delay_tree(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    share = {r.prediction: r.share for r in scored.groupBy("prediction").agg(F.avg("label").alias("share")).collect()}
    assert share[1.0] >= 1.3 * share[0.0]


EXTRA = [
    ("pearson_pair", flights.pearson_pair, flights.PEARSON_PAIR_SQL),
    ("encode_by_metadata", flights.encode_by_metadata, flights.ENCODE_BY_METADATA_SQL),
]


@pytest.mark.parametrize("name,job,sql", EXTRA, ids=[c[0] for c in EXTRA])
@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_more_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


def test_linear_regression_is_least_squares(spark, sf001):
    import numpy as np
    rows = flights.regression_rows(spark, sf001).select("arr_delay", *flights.REGRESSORS).collect()
    y = np.array([r[0] for r in rows])
    x = np.array([[1.0, *r[1:]] for r in rows], dtype=float)
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in flights.linear_regression(spark, sf001).collect()}
    for name, b in zip(["intercept", *flights.REGRESSORS], beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-9)


def test_tune_holdout_picks_lowest(spark, sf001):
    out = flights.tune_holdout(spark, sf001).collect()
    assert len(out) == 12 and sum(r["best"] for r in out) == 1
    assert [r for r in out if r["best"]][0]["rmse"] == min(r["rmse"] for r in out)


def test_indicators_of_rows_without_a_code_are_zero(spark):
    rows = spark.createDataFrame([("a", 0.0), ("b", 2.0), ("c", None), ("d", 3.0), ("e", -1.0)], "id string, code double")
    found = {r["id"]: r["v"] for r in rows.select("id", feat.one_hot_array("code", 3).alias("v")).collect()}
    assert found == {"a": [1.0, 0.0, 0.0], "b": [0.0, 0.0, 1.0]} | dict.fromkeys("cde", [0.0, 0.0, 0.0])


def test_indicators_of_a_column_with_nulls(spark):
    rows = spark.createDataFrame([(1, "x"), (2, None), (3, "y"), (4, "y"), (4, "y")], "id int, region string")
    coded = feat.one_hot_encode(rows, "region", ["id"])
    assert sorted(map(tuple, coded.collect())) == [
        (1, 1.0, [0.0, 1.0]), (2, None, [0.0, 0.0]), (3, 0.0, [1.0, 0.0]), (4, 0.0, [1.0, 0.0]), (4, 0.0, [1.0, 0.0])]
    marked = feat.encode_by_metadata(feat.mark(rows, ["region"]))
    assert sorted(map(tuple, marked.collect())) == [
        (1, 1.0, [0.0, 1.0]), (3, 0.0, [1.0, 0.0]), (4, 0.0, [1.0, 0.0]), (4, 0.0, [1.0, 0.0])]


def test_encode_by_metadata_rejects_bad_types(spark):
    df = spark.createDataFrame([([1],)], "a array<int>")
    with pytest.raises(TypeError):
        feat.encode_by_metadata(feat.mark(df, ["a"]))


def test_sql_over_views_matches_dataframe_job(spark, sf001):
    from demandkit.session import register_views
    register_views(spark, sf001, ["flight_legs"])
    via_sql = spark.sql("""
        SELECT day_of_month, dest, count(coalesce(flight_num, 0)) AS total
        FROM flight_legs GROUP BY day_of_month, dest
        ORDER BY total DESC, day_of_month, dest LIMIT 5""")
    assert [tuple(r) for r in via_sql.collect()] == [tuple(r) for r in flights.flight_counts_top(spark, sf001).collect()]
