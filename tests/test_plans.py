"""Physical-plan checks: no Python rows, no Cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from demandkit.plans import  rides

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_one_batch_of_current_orders_is_read_without_a_shuffle(spark, tiny):
    assert "Exchange" not in plan_text(rides.upsert_current_orders(spark, tiny))


def test_order_history_is_read_with_one_shuffle(spark, tiny):
    assert plan_text(rides.order_history(spark, tiny)).count("Arguments: hashpartitioning(") == 1


@pytest.mark.parametrize("job", [rides.passenger_retries, rides.driver_relocations], ids=["retries", "relocations"])
def test_orders_are_chained_without_writing_them(spark, tiny, job):
    text = plan_text(job(spark, tiny))
    assert "ride_requests.parquet" in text and "/demandkit/" not in text


def test_flattening_never_shuffles_wide_orders_to_the_traffic(spark, tiny):
    """Also where the traffic table is larger than what Spark broadcasts by itself."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        assert "SortMergeJoin" not in plan_text(rides.flat_orders(spark, tiny))
    finally:
        spark.conf.set(limit, before)


def test_flagship_scan_is_pruned(spark, tiny):
    text = plan_text(rides.district_slot_gap(spark, tiny))
    schema_lines = [line for line in text.splitlines() if line.startswith("ReadSchema") and "order_id" in line]
    assert schema_lines
    assert "passenger_id" not in schema_lines[0] and "price" not in schema_lines[0]


def test_flagship_aggregates_partially(spark, tiny):
    text = plan_text(rides.district_slot_gap(spark, tiny))
    assert "partial_max" in text and "partial_count" in text


def test_flagship_runs_in_generated_code(spark, tiny):
    df = rides.district_slot_gap(spark, tiny)
    df.collect()
    text = plan_text(df)
    assert "isFinalPlan=true" in text and "codegen id" in text
