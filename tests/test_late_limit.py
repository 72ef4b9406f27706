"""Slot counts with a lateness limit: equal to the batch counts, with state that goes again."""

from __future__ import annotations

import os

import pytest

from demandkit.plans import rides, streams
from demandkit.streaming import late_limit
from tests.oracle import assert_same
from tests.test_streams import _split_files, tables_in_parts


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(streams.stream_late_limit(spark, folder), streams.STREAM_LATE_LIMIT_SQL, folder)


def test_reads_a_table_of_several_files(spark, odd):
    assert_same(streams.stream_late_limit(spark, tables_in_parts(odd)), streams.STREAM_LATE_LIMIT_SQL, odd)


def test_without_late_rows_it_equals_the_gaps(spark, tiny):
    assert_same(streams.stream_late_limit(spark, tiny, limit_seconds=30 * 86_400), rides.DISTRICT_SLOT_GAP_SQL, tiny)


def test_small_batches_release_state_and_survive_a_restart(spark, odd, tmp_path):
    source = _split_files(os.path.join(odd, "ride_requests.parquet"), 6)
    counts, checkpoint = str(tmp_path / "counts"), str(tmp_path / "checkpoint")
    stream = late_limit.order_stream(spark, source, 1)
    first = (late_limit.slot_counts(stream, 3600).writeStream.outputMode("update")
             .foreachBatch(lambda rows, batch: late_limit.write_batch(rows, counts, batch))
             .option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start())
    while first.lastProgress is None or first.lastProgress.get("batchId", -1) < 1:
        first.awaitTermination(0.5)
    first.stop()
    query = late_limit.run_late_limit(spark, source, counts, checkpoint, max_files_per_trigger=1)
    slots = spark.read.schema(late_limit.COUNTS).parquet(counts).select("slot_ms", "bucket").distinct().count()
    kept = query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"]
    assert 0 < kept < slots / 10
    assert_same(late_limit.read_slot_gaps(spark, counts, spark.read.parquet(f"{odd}/district_map.parquet")),
                streams.STREAM_LATE_LIMIT_SQL, odd)
