"""Streaming jobs: final tables equal the batch jobs, whatever the batch sizes and restarts."""

from __future__ import annotations

import datetime
import os
import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq

from demandkit.plans import rides, streams
from demandkit.streaming import orders as stream
from tests.oracle import assert_same


def test_ingest_equals_upsert(spark, odd):
    assert_same(streams.ingest_orders_stream(spark, odd), rides.UPSERT_CURRENT_ORDERS_SQL, odd)


def test_stream_gap_equals_batch(spark, odd):
    assert_same(streams.stream_district_gap(spark, odd), rides.DISTRICT_SLOT_GAP_SQL, odd)


def _split_files(src: str, parts: int) -> str:
    """Copy the order table into ``parts`` files ordered by arrival time."""
    out = tempfile.mkdtemp(prefix="orders-split-")
    table = pq.read_table(src).sort_by("ingested_at")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i,) * 2)  # a stream takes the oldest file first
    return out


def tables_in_parts(folder: str) -> str:
    """A copy of the streamed tables in which the order table is a folder of three files."""
    out = tempfile.mkdtemp(prefix="tables-in-parts-")
    shutil.copytree(_split_files(os.path.join(folder, "ride_requests.parquet"), 3), f"{out}/ride_requests.parquet")
    shutil.copy(os.path.join(folder, "district_map.parquet"), out)
    return out


def test_ingest_reads_a_table_of_several_files(spark, odd):
    assert_same(streams.ingest_orders_stream(spark, tables_in_parts(odd)), rides.UPSERT_CURRENT_ORDERS_SQL, odd)


def test_stream_gap_reads_a_table_of_several_files(spark, odd):
    assert_same(streams.stream_district_gap(spark, tables_in_parts(odd)), rides.DISTRICT_SLOT_GAP_SQL, odd)


def test_gap_stream_small_batches_and_restart(spark, odd):
    source = _split_files(os.path.join(odd, "ride_requests.parquet"), 5)
    out = tempfile.mkdtemp(prefix="gapstream-")
    facts, gaps, ckpt = f"{out}/facts", f"{out}/gaps", f"{out}/ckpt"
    districts = spark.read.parquet(os.path.join(odd, "district_map.parquet"))
    lookup = rides.src.district_lookup(districts)
    first = (stream.order_stream(spark, source, 1).writeStream
             .foreachBatch(lambda df, bid: stream.gap_batch(spark, df, bid, facts, gaps, lookup))
             .option("checkpointLocation", ckpt).trigger(processingTime="0 seconds").start())
    while first.lastProgress is None or first.lastProgress.get("batchId", -1) < 1:
        first.awaitTermination(0.5)
    first.stop()
    # Replaying the first file changes nothing.
    stream.gap_batch(spark, spark.read.parquet(os.path.join(source, "part-000.parquet")), 0, facts, gaps, lookup)
    stream.run_gaps(spark, source, districts, facts, gaps, ckpt, 1)
    assert_same(stream.read_gaps(spark, gaps), rides.DISTRICT_SLOT_GAP_SQL, odd)


def test_order_times_of_a_batch_are_parsed_once(spark, tiny, tmp_path, monkeypatch):
    plans, merge = [], stream.merge_into_current

    def seen(deliveries, *args):
        plans.append(deliveries._jdf.queryExecution().executedPlan().toString())
        merge(deliveries, *args)

    monkeypatch.setattr(stream, "merge_into_current", seen)
    batch = spark.read.parquet(os.path.join(tiny, "ride_requests.parquet"))
    stream.ingest_batch(spark, batch, 0, str(tmp_path / "t"), str(tmp_path / "q"))
    later, kept, _ = plans[0].partition("InMemoryTableScan")
    assert kept and "RLIKE" not in later
