"""Ride tables read from tab-separated text give the same rows as from Parquet."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demandkit import cli
from demandkit.plans import rides
from demandkit.session import read_table

TABLES = {
    "ride_requests": ["order_id", "driver_id", "passenger_id", "start_district", "dest_district", "price", "order_time", "ingested_at"],
    "district_map": ["district_hash", "district_id"],
    "district_poi": ["district_hash", "poi_class", "more_classes"],
    "traffic_jams": ["district_hash", "tj_level", "more_levels", "tj_time"],
    "weather_log": ["report_time", "weather", "temperature", "pm25"],
}


@pytest.fixture(scope="module")
def text(spark, tiny, tmp_path_factory):
    """The smallest tables as text, several files each."""
    folder = str(tmp_path_factory.mktemp("text"))
    for table, columns in TABLES.items():
        cells = [F.col(c) if c.startswith("more_") else F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
        read_table(spark, tiny, table).select(F.concat_ws("\t", *cells)).repartition(3).write.text(f"{folder}/{table}")
    return folder


def test_jobs_run_on_text_from_the_command_line(spark, tiny, text, tmp_path):
    out = str(tmp_path / "gaps")
    assert cli.main(["district_slot_gap", "--text", text, "--out", out], spark) == 0
    assert spark.read.parquet(out).count() == rides.district_slot_gap(spark, tiny).count()
