"""Damage is found exactly where it was made, and only there."""

from __future__ import annotations

from pyspark.sql import functions as F

from demandkit.llm import fixity
from tests.llm.rows import ODD_TEXTS, prose


def pages(spark, texts):
    rows = [(i if i % 11 else None, f"http://example.org/{i}" if i % 13 else None, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, archive string")


def test_only_damaged_records_are_reported(spark, monkeypatch):
    monkeypatch.setattr(fixity, "SPAN", 2000)
    records = fixity.warc_records(pages(spark, [prose(i, 40) for i in range(300)] + ODD_TEXTS), per_archive=100).cache()
    assert fixity.audit(records, records.repartition(3)).count() == 0
    hurt = records.where("page_id is null or page_id <> 17").withColumn(
        "record", F.when(F.col("page_id").isin(5, 205), F.lit(b"rot")).otherwise(F.col("record")))
    added = hurt.unionByName(spark.createDataFrame([(9, 0, 999, b"new")], "archive long, at long, page_id long, record binary"))
    place = {r.page_id: (r.archive, r["at"]) for r in records.where("page_id in (5, 17, 205)").collect()}
    found = {(r.archive, r["at"]): r.fault for r in fixity.audit(records, added).collect()}
    assert found == {place[5]: "changed", place[205]: "changed", place[17]: "missing", (9, 0): "added"}


def test_records_follow_each_other(spark):
    records = fixity.warc_records(pages(spark, ["a", None, "é" * 9])).where("page_id is not null").orderBy("at").collect()
    assert records[1]["at"] == records[0]["at"] + len(records[0].record) and records[0].record.startswith(b"WARC/1.1\r\n")
    assert b"Content-Length: 18\r\n\r\n" + ("é" * 9).encode() + b"\r\n\r\n" in bytes(records[1].record)


def test_empty_replicas(spark):
    none = fixity.warc_records(pages(spark, []))
    some = fixity.warc_records(pages(spark, ["a", "b"]))
    assert fixity.audit(none, none).count() == 0
    assert {r.fault for r in fixity.audit(none, some).collect()} == {"added"}
