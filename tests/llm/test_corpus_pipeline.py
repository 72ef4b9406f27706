"""The pipeline over a small table: every stage's decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_stages_build_on_each_other(spark, tmp_path):
    notice = "\n" + "every page of this site carries the same closing line " * 2
    texts = [prose(i, 120) + notice for i in range(60)] + [prose(3, 120) + notice] * 3 + ODD_TEXTS
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i in range(50)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name == "line dedup":
            assert docs.where("text like '%closing line%'").count() == 1
    assert kept["quality rules"] == set(range(63)) == kept["line dedup"]
    assert kept["near-duplicates"] == set(range(60))
    assert kept["tokens"] == kept["mixture"] < kept["near-duplicates"]
    assert docs.where("exact and n_tokens > 0").count() == len(kept["tokens"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept["tokens"])
