"""Fitted weights against their targets, and the drawn share of tokens."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demandkit.llm import mixing
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_weights_meet_every_target(spark):
    cells = spark.createDataFrame([(f"s{i}", f"l{j}", 10 * (i + 1) * (j + 2) + 7 * ((i + j) % 3)) for i in range(4) for j in range(3)],
                                  "source string, lang string, tokens long")
    total = cells.agg(F.sum("tokens")).first()[0]
    aimed = cells.withColumns({"target_source": F.lit(total / 4), "target_lang": F.lit(total / 3)})
    fitted = mixing.rake(aimed, ("source", "lang"), tolerance=1e-6)
    for d, n in (("source", 4), ("lang", 3)):
        for r in fitted.groupBy(d).agg(F.sum("weight").alias("w")).collect():
            assert r.w == pytest.approx(total / n, rel=1e-5)


def test_rare_sources_are_lifted_and_the_share_holds(spark):
    rows = [(i, prose(i % 97, 30), "big" if i % 10 else "rare", "en" if i % 3 else "de") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    drawn = mixing.draw_mixture(docs, share=0.5).cache()
    tokens = {r["drawn"]: r["n"] for r in drawn.groupBy("drawn").agg(F.sum("n_tokens").alias("n")).collect()}
    assert tokens[True] / sum(tokens.values()) == pytest.approx(0.5, abs=0.03)
    chance = {r.source: r.p for r in drawn.groupBy("source").agg(F.avg("probability").alias("p")).collect()}
    assert chance["rare"] > 1.4 * chance["big"]
    again = mixing.draw_mixture(docs.repartition(3), share=0.5).where("drawn").select("doc.doc_id")
    assert {r[0] for r in again.collect()} == {r[0] for r in drawn.where("drawn").select("doc.doc_id").collect()}


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS, topic="clash", weight="clash", probability="clash")
    assert mixing.draw_mixture(docs).count() == len(ODD_TEXTS)
    assert mixing.sample_mixture(docs, share=1.0).schema == docs.schema
    assert mixing.sample_mixture(docs, share=1.0).count() == len(ODD_TEXTS)
    assert mixing.sample_mixture(documents(spark, [])).count() == 0


def shares(drawn, dimension, weight="probability"):
    rows = drawn.groupBy(dimension).agg(F.sum(F.col("n_tokens") * F.col(weight).cast("double")).alias("n")).collect()
    return {r[0]: r.n / sum(x.n for x in rows) for r in rows}


def test_draw_meets_the_targets_of_the_caller(spark):
    kinds = ["the match and the team", "a court and a judge", "no word of note"]
    rows = [(i, f"{kinds[i % 7 % 3]} {prose(i % 97, 20 + i % 30)}", ["a", "b", None][i % 11 % 3], "en" if i % 4 else "de") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    aims = {"source": {"a": 0.2, "b": 0.3, None: 0.5}, "lang": {"en": 0.6, "de": 0.4}, "topic": {"sport": 0.3, "law": 0.4, "general": 0.3}}
    targets = spark.createDataFrame([(d, v, s) for d, x in aims.items() for v, s in x.items()], "dimension string, value string, share double")
    drawn = mixing.draw_mixture(docs, share=0.4, targets=targets).cache()
    for dimension, wanted in aims.items():
        assert shares(drawn, dimension) == pytest.approx(wanted, rel=0.01)
        assert shares(drawn, dimension, "drawn") == pytest.approx(wanted, rel=0.15)  # chance
    assert drawn.agg(F.max("probability")).first()[0] <= 1
    only = spark.createDataFrame([("source", "a", 1.0)], targets.schema)
    assert {r[0] for r in mixing.draw_mixture(docs, share=0.1, targets=only).where("drawn").select("source").distinct().collect()} == {"a"}


def test_report_names_targets_that_cannot_be_met(spark):
    docs = spark.createDataFrame([(i, "word " * 20, "rare" if i % 10 == 0 else "big", "en") for i in range(500)],
                                 "doc_id long, text string, source string, lang string")
    rows = mixing.mixture_rows(docs)
    assert mixing.mixture_report(mixing.fit_mixture(rows)).where("not met").count() == 0
    targets = spark.createDataFrame([("source", "rare", 0.5), ("source", "big", 0.5)], "dimension string, value string, share double")
    report = {(r.dimension, r.value): r for r in mixing.mixture_report(mixing.fit_mixture(rows, targets)).collect()}
    assert not report["source", "rare"].met and report["source", "rare"].expected == report["source", "rare"].tokens


def test_topics_by_words(spark):
    texts = {"The team won the MATCH in court": "sport", "law and game": "law", "lawful gamer": "general", "": "general", None: "general"}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r[0]: r[1] for r in rows.select("text", mixing.word_topic(F.col("text"))).collect()} == texts
