"""Votes against a plain search over all references, and held-out accuracy."""

from __future__ import annotations

import numpy as np

from demandkit.llm import neighbour_votes as nv
from tests.llm.rows import ODD_TEXTS, documents, prose


def shouted(seed):
    """A made-up bad text."""
    return " ".join(w.upper() + "!!" for w in prose(seed, 90).split(" "))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_unseen_documents_are_told_apart(spark):
    texts = [shouted(i) if i % 4 == 0 else prose(i, 90) for i in range(400)] + ODD_TEXTS
    docs = documents(spark, texts, score="clash", label="clash")
    model = nv.train(docs, labels(spark, [(i, int(i % 4 > 0)) for i in range(250)] + [(None, 1), (3, None)]))
    rows = {r.doc_id: r.score for r in nv.score(docs, model).collect()}
    assert len(rows) == len(texts) and all(0 <= s <= 1 for s in rows.values())
    assert all((rows[i] >= 0.5) == (i % 4 > 0) for i in range(250, 400))


def test_votes_equal_a_plain_search():
    rng = np.random.default_rng(5)
    grams = rng.random((300, nv.BUCKETS)).astype(np.float32)
    model = nv.fit_space(grams[:200], (rng.random(200) < 0.6).astype(np.float32))
    got = model.vote(grams, neighbours=7)
    for i, v in enumerate(model.project(grams)):
        near = model.vectors @ v
        best = np.argsort(-near)[:7]
        weight = np.clip(near[best], 1e-6, 1)
        assert abs(got[i] - (weight * model.labels[best]).sum() / weight.sum()) < 1e-3


def test_without_labels_or_rows(spark):
    docs = documents(spark, ["a", None])
    model = nv.train(docs, labels(spark, []))
    assert [r.score for r in nv.score(docs, model).collect()] == [0.5, 0.5]
    assert nv.score(documents(spark, []), model).count() == 0
    one = nv.train(docs, labels(spark, [(0, 1)]))
    assert all(r.score == 1 for r in nv.score(docs, one).collect())
