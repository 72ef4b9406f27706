"""Counts against a plain recount, held-out accuracy of the learned score, and odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from demandkit.llm import quality_rules
from tests.llm.rows import ODD_TEXTS, documents, prose


def counts(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = Counter(zip(found, found[1:], found[2:]))
    covered = {i + k for i in range(len(found) - 2) if triples[tuple(found[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def junk(seed):
    """A made-up bad text: a symbol hangs on every word, or all is shouted."""
    found = prose(seed, 120).split(" ")
    return " ".join(w + "#*%"[i % 3] * 3 for i, w in enumerate(found)) if seed % 2 else " ".join(w.upper() + "!!" for w in found)


@pytest.fixture(scope="module")
def model(spark):
    texts = [junk(i) if i % 4 == 0 or i % 4 == 1 and i % 3 == 0 else prose(i, 120) for i in range(400)]
    labels = spark.createDataFrame([(i, int("###" not in t and "!!" not in t)) for i, t in enumerate(texts)]
                                   + [(None, 1), (7, None)], "doc_id long, quality int")
    return quality_rules.train(documents(spark, texts), labels)


def test_counts_equal_a_plain_recount(spark, model):
    texts = [prose(5, 300), prose(6, 40) + "\n" + prose(6, 40), *ODD_TEXTS]
    rows = {r["doc_id"]: r for r in quality_rules.judge(documents(spark, texts, kept="clash"), model).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text), repr(text)[:50]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert 0 <= r.score <= 1 and r.kept == (not r.base_failed and r.score >= 0.5)


def test_unseen_documents_are_told_apart(spark, model):
    texts = [junk(i) if i % 2 else prose(i, 120) for i in range(1000, 1100)]
    docs = documents(spark, texts, kept="clash", score="clash")
    kept = quality_rules.keep_good(docs, model)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == set(range(0, 100, 2))


def test_without_labels_the_fixed_limits_decide(spark):
    docs = documents(spark, [prose(1, 80), "short", None])
    none = quality_rules.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert none is None
    assert [r.doc_id for r in quality_rules.keep_good(docs, none).collect()] == [0]
    assert quality_rules.judge(documents(spark, []), none).count() == 0


def test_calibration_follows_the_share_of_good_rows():
    rng = np.random.default_rng(1)
    raw = rng.normal(size=20000) * 3
    label = (rng.random(20000) < 1 / (1 + np.exp(-(0.5 * raw - 1)))).astype(float)
    slope, shift = quality_rules.calibrate(raw, label)
    assert slope == pytest.approx(0.5, abs=0.05) and shift == pytest.approx(-1, abs=0.1)
