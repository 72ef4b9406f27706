"""Fingerprints against plain winnowing, the match guarantee, and the next document."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from demandkit.llm import fingerprints as fp
from tests.llm.rows import ODD_TEXTS, documents, prose


def marks(spark, texts):
    rows = documents(spark, texts).select("doc_id", fp.fingerprint(F.col("text")).alias("f")).collect()
    return [[(x["at"], x["hash"]) for x in r.f] for r in sorted(rows)]


def winnow(hashes, window):
    """Positions of the rightmost minimum of every window."""
    found = set()
    for i in range(max(1, len(hashes) - window + 1)):
        part = hashes[i:i + window]
        if part:
            found.add(i + max(k for k, h in enumerate(part) if h == min(part)))
    return sorted(found)


def test_equals_plain_winnowing(spark):
    rng = random.Random(1)
    lists = [[rng.randrange(6) for _ in range(rng.randrange(0, 30))] for _ in range(200)]
    df = spark.createDataFrame([(i, h) for i, h in enumerate(lists)], "i int, h array<bigint>")
    rows = df.select("i", F.transform("h", lambda x, i: fp._kept(F.col("h"), x, i, 5)).alias("kept")).collect()
    assert {r.i: [k for k, x in enumerate(r.kept) if x] for r in rows} == {i: winnow(h, 5) for i, h in enumerate(lists)}


def test_long_shared_runs_are_always_found(spark):
    shared = " ".join(prose(3, 40).split()[:fp.GRAM + fp.WINDOW - 1])
    texts = [f"{prose(i, 5 + i)} {shared} {prose(i + 50, 9)}" for i in range(20)]
    found = marks(spark, texts)
    hashes = [{h for _, h in f} for f in found]
    assert all(a & b for a in hashes for b in hashes)


def test_odd_texts(spark):
    found = marks(spark, ODD_TEXTS)
    assert [bool(f) for f in found] == [bool((t or "").strip()) for t in ODD_TEXTS]
    again = marks(spark, [t and f" {t}\n" for t in ODD_TEXTS])
    assert found == again


def test_next_document(spark, monkeypatch):
    monkeypatch.setattr(fp, "BUCKET_ROWS", 7)
    ids = [3, 5, 6, 8, 13, 21, 100, 10**12, -4, *range(200, 260, 3)]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    rows = {r.doc_id: r for r in fp.with_next(docs, {"up": F.upper}).collect()}
    ids.sort()
    assert {i: r.next_text for i, r in rows.items()} == {a: f"text {b}" for a, b in zip(ids, ids[1:] + ids[:1])}
    assert all(r.next_up == r.next_text.upper() and r.up == r.text.upper() for r in rows.values())


def test_one_none_and_missing_ids(spark):
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [tuple(r) for r in fp.with_next(one, {}).collect()] == [(1, "a", "a")]
    assert fp.with_next(one.where("doc_id = 2"), {}).count() == 0
    odd = spark.createDataFrame([(None, "n"), (1, "a"), (1, "a"), (2, None)], "doc_id long, text string")
    assert fp.with_next(odd, {}).count() == 4
