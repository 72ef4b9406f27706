"""Common lines against a plain recount, and odd rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from demandkit.llm import repeated_lines
from tests.llm.rows import ODD_TEXTS, documents, prose

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows, min_chars=40, min_docs=5):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars and doc is not None:
                holders[key(line)].add(doc)
    common = {k: max(v) for k, v in holders.items() if len(v) >= min_docs}
    return sorted(((doc, text and "\n".join(x for x in text.split("\n") if common.get(key(x), doc) == doc))
                   for doc, text in rows), key=str)


NOTICE = "  Published under the terms that ÉVERY reader knows well \t"


@pytest.fixture(scope="module")
def texts():
    out = [prose(i, 60) + (f"\n{NOTICE.upper() if i % 2 else NOTICE}\n" * (1 + i % 3) if i % 4 else "") for i in range(24)]
    out += [prose(99, 80)] * 7 + ODD_TEXTS + ["\n".join([NOTICE] * 3)]
    return out


def test_equals_a_plain_recount(spark, texts):
    docs = documents(spark, texts, lines="clash", dropped="clash", h="clash", id="clash")
    cleaned = repeated_lines.drop_common_lines(docs)
    assert cleaned.schema == docs.schema
    rows = cleaned.collect()
    assert sorted(((r["doc_id"], r["text"]) for r in rows), key=str) == expected(list(enumerate(texts)))
    assert {r["lines"] for r in rows} == {"clash"}


def test_repeated_and_missing_ids(spark, texts):
    rows = [(i // 2 if i % 9 else None, t) for i, t in enumerate(texts)] + [(3, texts[6])] * 3
    got = repeated_lines.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)


def test_no_rows(spark):
    empty = documents(spark, [])
    assert repeated_lines.drop_common_lines(empty).count() == 0
