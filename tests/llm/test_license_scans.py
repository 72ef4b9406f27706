import random
import re

import pytest

from demandkit.llm import jobs, license_scans
from demandkit.llm.license_scans import COMMON_NOTICES, FURTHER_NOTICES, evaluate, scan_text
from tests.llm.rows import ODD_TEXTS, documents


def plain_notices(text):
    """Every place of every phrase, by comparing each run of words."""
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    phrases = {tuple(p.split()): (p, label) for p, label in (COMMON_NOTICES | FURTHER_NOTICES).items()}
    return len(found), sorted((*phrases[tuple(found[i:i + n])], i)
                              for n in {len(p) for p in phrases} for i in range(len(found) - n + 1) if tuple(found[i:i + n]) in phrases)


def test_notices_equal_a_plain_search():
    pieces = ["MIT", "license", "License,", "apache", "GNU", "General", "Public", "lesser", "cc", "BY-NC", "sa", "é", "ＭＩＴ", "\n", "\0",
              "mit-license", "x", "CC BY", "gnu general public license", "7"]
    pick = random.Random(5)
    for _ in range(500):
        text = pick.choice([" ", "  ", "-"]).join(pick.choices(pieces, k=pick.randrange(30)))
        n_words, notices, *_ = scan_text(text)
        assert (n_words, sorted(notices)) == plain_notices(text)


@pytest.mark.parametrize("text, labels, free", [
    ("MIT", ["mit"], 0.9),
    ("GPL-2.0-only OR MIT AND CC-BY-NC-4.0", ["gpl", "mit", "cc-by-nc"], 0.4),  # AND first
    ("(GPL-2.0-only OR MIT) AND CC-BY-NC-4.0", ["gpl", "mit", "cc-by-nc"], 0.1),
    ("AGPL-3.0-only AND GPL-2.0-or-later WITH Classpath-exception-2.0", ["agpl", "gpl"], 0.3),
    ("gpl-2.0+ with classpath-exception-2.0 or agpl-3.0", ["gpl", "agpl"], 0.6),
    ("((Apache-2.0))", ["apache"], 0.9),
    ("LicenseRef-house-rules OR CC0-1.0", ["other", "cc0"], 1.0),
    ("MIT. AND more", ["mit"], 0.9),
    ("BSD-3-Clause */", ["bsd"], 0.9),
])
def test_expressions(text, labels, free):
    assert evaluate(text)[1:] == (labels, free)


@pytest.mark.parametrize("text", ["", "(", "MIT OR", "(MIT", "MIT WITH", "MIT AND Classpath-exception-2.0", "see below", "MIT WITH MIT",
                                  "Classpath-exception-2.0", "OR MIT", "()", "(MIT OR GPL-2.0) WITH LLVM-exception"])
def test_broken_expressions_have_no_value(text):
    assert evaluate(text) is None


def test_tags_and_notices_together():
    text = "The MIT License\n// SPDX-License-Identifier: GPL-2.0-only OR MIT\nand License-Expression = broken ("
    n_words, notices, expressions, labels, score = scan_text(text)
    assert (notices, expressions, labels, score) == ([("mit license", "mit", 1)], ["GPL-2.0-only OR MIT"], ["gpl", "mit"], 0.9)
    assert scan_text("GNU General Public License and Apache License")[4] == 0.4  # both bind


def test_odd_rows(spark):
    texts = [*ODD_TEXTS, "CC BY-NC 4.0", "CC BY-NC 4.0", "mit license " * 30_000]
    rows = license_scans.scan_licenses(documents(spark, texts, labels="clash", phrase="clash")).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for text, row in zip(texts, rows):
        assert row.n_words == plain_notices(text or "")[0] and row.phrase == "clash" and row["text"] == text
    assert rows[-2].labels == rows[-3].labels == ["cc-by", "cc-by-nc"]
    assert [x.word for x in rows[-1].notices] == list(range(0, 60_000, 2))
    assert license_scans.scan_licenses(documents(spark, [])).count() == 0


def test_job_counts_common_notices(spark, tmp_path):
    texts = ["a MIT License, a mozilla public license and the Apache License", None, "nothing"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = [tuple(r) for r in jobs.license_labels(spark, str(tmp_path)).orderBy("doc_id").collect()]
    assert [r[1:] for r in rows] == [(11, 2, 1, 9, "apache,mit", "apache,mit,mpl", 0.6), (0, 0, None, None, "", "", 0.0),
                                     (1, 0, None, None, "", "", 0.0)]
