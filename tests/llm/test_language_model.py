"""The language model against a plain implementation with dictionaries, and odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from demandkit.llm import language_model as lm
from demandkit.llm import sorted_arrays
from tests.llm.rows import ODD_TEXTS, documents, prose

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def split(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]


class Plain:
    """Interpolated modified Kneser-Ney over word pairs, from its definition."""

    def __init__(self, texts):
        found = [split(t) for t in texts]
        self.words = Counter(w for t in found for w in t)
        self.pairs = Counter((i and (a,) or "start", b) for t in found for i, (a, b) in enumerate(zip(["", *t], t)))
        self.variety = Counter(b for _, b in self.pairs)
        self.after = defaultdict(list)
        for (a, _), c in self.pairs.items():
            self.after[a].append(c)
        self.d2 = lm.discounts(np.array([sum(c == n for c in self.pairs.values()) for n in (1, 2, 3, 4)]))
        self.d1 = lm.discounts(np.array([sum(c == n for c in self.variety.values()) for n in (1, 2, 3, 4)]))

    def chance(self, a, b):
        k, v = self.variety[b], len(self.words)
        spare = sum(self.d1[min(c, 3)] for c in self.variety.values()) / len(self.pairs)
        p = (k - self.d1[min(k, 3)]) / len(self.pairs) + spare / (v + 1)
        if a in self.after:
            total, c = sum(self.after[a]), self.pairs[(a, b)]
            p = (c - self.d2[min(c, 3)]) / total + p * sum(self.d2[min(c, 3)] for c in self.after[a]) / total
        return p

    def score(self, text):
        found = split(text)
        return sum(math.log10(self.chance(i and (found[i - 1],) or "start", w)) for i, w in enumerate(found))


@pytest.fixture(scope="module")
def trained(spark):
    texts = [prose(i % 30, 90) for i in range(60)] + [prose(7, 30).upper()] * 5 + ODD_TEXTS
    return texts, lm.train(documents(spark, texts, part="clash"), ranges=5)


def test_scores_equal_the_definition(spark, trained):
    texts, model = trained
    plain = Plain(texts)
    asked = texts[::7] + [prose(900, 50), "taremi zzz taremi", *ODD_TEXTS]
    rows = {r.doc_id: r for r in lm.score(documents(spark, asked, score="clash"), model).collect()}
    n, v = sum(plain.words.values()), len(plain.words)
    assert model.total == n and model.vocabulary.size == v and model.pairs.size == len(plain.pairs)
    for i, text in enumerate(asked):
        found = split(text)
        assert rows[i].n_tokens == len(found) and rows[i].n_known == sum(w in plain.words for w in found)
        assert rows[i].base_score == pytest.approx(sum(math.log10((plain.words[w] + 1) / (n + v + 1)) for w in found))
        assert rows[i].score == pytest.approx(plain.score(text), rel=1e-6)


def test_chances_after_a_word_sum_to_one(trained):
    texts, _ = trained
    plain = Plain(texts)
    for a in ("start", ("ta",), ("word",)):
        assert sum(plain.chance(a, b) for b in [*plain.words, "never seen"]) == pytest.approx(1)


def test_likelier_than_plain_counts_on_unseen_text(spark, trained):
    texts, model = trained
    found = model.score(pa.array([prose(7, 60)]))
    assert found["score"][0] > found["base_score"][0]


def test_empty_corpus(spark):
    model = lm.train(documents(spark, []), ranges=3)
    assert lm.score(documents(spark, ["a b", None]), model).where("score <= 0 and base_score <= 0").count() == 2


def test_packing_is_exact():
    numbers = np.unique(np.random.default_rng(0).integers(0, 2**64, 1000, np.uint64))
    assert (sorted_arrays.unpack(sorted_arrays.pack(numbers)) == numbers).all() and len(sorted_arrays.unpack(sorted_arrays.pack(numbers[:0]))) == 0


def test_unmounted_folders_are_refused():
    assert sorted_arrays.mounted_folder("file:///a/b") == "/a/b" and sorted_arrays.mounted_folder("/a") == "/a"
    with pytest.raises(ValueError):
        sorted_arrays.mounted_folder("hdfs://name/a")
