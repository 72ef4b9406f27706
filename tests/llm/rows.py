"""Small document tables, made up for the tests: ordinary prose, copies and odd rows."""

from __future__ import annotations

import random

SYLLABLES = "ta re mi so lu ne ka vo di pe ra shi no gu be".split()


def prose(seed: int, words: int) -> str:
    """Invented sentences; the same seed gives the same text."""
    rng = random.Random(seed)
    out = ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(words)]
    for at in range(9, words, 10):
        out[at] += rng.choice([".\n", ".", ","])
    return " ".join(out).replace("\n ", "\n")


ODD_TEXTS = [None, "", " ", "\n\n\t", "one", "x" * 5000, "é" * 300 + " ñ", "日本語の文章 です 。", "a b c d e f g", "\x0b\x0ca\r\n",
             "word " * 400, "The SAME line\n" * 3, "🙂 emoji 🙂 non breaking", "0123456789" * 30]


def documents(spark, texts, **more):
    """A table of documents numbered from zero, with the usual columns and perhaps further ones."""
    kinds = "doc_id long, text string, lang string, source string, n_chars long" + "".join(f", {k} string" for k in more)
    rows = [(i, t, None if i % 5 == 4 else "en", None if i % 7 == 6 else f"src{i % 3}", len(t or ""), *more.values())
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, kinds)
