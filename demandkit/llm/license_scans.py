"""Licence notices and licence expressions in texts.

One Aho-Corasick automaton finds every notice phrase and every identifier tag
in a single pass over a text's words.  What follows a tag, such as
``SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause``, is a
licence expression; a shunting-yard parser evaluates it by what the licences
allow: ``OR`` leaves the choice, so the freer side counts, ``AND`` binds to
both, so the stricter side counts, and ``WITH`` adds an exception.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from demandkit.llm import words
from demandkit.llm.workers import extended_schema, map_arrow, with_columns

# Phrases that name a licence, and the label of that licence.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
FURTHER_NOTICES = {
    "bsd license": "bsd",
    "boost software license": "bsl",
    "cc by nc": "cc-by-nc",
    "cc by nc nd": "cc-by-nc-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
# Tags that a licence expression follows.
TAGS = ("license expression", "spdx license identifier")

# How freely a work may be used under each licence: 1 without conditions, 0 not at all.
FREEDOM = {
    "0bsd": 1.0, "cc0": 1.0, "unlicense": 1.0,
    "apache": 0.9, "bsd": 0.9, "bsl": 0.9, "cc-by": 0.9, "isc": 0.9, "mit": 0.9, "zlib": 0.9,
    "epl": 0.6, "lgpl": 0.6, "mpl": 0.6,
    "cc-by-sa": 0.4, "gpl": 0.4,
    "agpl": 0.3,
    "cc-by-nd": 0.2, "cc-by-nc": 0.1, "cc-by-nc-nd": 0.1, "cc-by-nc-sa": 0.1,
    "other": 0.0,
}
# Exceptions that let a work under a strict licence be linked with others.
EXCEPTIONS = {"autoconf-exception", "bison-exception", "classpath-exception", "font-exception", "gcc-exception",
              "linux-syscall-note", "llvm-exception", "openvpn-openssl-exception"}
LINKED = 0.6

NOTICES = "notices array<struct<phrase: string, label: string, word: long>>"
COLUMNS = f"n_words long, {NOTICES}, expressions array<string>, labels array<string>, score double"

_BINDS = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Bytes of words, lower-cased; all others become spaces.  Bytes above 127 belong to longer characters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*COMMON_NOTICES, *FURTHER_NOTICES, *TAGS):
        found.add_word(f" {phrase} ", (phrase, phrase.count(" ") + 1))
    found.make_automaton()
    return found


def _family(name: str) -> str:
    """``gpl`` for ``GPL-2.0-or-later``: an identifier without its version."""
    return re.split(r"-v?\d|\+", name.lower())[0]


def _apply(operator: str, values: list) -> None:
    right, left = values.pop(), values.pop()
    if operator == "with":
        if left[0] != "licence" or right[0] != "exception":
            raise ValueError("WITH joins a licence and an exception")
        values.append(("licence", max(left[1], LINKED) if left[1] else 0.0))
    elif "exception" in (left[0], right[0]):
        raise ValueError("an exception needs WITH")
    else:
        values.append(("choice", (min if operator == "and" else max)(left[1], right[1])))


def evaluate(text: str) -> tuple[str, list[str], float] | None:
    """The licence expression at the start of ``text``, the labels of its licences, and how free it leaves a user.

    ``WITH`` binds closer than ``AND``, and ``AND`` closer than ``OR``.  The
    expression ends where no operator follows.  None if it is incomplete, its
    parentheses don't match, or it names a licence that isn't known here.
    """
    values, waiting, labels = [], [], []
    at, end, operand = 0, 0, True
    try:
        while token := _TOKEN.match(text, at):
            name = token[1]
            if name == "(":
                if not operand:
                    break
                waiting.append(name)
            elif name == ")":
                if operand or "(" not in waiting:
                    break
                while (top := waiting.pop()) != "(":
                    _apply(top, values)
                values[-1] = ("choice", values[-1][1])
            elif operand:
                family = "other" if name.lower().startswith("licenseref-") else _family(name.rstrip("."))
                if family in FREEDOM:
                    values.append(("licence", FREEDOM[family]))
                    labels.append(family)
                elif family in EXCEPTIONS:
                    values.append(("exception", 0.0))
                else:
                    return None
                operand = False
            elif name.lower() in _BINDS:
                while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[name.lower()]:
                    _apply(waiting.pop(), values)
                waiting.append(name.lower())
                operand = True
            else:
                break
            at = end = token.end()
            if name.endswith("."):  # the end of a sentence
                end -= 1
                break
        if operand or "(" in waiting:
            return None
        while waiting:
            _apply(waiting.pop(), values)
        if values[0][0] == "exception":
            return None
    except ValueError:
        return None
    return text[:end].strip(), labels, values[0][1]


def _after_words(data: bytes, numbers: list[int]) -> list[str]:
    """The rest of the line after each of the words with these ascending numbers."""
    found, wanted = [], iter(numbers)
    number = next(wanted)
    for k, word in enumerate(_WORD.finditer(data)):
        if k == number:
            stop = data.find(b"\n", word.end())
            line = data[word.end():stop if stop >= 0 else len(data)].decode()
            found.append(line.lstrip(" \t:=\"'"))
            if (number := next(wanted, None)) is None:
                break
    return found


def scan_text(text: str) -> tuple[int, list[tuple[str, str, int]], list[str], list[str], float]:
    """Number of words, notices (phrase, label, first word), expressions, labels and score of one text."""
    data = text.encode()
    folded = data.translate(_FOLD).split()
    plain = f" {b' '.join(folded).decode('latin-1')} "
    notices, tags, spaces, seen = [], [], 0, 0
    for end, (phrase, length) in _automaton().iter(plain):
        spaces += plain.count(" ", seen, end + 1)
        seen = end + 1
        last = spaces - 2
        label = COMMON_NOTICES.get(phrase) or FURTHER_NOTICES.get(phrase)
        if label:
            notices.append((phrase, label, last - length + 1))
        else:
            tags.append(last)
    read = [found for rest in (_after_words(data, tags) if tags else []) if (found := evaluate(rest))]
    labels = {label for _, label, _ in notices}
    # An expression says how the notices beside it combine; without one, all of them bind.
    score = min((x[2] for x in read), default=min((FREEDOM[x] for x in labels), default=0.0))
    labels.update(label for x in read for label in x[1])
    return len(folded), notices, [x[0] for x in read], sorted(labels), score


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with the licence notices and expressions of each ``text``.

    Adds ``n_words``; ``notices``: every place where a phrase's words stand in
    a row, with the number of its first word (from 0); ``expressions`` that
    follow an identifier tag; their distinct ``labels`` in order; and
    ``score``: how freely the text may be used, from 0 (no licence found, or
    none that allows use) to 1.

    A null text counts as an empty one: no words and a score of 0.  Repeated
    rows stay repeated.  Columns that already bear these names are replaced.
    """
    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = [scan_text(text or "") for text in part.column("text").to_pylist()]
        n_words, notices, expressions, labels, score = zip(*rows)
        place = pa.list_(pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]))
        notices = [[dict(zip(("phrase", "label", "word"), x)) for x in row] for row in notices]
        return with_columns(part, {
            "n_words": pa.array(n_words, pa.int64()), "notices": pa.array(notices, place),
            "expressions": pa.array(expressions, pa.list_(pa.string())), "labels": pa.array(labels, pa.list_(pa.string())),
            "score": pa.array(score, pa.float64())})

    return map_arrow(docs, words.map_text(work), extended_schema(docs, COLUMNS))
