"""Token ids against the library that encodes in one go, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from demandkit.llm import bpe
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tree_gives_the_ids_of_the_whole_text(ranks):
    vocab, rng = bpe.vocabulary(ranks), random.Random(3)
    alphabet = ["a", "It's", " we'll", "  ", "\n", "\t", "12", "é", "語", "!!", "  ", " ", "\x1f", "🙂", "'", "s", " "]
    for _ in range(400):
        text = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 120)))
        ids = bpe.encode_text(text, vocab, leaf=rng.choice([2, 5, 16]))
        assert ids == vocab.encode_ordinary(text), repr(text)
        assert bpe.decode_ids(ids, vocab, leaf=3).decode() == text


def test_documents_round_trip(spark, ranks):
    texts = [prose(1, 9000), "x" * 20000, " " * 9000 + "y", *ODD_TEXTS]
    docs = documents(spark, texts, ids="clash", decoded="clash")
    rows = {r["doc_id"]: r for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()}
    vocab = bpe.vocabulary(ranks)
    for i, text in enumerate(texts):
        assert np.frombuffer(rows[i]["ids"], "<u4").tolist() == vocab.encode_ordinary(text or "")
        assert rows[i]["n_tokens"] * 4 == len(rows[i]["ids"])
        assert rows[i]["decoded"].decode() == (text or "")
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).count() == 0
