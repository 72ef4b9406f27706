import hashlib
import json
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from demandkit.llm import jobs, token_alignment
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


class Plain:
    """Both tokenizers by their own libraries, and shared ends by sets of offsets."""

    def __init__(self, files):
        self.a, self.b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
        self.a.encode_special_tokens = True
        shown = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b > 173]
        hidden = [b for b in range(256) if b not in shown]
        self.letter = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}

    def tokens(self, text):
        coded = self.a.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(self.letter[c] for c in token)) for i, token in zip(coded.ids, coded.tokens)]
        b = [(i, bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
              else self.b.id_to_piece(i).replace("▁", " ").encode()) for i in self.b.encode(text)]
        return a, b

    def groups(self, text):
        """Groups of ids, and pairs of ids that end together."""
        if not text:
            return [], []
        ends = []
        for tokens in (sides := self.tokens(text)):
            at, found = 0, {}
            for i, data in tokens:
                at += len(data)
                found[at] = i
            assert b"".join(x for _, x in tokens) == b" " + text.encode()
            ends.append(found)
        shared, groups, last = sorted(ends[0].keys() & ends[1].keys()), [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i) for at, i in side.items() if last < at <= end) for side in ends))
            last = end
        return groups, [(ends[0][end], ends[1][end]) for end in shared]


TEXTS = [*ODD_TEXTS, "<|endoftext|> <s> </s> <unk> <0x41>", "  two  spaces ", "▁ marked▁", "tabs\tand\r\nlines", "It's we'll 1234567",
         "\x00\x01 control", *[prose(i, 60) for i in range(6)], prose(1, 60)]


def usable(text, plain):
    """A piece model spells its own space mark as a space, so texts that hold it are left out."""
    return text if text and b"".join(x for _, x in plain.tokens(text)[1]) == b" " + text.encode() else ""


def test_groups_equal_shared_offsets(spark, files):
    plain = Plain(files)
    rows = token_alignment.align(documents(spark, TEXTS, groups="clash", pair="clash"), *files).orderBy("doc_id").collect()
    assert len(rows) == len(TEXTS) and {r.pair for r in rows} == {"clash"}
    for text, row in zip(TEXTS, rows):
        groups, _ = plain.groups(usable(text, plain))
        assert row.groups == ";".join(groups), text
        assert row.n_a == sum(len(g.split("|")[0].split(",")) for g in groups)
    assert token_alignment.align(documents(spark, []), *files).count() == 0


def test_random_characters_and_full_memory(files, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 50)
    plain, both, pick = Plain(files), token_alignment.Tokenizers(*files), random.Random(2)
    letters = ["a", "The", " the", "  ", "\n", "ing", "é", "語", "🙂", "9", "'s", "_", " x", "\x7f", "ß", "न"]
    for _ in range(400):
        text = "".join(pick.choices(letters, k=pick.randint(1, 40)))
        groups, pairs = plain.groups(text)
        n_a, n_b, found, links = both.align(text, both.b.encode(text))
        assert found == ";".join(groups) and len(links) == 4 * len(pairs), text


def test_ids_serve_as_ranks(files):
    with open(files[0], encoding="utf-8") as source:
        model = json.load(source)["model"]
    merges = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
    assert [model["vocab"]["".join(pair)] for pair in merges] == list(range(256, 256 + len(merges)))


def test_job_counts_pairs_over_all_documents(spark, files, tmp_path):
    plain = Plain(files)
    documents(spark, TEXTS).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.alignment_counts(spark, str(tmp_path)).collect()}
    aligned = [plain.groups(usable(text, plain)) for text in TEXTS]
    count = Counter(pair for _, pairs in aligned for pair in pairs)
    most = {b: max(n for (_, y), n in count.items() if y == b) for b in {b for _, b in count}}
    for i, (groups, pairs) in enumerate(aligned):
        row = found[i]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert (row.n_groups, row.n_links, row.groups_sha256) == (len(groups), len(pairs), digest)
        assert row.count_sum == sum(count[p] for p in pairs)
        assert row.n_best == sum(count[p] == most[p[1]] for p in pairs)
    assert len(found) == len(TEXTS)


def test_empty_table(spark, tmp_path):
    documents(spark, [None, ""]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.alignment_counts(spark, str(tmp_path)).count() == 0
