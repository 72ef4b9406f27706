"""Near-duplicate components against a comparison of all pairs, and odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from demandkit.llm import near_duplicates
from demandkit.llm.components import connected_components
from tests.llm.rows import ODD_TEXTS, documents, prose

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def components(nodes, links):
    """Smallest reachable node of each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(least[a], least[b])
            changed |= (least[a], least[b]) != (m, m)
            least[a] = least[b] = m
    return least


def all_pairs(texts, percent=80, width=5):
    sets = [shingles(t, width) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    return sets, components(range(len(texts)), links)


def edited(text, changes, seed):
    rng, found = random.Random(seed), text.split(" ")
    for _ in range(changes):
        found[rng.randrange(len(found))] = f"edit{rng.randrange(10**6)}"
    return " ".join(found)


@pytest.fixture(scope="module")
def texts():
    out = [prose(i, 150) for i in range(25)]
    out += [edited(out[i % 12], i % 5, i) for i in range(90)] + [edited(out[20], 2, i) for i in range(100, 140)]
    return out + [out[3].upper()] * 6 + ODD_TEXTS + ["one", "One ", "two three"]


def test_components_equal_a_comparison_of_all_pairs(spark, texts):
    docs = documents(spark, texts, doc="clash", component="clash", node="clash", _gone="clash")
    sets, least = all_pairs(texts)
    rows = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in rows.items()} == least
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.schema == docs.schema
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(least.values()))


def test_missing_and_repeated_ids(spark, texts):
    rows = [(5, texts[0]), (5, texts[1]), (9, texts[1]), (None, texts[0]), (7, texts[0])]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == [(5, 5), (5, 5), (7, 5), (9, 5), (None, None)]


def test_no_rows(spark):
    assert near_duplicates.group_near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == components(nodes, [x for x in links if x[0] != x[1]]) and len(got) == len(nodes)


def test_every_member_of_a_small_region_is_compared():
    keys = np.zeros((5, near_duplicates.DEPTH), ">u4")
    keys[:, near_duplicates.LEAST_DEPTH:] = np.arange(5)[:, None]
    a, b, crowded = near_duplicates.neighbours(np.zeros(5, np.int32), keys, np.arange(5))
    assert set(zip(a.tolist(), b.tolist())) == {(i, j) for j in range(5) for i in range(j)}
    assert not crowded.any()


def test_copies_linked_only_through_their_original(spark):
    original = prose(77, 200).split()
    texts = [" ".join(original)]
    for i in range(2000):  # made-up copies: one edit in each fifth of the text, so that no two copies are alike enough
        rng, copy = random.Random(i), list(original)
        for part in range(5):
            copy[40 * part + rng.randrange(4, 36)] = f"edit{i}x{part}"
        texts.append(" ".join(copy))
    order = random.Random(1).sample(range(len(texts)), len(texts))
    rows = spark.createDataFrame([(i, texts[at]) for i, at in enumerate(order)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.group_near_duplicates(rows, width=4).collect()} == {0}


def test_a_crowd_without_a_common_centre_is_compared_in_full():
    sets = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 10, 20, 500, 505, 900)]
    table = near_duplicates.pa.table({"side": [0] * 6, "doc": [*range(6)], "part": [*range(6)], "hashes": [near_duplicates.pack(s) for s in sets]})
    links = near_duplicates.link_parts(table, 80).to_pydict()
    assert components(range(6), [*zip(links["a"], links["b"])]) == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5}
