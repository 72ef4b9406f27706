import hashlib

import numpy as np
import pytest

from demandkit.llm import jobs, vector_codes


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Every part compared with every entry in every round, in whole numbers."""
    rows = sorted((k, [int(np.floor(x * 1024)) for x in v]) for k, v in rows)
    width = len(rows[0][1]) // parts
    cut = np.array([v for _, v in rows]).reshape(len(rows), parts, width)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def assign():
        far = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        return far.argmin(2), far.min(2)

    for _ in range(rounds):
        code, _ = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                if len(mine := cut[code[:, p] == e, p]):
                    books[p, e] = [int(x) // len(mine) for x in mine.sum(0)]
    code, error = assign()
    return {k: (bytes(c.tolist()), int(e.sum())) for (k, _), c, e in zip(rows, code, error)}, books


def vectors(spark, rows, **more):
    kinds = "vec_id long, embedding array<float>, label int" + "".join(f", {k} string" for k in more)
    return spark.createDataFrame([(k, v, None if k % 5 == 0 else k % 3, *more.values()) for k, v in rows], kinds)


def made_up(seed, n, width=8, grid=None):
    draw = np.random.default_rng(seed)
    values = draw.normal(0, 0.2, (n, width)) if grid is None else draw.integers(-grid, grid, (n, width)) / 1024
    return [(int(k), [float(np.float32(x)) for x in v]) for k, v in zip(draw.permutation(n), values)]


@pytest.mark.parametrize("seed, n, grid, entries", [(1, 600, None, 16), (2, 500, 3, 8), (3, 5, None, 256), (4, 300, 2, 200)])
def test_codes_equal_full_comparison(spark, seed, n, grid, entries):
    rows = made_up(seed, n, grid=grid)  # a coarse grid gives many ties and repeated vectors
    wanted, books = plain_codes(rows, entries=entries)
    coded, found = vector_codes.compress(vectors(spark, rows, row="clash", sums="clash", code="clash").repartition(3), entries=entries)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == wanted
    assert coded.columns == ["vec_id", "label", "row", "sums", "code", "error"]
    assert all((x == y).all() for x, y in zip(found.books, books))


def test_renewal_keeps_the_lowest_of_equal_entries():
    draw = np.random.default_rng(9)
    for _ in range(200):
        values, old = draw.integers(-2, 3, (40, 2)), draw.integers(-2, 3, (9, 2))
        new = np.where(draw.random((9, 1)) < 0.3, draw.integers(-2, 3, (9, 2)), old)
        code, error = vector_codes.renew(values, new, (new != old).any(1), *vector_codes.nearest(values, old))
        full, least = vector_codes.nearest(values, new)
        assert (code == full).all() and (error == least).all()


def test_large_numbers_stay_exact():
    values, book = np.array([[1 << 27, -5]]), np.array([[-(1 << 27), 0], [1 << 27, -4]])
    assert vector_codes.distances(values, book).tolist() == [[(1 << 56) + 25, 1]]


def test_odd_vectors(spark):
    usable = made_up(7, 50)
    odd = [(100, None), (101, [0.5, None] * 4), (102, [float("nan")] * 8), (103, [float("inf")] + [0.0] * 7), (104, [0.5] * 3), (105, [])]
    coded, _ = vector_codes.compress(vectors(spark, usable + odd + usable[:2]))
    assert sorted(r.vec_id for r in coded.collect()) == sorted([*range(50), usable[0][0], usable[1][0]])
    coded, _ = vector_codes.compress(vectors(spark, [(-1, [3e38] * 8), *usable]))  # the largest that fits
    assert coded.count() == 51
    coded, books = vector_codes.compress(vectors(spark, odd[:4]))
    assert coded.count() == 0 and sum(b.size for b in books.books) == 0


def test_job_adds_up_errors_by_label(spark, tmp_path):
    rows = made_up(3, 400)
    vectors(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    wanted, books = plain_codes(rows)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    label = lambda k: None if k % 5 == 0 else k % 3
    total = {}
    for k, (_, error) in wanted.items():
        total[label(k)] = total.get(label(k), 0) + error
    assert {tuple(r) for r in jobs.vector_digests(spark, str(tmp_path)).collect()} == {
        (k, code.hex(), error, total[label(k)], digest) for k, (code, error) in wanted.items()}
