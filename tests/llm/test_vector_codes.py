"""Vector codes against full comparisons in every round."""

from __future__ import annotations

import numpy as np

from binwise.llm import vector_codes


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks when every part is compared with every entry."""
    codes, errors, books = [], [], []
    for part in np.split(vectors, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            away = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            code = away.argmin(axis=1)
            if turn < rounds:
                for k in set(code.tolist()):
                    book[k] = part[code == k].sum(axis=0) // (code == k).sum()
        codes.append(code)
        errors.append(away.min(axis=1))
        books.append(book)
    return np.stack(codes, 1), np.stack(errors, 1), books


def test_codes_equal_full_comparisons(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-3, 4, (900, 12))  # small numbers give many equal distances
    vectors[200:500] = vectors[7]
    vectors[20] = vectors[3]  # an entry that is never used
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>, codes int").repartition(5)
    for rounds in (0, 1, 4):
        codes, errors, books = plain_codes(vectors, 4, 16, rounds)
        coded, found = vector_codes.compress(df, 4, 16, rounds)
        assert all(np.array_equal(a, b) for a, b in zip(found, books))
        got = coded.orderBy("vec_id").collect()
        assert [r["codes"] for r in got] == codes.tolist() and [r["errors"] for r in got] == errors.tolist()
    back = vector_codes.restore(coded, found).orderBy("vec_id").first()["embedding"]
    assert back == [x for k, book in zip(codes[0], books) for x in book[k].tolist()]


def test_only_moved_entries_are_compared():
    part, entries = np.array([[0], [5], [9]]), np.array([[0], [6], [9]])
    index, away = vector_codes.nearest(part, entries)
    # A wrong stored distance shows that an entry that stayed isn't measured again.
    index, away = vector_codes.reassign(part, index, np.array([-1, 1, 0]), entries, np.array([[0], [7], [9]]))
    assert index.tolist() == [0, 1, 2] and away.tolist() == [-1, 4, 0]


def test_odd_rows(spark):
    rows = [(1, [1, 2, 3]), (1, [1, 2, 3]), (2, None), (3, [1, None, 3]), (4, []), (5, [1]), (None, [4, 4, 4]), (6, [9, 9, 9])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<int>")
    coded, books = vector_codes.compress(df, 2, 8, 1)
    assert sorted((r["vec_id"] or 0) for r in coded.collect()) == [0, 1, 1, 6]
    assert [b.shape for b in books] == [(3, 2), (3, 1)]
    for empty in (df.limit(0), df.where("vec_id = 2")):
        coded, books = vector_codes.compress(empty)
        assert coded.count() == 0 and books == [] and vector_codes.restore(coded, books).count() == 0
