"""Codebooks and codes against a plain search over all entries, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recallhouse.llm import codebooks


@pytest.mark.parametrize("spread", [3, 40, 3000])
def test_nearest_entry_equals_all_entries(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread, (64, 4))
    entries[40:45] = entries[3]  # equal entries: the first is taken
    x = np.concatenate([rng.integers(-spread, spread, (4000, 4)), entries])
    search = codebooks.NearestEntry(entries)
    entry, square = search(x)
    every = ((x[:, None] - entries[None]) ** 2).sum(-1)
    assert (entry == every.argmin(1)).all() and (square == every.min(1)).all()
    if spread == 3000:
        assert search.compared < 0.8 * every.size


def test_nearest_entry_without_choice():
    entry, square = codebooks.NearestEntry(np.full((64, 2), 7))(np.array([[7, 8], [0, 0]]))
    assert entry.tolist() == [0, 0] and square.tolist() == [1, 98]


def _plain(x, parts, entries, rounds):
    """Codebooks, codes and errors of vectors in order of their ids."""
    x = np.pad(x, ((0, 0), (0, -x.shape[1] % parts))).reshape(len(x), parts, -1)
    book = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        every = ((x[:, :, None] - book[None]) ** 2).sum(-1)
        code = every.argmin(-1)
        if turn < rounds:
            for part in range(parts):
                for entry in set(code[:, part]):
                    mine = x[code[:, part] == entry, part]
                    book[part, entry] = mine.sum(0) // len(mine)
    return book, code, every.min(-1).sum(1)


def test_codes_equal_a_plain_version(spark):
    rng = np.random.default_rng(5)
    long, short = rng.integers(-300, 300, (500, 8)), rng.integers(-9, 9, (6, 3))
    rows = [(i, [float(c) for c in v], "clash") for i, v in [*enumerate(long), *enumerate(short, 600)]]
    odd = [(None, [5.0] * 8, "clash"), (900, None, None), (901, [], None), (902, [None] * 8, None), (903, [float("nan")] * 8, None)]
    source = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, code string").repartition(3)
    vectors = codebooks.whole_numbers(source, F.transform("embedding", lambda x: F.floor(x)))
    books = codebooks.learn_codebooks(vectors, parts=4, entries=16)
    got = {r["vec_id"]: r for r in codebooks.encode(vectors, books).collect()}
    assert got.keys() == {None, *range(500), *range(600, 606)}
    for first, x in ((0, np.concatenate([long, [[5] * 8]])), (600, short)):
        book, code, error = _plain(x, 4, 16, codebooks.ROUNDS)
        assert (books[x.shape[1]] == book).all()
        for i, v in enumerate(x):
            r = got[first + i if first + i != 500 else None]
            assert (list(r["code"]), r["error"]) == (code[i].tolist(), error[i])
            assert ((codebooks.decode(r["code"], len(v), books) - v) ** 2).sum() <= r["error"]


def test_codes_of_no_vectors(spark):
    vectors = codebooks.whole_numbers(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"), F.lit(None))
    books = codebooks.learn_codebooks(vectors)
    assert books == {} and codebooks.encode(vectors, books).count() == 0
