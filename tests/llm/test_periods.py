"""Periodic runs of words against a scan of every lag, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from recallhouse.llm import periods


def _plain_runs(words):
    """Every maximal stretch for each period, with the smallest period of each."""
    numbers = np.array([{w: i for i, w in enumerate(words)}[w] for w in words])
    found = {}
    for q in range(1, len(words) // 3 + 1):
        same = np.r_[False, numbers[:-q] == numbers[q:], False]
        edges = np.flatnonzero(np.diff(same.astype(int)))
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start + q >= max(24, 3 * q):
                found.setdefault((start, end - start + q), q)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def _looping(rng):
    words = []
    for _ in range(rng.randint(1, 5)):
        words += rng.choices("abcdefgh" if rng.random() < 0.5 else range(300), k=rng.randint(0, 60))
        words += (rng.choices(range(rng.choice([1, 2, 3, 500])), k=rng.randint(1, 25)) * 12)[:rng.randint(10, 150)]
    return [str(w) for w in words]


@pytest.mark.parametrize("pairs", [periods.BATCH_PAIRS, 20])
def test_runs_equal_a_scan_of_every_lag(spark, monkeypatch, pairs):
    rng = random.Random(8)
    texts = [_looping(rng) for _ in range(300)]
    monkeypatch.setattr(periods, "BATCH_PAIRS", pairs)
    docs = [" \n".join(t) for t in texts]
    for words, (runs, collapsed) in zip(texts, periods._texts(docs)):
        want = _plain_runs(words)
        assert [tuple(r.values()) for r in runs] == want
        repeated = {i for s, n, q in want for i in range(s + q, s + n)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_runs_of_odd_and_very_long_texts(spark):
    texts = [None, "", " \t\n", "one", "a " * 23, "a " * 24, "é b " * 40, "a b c " * 400_000, "x " + "a b " * 12 + "a"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in periods.with_runs(docs).collect()}
    assert got == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "one"), 4: ([], " ".join("a" * 23)), 5: ([(0, 24, 1)], "a"),
                   6: ([(0, 40, 1)], "é b"), 7: ([(0, 1_200_000, 3)], "a b c"), 8: ([(1, 25, 2)], "x a b")}
    assert periods.with_runs(docs.limit(0)).count() == 0
