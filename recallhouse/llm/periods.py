"""Find periodic runs of words, as of a generator caught in a loop, and collapse them to one period.

A run is a stretch of words with smallest period q that is at least 3 q and 24 words
long and that no neighbouring word extends. Each of its words occurs 3 times in it at
least. So a word that occurs less often within a segment is in no run there and splits it.
The parts are split again by the same rule, until nothing changes; most texts are then
gone. What is left is scanned for equal words at every lag. A run is so long that
it must hold one of few places with a fixed distance, so only these are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MIN_PERIODS = 3
MIN_WORDS = 24
#: Words whose hash is compared at each place.
_WINDOW = 8
_BASE = 0x9E3779B97F4A7C15
#: Characters of text whose words are split together, and pairs of places that are looked at together.
BATCH_CHARS = 2_000_000
BATCH_PAIRS = 1_000_000


def _segments(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may be in a run, and the number of the segment each lies in."""
    at, segment = np.arange(len(words)), text
    while len(at):
        pairs = segment * (int(words.max()) + 1) + words[at]
        _, which, times = np.unique(pairs, return_inverse=True, return_counts=True)
        kept = times[which] >= MIN_PERIODS
        at, segment = at[kept], segment[kept]
        breaks = np.r_[True, (np.diff(at) > 1) | (np.diff(segment) != 0)][:len(at)]
        segment = np.cumsum(breaks) - 1
        long = np.bincount(segment)[segment] >= MIN_WORDS if len(at) else np.array([], bool)
        if kept.all() and long.all():
            break
        at, segment = at[long], segment[long]
    return at, segment


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)])


def _matches(hashed: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and lags at which the next words equal those one lag on, at least one in each run of a segment.

    A run of period q has max(24 - q, 2 q) places that equal those one lag on, so it holds one of every so many.
    """
    by_length = np.argsort(starts - ends, kind="stable")
    starts, ends = starts[by_length], ends[by_length]
    lengths, places, lags, held = ends - starts, [], [], 0
    for lag in range(1, int(lengths[0]) // MIN_PERIODS + 1):
        step = max(MIN_WORDS - lag, (MIN_PERIODS - 1) * lag) - _WINDOW + 1
        fit = np.searchsorted(-lengths, -max(MIN_WORDS, MIN_PERIODS * lag), side="right")
        counts = (lengths[:fit] - lag - _WINDOW) // step + 1
        offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(starts[:fit], counts) + offsets * step
        at = at[hashed[at] == hashed[at + lag]]
        places.append(at)
        lags.append(np.full(len(at), lag))
        held += len(at)
        if held > BATCH_PAIRS:
            yield np.concatenate(places), np.concatenate(lags)
            places, lags, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(lags)


def _reach(sums: np.ndarray, powers: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
    """How many words from ``a`` and ``b`` on (or before them) are equal, up to ``most``, by bisection over hashes."""
    low, high = np.zeros(len(a), np.int64), most.copy()
    while (low < high).any():
        n = (low + high + 1) // 2
        x, y = (a, b) if forward else (a - n, b - n)
        same = (sums[x + n] - sums[x]) * powers[y - x] == sums[y + n] - sums[y]
        low, high = np.where(same, n, low), np.where(same, high, n - 1)
    return low


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of every run, by start and then period.

    ``words`` has a number for each word, equal for equal words; ``text`` is ascending and tells texts apart.
    """
    at, segment = _segments(words, text)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    edges = np.flatnonzero(np.r_[True, np.diff(segment) != 0, True])
    starts, ends = at[edges[:-1]], at[edges[1:] - 1] + 1
    # Words are hashed so that the hash of any stretch follows from running sums.
    known = np.random.default_rng(23).integers(1, 2**64, int(words.max()) + 1, np.uint64)
    powers = _powers(len(words))
    sums = np.r_[np.uint64(0), np.cumsum(known[words] * powers[:-1], dtype=np.uint64)]
    window = np.zeros(len(words), np.uint64)
    inside = len(words) - _WINDOW + 1
    for i in range(_WINDOW):
        window[:inside] = window[:inside] * np.uint64(_BASE) + known[words[i:inside + i]]
    found = [np.zeros((0, 3), np.int64)]
    for place, lag in _matches(window, starts, ends):
        home = np.searchsorted(starts, place, side="right") - 1
        before = _reach(sums, powers, place, place + lag, place - starts[home], forward=False)
        after = _reach(sums, powers, place, place + lag, ends[home] - place - lag, forward=True)
        stretches = np.stack([place - before, before + after + lag, lag], axis=1)
        found.append(np.unique(stretches[stretches[:, 1] >= np.maximum(MIN_WORDS, MIN_PERIODS * lag)], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # The same stretch with a multiple of its smallest period comes after it.
    runs = runs[np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)][:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return runs[[i for i, (s, n, q) in enumerate(runs) if (words[s:s + n - q] == words[s + q:s + n]).all()]]


def _collapsed(words: list[bytes], runs: np.ndarray) -> str:
    """The words without those that a run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(w for w, held in zip(words, np.cumsum(change)) if not held).decode()


def _texts(texts: list[str | None]) -> Iterator[tuple[list[dict], str]]:
    """Runs and collapsed text of each text."""
    words = [(t or "").encode("utf-8", "replace").split() for t in texts]
    ends = np.cumsum([0, *map(len, words)])
    numbers = pd.factorize(np.array([w for ws in words for w in ws], object))[0]
    runs = find_runs(numbers, np.repeat(np.arange(len(words)), np.diff(ends))) if len(numbers) else np.zeros((0, 3), np.int64)
    bounds = np.searchsorted(runs[:, 0], ends)
    for i, (own, start) in enumerate(zip(words, ends)):
        mine = runs[bounds[i]:bounds[i + 1]] - [start, 0, 0]
        yield [dict(zip(("start", "length", "period"), r)) for r in mine.tolist()], _collapsed(own, mine)


def with_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of the whole ``text`` and the text without their repetitions.

    Words are separated by ASCII white space and numbered from 0. A run has start, length and period; runs are
    in this order. The collapsed text has each run's first period only, and one space between words. Null and empty texts have no
    runs and an empty collapsed text. Columns named like the new ones are replaced.
    """
    docs = docs.drop(runs, collapsed)
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            column = whole.schema.get_field_index(text)
            sizes = np.cumsum([len(t) if t else 0 for t in whole.column(column).to_pylist()])
            cuts = np.flatnonzero(np.diff(sizes // BATCH_CHARS, prepend=0)).tolist()
            for start, end in zip([0, *cuts], [*cuts, whole.num_rows]):
                batch = whole.slice(start, end - start)
                if batch.num_rows:
                    found, short = zip(*_texts(batch.column(column).to_pylist()))
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(found, pa.list_(run)), pa.array(short, pa.string())],
                        [*batch.schema.names, runs, collapsed])

    item = T.StructType([T.StructField(name, T.LongType()) for name in run.names])
    return docs.mapInArrow(run_batches, T.StructType([
        *docs.schema.fields, T.StructField(runs, T.ArrayType(item)), T.StructField(collapsed, T.StringType())]))
