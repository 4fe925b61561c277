"""A quality classifier trained by Bradley-Terry pairwise ranking.

Each text has a vector of features: of its characters, words and lines, and how often it
uses each of some hundred groups of words and of word pairs. The pairs tell prose from the same words in
disorder. The labelled rows are dealt out to chunks at random. In each, every good text is preferred to every
bad one, and the weights minimise the logistic loss on the differences of the pairs' features, over all chunks. A text's
score is its weighted sum. The threshold is a quantile of all labelled rows'
scores: the share that is labelled bad. Scores are shifted so that it lies at 0.7.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from operator import eq
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import written
from .marks import with_mark

THRESHOLD = 0.7
#: Labelled rows that are compared with each other.
CHUNK = 2000
#: How many rows of the rarer label a chunk has on average, at least. For this they go to several chunks if they are few.
RARER = 20
#: Groups, by hash, of words and of pairs of neighbouring words.
WORD_GROUPS, PAIR_GROUPS = 128, 384
#: How much weights are held back, and how many times more those of groups: rare words say little about other texts.
PENALTY, GROUP_PENALTY = 1e-3, 30
COUNTS = 16
WIDTH = COUNTS + WORD_GROUPS + PAIR_GROUPS

_CLASSES = np.zeros((256, 9))
for _i, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".,;:?'\"()-", b"!", b"|",
                             b"#$%&*+/<=>@[\\]^_`{}~", bytes(range(128, 256)), b" \t")):
    _CLASSES[list(_bytes), _i] = 1


def _groups(words: list[bytes]) -> np.ndarray:
    """Square roots of the shares of each group of words and of word pairs."""
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(33)
    return np.sqrt(np.r_[np.bincount((hashes % np.uint64(WORD_GROUPS)).astype(int), minlength=WORD_GROUPS),
                         np.bincount((pairs % np.uint64(PAIR_GROUPS)).astype(int), minlength=PAIR_GROUPS)] / len(words))


def features(text: str | None) -> np.ndarray:
    """Features of the whole text; for a null or blank text, all but one are 0."""
    found = np.zeros(WIDTH, np.float32)
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        found[COUNTS - 1] = 1
        return found
    n, lines = len(words), data.split(b"\n")
    classes = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES / len(data)
    found[:COUNTS - 1] = [
        *np.sqrt(classes),
        math.log(n),
        math.log((len(data) - n + 1) / n),  # length of a word
        len(set(words)) / n ** 0.9,
        math.sqrt(sum(map(eq, words, words[1:])) / n),  # words said twice in a row
        1 - len(set(lines)) / len(lines),
        math.log(n / len(lines)),
    ]
    found[COUNTS:] = _groups(data.lower().split())
    return found


class Ranking(NamedTuple):
    """Score of features x: logistic((x - mean) / spread * weights - cut + logit of the threshold)."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def margins(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.spread) @ self.weights - self.cut

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x) + math.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def _mapped(docs: DataFrame, text: str, fields: list[T.StructField], columns) -> DataFrame:
    """``docs`` with the columns that ``columns`` makes from a matrix of features."""
    docs = docs.drop(*[f.name for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                x = np.array([features(t.as_py()) for t in batch.column(batch.schema.get_field_index(text))]).reshape(-1, WIDTH)
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns(x)],
                                                 [*batch.schema.names, *(f.name for f in fields)])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *fields]))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Features, whether labelled good, and whether not a repeated row, for some rows at a time."""
    for batch in batches:
        for some in np.array_split(np.arange(batch.num_rows), -(-batch.num_rows // CHUNK)) if batch.num_rows else ():
            rows = batch.slice(some[0], len(some))
            x = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(-1, WIDTH).astype(float)
            yield x, *(rows.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in ("good", "own"))


def _total(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of what ``part`` makes of each chunk of ``rows``. Each core adds up its own, so few sums go to the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for chunk in _chunks(batches):
            total += part(*chunk)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    sums = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, "total binary")
    return sum((np.frombuffer(r["total"]) for r in sums.collect()), np.zeros(width))


def _moments(x: np.ndarray, good: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Sums of features and of their squares, the number of rows and that of good ones."""
    return np.r_[x[own].sum(0), (x[own] ** 2).sum(0), own.sum(), (own & good).sum()]


def _slopes(z: np.ndarray, good: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Gradient and Hessian of the loss over all pairs of a good and a bad row, and their weight: each row counts alike."""
    better, worse = z[good], z[~good]
    if not len(better) or not len(worse):
        return np.zeros(len(w) * (len(w) + 1) + 1)
    p = 1 / (1 + np.exp(np.clip((better @ w)[:, None] - worse @ w, -30, 30)))
    h = p * (1 - p)
    mixed = better.T @ (h @ worse)
    hessian = (better.T * h.sum(1)) @ better + (worse.T * h.sum(0)) @ worse - mixed - mixed.T
    return np.r_[worse.T @ p.sum(0) - better.T @ p.sum(1), hessian.ravel(), p.size] * (len(z) / p.size)


def fit(rows: DataFrame) -> Ranking:
    """Learn weights and threshold from all ``rows`` (features, good, own).

    Without good rows every text scores below the threshold, and without bad ones
    every text reaches it; without rows at all, too.
    """
    sums = _total(rows, _moments, 2 * WIDTH + 2)
    n, n_good = sums[-2:]
    if n_good in (0, n):
        return Ranking(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH), 1.0 if n and not n_good else 0.0)
    mean = sums[:WIDTH] / n
    spread = np.sqrt(np.maximum(sums[WIDTH:-2] / n - mean ** 2, 0))
    spread[spread < 1e-6] = 1
    held = np.where(np.arange(WIDTH) < COUNTS, PENALTY, PENALTY * GROUP_PENALTY)
    w = np.zeros(WIDTH)
    for _ in range(25):  # Newton's method
        found = _total(rows, lambda x, good, own: _slopes((x - mean) / spread, good, w), WIDTH * (WIDTH + 1) + 1)
        weight = max(found[-1], 1)
        step = np.linalg.solve(np.diag(held) + found[WIDTH:-1].reshape(WIDTH, WIDTH) / weight, held * w + found[:WIDTH] / weight)
        w = w - step
        if abs(step).max() < 1e-3:
            break
    ranking = Ranking(mean, spread, w, 0.0)

    def margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, _, own in _chunks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ranking.margins(x[own]))], ["margin"])

    scored = written(rows.mapInArrow(margins, "margin double"), "margins")
    below = scored.agg(F.percentile_approx("margin", float((n - n_good - 0.5) / n), 1_000_000)).first()[0]
    above = scored.where(F.col("margin") > below).agg(F.min("margin")).first()[0]
    return ranking._replace(cut=below if above is None else (below + above) / 2)


def _labelled(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, features and good of every row of ``docs`` for each of its labels in ``known`` (doc_id, good).

    Features are made where the texts are read, of those that may have a label. So no text is shuffled, however many labels there are.
    """
    row = F.col("doc_id").cast("string").alias("row")  # hashed alike whatever types of numbers the two tables have
    likely = with_mark(docs.select(row, "doc_id", "text"), known.select(row)).where("marked").select("doc_id", "text")
    found = _mapped(likely, "text", [T.StructField("features", T.BinaryType())],
                    lambda x: [pa.array([row.tobytes() for row in x], pa.binary())]).drop("text")
    return found.join(known.hint("merge"), "doc_id")


def train(docs: DataFrame, labels: DataFrame) -> Ranking:
    """A ranking from all ``labels`` (doc_id, quality 0 or 1) and the texts of ``docs``; null labels don't count."""
    known = labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good"))
    counts = {good: known.where(F.col("good") == good).count() for good in (True, False)}
    rarer = min(counts, key=counts.get)
    chunks = -(-sum(counts.values()) // CHUNK)
    copies = max(1, min(chunks, -(-RARER * chunks // max(1, counts[rarer]))))
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("good") == rarer, copies - 1).otherwise(0)))
    # A hash deals out the rows, so neither their order nor their files decide which are compared.
    dealt = _labelled(docs, known).withColumn("copy", copy).withColumn("place", F.xxhash64("doc_id", "copy")).repartition(
        "place").sortWithinPartitions("place", "features", "good")
    return fit(written(dealt.select("good", (F.col("copy") == 0).alias("own"), "features"), "labelled-features"))


def score(docs: DataFrame, ranking: Ranking, text: str = "text", to: str = "score") -> DataFrame:
    """``docs`` with the score (0 to 1; good texts reach 0.7) of the whole text as ``to``. A column of that name is replaced."""
    return _mapped(docs, text, [T.StructField(to, T.DoubleType())], lambda x: [pa.array(ranking.scores(x))])
