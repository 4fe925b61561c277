"""Compress vectors to one byte per part, by codebooks whose nearest entries a tree finds.

A vector of whole numbers is cut into parts, and each part position has a codebook.
The part's code is the number of the nearest entry. Entries are searched in a geometric
near-neighbour access tree: split points divide the entries, and each keeps the least
and greatest distance to the entries of every division. The triangle inequality
then rules out whole divisions from a part's distances to the split points. Bounds are
rounded so that they never rule out an equal distance, and whole numbers decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .vectors import usable

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Numbers must lie below this, so that squared distances are exact.
LIMIT = 1 << 24
#: Split points of a tree's node, and the number of entries that are compared one by one.
SPLITS = 6
LEAF = 4
#: More than the relative error of a distance's root.
_SLACK = 1e-14

#: For each vector length, the entries by part, entry and position within the part.
Codebooks = dict[int, np.ndarray]


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((x - y) ** 2).sum(axis=-1)


class _Node:
    """Split points, the divisions behind them and how far a division's entries are from each split point."""

    def __init__(self, entries: np.ndarray, members: np.ndarray):
        self.splits, self.children = members, []
        if len(members) <= LEAF:
            return
        chosen, nearest = [0], _squares(entries[members], entries[members[0]])
        while len(chosen) < SPLITS and nearest.max() > 0:  # each split point is the entry farthest from those before
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _squares(entries[members], entries[members[chosen[-1]]]))
        if len(chosen) == 1:
            return
        self.splits, rest = members[chosen], np.delete(members, chosen)
        distance = np.sqrt(_squares(entries[self.splits][:, None], entries[rest][None]))
        home = distance.argmin(axis=0)
        for division in np.unique(home):
            own = distance[:, home == division]
            self.children.append((own.min(axis=1) * (1 - _SLACK), own.max(axis=1) * (1 + _SLACK),
                                  _Node(entries, rest[home == division])))


class NearestEntry:
    """Finds the nearest of ``entries`` by squared Euclidean distance; of equally near ones, the first."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        self._root = _Node(entries, np.arange(len(entries)))
        #: Distances computed so far.
        self.compared = 0

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``x``, the entry's number and squared distance."""
        best = np.full(len(x), np.iinfo(np.int64).max)
        found = np.full(len(x), len(self._entries))
        self._search(self._root, x, np.arange(len(x)), best, found)
        return found, best

    def _search(self, node: _Node, x: np.ndarray, rows: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
        squares = _squares(x[rows, None], self._entries[node.splits][None])
        self.compared += squares.size
        for entry, square in zip(node.splits, squares.T):
            nearer = (square < best[rows]) | (square == best[rows]) & (entry < found[rows])
            best[rows[nearer]], found[rows[nearer]] = square[nearer], entry
        distance = np.sqrt(squares)
        for least, greatest, child in node.children:
            bound = np.maximum(distance * (1 - _SLACK) - greatest, least - distance * (1 + _SLACK)).max(axis=1)
            open_to = bound * (1 - _SLACK) <= np.sqrt(best[rows]) * (1 + _SLACK)
            if open_to.any():
                self._search(child, x, rows[open_to], best, found)


def _numbers(column: pa.Array, at: np.ndarray, parts: int) -> np.ndarray:
    """The vectors in the rows ``at``, which have one length, by row, part and position; zeros fill up the last parts."""
    x = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), -1).astype(np.int64)
    if len(x) and np.abs(x).max() >= LIMIT:
        raise ValueError(f"numbers of vectors must lie between -{LIMIT} and {LIMIT}")
    return np.pad(x, ((0, 0), (0, -x.shape[1] % parts))).reshape(len(x), parts, -1)


def _by_length(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def _trees(codebooks: Codebooks) -> dict[int, list[NearestEntry]]:
    return {length: [NearestEntry(entries) for entries in book] for length, book in codebooks.items()}


def whole_numbers(vectors: DataFrame, numbers: Column) -> DataFrame:
    """``vectors`` (with embedding) with ``numbers``, arrays of whole numbers to compress, as the column numbers.

    Rows whose embedding is null or empty or holds null or non-finite components are left out.
    """
    return usable(vectors).withColumn("numbers", numbers.cast("array<long>"))


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for ``vectors`` (vec_id and numbers) of every length.

    They start as the parts of the vectors with the smallest ids, nulls last. In each round, every
    entry becomes the mean, rounded down, of the parts that it is nearest to; an entry that is nearest to none
    stays. Only sums per entry leave the tasks.
    """
    order = Window.partitionBy(F.size("numbers")).orderBy(F.col("vec_id").asc_nulls_last(), "numbers")
    first = vectors.select("numbers", "vec_id").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= entries).orderBy("place").select("numbers").toArrow().column(0).combine_chunks()
    codebooks = {length: _numbers(first, at, parts).transpose(1, 0, 2).copy() for length, at in _by_length(first)}

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = _trees(codebooks)
        total = {length: np.zeros(book.shape, np.int64) for length, book in codebooks.items()}
        count = {length: np.zeros(book.shape[:2], np.int64) for length, book in codebooks.items()}
        for batch in batches:
            for length, at in _by_length(batch.column(0)):
                x = _numbers(batch.column(0), at, parts)
                for part, tree in enumerate(trees[length]):
                    entry = tree(x[:, part])[0]
                    np.add.at(total[length][part], entry, x[:, part])
                    count[length][part] += np.bincount(entry, minlength=len(count[length][part]))
        for length in codebooks:
            part, entry = np.nonzero(count[length])
            yield pa.RecordBatch.from_pydict({
                "length": np.full(len(part), length, np.int32), "part": part.astype(np.int32),
                "entry": entry.astype(np.int32), "n": count[length][part, entry], "total": list(total[length][part, entry])})

    for _ in range(rounds):
        partial = vectors.select("numbers").mapInArrow(sums, "length int, part int, entry int, n long, total array<long>")
        whole = partial.select("length", "part", "entry", "n", F.posexplode("total").alias("place", "x")).groupBy(
            "length", "part", "entry", "place").agg(
            F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x"))
        for r in whole.collect():  # at most one row for each number in the codebooks
            codebooks[r["length"]][r["part"], r["entry"], r["place"]] = int(r["x"]) // r["n"]
    return codebooks


def encode(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``vectors`` with code, a byte per part with the number of the nearest entry, and error, the sum of squared distances.

    The column numbers goes, and columns named code and error are replaced. Every length needs its codebooks.
    """
    kept = vectors.drop("code", "error")
    at_numbers = kept.columns.index("numbers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = _trees(codebooks)
        for batch in batches:
            column = batch.column(at_numbers)
            codes, errors = np.empty(batch.num_rows, object), np.zeros(batch.num_rows, np.int64)
            for length, at in _by_length(column):
                x = _numbers(column, at, len(trees[length]))
                found = [tree(x[:, part]) for part, tree in enumerate(trees[length])]
                codes[at] = [row.tobytes() for row in np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)]
                errors[at] = sum(error for _, error in found)
            rest = batch.drop_columns(["numbers"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(codes, pa.binary()), pa.array(errors)],
                                             [*rest.schema.names, "code", "error"])

    fields = [f for f in kept.schema.fields if f.name != "numbers"]
    return kept.mapInArrow(run, T.StructType([
        *fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]))


def decode(code: bytes, length: int, codebooks: Codebooks) -> np.ndarray:
    """The vector of ``length`` numbers that ``code`` stands for."""
    return np.concatenate([entries[i] for entries, i in zip(codebooks[length], code)])[:length]
