"""Exact top-k search by inner product with a vector-approximation file.

Every component lies in a cell of a grid, which is fine where components are frequent, and one byte
names the cell. From the cells follow bounds of a vector's score. First only the cells are compared, in blocks
of queries and candidates. A candidate stays if its highest possible score reaches the kth
highest of the lowest possible ones. Then the exact vectors of those that stay are read,
and decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written
from .grouped import map_groups
from .vectors import usable

#: Cells with equally many components. Those beyond them double in width, so that numbers far out don't widen any other cell.
CELLS = 200
#: Vectors that the grid's inner edges are learnt on, in order of a hash.
SAMPLE = 10_000
CANDIDATES = 4096
QUERIES = 1024
#: Scores must lie below this, so that their bounds are exact.
LIMIT = 1 << 52


def _edges(sample: np.ndarray, low: int, high: int) -> np.ndarray:
    """Ascending edges of the cells: cell i holds the numbers from edge i to before edge i + 1."""
    inner = np.quantile(sample, np.linspace(0, 1, CELLS + 1)[1:-1], method="nearest") if len(sample) else []
    doubled = 1 << np.arange(max(-low, high, 1).bit_length())
    edges = np.r_[np.asarray(inner, np.int64), doubled, -doubled]
    return np.unique(np.r_[low, edges[(edges > low) & (edges <= high)], high + 1])


def _possible(group: pa.Table, k: int, edges: np.ndarray) -> pa.RecordBatch:
    """Candidates of a block that may be among the ``k`` best for a query of a block, with the bounds of their scores."""
    query = group.column("query").to_numpy(zero_copy_only=False).astype(bool)
    rows = group.column("row").to_numpy()
    asked, known = rows[query], rows[~query]
    found = ([], [], [], [])
    if len(asked) and len(known):
        wanted = group.column("numbers").filter(pa.array(query)).combine_chunks().flatten().to_numpy().reshape(len(asked), -1)
        cells = np.frombuffer(b"".join(group.column("cells").filter(pa.array(~query)).to_pylist()), np.uint8).reshape(len(known), -1)
        least, most = edges[cells].astype(np.float64), (edges[cells.astype(np.int64) + 1] - 1).astype(np.float64)
        above, below = np.maximum(wanted, 0).astype(np.float64), np.minimum(wanted, 0).astype(np.float64)
        lower, upper = above @ least.T + below @ most.T, above @ most.T + below @ least.T
        own = asked[:, None] == known[None, :]
        lower[own] = upper[own] = -np.inf
        kth = np.partition(lower, -k, axis=1)[:, -k] if k <= len(known) else np.full(len(asked), -np.inf)
        q, c = np.nonzero((upper >= kth[:, None]) & ~own)
        found = asked[q], known[c], lower[q, c].astype(np.int64), upper[q, c].astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query_row", "row", "lower", "upper"])


def possible_matches(compared: DataFrame, k: int) -> DataFrame:
    """query_row, row, lower and upper: for each query of ``compared`` the rows that the cells alone can't rule out.

    ``compared`` has row (unique), vec_id, query and numbers, and is read several times.
    """
    low, high, longest = compared.agg(
        F.min(F.array_min("numbers")), F.max(F.array_max("numbers")), F.max(F.size("numbers"))).first()
    if low is None:
        return compared.sparkSession.createDataFrame([], "query_row long, row long, lower long, upper long")
    if max(-low, high) ** 2 * longest >= LIMIT:
        raise ValueError(f"numbers from {low} to {high} are too large for exact scores of {longest} components")
    sample = compared.orderBy(F.xxhash64("numbers")).limit(SAMPLE).select("numbers").toArrow().column(0).combine_chunks()
    edges = _edges(sample.flatten().to_numpy(), low, high)
    # Of equal vectors only the first k + 1 can be in a result, one of them being the query itself.
    equal = Window.partitionBy(F.xxhash64("numbers"), F.xxhash64(F.lit(1), "numbers")).orderBy(F.col("vec_id").asc_nulls_last(), "row")
    candidates = compared.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1)

    def approximated(batches):
        for batch in batches:
            column = batch.column("numbers")
            cells = (np.searchsorted(edges, column.flatten().to_numpy(), side="right") - 1).astype(np.uint8).tobytes()
            ends = column.offsets.to_numpy() - column.offsets[0].as_py()
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(np.diff(ends), pa.int32()), pa.array(
                [cells[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], ["row", "length", "cells"])

    approximate = written(candidates.select("row", "numbers").mapInArrow(approximated, "row long, length int, cells binary"), "cells")
    queries = compared.where("query")
    blocks, query_blocks = max(1, -(-approximate.count() // CANDIDATES)), max(1, -(-queries.count() // QUERIES))
    block = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    parts = approximate.select(F.lit(False).alias("query"), "row", "length", "cells", F.lit(None).cast("array<long>").alias("numbers"),
                               block(blocks).alias("part"), every(query_blocks).alias("query_part"))
    asked = queries.select(F.lit(True).alias("query"), "row", F.size("numbers").alias("length"), F.lit(None).cast("binary").alias("cells"),
                           "numbers", block(query_blocks).alias("query_part"), every(blocks).alias("part"))
    found = map_groups(parts.unionByName(asked), ["length", "part", "query_part"], lambda g: _possible(g, k, edges),
                       "query_row long, row long, lower long, upper long")
    of_query = Window.partitionBy("query_row").orderBy(F.desc("lower")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kth = F.nth_value("lower", k).over(of_query)
    return found.withColumn("kth", kth).where(F.col("kth").isNull() | (F.col("upper") >= F.col("kth"))).drop("kth")


def top_k(vectors: DataFrame, is_query: Column, numbers: Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: for each query the ``k`` other rows with the highest scores.

    ``vectors`` has vec_id and embedding, ``is_query`` marks the queries, and
    ``numbers`` gives the vectors to compare, arrays of longs. The score is their inner product;
    ties go to the smaller vec_id, nulls last. There are fewer than ``k`` rows where there are fewer
    others. Vectors are compared with those of their length. Null vectors and those with null or non-finite
    components take no part. Rows count by themselves: a vec_id may be null or repeated. Numbers so large that a
    score could reach 2^52 raise ``ValueError``.
    """
    compared = written(usable(vectors).select("vec_id", F.coalesce(is_query, F.lit(False)).alias("query"), numbers.alias("numbers"),
                                              F.monotonically_increasing_id().alias("row")), "numbers")
    left = possible_matches(compared, k).select("query_row", "row")
    exact = left.join(compared.select("row", "vec_id", "numbers"), "row").join(compared.where("query").select(
        F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"), F.col("numbers").alias("wanted")), "query_row")
    score = F.aggregate(F.zip_with("numbers", "wanted", lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)
    scored = exact.select("query_row", "query_id", "row", "vec_id", score.alias("score"))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last(), "row")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
