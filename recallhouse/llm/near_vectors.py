"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Vectors are projected to their principal axes and rotated so that the signs make
balanced bits with little quantisation error; the rotation is learnt on a bounded
sample. A vector's code goes into several tables, each keyed by other bits of it. Vectors with
the same key in a table are candidates, if their codes are near, and original vectors
decide by cosine.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import written
from .grouped import map_groups
from .vectors import is_usable

#: Vectors that the rotation is learnt on, in order of a hash of their ids.
SAMPLE = 10_000
CODE_BITS = 64
#: Wanted share of the pairs at the threshold that meet in a table; nearer pairs meet more often.
RECALL = 0.97
#: Pairs at the threshold that are made to see how their codes differ, for each of two kinds.
PAIRS = 5000
#: Comparisons that take about as long as dealing out a vector to one more table.
COPY_COST = 200
#: Vectors with one key that a task compares at once; more are split into blocks, and all pairs of blocks compared.
BLOCK = 1500


class Codes(NamedTuple):
    """Signs of (x - mean) @ axes are a vector's bits."""

    mean: np.ndarray
    axes: np.ndarray

    def codes(self, x: np.ndarray) -> np.ndarray:
        bits = (x - self.mean) @ self.axes > 0
        return bits @ (np.uint64(1) << np.arange(bits.shape[1], dtype=np.uint64))


def learn_rotation(x: np.ndarray, rounds: int = 50, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Mean and axes: principal axes, turned in ``rounds`` so that signs are near to the projections."""
    mean = x.mean(0)
    _, axes = np.linalg.eigh((x - mean).T @ (x - mean) / len(x))
    axes = axes[:, ::-1][:, :CODE_BITS]
    projected = (x - mean) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
    for _ in range(rounds):
        u, _, v = np.linalg.svd(projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0))
        rotation = u @ v
    return mean, axes @ rotation


def threshold_flips(x: np.ndarray, coder: Codes, threshold: float, seed: int = 7) -> np.ndarray:
    """Bits that differ between the codes of unit vectors from ``x`` and of others with a cosine of ``threshold`` to them.

    The first row has others turned away in any direction, the second in directions in which the data differ.
    """
    rng = np.random.default_rng(seed)
    base, one, other = (x[rng.integers(len(x), size=PAIRS)] for _ in range(3))
    codes, flips = coder.codes(base), []
    for step in (rng.normal(size=base.shape), one - other):
        step = step - (step * base).sum(axis=1, keepdims=True) * base
        length = np.linalg.norm(step, axis=1, keepdims=True)
        turned = threshold * base + math.sqrt(1 - threshold ** 2) * step / np.maximum(length, 1e-12)
        differ = codes ^ coder.codes(turned)
        flips.append(np.where(length[:, 0] > 1e-6, differ, differ[length.argmax()]))  # equal vectors show no direction
    return np.stack(flips)


def choose_tables(rows: int, bits: int, flips: np.ndarray, recall: float = RECALL, seed: int = 5) -> np.ndarray:
    """Masks of the bits of each table's key.

    ``flips`` has the bits that differ in pairs at the threshold, one kind of pairs per row. For
    each length of keys, tables are added until ``recall`` of the pairs of every kind
    meet in one. Longer keys need more tables, shorter ones more comparisons; the cheapest length is taken.
    Without any bits all vectors are compared.
    """
    best, least = np.zeros(1, np.uint64), COPY_COST + rows
    for width in range(1, bits + 1):
        rng, order, masks = np.random.default_rng(seed), [], []
        met, cost = np.zeros(flips.shape, bool), COPY_COST + rows / 2 ** width
        while met.mean(axis=1).min() < recall and (len(masks) + 1) * cost < least:
            if len(order) < width:
                order = list(rng.permutation(bits))  # tables share no bits as long as there are others
            picked, order = np.array(order[:width], np.uint64), order[width:]
            masks.append(np.bitwise_or.reduce(np.uint64(1) << picked))
            met |= (flips & masks[-1]) == 0
        if met.mean(axis=1).min() >= recall:
            best, least = np.array(masks, np.uint64), len(masks) * cost
    return best


class Tables(NamedTuple):
    """How vectors of one length meet: their codes, the masks of the tables' keys, and how many bits may differ."""

    coder: Codes
    masks: np.ndarray
    radius: int


def learn_tables(x: np.ndarray, rows: int, threshold: float) -> Tables:
    """Tables for ``rows`` unit vectors, of which ``x`` is a sample."""
    coder = Codes(*learn_rotation(x))
    flips = threshold_flips(x, coder, threshold)
    return Tables(coder, choose_tables(rows, coder.axes.shape[1], flips), int(np.bitwise_count(flips).max()))


def _unit(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # else squares may overflow or vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _links(group: pa.Table, learnt: dict[int, Tables], threshold: float) -> pa.RecordBatch:
    """For each vector of a block or pair of blocks: vectors linked that no earlier table showed, and one to join it to."""
    nodes, copies, block = (group.column(c).to_numpy() for c in ("node", "copies", "block"))
    codes = group.column("code").to_numpy().view(np.uint64)
    table, low, high = (group.column(c)[0].as_py() for c in ("table", "low", "high"))
    x = _unit(group.column("embedding"), len(nodes))
    _, masks, radius = learnt[x.shape[1]]
    differ = codes[:, None] ^ codes[None, :]
    near = np.bitwise_count(differ) <= radius
    for mask in masks[:table]:
        near &= (differ & mask) != 0
    np.fill_diagonal(near, False)
    if low != high:
        near &= block[:, None] != block[None, :]
    if near.any():
        near &= x @ x.T >= threshold
    root = nodes.copy()
    while near.any():
        least = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == root).all():
            break
        root = least
    linked = near.any(axis=1)
    return pa.RecordBatch.from_pydict({
        "a": nodes[linked], "b": root[linked], "links": (near @ copies)[linked].astype(np.int64)})


def near_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding).

    n_links counts the other vectors found with a cosine of at least ``threshold``.
    component_id is the smallest vec_id reachable over such links, and kept marks the
    rows that have it. Vectors are compared with those of their length. Null and zero vectors and
    those with null or non-finite components link with nothing. Equal vectors are compared once and
    count as often as they occur. Rows count by themselves: a vec_id may be null, or repeated. component_id is null only
    where no reachable row has an id.
    """
    fit = is_usable() & F.exists("embedding", lambda x: x != 0)
    key = F.when(fit, F.struct(F.xxhash64("embedding").alias("h"), F.xxhash64(F.lit(1), "embedding").alias("i")))
    keyed = vectors.select("vec_id", key.alias("key"), "embedding")
    distinct = written(keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")).withColumn(
        "node", F.monotonically_increasing_id()), "vectors")
    lengths = {r["length"]: r["count"] for r in distinct.groupBy(F.size("embedding").alias("length")).count().collect()}
    if not lengths:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                              F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    learnt = {}
    for length, rows in lengths.items():
        sample = distinct.where(F.size("embedding") == length).orderBy("key").limit(SAMPLE).select("embedding").toArrow()
        learnt[length] = learn_tables(_unit(sample.column(0), sample.num_rows), rows, threshold)

    def coded(batches):
        for batch in batches:
            codes = np.zeros(batch.num_rows, np.uint64)
            of_length = pc.list_value_length(batch.column("embedding")).to_numpy(zero_copy_only=False)
            for length in set(of_length.tolist()):
                at = np.flatnonzero(of_length == length)
                codes[at] = learnt[length].coder.codes(_unit(batch.column("embedding").take(pa.array(at)), len(at)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes.view(np.int64))], [*batch.schema.names, "code"])

    codes = written(distinct.select("node", "copies", "embedding", F.size("embedding").alias("length")).mapInArrow(
        coded, f"node long, copies long, embedding {distinct.schema['embedding'].dataType.simpleString()}, length int, code long"), "codes")
    buckets = F.array(F.lit(0).cast("long"))
    for length, tables in learnt.items():
        buckets = F.when(F.col("length") == length, F.array(
            *(F.col("code").bitwiseAND(F.lit(int(m))) for m in tables.masks.view(np.int64)))).otherwise(buckets)
    keys = F.posexplode(buckets).alias("table", "bucket")
    crowded = codes.select("length", keys).groupBy("length", "table", "bucket").count().where(F.col("count") > BLOCK).select(
        "length", "table", "bucket", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    placed = codes.select("*", keys).join(crowded, ["length", "table", "bucket"], "left").withColumn(
        "blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns({
        "low": F.least("block", "other"), "high": F.greatest("block", "other")})
    links = written(map_groups(
        paired.select("length", "table", "bucket", "low", "high", "block", "node", "copies", "code", "embedding"),
        ["length", "table", "bucket", "low", "high"], lambda g: _links(g, learnt, threshold), "a long, b long, links long"),
        "vector-links")
    components = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    placed = written(distinct.select("key", "node", "copies", "least_id").join(counts, "node", "left").join(
        components, "node", "left").select("key", "least_id", F.coalesce("component", "node").alias("component"), (
            F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "components")
    names = written(placed.groupBy("component").agg(F.min("least_id").alias("component_id")), "components")
    found = written(placed.join(names, "component").select("key", "n_links", "component_id"), "components")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return keyed.select("vec_id", "key").join(found, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))
