"""Shards of equal bytes by histogram sort.

Rows have a 62-bit sort key: 31 bits hashed from the text, then 31 from the
document id. Instead of sampling, splitters are found by counting: each round
sums the exact bytes between candidate key boundaries over all partitions, keeps the
boundary nearest to each splitter's target, and probes again inside those gaps
that miss the tolerance. Then the rows are exchanged once, by the counted splitters: those of the
shards and, as a shard may be more than a task can sort, rough ones in between.

Equal texts share the first 31 bits, so they stay in one shard unless that
would miss the tolerance; only then a splitter falls between copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, written

KEY_BITS = 62
PROBE_BITS = 12
_ROW_BITS = 33  # monotonically_increasing_id has the row's index in its partition in the low 33 bits


def sort_key(text: Column, doc_id: Column) -> Column:
    """The 62-bit key; a null text counts as empty."""
    high = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 33)
    return F.shiftleft(high, 31).bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 33))


def find_splitters(keyed: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The ``shards - 1`` keys at which the next shard begins, in ascending order.

    ``keyed`` has ``key`` and ``size``. The bytes below splitter i differ from i/shards
    of all bytes by at most ``tolerance`` of a shard, or by part of the rows of one key.
    Each round brings back at most shards * 2^12 sums.
    """
    gaps = {0: (KEY_BITS, 0)}  # start of a gap: bits of its width, bytes below it
    found: dict[int, int] = {}
    total = None
    while gaps:
        starts = sorted(gaps)
        bits = gaps[starts[0]][0]
        shift = max(0, bits - PROBE_BITS)
        within = F.lit(False)
        for s in starts:
            within = within | (F.shiftright("key", bits) == F.lit(s >> bits)) if bits < KEY_BITS else F.lit(True)
        probes = keyed.where(within).groupBy(F.shiftright("key", shift).alias("slot")).agg(F.sum("size").alias("size"))
        sums = sorted((int(r["slot"]), int(r["size"])) for r in probes.collect())
        if total is None:
            total = sum(size for _, size in sums)
        inner: dict[int, tuple[int, int]] = {}
        for s in starts:
            below = gaps[s][1]
            mine = [x for x in sums if x[0] >> (bits - shift) == s >> bits]
            for i in range(1, shards):
                want = total * i / shards
                if i in found or not below <= want:
                    continue
                at = below
                for slot, size in mine:
                    if want <= at + size:
                        start, end = slot << shift, (slot + 1) << shift
                        nearest = start if want - at <= at + size - want else end
                        if min(want - at, at + size - want) <= tolerance * total / shards or shift == 0:
                            found[i] = nearest
                        else:
                            inner[start] = (shift, at)
                        break
                    at += size
        if total == 0:
            return [0] * (shards - 1)
        gaps = inner
    return [found[i] for i in range(1, shards)]


def assign_shards(rows: DataFrame, shards: int = 8, tolerance: float = 0.002) -> DataFrame:
    """``rows`` with shard (from 0) and slot, the row's place in its shard's key order, gapless from 0.

    ``rows`` has ``key`` and ``size``; other columns are kept. Rows with the same key
    are placed in any order, once. An empty input gives no rows. One key's rows
    may be cut over several tasks, but not over several shards.
    """
    rows = written(rows, "sharding")
    splitters = find_splitters(rows, shards, tolerance)
    tasks = max(shards, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = sorted({*splitters, *find_splitters(rows, tasks, 0.5)})
    among = lambda starts: sum(((F.col("key") >= F.lit(s)).cast("int") for s in starts), F.lit(0))
    checkpoint_root(rows.sparkSession)
    ordered = rows.withColumn("shard", among(splitters)).repartitionById(len(ranges) + 1, among(ranges)).sortWithinPartitions(
        "key", *[c for c in ("doc_id",) if c in rows.columns]).checkpoint()
    placed = ordered.withColumn("_row", F.monotonically_increasing_id()).withColumns({
        "_part": F.shiftright("_row", _ROW_BITS), "_index": F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))})
    # One row for each partition and shard in it: a running count tells how many rows of the shard came before.
    counts = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_index").alias("_first"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("shard").alias("_shard"), F.col("_part").alias("_p"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    joined = placed.join(F.broadcast(starts), (F.col("shard") == F.col("_shard")) & (F.col("_part") == F.col("_p")))
    return joined.withColumn("slot", F.col("_index") + F.col("_shift")).drop(
        "_row", "_part", "_index", "_shard", "_p", "_shift")
