"""Distributed 1-based positions in a total order, without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(df: DataFrame, order: list[Column], name: str = "pos", checkpoint: bool = True) -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order`` (which must be total).

    A global sort range-partitions the rows, so partition i holds only rows
    before those of partition i+1. Each row's index inside its partition comes
    from ``monotonically_increasing_id``; a per-partition row count (one row per
    partition, so its size is bounded by the partition count) gives each
    partition's offset. Nothing funnels through one task. With ``checkpoint``
    the sorted rows are written to the session's checkpoint folder first, so
    both uses see the same partitions even if an executor is lost.
    """
    ordered = df.orderBy(*order)
    if checkpoint:
        checkpoint_root(df.sparkSession)
        ordered = ordered.checkpoint(eager=True)
    tagged = ordered.withColumn("_rid", F.monotonically_increasing_id()).withColumns({
        "_part": F.shiftright("_rid", _ROW_BITS),
        "_idx": F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)),
    })
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    placed = tagged.join(F.broadcast(offsets), "_part")
    return placed.withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("int")).drop(
        "_rid", "_part", "_idx", "_offset")
