"""Keeping the first landed version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..llm.marks import with_mark
from ..session import written


def keep_first(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key`` value (nulls form one group): the row with the lowest ``order``.

    Expressed as ``row_number() = 1``, which Spark plans as a partial
    ``WindowGroupLimit`` before the shuffle and a final one after it: every map
    task keeps only its first row per key, so a hot key never ships its copies
    across the network or piles up in one task. ``order`` must be unique for
    the choice to be deterministic.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc())
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def keep_first_of_repeated(df: DataFrame, key: str, order: str) -> DataFrame:
    """The same rows as :func:`keep_first`, where most keys have a single row and rows are long.

    The keys are counted first, by themselves. Then only rows whose key is repeated are dealt out, and few others.
    ``df`` is read twice more, so it should be a stored table.
    """
    repeated = written(df.groupBy(key).count().where("count > 1").select(F.col(key).alias("row")), "repeated-keys")
    marked = with_mark(df.select(F.col(key).alias("row"), F.struct(*df.columns).alias("record")), repeated)
    return marked.where("NOT marked").select("record.*").unionByName(
        keep_first(marked.where("marked").select("record.*"), key, order))


def dedupe_summary(raw: DataFrame, key: str = "recall_number", order: str = "ingest_seq") -> DataFrame:
    """Per key value: the surviving row's order value (kept_seq) and the number of copies.

    A plain aggregation with map-side partial aggregation, so duplicates of a
    hot key are combined before the shuffle.
    """
    return raw.groupBy(key).agg(F.min(order).alias("kept_seq"), F.count(F.lit(1)).alias("copies"))
