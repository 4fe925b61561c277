"""The history of each recall's status and classification over all its landed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .silver import ORDER_COL

#: Landing positions per block. Rows are compared within blocks first, so a recall that holds much of all records is split.
BLOCK = 1_000_000
_STATE = ("classification", "status")


def _changed(window) -> F.Column:
    """Whether a row is the first of its window or has another state than the row before."""
    same = F.lit(True)
    for c in _STATE:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(window))
    return (F.row_number().over(window) == 1) | ~same


def recall_version_history(raw: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per version: a run of a recall's records, in landing order, with equal classification and status.

    Empty values count as null, and records without a recall number are left out.
    valid_from is the landing time of a version's first record, and valid_to that of
    the next version. Runs are found within blocks of the landing order, and
    only these runs are put together per recall.
    """
    rows = raw.where(F.col("recall_number").isNotNull()).select(
        "recall_number", ORDER_COL, "landed_at", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in _STATE],
        F.floor(F.col(ORDER_COL) / block).alias("_block"))
    in_block = Window.partitionBy("recall_number", "_block").orderBy(ORDER_COL, "landed_at", *_STATE)
    runs = rows.withColumn("_new", _changed(in_block).cast("int")).withColumn(
        "_run", F.sum("_new").over(in_block.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "recall_number", "_block", "_run", *_STATE).agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.struct(ORDER_COL, "landed_at")).alias("_first"))

    in_recall = Window.partitionBy("recall_number").orderBy("_block", "_run")
    versions = runs.withColumn("_new", _changed(in_recall).cast("int")).withColumn(
        "version_no", F.sum("_new").over(in_recall.rowsBetween(Window.unboundedPreceding, 0)).cast("int")).groupBy(
        "recall_number", "version_no", *_STATE).agg(
        F.sum("records").alias("records"), F.min("_first")["landed_at"].alias("valid_from"))
    following = Window.partitionBy("recall_number").orderBy("version_no")
    return versions.select(
        "recall_number", "version_no", *_STATE, "records", "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"),
        F.lead("version_no").over(following).isNull().alias("is_current"))
