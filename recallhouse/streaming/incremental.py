"""Incremental load of newly landed records into the cleaned recall table.

Every batch is cleaned and appended; which record of a recall is first is
decided when the table is read. So batches may come in any order, and one that
was stopped part-way, or arrives again, changes nothing when appended once more.
Compaction leaves one row per recall, so that reads don't go through all history.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import keep_first
from ..operators.silver import ORDER_COL, SILVER_RECALL_COLUMNS, clean_recalls
from ..sources.records import RECORD_SCHEMA
from ..sources.tables import read_if_written

_FILES = "file_id long, merged_at timestamp"
_COMPACTIONS = "version int, path string"


def _last_compaction(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    last = read_if_written(spark, f"{folder}/compactions", _COMPACTIONS).agg(F.max(F.struct("version", "path")).alias("c")).first()["c"]
    return (last["version"], last["path"]) if last else (0, None)


def append_landed(records: DataFrame, folder: str, columns: Sequence[str] = SILVER_RECALL_COLUMNS) -> None:
    """Append the cleaned ``columns`` of a batch of raw records to the table in ``folder``."""
    version, _ = _last_compaction(records.sparkSession, folder)
    clean_recalls(records).select(ORDER_COL, *columns).write.mode("append").parquet(f"{folder}/appended/after={version}")


def merged_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_id and merged_at of every landed file that :func:`merge_files` has taken in."""
    return read_if_written(spark, f"{folder}/files", _FILES)


def merge_files(records: DataFrame, folder: str) -> None:
    """Append the ``records`` of whole landed files (with file_id) and record these files; files merged before are skipped.

    Files are recorded last. If a load stops before that, the next one appends their records again, which changes nothing.
    """
    new = records.join(F.broadcast(merged_files(records.sparkSession, folder).select("file_id")), "file_id", "left_anti")
    append_landed(new, folder)
    new.select("file_id").distinct().withColumn("merged_at", F.current_timestamp()).write.mode("append").parquet(f"{folder}/files")


def _rows(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """The last compaction's rows, and those appended since."""
    schema = clean_recalls(spark.createDataFrame([], RECORD_SCHEMA)).select(ORDER_COL, *columns).schema
    version, path = _last_compaction(spark, folder)
    appended = read_if_written(spark, f"{folder}/appended/after={version}", schema)
    return appended.unionByName(spark.read.schema(schema).parquet(path)) if path else appended


def current_recalls(spark: SparkSession, folder: str, columns: Sequence[str] = SILVER_RECALL_COLUMNS) -> DataFrame:
    """One row per recall number over all appended batches: the record that landed first. No rows before the first batch."""
    return keep_first(_rows(spark, folder, columns), "recall_number", ORDER_COL).drop(ORDER_COL)


def compact(spark: SparkSession, folder: str, columns: Sequence[str] = SILVER_RECALL_COLUMNS) -> None:
    """Reduce the table to one row per recall, unless nothing was appended since the last time. Nothing may be appended meanwhile.

    The reduced rows count once their place is recorded, so a compaction that stops part-way changes nothing.
    """
    version, _ = _last_compaction(spark, folder)
    if not read_if_written(spark, f"{folder}/appended/after={version}", f"{ORDER_COL} long").take(1):
        return
    path = f"{folder}/compacted/{uuid.uuid4().hex}"
    keep_first(_rows(spark, folder, columns), "recall_number", ORDER_COL).write.parquet(path)
    spark.createDataFrame([(version + 1, path)], _COMPACTIONS).coalesce(1).write.mode("append").parquet(f"{folder}/compactions")
