"""Choosing the landed file a run loads from the landing manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import records


def candidate_files(manifest: DataFrame, explicit_path: str | None = None) -> DataFrame:
    """Files a run may load, best first by ``_group`` then path and file_id, with their ``kind:path`` label.

    A listed explicit path comes first and is labelled json. Then non-empty
    files ending exactly in '.json', then those ending exactly in '.csv'; a
    path listed twice keeps its lower file_id through the file_id tie-break.
    """
    path = F.col("path")
    kind = F.when(path.endswith(".json"), F.lit("json")).when(path.endswith(".csv"), F.lit("csv"))
    defaults = (
        manifest.where(F.col("size_bytes") > 0)
        .select("file_id", "path", kind.alias("_kind"))
        .where(F.col("_kind").isNotNull())
        .select("file_id", "path", F.when(F.col("_kind") == "json", 1).otherwise(2).alias("_group"),
                F.concat(F.col("_kind"), F.lit(":"), path).alias("source_label"))
    )
    if explicit_path is None:
        return defaults
    explicit = manifest.where(path == F.lit(explicit_path)).select(
        "file_id", "path", F.lit(0).alias("_group"), F.concat(F.lit("json:"), path).alias("source_label"))
    return explicit.unionByName(defaults)


def landing_source_select(manifest: DataFrame, explicit_path: str | None = None) -> DataFrame:
    """Exactly one row (file_id, path, source_label): the file a run loads.

    Raises ``ValueError`` when no listed file qualifies, instead of returning
    no rows. The choice is a distributed top-1; only that one row is looked at
    on the driver.
    """
    ranked = candidate_files(manifest, explicit_path).orderBy(
        "_group", F.col("path").asc(), F.col("file_id").asc()).limit(1)
    chosen = ranked.select("file_id", "path", "source_label")
    if not chosen.take(1):
        raise ValueError("no landed file qualifies for loading")
    return chosen


def load_landed(spark: SparkSession, landing_root: str, manifest: DataFrame,
                explicit_path: str | None = None) -> tuple[DataFrame, str]:
    """Read the file :func:`landing_source_select` chooses; returns (records, 'kind:path' label).

    Paths in the manifest are relative to ``landing_root``. A '.csv' file is
    read as a CSV export, any other as JSON in whatever layout; every field comes back
    as raw text. Records without an ``ingest_seq`` get one from their place in the file.
    """
    (row,) = landing_source_select(manifest, explicit_path).take(1)
    full = f"{landing_root.rstrip('/')}/{row['path']}"
    scan = records.scan_csv_records if row["path"].lower().endswith(".csv") else records.scan_json_records
    return records.with_landing_order(scan(spark, full)), row["source_label"]
