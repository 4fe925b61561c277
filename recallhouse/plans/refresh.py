"""The full refresh: load landed records, rebuild the warehouse, check, export, summarise."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import quality
from ..sources import records
from .warehouse import Warehouse


def run_refresh(warehouse: Warehouse, raw: DataFrame, population: DataFrame, reports_folder: str) -> DataFrame:
    """Rebuild every table from all raw records, evaluate the gates, export the
    five reports and return the run summary as one row: bronze_rows,
    quality_passed and the columns of the headline.

    Silver is built from the raw records, not from bronze. Gates are advisory:
    a failed gate still completes the run. Reports go to a folder named after the
    warehouse version, so a run that was stopped can simply be started again.
    Fails with ``ValueError`` when there are no raw records.
    """
    if not raw.take(1):
        raise ValueError("no raw records to load")
    warehouse.rebuild(raw, population)
    version = warehouse.current_version()
    kept = f"{warehouse.root.rstrip('/')}/{version}-quality"
    warehouse.snapshot().write.mode("errorifexists").parquet(f"{kept}_snapshot")
    snapshot = raw.sparkSession.read.parquet(f"{kept}_snapshot")
    quality.quality_gates(snapshot).write.mode("errorifexists").parquet(f"{kept}_gates")
    warehouse.export_reports(f"{reports_folder.rstrip('/')}/{version}").collect()
    parts = (warehouse.load_counts(),
             quality.quality_verdict(snapshot).select(F.col("all_passed").alias("quality_passed")),
             warehouse.headline(snapshot).drop("silver_recalls"))
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])


def refresh_from_files(warehouse: Warehouse, landed_folder: str, population: DataFrame, reports_folder: str) -> DataFrame:
    """:func:`run_refresh` over every record of all files in ``landed_folder``, which are read once."""
    return run_refresh(warehouse, records.load_landed_files(warehouse.spark, landed_folder), population, reports_folder)
