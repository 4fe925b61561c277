"""Reading the warehouse's input tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``; no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def enforcement_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw landed enforcement records, one row per landed record."""
    return read_table(spark, folder, "enforcement_raw")


def state_population(spark: SparkSession, folder: str) -> DataFrame:
    """State dimension source: state, state_name, pop_k."""
    return read_table(spark, folder, "state_population")


def api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw enforcement API responses, one row per fetch."""
    return read_table(spark, folder, "api_pages")


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of files landed in the raw zone."""
    return read_table(spark, folder, "landing_files")
