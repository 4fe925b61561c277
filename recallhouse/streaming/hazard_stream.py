"""Hazard-month counts kept current over the stream of landed records.

Each micro-batch appends the few cleaned columns that the counts need. The
counts are made from each recall's first record when they are read, so a record that
lands late corrects them, and a batch that runs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.marts import gold_hazard_month
from .bronze_stream import landed_record_stream
from .incremental import append_landed, current_recalls

COUNTED = ("recall_number", "hazard_tag", "initiated_year", "initiated_month", "is_class_i", "days_to_classify")


def run_hazard_month_stream(spark: SparkSession, landing_folder: str, recalls_folder: str, checkpoint_folder: str,
                            max_files_per_trigger: int | None = None) -> None:
    """Append the recalls of every file landed so far to the table in ``recalls_folder``, then stop."""
    stream = landed_record_stream(spark, landing_folder, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(lambda df, _: append_landed(df, recalls_folder, COUNTED))
             .option("checkpointLocation", checkpoint_folder).trigger(availableNow=True).start())
    query.awaitTermination()


def hazard_month(spark: SparkSession, recalls_folder: str) -> DataFrame:
    """The hazard-month mart over everything appended so far.

    ``incremental.compact`` with the columns ``COUNTED`` shortens the table from time to time.
    """
    return gold_hazard_month(current_recalls(spark, recalls_folder, COUNTED))
