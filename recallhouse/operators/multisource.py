"""One cleaned recall set from landed file records and API page records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import functions as fx
from .dedupe import keep_first
from .silver import parsed_dates

_FIELDS = ("recall_number", "recalling_firm", "reason_for_recall", "classification", "recall_initiation_date",
           "report_date", "center_classification_date", "termination_date")


def multi_source_recalls(file_records: DataFrame, api_records: DataFrame) -> DataFrame:
    """First occurrence per recall_number over file records (in ingest_seq order)
    followed by API records (in page_id, position order); null recall numbers form one group.

    The combined order is a struct (source rank, sequence, position), so one
    dedupe window decides across both sources.
    """
    files = file_records.select(
        *_FIELDS, F.lit("file").alias("source"),
        F.struct(F.lit(0).alias("s"), F.col("ingest_seq").cast("long").alias("a"),
                 F.lit(0).cast("long").alias("b")).alias("_order"))
    api = api_records.select(
        *_FIELDS, F.lit("api").alias("source"),
        F.struct(F.lit(1).alias("s"), F.col("page_id").cast("long").alias("a"),
                 F.col("position").cast("long").alias("b")).alias("_order"))
    first = keep_first(files.unionByName(api), "recall_number", "_order")
    dated = parsed_dates(first)
    return dated.select(
        "recall_number", "source", fx.firm_key("recalling_firm").alias("firm_key"), "initiated_on",
        fx.hazard_tag("reason_for_recall").alias("hazard_tag"), fx.is_class_i("classification").alias("is_class_i"))
