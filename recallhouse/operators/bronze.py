"""Bronze layer: every raw record kept as its recall number and a JSON payload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules

BRONZE_SCHEMA = "ingest_seq long, recall_number string, payload_json string"

def bronze_enforcement(raw: DataFrame, fields: tuple[str, ...] = rules.PUBLIC_FIELDS) -> DataFrame:
    """One row per raw record, duplicates included: ingest_seq, recall_number and
    payload_json, a JSON object of exactly the public fields with nulls written as JSON null.

    A public field absent from the input is written as null; private and
    landing columns are never part of the payload.
    """
    present = set(raw.columns)
    members = [(F.col(c) if c in present else F.lit(None)).cast("string").alias(c) for c in fields]
    recall = F.col("recall_number") if "recall_number" in present else F.lit(None).cast("string")
    return raw.select(
        "ingest_seq",
        recall.alias("recall_number"),
        F.to_json(F.struct(*members), {"ignoreNullFields": "false"}).alias("payload_json"),
    )
