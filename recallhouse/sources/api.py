"""Raw enforcement API responses: validation and flattening of returned records.

Each fetch is one row holding the whole response text. Parsing is done by
Spark's JSON functions inside the task that reads the page; pages never pass
through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from .. import rules
from ..functions.text import STRICT_JSON, is_json
from ..operators.conform import flatten_columns

_ENVELOPE = StructType([StructField("results", ArrayType(StringType()))])

# One returned record: the public fields, the extra API members, and the nested
# openfda object. Scalars are read as text exactly as given.
API_RECORD_SCHEMA = StructType(
    [StructField(c, StringType()) for c in rules.PUBLIC_FIELDS]
    + [StructField(c, StringType()) for c in rules.API_EXTRA_FIELDS]
    + [StructField("openfda", StructType([StructField("fei_number", StringType())]))]
)

API_RECORD_COLUMNS: tuple[str, ...] = ("page_id", "position", *rules.PUBLIC_FIELDS, *rules.API_EXTRA_FIELDS)


def parsed_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with their returned results in place of the body, each as JSON text, and the problem of those that have none.

    problem is http_error, invalid_json or no_results, the first that applies, or null. A body counts as
    JSON only if all of it is. Write the result if both the records and the problems are wanted, so that bodies are parsed once.
    """
    body = F.col("body")
    results = F.from_json(body, _ENVELOPE, STRICT_JSON)["results"]
    usable = F.col("http_status").eqNullSafe(200)
    read = pages.withColumn("results", F.when(usable & is_json(body), F.struct(results.alias("found"))))
    return read.withColumn("problem", F.when(~usable, "http_error").when(F.col("results").isNull(), "invalid_json").when(
        F.col("results.found").isNull(), "no_results")).withColumn("results", F.col("results.found")).drop("body")


def api_page_validation(parsed: DataFrame) -> DataFrame:
    """The quarantine list: one row per page of :func:`parsed_pages` that yields no records, with its problem."""
    return parsed.where(F.col("problem").isNotNull()).select("page_id", "request_skip", "http_status", "problem")


def scan_api_pages(parsed: DataFrame, record_schema: StructType = API_RECORD_SCHEMA) -> DataFrame:
    """One flat row per record of every usable page of :func:`parsed_pages`, keyed by page_id and 0-based position.

    Pages fetched twice give their records twice. Nested objects are flattened
    to their leaf names (openfda.fei_number becomes fei_number); a top-level
    member wins a name clash.
    """
    records = parsed.where(F.col("problem").isNull()).select("page_id", F.posexplode("results").alias("position", "record"))
    parsed = records.select("page_id", F.col("position").cast("int").alias("position"),
                            F.from_json("record", record_schema).alias("r")).select("page_id", "position", "r.*")
    # A record carries fei_number at the top or inside openfda; the top-level
    # member wins when present.
    parsed = parsed.withColumn("fei_number", F.coalesce(F.col("fei_number"), F.col("openfda.fei_number")))
    flat = flatten_columns(parsed)
    present = set(flat.columns)
    return flat.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c)
                         for c in API_RECORD_COLUMNS])
