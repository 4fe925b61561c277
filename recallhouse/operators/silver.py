"""Silver layer: one cleaned row per recall, the firm dimension and the state bridge.

Cleaning is a chain of narrow projections; the only wide steps are the dedupe
(keyed on recall_number) and the firm dimension (keyed on firm_key), both
reduced map-side before their shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import functions as fx
from .conform import conform_schema, drop_private_columns
from .dedupe import keep_first

ORDER_COL = "ingest_seq"

SILVER_RECALL_COLUMNS: tuple[str, ...] = (
    "recall_number", "event_id", "classification", "class_rank", "is_class_i", "status",
    "is_stale_ongoing", "firm_key", "recalling_firm_raw", "firm_state", "hazard_tag",
    "reason_for_recall", "product_description", "qty_cases", "is_nationwide", "initiated_on",
    "reported_on", "classified_on", "terminated_on", "days_to_report", "days_to_classify",
    "initiated_year", "initiated_month", "voluntary_mandated",
)


def parsed_dates(df: DataFrame) -> DataFrame:
    """Add the four gated dates, with initiation and report repaired, plus a ``swapped`` flag."""
    df = df.withColumns({
        "_init": fx.gated_date("recall_initiation_date"),
        "_report": fx.gated_date("report_date"),
        "classified_on": fx.gated_date("center_classification_date"),
        "terminated_on": fx.gated_date("termination_date"),
    })
    initiated_on, reported_on, swapped = fx.repaired_dates("_init", "_report")
    return df.withColumns({"initiated_on": initiated_on, "reported_on": reported_on, "swapped": swapped}).drop(
        "_init", "_report")


def derive_recall_columns(conformed: DataFrame) -> DataFrame:
    """Every per-record derived column of silver_recall, from conformed raw records.

    Two projections: dates first, then everything that depends on them, so each
    regular expression runs once per row.
    """
    df = parsed_dates(conformed)
    return df.withColumns({
        "firm_key": fx.firm_key("recalling_firm_raw"),
        "days_to_report": fx.days_between("initiated_on", "reported_on"),
        "days_to_classify": fx.days_between("reported_on", "classified_on"),
        "hazard_tag": fx.hazard_tag("reason_for_recall"),
        "class_rank": fx.class_rank("classification"),
        "is_class_i": fx.is_class_i("classification"),
        "is_nationwide": fx.is_nationwide("distribution_pattern"),
        "is_stale_ongoing": fx.is_stale_ongoing("status", "terminated_on"),
        "initiated_year": F.year("initiated_on"),
        "initiated_month": F.month("initiated_on"),
        "qty_cases": fx.quantity("product_quantity"),
    })


def clean_recalls(raw: DataFrame, order: str = ORDER_COL, also: Sequence[str] = (),
                  first: Callable[[DataFrame, str, str], DataFrame] = keep_first) -> DataFrame:
    """Deduped, cleaned recalls: the first landed record per recall_number, with all derived columns.

    ``also`` names further raw columns to keep; ``first`` is how the first records are found.

    The dedupe runs before the derivations so the regular expressions run only
    on surviving rows; every derived value depends on its own row alone, so the
    order does not change results.
    """
    conformed = conform_schema(drop_private_columns(raw))
    keep = [order, *also, *[c for c in conformed.columns if c in _BASE_INPUTS]]
    derived = derive_recall_columns(first(conformed.select(*keep), "recall_number", order))
    return derived.withColumn("states", fx.exposed_states("distribution_pattern"))


_BASE_INPUTS = frozenset((
    "recall_number", "event_id", "classification", "status", "recalling_firm_raw", "firm_state",
    "product_description", "product_quantity", "reason_for_recall", "distribution_pattern",
    "voluntary_mandated", "recall_initiation_date", "report_date", "center_classification_date",
    "termination_date",
))


def silver_recall(base: DataFrame) -> DataFrame:
    """Project the stored silver_recall columns from the cleaned frame."""
    return base.select(*SILVER_RECALL_COLUMNS)


def stored_recalls(base: DataFrame) -> DataFrame:
    """The silver_recall columns, and with them the landing order and the exposed states that the other tables are built from."""
    return base.select(*SILVER_RECALL_COLUMNS, ORDER_COL, "states")


def silver_firm(base: DataFrame, order: str = ORDER_COL) -> DataFrame:
    """Firm dimension: one row per firm_key.

    example_name is the raw name of the firm's earliest-landed recall that has
    one; n_name_variants counts distinct non-null raw names; firm_state is the
    most frequent non-null state, the lowest code on ties. Each part is first
    reduced to (firm, name) or (firm, state) pairs with partial aggregation, so
    a firm holding a large share of all rows ships only its distinct values.
    """
    keys = base.select("firm_key").distinct()
    names = (
        base.where(F.col("recalling_firm_raw").isNotNull())
        .groupBy("firm_key", "recalling_firm_raw").agg(F.min(order).alias("_seq"))
        .groupBy("firm_key").agg(
            F.min_by("recalling_firm_raw", "_seq").alias("example_name"),
            F.count(F.lit(1)).alias("n_name_variants"),
        )
    )
    states = (
        base.where(F.col("firm_state").isNotNull())
        .groupBy("firm_key", "firm_state").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("firm_key").agg(F.min(F.struct((-F.col("_n")).alias("neg_n"), F.col("firm_state"))).alias("_m"))
        .select("firm_key", F.col("_m.firm_state").alias("firm_state"))
    )
    return (
        keys.join(names, "firm_key", "left").join(states, "firm_key", "left")
        .select("firm_key", "example_name",
                F.coalesce("n_name_variants", F.lit(0)).cast("long").alias("n_name_variants"), "firm_state")
    )


def silver_exposure(base: DataFrame, *attributes: str) -> DataFrame:
    """Recall-to-state bridge: a row per exposed state, or one null-state 'unparsed' row.

    Basis is 'nationwide' for nationwide recalls and 'listed' otherwise. The
    recall's ``attributes`` follow.
    """
    exploded = base.select("recall_number", F.explode_outer("states").alias("state"),
                           *dict.fromkeys(("is_nationwide", *attributes)))
    basis = (
        F.when(F.col("state").isNull(), "unparsed")
        .when(F.col("is_nationwide") == 1, "nationwide")
        .otherwise("listed")
    )
    return exploded.select("recall_number", "state", basis.alias("exposure_basis"), *attributes)
