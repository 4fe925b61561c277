"""Agreement of derived fields with the private truth labels of replayed synthetic records.

All three are plain grouped counts over labelled raw rows (before dedupe); the
labels themselves are never stored in the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import functions as fx


def firm_key_label_agreement(raw: DataFrame) -> DataFrame:
    """Per canonical firm: rows, distinct raw names, distinct firm keys, and how many
    of those keys also occur for another canonical firm.

    Built from distinct (canonical, key) pairs, which are small and shuffled by
    key, so a canonical firm holding many rows never lands in one task whole.
    """
    labelled = raw.where(F.col("_canonical_firm").isNotNull()).select(
        F.col("_canonical_firm").alias("canonical_firm"), "recalling_firm",
        fx.firm_key("recalling_firm").alias("firm_key"))
    per_firm = labelled.groupBy("canonical_firm").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("recalling_firm").alias("raw_names"))
    pairs = labelled.select("canonical_firm", "firm_key").distinct()
    owners = pairs.groupBy("firm_key").agg(F.count(F.lit(1)).alias("_owners"))
    keys = (pairs.join(owners, "firm_key")
            .groupBy("canonical_firm")
            .agg(F.count(F.lit(1)).alias("firm_keys"), F.count_if(F.col("_owners") > 1).alias("shared_keys")))
    return per_firm.join(keys, "canonical_firm").select(
        "canonical_firm", "rows", "raw_names", "firm_keys", "shared_keys")


def nationwide_label_agreement(raw: DataFrame) -> DataFrame:
    """Rows per (label, derived nationwide flag) pair over labelled raw rows."""
    return (raw.where(F.col("_nationwide").isNotNull())
            .groupBy(F.col("_nationwide").alias("label"),
                     fx.is_nationwide("distribution_pattern").alias("is_nationwide"))
            .agg(F.count(F.lit(1)).alias("rows")))


def hazard_family_agreement(raw: DataFrame) -> DataFrame:
    """Rows per (hazard family label, derived hazard tag) pair over labelled raw rows."""
    return (raw.where(F.col("_hazard_family").isNotNull())
            .groupBy(F.col("_hazard_family").alias("hazard_family"),
                     fx.hazard_tag("reason_for_recall").alias("hazard_tag"))
            .agg(F.count(F.lit(1)).alias("rows")))
