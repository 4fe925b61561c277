"""Totals of recalls and state exposures at every level of detail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exposure_totals(recalls: DataFrame) -> DataFrame:
    """Exposures and recalls for every choice of keeping state, year and hazard; a column that isn't kept is null.

    A recall counts once in each total however many states it exposes. So each recall yields, beside a row for each
    of its states, one that stands for all of them together. These are summed once, and
    grouping sets over the few sums give all levels without counting distinct recalls. Recalls
    without a number, a year or any state are left out.
    """
    dated = recalls.where(F.col("recall_number").isNotNull() & F.col("initiated_year").isNotNull() & (F.size("states") > 0))
    together = F.lit(None).cast("string")
    rows = dated.select("initiated_year", "hazard_tag", "is_class_i", F.size("states").alias("n"), F.explode(
        F.array_append("states", together)).alias("state"))
    summed = rows.groupBy("state", "initiated_year", "hazard_tag").agg(
        F.sum(F.when(F.col("state").isNull(), F.col("n")).otherwise(1)).alias("exposures"),
        F.count(F.lit(1)).alias("recalls"), F.sum("is_class_i").alias("class_i_recalls"))
    year, hazard, state = F.col("initiated_year"), F.col("hazard_tag"), F.col("state")
    return summed.groupingSets([[state, year, hazard], [state, year], [state, hazard], [state]], state, year, hazard).agg(
        F.sum("exposures").alias("exposures"), F.sum("recalls").alias("recalls"), F.sum("class_i_recalls").alias("class_i_recalls"))
