"""Hazards that recalls name together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import functions as fx
from ..session import written


def hazard_combinations(recalls: DataFrame) -> DataFrame:
    """Every set of two or more hazards that some recall names together, with its recalls and lift.

    lift compares the recalls with the number expected if hazards were named independently. Recalls are
    first counted by all the hazards they name, so sets are only made for each such combination.
    """
    named = recalls.where(F.col("reason_for_recall").isNotNull()).select(fx.all_hazards("reason_for_recall").alias("named")).groupBy(
        "named").agg(F.count(F.lit(1)).alias("n"))
    none = F.array(F.array().cast("array<string>"))
    with_and_without = lambda sets, hazard: F.concat(sets, F.transform(sets, lambda s: F.array_append(s, hazard)))
    sets = written(named.select("n", F.explode(F.aggregate("named", none, with_and_without)).alias("set")).groupBy("set").agg(
        F.sum("n").alias("recalls")), "hazard-sets")
    # The empty set counts all recalls, and the sets of one count each hazard's: at most one more than there are rules.
    counts = {r["hazard"]: r["recalls"] for r in sets.where(F.size("set") < 2).select(
        F.array_join("set", "+").alias("hazard"), "recalls").collect()}
    total = counts.pop("", 0)
    expected = F.lit(float(total))
    for hazard, n in counts.items():
        expected = expected * F.when(F.array_contains("set", hazard), n / total).otherwise(1.0)
    return sets.where(F.size("set") > 1).select(
        F.array_join("set", "+").alias("hazards"), F.size("set").alias("n_hazards"), "recalls",
        (F.col("recalls") / expected).alias("lift"))
