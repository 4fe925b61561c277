"""Bursts of a firm's recalls: runs without a long quiet time in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUIET_DAYS = 90


def firm_recall_bursts(recalls: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """One row per burst: a recall belongs to the firm's running burst if it begins at most ``quiet_days`` after the one before.

    Recalls are first counted per firm and day, so a firm with very many is a row per day. quiet_days in
    the result is the time since the firm's previous burst. Recalls without an initiation date are left out.
    """
    days = recalls.where(F.col("initiated_on").isNotNull()).groupBy("firm_key", "initiated_on").agg(
        F.count(F.lit(1)).alias("recalls"), F.sum("is_class_i").alias("class_i"), F.collect_set("hazard_tag").alias("hazards"))
    in_time = Window.partitionBy("firm_key").orderBy("initiated_on")
    pause = F.datediff("initiated_on", F.lag("initiated_on").over(in_time))
    opens = F.coalesce(pause > quiet_days, F.lit(True)).cast("int")
    bursts = days.withColumn("opens", opens).withColumn("burst_no", F.sum("opens").over(in_time).cast("int")).groupBy(
        "firm_key", "burst_no").agg(
        F.min("initiated_on").alias("first_on"), F.max("initiated_on").alias("last_on"), F.sum("recalls").alias("recalls"),
        F.sum("class_i").alias("class_i"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hazards")))).cast("long").alias("hazards"))
    before = F.lag("last_on").over(Window.partitionBy("firm_key").orderBy("burst_no"))
    return bursts.withColumn("quiet_days", F.datediff("first_on", before))
