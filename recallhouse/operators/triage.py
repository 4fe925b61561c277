"""What the warehouse knew when a record was fetched from the API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as fx
from .silver import ORDER_COL


def known_at(asked: DataFrame, landed: DataFrame, key: str, at: str, **state: Column) -> DataFrame:
    """For each distinct ``key`` and time ``at`` of ``asked``: aggregates over the rows of ``landed`` up to that time, included.

    Both sides are stacked and each key is read once in order of time, so no row is
    paired with another. ``landed`` is best reduced to few rows per key and time before.
    """
    rows = asked.select(key, at).distinct().withColumn("_asked", F.lit(True)).unionByName(landed, allowMissingColumns=True)
    until = Window.partitionBy(key).orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(key, at, "_asked", *[c.over(until).alias(name) for name, c in state.items()]).where("_asked").drop("_asked")


def fetched_recall_triage(fetched: DataFrame, raw: DataFrame) -> DataFrame:
    """Whether each fetched record is new, changed or the same, and what was known of its firm when it was fetched.

    ``fetched`` has the records of API pages with their fetched_at. Only rows of ``raw`` landed by then
    count. The latest one, by ingest_seq, of the same recall number decides. Empty
    texts count as null. UNKNOWN stands for no firm.
    """
    text = lambda name: F.when(F.col(name) != "", F.col(name))
    asked = fetched.select("page_id", "position", "recall_number", text("status").alias("status"),
                           text("classification").alias("classification"), fx.firm_key("recalling_firm").alias("firm_key"), "fetched_at")
    landed = raw.select("recall_number", fx.firm_key("recalling_firm").alias("firm_key"), F.col("landed_at").alias("fetched_at"),
                        F.struct(ORDER_COL, text("status").alias("status"), text("classification").alias("classification")).alias("row"))

    numbered = landed.where(F.col("recall_number").isNotNull())
    of_recalls = numbered.join(asked.select("recall_number").distinct(), "recall_number", "left_semi").groupBy(
        "recall_number", "fetched_at").agg(F.max("row").alias("row"))
    recalls = known_at(asked.where(F.col("recall_number").isNotNull()), of_recalls, "recall_number", "fetched_at",
                       known=F.max("row"))

    of_firms = landed.where("firm_key != 'UNKNOWN'").join(asked.select("firm_key").distinct(), "firm_key", "left_semi")
    first_landed = of_firms.where(F.col("recall_number").isNotNull()).groupBy("firm_key", "recall_number").agg(
        F.min("fetched_at").alias("fetched_at"))
    moments = of_firms.select("firm_key", "fetched_at", F.lit(0).alias("n")).unionByName(
        first_landed.select("firm_key", "fetched_at", F.lit(1).alias("n"))).groupBy("firm_key", "fetched_at").agg(
        F.sum("n").alias("n"), F.first("fetched_at").alias("landed_at"))
    firms = known_at(asked.where("firm_key != 'UNKNOWN'"), moments, "firm_key", "fetched_at",
                     firm_recalls=F.sum("n"), firm_last_landed_at=F.max("landed_at"))

    own = first_landed.withColumnRenamed("fetched_at", "own_landed_at")
    joined = asked.join(recalls, ["recall_number", "fetched_at"], "left").join(firms, ["firm_key", "fetched_at"], "left").join(
        own, ["firm_key", "recall_number"], "left")
    same = F.col("status").eqNullSafe(F.col("known.status")) & F.col("classification").eqNullSafe(F.col("known.classification"))
    own_known = F.coalesce(F.col("own_landed_at") <= F.col("fetched_at"), F.lit(False)).cast("int")
    return joined.select(
        "page_id", "position", "recall_number",
        F.when(F.col("known").isNull(), "new").when(same, "same").otherwise("changed").alias("verdict"),
        F.col("known.status").alias("known_status"), F.col("known.classification").alias("known_classification"), "firm_key",
        (F.coalesce("firm_recalls", F.lit(0)) - own_known).alias("firm_recalls"), "firm_last_landed_at")
