"""Changes of the firm watchlist from year to year, as it stood with what had landed at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .conform import conform_schema, drop_private_columns
from .marts import firm_flag
from .silver import ORDER_COL, derive_recall_columns


def _kept_records(raw: DataFrame) -> DataFrame:
    """The record that the cleaned table keeps of each recall number at the end of each year, with the years it is kept from and until.

    An earlier record that lands late takes over from the end of its year on.
    """
    of_year = Window.partitionBy("recall_number", "cutoff_year").orderBy(ORDER_COL)
    first = raw.withColumn("cutoff_year", F.year("landed_at")).withColumn("place", F.row_number().over(of_year)).where("place = 1")
    years = Window.partitionBy("recall_number").orderBy("cutoff_year")
    before = F.min(ORDER_COL).over(years.rowsBetween(Window.unboundedPreceding, -1))
    taken = first.withColumn("before", before).where(F.col("before").isNull() | (F.col(ORDER_COL) < F.col("before")))
    return taken.withColumn("until_year", F.lead("cutoff_year").over(years)).drop("place", "before")


def watchlist_changes(raw: DataFrame) -> DataFrame:
    """One row per year's end and firm whose watchlist flag differs from the year's end before; null stands for not on the list.

    A recall adds to its firm's year from the first year's end that knows its record, and is taken away once another record
    replaces it. These signed counts are summed per firm, year and year's end, and each
    firm's list entry is worked out again only for the ends at which something changed.
    """
    kept = derive_recall_columns(conform_schema(drop_private_columns(_kept_records(raw)))).where(F.col("initiated_year").isNotNull())
    signed = kept.select("firm_key", "initiated_year", F.inline(F.array(
        F.struct("cutoff_year", F.lit(1).alias("recalls"), F.col("is_class_i").alias("class_i")),
        F.struct(F.col("until_year").alias("cutoff_year"), F.lit(-1).alias("recalls"), (-F.col("is_class_i")).alias("class_i"))))).where(
        F.col("cutoff_year").isNotNull()).groupBy("firm_key", "initiated_year", "cutoff_year").agg(
        F.sum("recalls").alias("recalls"), F.sum("class_i").alias("class_i"))
    all_ends = F.collect_set("cutoff_year").over(Window.partitionBy("firm_key"))
    known = signed.withColumn("ends", all_ends).withColumn("cutoff_year", F.explode(F.filter("ends", lambda y: y >= F.col("cutoff_year")))).groupBy(
        "firm_key", "cutoff_year", "initiated_year").agg(F.sum("recalls").alias("recalls"), F.sum("class_i").alias("class_i"))

    entry = Window.partitionBy("firm_key", "cutoff_year")
    active = F.col("recalls") > 0
    # Years whose recalls were all taken away come first, so that they lie in no window of active years.
    in_time = entry.orderBy(active, "initiated_year")
    rolling = known.withColumn("recalls_rolling_3yr", F.sum("recalls").over(in_time.rowsBetween(-2, 0)))
    latest = rolling.withColumn("place", F.row_number().over(entry.orderBy(F.desc(active), F.desc("initiated_year")))).where("place = 1")
    listed = latest.select("firm_key", "cutoff_year", *[F.when(active, c).alias(name) for name, c in (
        ("firm_flag", firm_flag()), ("initiated_year", F.col("initiated_year")), ("recalls_rolling_3yr", F.col("recalls_rolling_3yr")))])
    previous = F.lag("firm_flag").over(Window.partitionBy("firm_key").orderBy("cutoff_year"))
    return listed.withColumn("previous_flag", previous).where(~F.col("firm_flag").eqNullSafe(F.col("previous_flag"))).select(
        "cutoff_year", "firm_key", "previous_flag", "firm_flag", "initiated_year", "recalls_rolling_3yr")
