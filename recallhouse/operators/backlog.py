"""Monthly views that correct for time: recalls still open, and recalls yet to land."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import rules
from .conform import conform_schema, drop_private_columns
from .dedupe import keep_first
from .silver import ORDER_COL, derive_recall_columns


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _last_landed(raw: DataFrame) -> Column:
    """The latest landing time, as a literal."""
    return F.lit(raw.agg(F.max("landed_at")).first()[0])


def open_recall_backlog(raw: DataFrame) -> DataFrame:
    """Per month: recalls opened, closed and open at its end, how many of these are Class I, and their mean days open.

    The latest record of each recall number decides, as it knows of the termination. A recall without a termination
    date is open only if its status is Ongoing. Months run from the first initiation to the latest landing. Openings and closings are
    counted per month, and running sums over these few rows give what is open.
    """
    latest = keep_first(raw.where(F.col("recall_number").isNotNull()).withColumn("_back", -F.col(ORDER_COL)), "recall_number", "_back")
    is_open = F.col("initiated_on").isNotNull() & (F.col("status") == rules.STATUS_ONGOING)
    recalls = derive_recall_columns(conform_schema(drop_private_columns(latest))).where(
        F.coalesce(F.col("terminated_on") > F.col("initiated_on"), is_open)).select("initiated_on", "terminated_on", "is_class_i")
    last_month = F.trunc(_last_landed(raw).cast("date"), "month")

    def events(day: str, sign: int) -> DataFrame:
        return recalls.where(F.col(day).isNotNull()).select(
            F.trunc(day, "month").alias("month"), F.lit(sign).alias("sign"), "is_class_i", F.unix_date("initiated_on").alias("since"))

    signed = events("initiated_on", 1).unionByName(events("terminated_on", -1)).where(F.col("month") <= last_month)
    counted = signed.groupBy("month").agg(
        F.count_if(F.col("sign") == 1).alias("opened"), F.count_if(F.col("sign") == -1).alias("closed"),
        F.sum(F.col("sign") * F.col("is_class_i")).alias("class_i"), F.sum(F.col("sign") * F.col("since").cast("long")).alias("since"))
    calendar = counted.agg(F.min("month").alias("first")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    months = calendar.join(counted, "month", "left").na.fill(0)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = months.select(
        "month", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_recalls"),
        F.sum("class_i").over(so_far).alias("open_class_i"), F.sum("since").over(so_far).alias("since"))
    mean_start = F.when(F.col("open_recalls") > 0, F.col("since") / F.col("open_recalls"))
    return running.withColumn("avg_days_open", F.unix_date(F.last_day("month")) - mean_start).drop("since")


def recall_nowcast(recalls: DataFrame, raw: DataFrame) -> DataFrame:
    """Per hazard and month: recalls known, and how many to expect once late records have landed.

    ``recalls`` has the landed_at of each recall's record. How much a month still grows when it is d months old is taken
    from all months that are at least so old. Recalls are counted by age and delay
    first, so everything after that is small. Recalls initiated after the latest landing's month are left out.
    """
    last = _month_number(_last_landed(raw).cast("date"))
    counted = recalls.groupBy("hazard_tag", F.trunc("initiated_on", "month").alias("month"), F.trunc("landed_at", "month").alias(
        "landed")).agg(F.count(F.lit(1)).alias("n"))
    initiated = _month_number("month")
    aged = counted.where(initiated <= last).withColumns({
        "age": last - initiated, "delay": F.greatest(_month_number("landed") - initiated, F.lit(0))})
    # A recall is in the divisor of growth(d) for d from delay + 1, and in the dividend from delay on, up to its age.
    ages = aged.groupBy("age", "delay").agg(F.sum("n").alias("n"))
    steps = ages.where("delay <= age AND age > 0").select(F.inline(F.array(
        F.struct(F.greatest("delay", F.lit(1)).alias("d"), F.col("n").alias("landed"), F.lit(0).cast("long").alias("before")),
        F.struct((F.col("delay") + 1).alias("d"), F.lit(0).cast("long").alias("landed"), F.col("n").alias("before")),
        F.struct((F.col("age") + 1).alias("d"), (-F.col("n")).alias("landed"), (-F.col("n")).alias("before")))))
    so_far = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = ages.agg(F.max("age").alias("oldest")).where("oldest > 0").select(F.explode(F.sequence(F.lit(1), "oldest")).alias("d"))
    sums = every.join(steps.groupBy("d").agg(F.sum("landed").alias("landed"), F.sum("before").alias("before")), "d", "left").select(
        "d", F.sum("landed").over(so_far).alias("landed"), F.sum("before").over(so_far).alias("before"))
    growth = F.when(F.col("before") > 0, F.col("landed") / F.col("before")).otherwise(1.0)
    later = Window.orderBy(F.desc("d")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factors = sums.select((F.col("d") - 1).alias("age"), F.exp(F.sum(F.log(growth)).over(later)).alias("factor"))
    known = aged.groupBy("hazard_tag", "month", "age").agg(F.sum("n").alias("recalls_known"))
    return known.join(factors, "age", "left").select(
        "hazard_tag", "month", "recalls_known", (F.col("recalls_known") * F.coalesce("factor", F.lit(1.0))).alias("recalls_expected"))
