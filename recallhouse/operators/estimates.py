"""Approximate summaries with stated error bounds, built on Spark's mergeable sketches.

Both aggregate with per-task partial sketches merged after the shuffle, so the
work per key is bounded by the sketch size, not the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .marts import mart_eligible

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Rank-error denominator of the quantile sketch: error at most n / QUANTILE_ACCURACY positions.
QUANTILE_ACCURACY = 10_000
# Binary logarithm of the number of registers in a month's sketch: a standard error of 0.8% in at most 16 KB.
SKETCH_REGISTERS = 14
SPANS = (3, 12, 36)


def approx_distinct_firms_by_year(recalls: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per initiation year: the exact recall count and an estimate of distinct firm keys."""
    return mart_eligible(recalls).groupBy("initiated_year").agg(
        F.count(F.lit(1)).alias("recalls"),
        F.approx_count_distinct("firm_key", rsd=rsd).cast("long").alias("firms_estimate"),
    )


def approx_report_lag_quantiles(recalls: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per hazard tag: the exact count of known report lags and estimates of their median and 90th percentile."""
    q = F.percentile_approx("days_to_report", [0.5, 0.9], accuracy)
    return (recalls.where(F.col("days_to_report").isNotNull())
            .groupBy("hazard_tag")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("hazard_tag", "n", F.col("_q")[0].cast("int").alias("p50_days"),
                    F.col("_q")[1].cast("int").alias("p90_days")))


def monthly_firm_sketches(recalls: DataFrame) -> DataFrame:
    """One small row per month with recalls: their number, and a sketch of the firms that can be merged with other months'."""
    return mart_eligible(recalls).groupBy(F.trunc("initiated_on", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("recalls"), F.hll_sketch_agg("firm_key", SKETCH_REGISTERS).alias("firms"))


def distinct_firms_any_span(months: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """For each month of :func:`monthly_firm_sketches` and each number of months: recalls and estimated firms in the span that ends with it."""
    spread = months.select("recalls", "firms", "month", F.explode(F.array(*map(F.lit, spans))).alias("span_months")).withColumn(
        "month", F.explode(F.transform(F.sequence(F.lit(0), F.col("span_months") - 1), lambda later: F.add_months("month", later))))
    merged = spread.groupBy("month", "span_months").agg(
        F.hll_sketch_estimate(F.hll_union_agg("firms")).alias("firms_estimate"), F.sum("recalls").alias("recalls"))
    return merged.join(months.select("month"), "month", "left_semi")
