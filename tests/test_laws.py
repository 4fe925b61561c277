"""Table-level laws on the dirty tables: counts, coverage, totals and layout independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from recallhouse.operators import marts, silver
from recallhouse.sources import tables


def test_silver_laws(spark, odd):
    raw = tables.enforcement_raw(spark, odd)
    base = silver.clean_recalls(raw)
    recalls, firms = silver.silver_recall(base), silver.silver_firm(base)
    distinct_numbers = raw.select("recall_number").distinct().count()
    n = recalls.count()
    assert n == distinct_numbers
    assert firms.count() == recalls.select("firm_key").distinct().count()
    bridge = silver.silver_exposure(base)
    assert bridge.select("recall_number").distinct().count() == distinct_numbers
    per_recall = bridge.groupBy("recall_number", "exposure_basis").agg(F.count(F.lit(1)).alias("n"))
    assert per_recall.where((F.col("exposure_basis") == "nationwide") & (F.col("n") != 52)).count() == 0
    assert bridge.groupBy("recall_number", "state").count().where("count > 1").count() == 0
    flags = recalls.select("is_class_i", "is_nationwide", "is_stale_ongoing").where(
        "is_class_i IS NULL OR is_nationwide IS NULL OR is_stale_ongoing IS NULL")
    assert flags.count() == 0


def test_mart_totals(spark, odd):
    raw = tables.enforcement_raw(spark, odd)
    base = silver.clean_recalls(raw)
    dated = base.where(F.col("initiated_year").isNotNull()).count()
    scorecard = marts.gold_firm_scorecard(base, silver.silver_firm(base))
    assert scorecard.agg(F.sum("recalls")).first()[0] == dated
    months = marts.gold_hazard_month(base)
    assert months.agg(F.sum("recalls")).first()[0] == dated
    last = (months.groupBy("hazard_tag").agg(F.max_by("class_i_cumulative", F.struct("initiated_year",
                                                                                     "initiated_month")).alias("last"),
                                             F.sum("class_i").alias("total")))
    assert last.where(F.col("last") != F.col("total")).count() == 0


def test_results_do_not_depend_on_layout(spark, odd):
    raw = tables.enforcement_raw(spark, odd)
    shuffled = raw.repartition(13, F.rand(seed=7))
    for build in (lambda r: silver.silver_recall(silver.clean_recalls(r)),
                  lambda r: silver.silver_firm(silver.clean_recalls(r)),
                  lambda r: marts.gold_hazard_month(silver.clean_recalls(r))):
        a = sorted(map(tuple, build(raw).collect()), key=repr)
        b = sorted(map(tuple, build(shuffled).collect()), key=repr)
        assert a == b
