"""Data-quality snapshot, the five advisory gates and the overall verdict.

The snapshot is one global aggregation over a union of the three silver
tables, each contributing its own measures: one pass, partial aggregation on
every task, and no join of one-row frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules

def _measures(recalls: DataFrame | None, exposure: DataFrame | None, firms: DataFrame | None) -> DataFrame:
    parts = []
    zero = F.lit(0).cast("long")
    null_d = F.lit(None).cast("double")
    if recalls is not None:
        parts.append(recalls.select(
            F.lit(1).cast("long").alias("recalls"),
            F.col("initiated_on").isNull().cast("long").alias("missing_init_date"),
            F.col("days_to_report").isNull().cast("long").alias("missing_report_lag"),
            F.col("is_stale_ongoing").cast("long").alias("stale_ongoing"),
            F.col("is_nationwide").cast("long").alias("nationwide"),
            F.col("is_class_i").cast("long").alias("class_i"),
            zero.alias("firms"),
            zero.alias("unparsed_exposure"),
            null_d.alias("name_variants"),
        ))
    if exposure is not None:
        parts.append(exposure.where(F.col("state").isNull()).select(
            zero.alias("recalls"), zero.alias("missing_init_date"), zero.alias("missing_report_lag"),
            zero.alias("stale_ongoing"), zero.alias("nationwide"), zero.alias("class_i"), zero.alias("firms"),
            F.lit(1).cast("long").alias("unparsed_exposure"), null_d.alias("name_variants"),
        ))
    if firms is not None:
        parts.append(firms.select(
            zero.alias("recalls"), zero.alias("missing_init_date"), zero.alias("missing_report_lag"),
            zero.alias("stale_ongoing"), zero.alias("nationwide"), zero.alias("class_i"),
            F.lit(1).cast("long").alias("firms"), zero.alias("unparsed_exposure"),
            F.col("n_name_variants").cast("double").alias("name_variants"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)


def quality_snapshot(recalls: DataFrame, exposure: DataFrame, firms: DataFrame) -> DataFrame:
    """One row of warehouse-wide measures behind the gates.

    distinct_firms is the firm dimension's row count, which equals the exact
    number of distinct firm keys among silver recalls because the dimension is
    grouped from those recalls. On empty input the counts are 0 and
    avg_name_variants is null.
    """
    m = _measures(recalls, exposure, firms)
    return m.agg(
        _total("recalls"), _total("missing_init_date"), _total("missing_report_lag"),
        _total("stale_ongoing"), _total("nationwide"), _total("class_i"),
        F.coalesce(F.sum("firms"), F.lit(0)).cast("long").alias("distinct_firms"),
        _total("unparsed_exposure"),
        F.avg("name_variants").alias("avg_name_variants"),
    )


def scalar_subquery_metrics(exposure: DataFrame, firms: DataFrame) -> DataFrame:
    """Null-state bridge rows and mean name variants per firm, as one row."""
    return _measures(None, exposure, firms).agg(
        _total("unparsed_exposure"), F.avg("name_variants").alias("avg_name_variants"))


def _gate_value(measure: str) -> Column:
    if measure == "avg_name_variants":
        return F.col(measure).cast("double")
    n = F.greatest(F.col("recalls"), F.lit(1))
    return (F.col(measure) * F.lit(100.0)) / n


def _passed(value: Column, threshold: float, comparator: str) -> Column:
    cmp = value <= F.lit(threshold) if comparator == "<=" else value >= F.lit(threshold)
    return F.coalesce(cmp, F.lit(False))


def quality_gates(snapshot: DataFrame, gates=rules.GATES) -> DataFrame:
    """One row per gate: name, unrounded value, threshold, comparator, passed, note.

    Any comparator other than '<=' means '>='; equality passes and a null value fails.
    """
    rows = []
    for name, measure, threshold, comparator, note in gates:
        value = _gate_value(measure)
        rows.append(F.struct(
            F.lit(name).alias("name"), value.alias("value"), F.lit(float(threshold)).alias("threshold"),
            F.lit(comparator).alias("comparator"), _passed(value, threshold, comparator).alias("passed"),
            F.lit(note).alias("note"),
        ))
    return snapshot.select(F.inline(F.array(*rows)))


def quality_verdict(snapshot: DataFrame, gates=rules.GATES) -> DataFrame:
    """Per gate: passed, a PASS/FAIL label and all_passed, true only when every gate passed.

    Advisory: a failing gate is reported, never raised.
    """
    checks = [(name, _passed(_gate_value(measure), threshold, comparator))
              for name, measure, threshold, comparator, _ in gates]
    all_passed = checks[0][1]
    for _, c in checks[1:]:
        all_passed = all_passed & c
    rows = [F.struct(F.lit(name).alias("name"), c.alias("passed"),
                     F.when(c, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("label"),
                     all_passed.alias("all_passed"))
            for name, c in checks]
    return snapshot.select(F.inline(F.array(*rows)))


def single_gate(snapshot: DataFrame, name: str, gates=rules.GATES) -> DataFrame:
    """The row of one gate, without its note."""
    return quality_gates(snapshot, gates).where(F.col("name") == name).drop("note")
