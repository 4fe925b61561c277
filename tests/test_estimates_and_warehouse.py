"""Sketch estimates against exact values, and the warehouse's rebuild, export and refresh."""

from __future__ import annotations

import csv
import glob
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from recallhouse.operators import estimates, marts, silver
from recallhouse.plans import refresh
from recallhouse.plans.warehouse import TABLES, Warehouse
from recallhouse.sources import tables


def test_distinct_firm_estimates_within_five_percent(spark, sf001):
    base = silver.clean_recalls(tables.enforcement_raw(spark, sf001))
    est = {r["initiated_year"]: (r["recalls"], r["firms_estimate"])
           for r in estimates.approx_distinct_firms_by_year(base).collect()}
    exact = {r["initiated_year"]: (r["recalls"], r["firms"]) for r in marts.mart_eligible(base).groupBy(
        "initiated_year").agg(F.count(F.lit(1)).alias("recalls"), F.count_distinct("firm_key").alias("firms")).collect()}
    assert est.keys() == exact.keys()
    for year, (n, firms) in exact.items():
        assert est[year][0] == n
        assert abs(est[year][1] - firms) <= max(1, round(0.05 * firms))


def test_lag_quantiles_within_rank_error(spark, sf001):
    base = silver.clean_recalls(tables.enforcement_raw(spark, sf001))
    got = {r["hazard_tag"]: r for r in estimates.approx_report_lag_quantiles(base).collect()}
    values = {}
    for r in base.where(F.col("days_to_report").isNotNull()).select("hazard_tag", "days_to_report").collect():
        values.setdefault(r["hazard_tag"], []).append(r["days_to_report"])
    assert got.keys() == values.keys()
    for tag, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[tag]["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            v = got[tag][col]
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)  # ranks this value occupies
            assert lo - slack <= q * n <= hi + 1 + slack, (tag, q, v)


def _csv_rows(folder: str) -> list[list[str]]:
    """Header and rows of a report, its part files taken in order of their names; every part has the same header."""
    parts = []
    for path in sorted(glob.glob(f"{folder}/*.csv")):
        with open(path, newline="") as f:
            parts.append(list(csv.reader(f)))
    assert all(part[0] == parts[0][0] for part in parts)
    return [parts[0][0], *(row for part in parts for row in part[1:])]


def test_rebuild_twice_is_identical_and_exports(spark, sf001):
    raw, pop = tables.enforcement_raw(spark, sf001), tables.state_population(spark, sf001)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="recallhouse-wh-"))
    first = dict(map(tuple, wh.rebuild(raw, pop).collect()))
    v1 = wh.current_version()
    second = dict(map(tuple, wh.rebuild(raw, pop).collect()))
    v2 = wh.current_version()
    assert v1 < v2 and first == second and set(first) == set(TABLES)
    for name in TABLES:
        a = sorted(map(tuple, wh.table(name, v1).collect()), key=repr)
        b = sorted(map(tuple, wh.table(name, v2).collect()), key=repr)
        assert a == b, name
    out = tempfile.mkdtemp(prefix="recallhouse-rep-") + "/out"
    counts = dict(map(tuple, wh.export_reports(out).collect()))
    for name, (df, order) in wh.report_frames().items():
        df = df.orderBy(*order).drop("_gate")
        assert _csv_rows(f"{out}/{name}") == [df.columns, *(["" if v is None else str(v).lower() if isinstance(v, bool) else str(v)
                                                             for v in r] for r in df.collect())], name
    assert counts["state_year"] == first["gold_state_year"]
    assert counts["firm_scorecard_full"] == first["gold_firm_scorecard"]
    assert counts["quality_gates"] == 5
    assert wh.sql("SELECT count(*) FROM silver_recall").first()[0] == first["silver_recall"]


def test_refresh_fails_without_input(spark, sf001):
    raw = tables.enforcement_raw(spark, sf001).limit(0)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="recallhouse-wh-"))
    with pytest.raises(ValueError):
        refresh.run_refresh(wh, raw, tables.state_population(spark, sf001), tempfile.mkdtemp() + "/r")
