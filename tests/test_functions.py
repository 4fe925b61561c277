"""Column rules on small hand-made rows, including boundaries and dirty values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recallhouse import functions as fx
from recallhouse import rules


def _one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_firm_key(spark):
    names = ["ACME FROZEN FOODS, INC.", "NORTHWIND DAIRY L.L.C.", "A&B Corporation", "Bayou Frozen Entrées",
             "Valley Co-op", "Foods Limited", "Inc.", "", None, "  Acme   Frozen\tFoods  Inc ", "Coé Foods"]
    assert _one_col(spark, names, fx.firm_key) == [
        "acme frozen foods", "northwind dairy", "a and b", "bayou frozen entr es", "valley op", "foods limited",
        "UNKNOWN", "UNKNOWN", "UNKNOWN", "acme frozen foods", "co foods"]


def test_gated_date(spark):
    texts = ["20230115", "2023-01-15", "19900101", "20301231", "20240229", "02121207", "19891231", "20310101",
             "20230230", "20231301", "20230115.0", "01/15/2023", "TBD", "", None, "0000000"]
    got = _one_col(spark, texts, fx.gated_date)
    d = dt.date
    assert got == [d(2023, 1, 15), d(2023, 1, 15), d(1990, 1, 1), d(2030, 12, 31), d(2024, 2, 29)] + [None] * 11


def test_repaired_dates_swap_only_when_both_exist(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 1, 5), dt.date(2020, 12, 30)), (dt.date(2021, 1, 5), None), (None, dt.date(2020, 1, 1)),
         (dt.date(2020, 1, 1), dt.date(2020, 1, 1))], "i date, r date")
    i, r, s = fx.repaired_dates("i", "r")
    rows = [tuple(x) for x in df.select(i, r, s, fx.days_between(i, r)).collect()]
    assert rows == [(dt.date(2020, 12, 30), dt.date(2021, 1, 5), 1, 6), (dt.date(2021, 1, 5), None, 0, None),
                    (None, dt.date(2020, 1, 1), 0, None), (dt.date(2020, 1, 1), dt.date(2020, 1, 1), 0, 0)]


def test_hazard_tag_order_wins(spark):
    reasons = ["Salmonella and Listeria", "possible coliform", "Undeclared sulfites", "Undeclared color additive",
               "moldy", "Mould found", "", "   ", None, "E. COLI O157", "Botulinum toxin", "undeclared milk"]
    assert _one_col(spark, reasons, fx.hazard_tag) == [
        "listeria", "ecoli", "allergen_other", "label", "other", "mold", "other", "other", "unspecified", "ecoli",
        "botulinum", "allergen_milk"]


def test_nationwide_and_states(spark):
    texts = ["Nation-wide", "throughout the US", "NATIONWIDE", "not nationwide", "NY, NJ and CT", "ny; NY; nj",
             "Sold in CA or NV", "Acme Co. stores", "California and Texas", "Washington D.C.", None]
    assert _one_col(spark, texts, fx.is_nationwide) == [1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0]
    states = _one_col(spark, texts, fx.exposed_states)
    assert states[0] == list(rules.STATE_CODES) and states[3] == list(rules.STATE_CODES)
    assert states[4:] == [["NY", "NJ", "CT"], ["NY", "NJ"], ["IN", "CA", "OR", "NV"], ["CO"], [], [], []]


def test_quantity(spark):
    texts = ["1,200 cases", "12.5 lbs", "24/12 oz, 300 cases", "approximately 3,400 units", "unknown", "", None]
    assert _one_col(spark, texts, fx.quantity) == [1200.0, 12.0, 24.0, 3400.0, None, None, None]


def test_severity_and_stale(spark):
    cls = ["Class I", "Class II", "Class III", "Not Yet Classified", "class i", "Class I ", "", None]
    assert _one_col(spark, cls, fx.class_rank) == [1, 2, 3, None, None, None, None, None]
    assert _one_col(spark, cls, fx.is_class_i) == [1, 0, 0, 0, 0, 0, 0, 0]
    df = spark.createDataFrame([("Ongoing", dt.date(2020, 1, 1)), ("Ongoing", None), ("ongoing", dt.date(2020, 1, 1)),
                                (None, dt.date(2020, 1, 1))], "s string, t date")
    assert [r[0] for r in df.select(fx.is_stale_ongoing("s", "t")).collect()] == [1, 0, 0, 0]


def test_rounded_ratio_ties_away_from_zero(spark):
    df = spark.createDataFrame([(1, 3200), (1, 580), (201, 200), (-201, 200), (1, 3), (0, 7), (5, 0), (5, None)],
                               "n long, d long")
    got = [r[0] for r in df.select(fx.rounded_ratio("n", "d", 3, scale=1000)).collect()]
    assert got == [0.313, 1.724, 1005.0, -1005.0, 333.333, 0.0, None, None]
    two = spark.createDataFrame([(201, 200), (-201, 200), (1, 8)], "n long, d long")
    assert [r[0] for r in two.select(fx.rounded_ratio("n", "d", 2)).collect()] == [1.01, -1.01, 0.13]
