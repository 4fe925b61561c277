"""Shifts, spans, searches and predictions against plain versions, on made-up rows and on the test tables."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from recallhouse.operators import estimates, lots, prediction, search, shifts, silver
from recallhouse.plans import jobs
from recallhouse.sources import tables


def _plain_shifts(x, start=0):
    """The rule month by month, from one stretch to the next."""
    m = sum(x[start:start + 12]) / len(x[start:start + 12])
    s, up, down, up_from, down_from = max(1, m ** 0.5), 0, 0, start + 12, start + 12
    for t in range(start + 12, len(x)):
        up, down = max(0, up + (x[t] - m) / s - 0.5), max(0, down + (m - x[t]) / s - 0.5)
        up_from, down_from = t + 1 if up < 1e-6 else up_from, t + 1 if down < 1e-6 else down_from
        if up > 5.000001 or down > 5.000001:
            at = up_from if up > 5.000001 else down_from
            after = x[at:at + 12]
            return [(at, t, up > 5.000001, m, sum(after) / len(after)), *_plain_shifts(x, at)]
    return []


def test_shifts_equal_the_rule():
    rng = random.Random(2)
    for _ in range(200):
        x = [max(0, round(rng.gauss(level, level ** 0.5))) for level in (rng.choice([0.3, 4, 30]) for _ in range(4)) for _ in range(rng.randint(1, 40))]
        assert [tuple(s) for s in shifts.find_shifts(x)] == _plain_shifts(x)
    assert shifts.find_shifts([7] * 200) == shifts.find_shifts([3]) == []
    (only,) = shifts.find_shifts([4] * 30 + [12] * 30)
    assert only == (30, 31, True, 4, 12)


def test_quiet_months_count_in_shifts(spark):
    rows = [("mold", 2020 + i // 12, i % 12 + 1, 9) for i in range(24)] + [("label", 2023, 12, 1)]
    months = spark.createDataFrame(rows, "hazard_tag string, initiated_year int, initiated_month int, recalls long")
    assert [tuple(map(str, r)) for r in shifts.hazard_change_points(months).collect()] == [
        ("mold", "2022-01-01", "2022-03-01", "down", "9.0", "0.0")]


def test_firms_of_any_span_are_near_the_exact_number(spark, sf001):
    recalls = silver.clean_recalls(tables.enforcement_raw(spark, sf001)).where("initiated_on IS NOT NULL").select(
        "firm_key", (F.col("initiated_year") * 12 + F.col("initiated_month")).alias("month")).collect()
    got = jobs.distinct_firms_any_span(spark, sf001).collect()
    assert {(r["month"].year * 12 + r["month"].month, r["span_months"]) for r in got} == {
        (m, s) for m in {r["month"] for r in recalls} for s in estimates.SPANS}
    for r in got:
        end = r["month"].year * 12 + r["month"].month
        span = [x["firm_key"] for x in recalls if end - r["span_months"] < x["month"] <= end]
        exact = len(set(span))
        assert r["recalls"] == len(span) and abs(r["firms_estimate"] - exact) <= max(1, round(0.05 * exact))


def test_ranges_overlap_exactly_if_they_share_a_whole_block(spark):
    rng = random.Random(6)
    ends = [sorted(rng.randrange(10 ** rng.randint(1, 9)) for _ in range(2)) for _ in range(150)] + [[0, 999_999_999], [16, 31], [32, 32]]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(ends)], "i int, a long, b long")
    found = [{(b["level"], b["block"]): b["whole"] for b in r["blocks"]} for r in df.select("i", lots.blocks(F.col("a"), F.col("b")).alias(
        "blocks")).orderBy("i").collect()]
    for (a, b), own in zip(ends, found):
        assert sum(16 ** level for (level, _), whole in own.items() if whole) == b - a + 1
        for (c, d), other in zip(ends, found):
            assert (a <= d and c <= b) == any(own[k] or other[k] for k in own.keys() & other.keys())


def _repeated(rows):
    """Pair by pair: the latest earlier recall of the same firm with a lot in common, the lowest number first."""
    for number, firm, day, first, last in rows:
        earlier = [(-d, n) for n, f, d, a, b in rows if f == firm and d < day and a <= last and first <= b]
        if earlier:
            yield number, firm, min(earlier)[1], day + min(earlier)[0]


def test_lots_of_firms_with_many_recalls_are_cut_into_parts(spark, monkeypatch):
    monkeypatch.setattr(lots, "PART_RECALLS", 100)
    rng = random.Random(4)
    rows = [(f"R{i:03}", rng.choice("AAAB"), rng.randrange(40), a, a + rng.choice([0, 5, 50, 3000])) for i in range(400) for a in [rng.randrange(5000)]]
    recalls = spark.createDataFrame([(n, f, d, f"Lot codes {a} through {b}") for n, f, d, a, b in rows], "recall_number string, firm_key string, day int, code_info string")
    got = lots.repeated_lot_recalls(recalls.withColumn("initiated_on", F.date_from_unix_date("day")))
    assert sorted(map(tuple, got.collect())) == sorted(_repeated(rows))


def test_later_recalls_of_lots_replace_those_they_cover():
    ranges = [(day, 1000 * day, 1000 * day + 900, f"R{day}") for day in range(50)]
    assert list(lots.latest_before([*ranges, (60, 900, 2000, "x"), (61, 0, 10 ** 9, "y")])) == [None] * 50 + [(2, "R2"), (60, "x")]


@pytest.mark.parametrize("text, want", [
    ("LOT CODES 5A through 7", (5, 7)), ("Lot codes 5  through 7", None), ("x lot codes 5 through 1234567890", None),
    ("lot codes 5AB through 7; lot codes 8 Through 9Z.", (8, 9)), (None, None)])
def test_lot_ranges(spark, text, want):
    got = spark.createDataFrame([(text,)], "code_info string").select(*lots.lot_range("code_info")).first()
    assert tuple(got) == (want or (None, None))


def test_an_index_answers_further_queries(spark):
    path = tempfile.mkdtemp(prefix="recallhouse-index-") + "/i"
    texts = spark.createDataFrame([("b", "Milk milk"), ("a", "milk MILK"), ("c", "soy"), ("d", "")], "id string, text string")
    search.build_index(texts, F.col("text"), "id", path)
    best = search.search(spark, path, {1: "milk", 2: "egg", 3: "Soy, milk"}, k=2).collect()
    assert sorted((r["query_id"], r["rank"], r["key"]) for r in best) == [(1, 1, "a"), (1, 2, "b"), (3, 1, "c"), (3, 2, "a")]


def test_class_i_recalls_get_higher_probabilities(spark, sf001):
    got = jobs.class_i_prediction(spark, sf001).collect()
    scores = {c: [r["class_i_probability"] for r in got if r["actual_class_i"] == c] for c in (0, 1, None)}
    assert all(0 <= p <= 1 for ps in scores.values() for p in ps) and all(scores.values())
    right = sum((a > b) + (a == b) / 2 for a in scores[1] for b in scores[0])
    assert right >= 0.8 * len(scores[1]) * len(scores[0])


def test_classes_of_held_out_recalls_do_not_matter(spark, sf001):
    recalls = silver.clean_recalls(tables.enforcement_raw(spark, sf001)).limit(800)
    hidden = F.col("event_id").endswith("7") & F.col("class_rank").isNotNull()
    turned = recalls.withColumn("is_class_i", F.when(hidden, 1 - F.col("is_class_i")).otherwise(F.col("is_class_i")))
    first, second = ({r["recall_number"]: round(r["class_i_probability"], 9) for r in prediction.class_i_prediction(
        x, prediction.train(x, tempfile.mkdtemp(prefix="recallhouse-model-") + "/m")).collect()} for x in (recalls, turned))
    assert first == second
