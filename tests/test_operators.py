"""Operators on small raw tables built in the tests, with odd rows on purpose."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from recallhouse import rules
from recallhouse.operators import bronze, marts, quality, ranking, reports, silver
from recallhouse.sources import api, landing

RAW_COLS = ("ingest_seq", "file_id", *rules.PUBLIC_FIELDS)


def raw_frame(spark, rows):
    """Raw records from dicts; unspecified fields are null."""
    schema = "ingest_seq long, file_id long, " + ", ".join(f"{c} string" for c in rules.PUBLIC_FIELDS)
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLS) for r in rows], schema)


def rec(seq, number, firm="Acme Foods Inc", year=2020, month=1, cls="Class II", **extra):
    row = {"ingest_seq": seq, "file_id": 1, "recall_number": number, "recalling_firm": firm,
           "classification": cls, "recall_initiation_date": f"{year}{month:02d}15" if year else None,
           "report_date": f"{year}{month:02d}20" if year else None, "reason_for_recall": "Listeria",
           "distribution_pattern": "NY and NJ", "state": "NY"}
    row.update(extra)
    return row


def test_dedupe_keeps_lowest_seq_and_null_group(spark):
    raw = raw_frame(spark, [rec(5, "F-1", status="Completed"), rec(2, "F-1", status="Ongoing"),
                            rec(3, None, firm="X"), rec(1, None, firm="Y"), rec(4, "", firm="Z")])
    base = silver.clean_recalls(raw)
    got = {(r["recall_number"], r["ingest_seq"]) for r in base.select("recall_number", "ingest_seq").collect()}
    assert got == {("F-1", 2), (None, 1), ("", 4)}


def test_silver_firm_example(spark):
    raw = raw_frame(spark, [rec(1, "A", firm=None, state="TX"), rec(2, "B", firm="Inc.", state="CA")])
    firms = silver.silver_firm(silver.clean_recalls(raw)).collect()
    assert [tuple(r) for r in firms] == [("UNKNOWN", "Inc.", 1, "CA")]


def test_silver_firm_mode_tie_and_variants(spark):
    raw = raw_frame(spark, [rec(1, "A", firm="ACME FOODS", state="TX"), rec(2, "B", firm="Acme Foods, Inc.",
                            state="CA"), rec(3, "C", firm="ACME FOODS", state="CA"), rec(4, "D", firm="acme foods",
                            state="TX"), rec(5, "E", firm="Acme foods", state=None)])
    (row,) = silver.silver_firm(silver.clean_recalls(raw)).collect()
    assert tuple(row) == ("acme foods", "ACME FOODS", 4, "CA")


def test_exposure_bridge_laws(spark):
    raw = raw_frame(spark, [rec(1, "A", distribution_pattern="Nationwide"), rec(2, "B", distribution_pattern=None),
                            rec(3, "C", distribution_pattern="NY, ny, NJ"), rec(4, None, distribution_pattern="TX")])
    bridge = silver.silver_exposure(silver.clean_recalls(raw))
    by = {}
    for r in bridge.collect():
        by.setdefault(r["recall_number"], []).append((r["state"], r["exposure_basis"]))
    assert len(by["A"]) == 52 and {b for _, b in by["A"]} == {"nationwide"}
    assert by["B"] == [(None, "unparsed")]
    assert sorted(by["C"]) == [("NJ", "listed"), ("NY", "listed")]
    assert by[None] == [("TX", "listed")]


def _scorecard(spark, rows):
    base = silver.clean_recalls(raw_frame(spark, rows))
    return marts.gold_firm_scorecard(base, silver.silver_firm(base))


def test_rolling_counts_active_years(spark):
    rows = [rec(i, f"R{i}", year=2013) for i in range(5)] + [rec(10, "R10", year=2024), rec(11, "R11", year=2025)]
    got = {r["initiated_year"]: (r["recalls_rolling_3yr"], r["prev_year_recalls"])
           for r in _scorecard(spark, rows).collect()}
    assert got == {2013: (5, None), 2024: (6, 5), 2025: (7, 1)}
    base = silver.clean_recalls(raw_frame(spark, rows))
    cal = marts.with_calendar_rolling_recalls(marts.firm_year_counts(base))
    assert {r["initiated_year"]: r["recalls_3_calendar_years"] for r in cal.collect()} == {2013: 5, 2024: 1, 2025: 2}


def test_firm_flag_boundaries(spark):
    df = spark.createDataFrame([(12, 2, 5), (12, 1, 5), (11, 1, 2), (11, 2, 5), (12, 0, 0)], "r long, c long, n long")
    got = [x[0] for x in df.select(marts.firm_flag("r", "c", "n")).collect()]
    assert got == ["chronic_high_severity", "chronic", "acute_severe", "watch", "chronic_high_severity"]


def test_cumulative_class_i(spark):
    rows, seq = [], 0
    for month, n in ((1, 1), (2, 4), (3, 2), (4, 2)):
        for _ in range(n):
            rows.append(rec(seq, f"R{seq}", year=2020, month=month, cls="Class I"))
            seq += 1
    hm = marts.gold_hazard_month(silver.clean_recalls(raw_frame(spark, rows)))
    got = [r["class_i_cumulative"] for r in hm.orderBy("initiated_month").collect()]
    assert got == [1, 5, 7, 9]


def test_state_year_matches_bridge_join(spark):
    rows = [rec(1, "A", distribution_pattern="Nationwide", cls="Class I"), rec(2, "B", distribution_pattern="NY"),
            rec(3, "C", distribution_pattern="NY, NJ", year=2021, cls="Class I"), rec(4, None, distribution_pattern="NY"),
            rec(5, "D", distribution_pattern="NY", year=None), rec(6, "E", distribution_pattern="no states")]
    base = silver.clean_recalls(raw_frame(spark, rows))
    dim = spark.createDataFrame([(s, 1000 + i) for i, s in enumerate(rules.STATE_CODES)], "state string, pop_k int")
    fast = marts.agg_state_year(base, dim)
    joined = marts.join_state_population(marts.join_exposure_recall(silver.silver_exposure(base), base), dim)
    slow = marts.agg_state_year_from_bridge(joined)
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.select(*fast.columns).collect()))


def test_quality_gates_empty_input(spark):
    base = silver.clean_recalls(raw_frame(spark, []))
    snap = quality.quality_snapshot(base, silver.silver_exposure(base), silver.silver_firm(base))
    (row,) = snap.collect()
    assert row["recalls"] == 0 and row["avg_name_variants"] is None
    gates = {r["name"]: (r["value"], r["passed"]) for r in quality.quality_gates(snap).collect()}
    assert gates["avg_name_variants"] == (None, False) and gates["pct_missing_init_date"] == (0.0, True)
    verdict = quality.quality_verdict(snap).collect()
    assert {r["all_passed"] for r in verdict} == {False}
    head = reports.headline(snap, spark.createDataFrame([], "example_name string, firm_flag string, "
                                                            "recalls_rolling_3yr long"),
                            spark.createDataFrame([], "state string, initiated_year int, class_i_per_million double"))
    (h,) = head.collect()
    assert h["silver_recalls"] == 0 and h["top_firm"] is None and h["worst_state"] is None


def test_gate_example_values(spark):
    snap = spark.createDataFrame([(500, 0, 0, 75, 0, 231, 376, 71, 384 / 376)],
                                 "recalls long, missing_init_date long, missing_report_lag long, stale_ongoing long, "
                                 "nationwide long, class_i long, distinct_firms long, unparsed_exposure long, "
                                 "avg_name_variants double")
    gates = {r["name"]: (round(r["value"], 4), r["passed"]) for r in quality.quality_gates(snap).collect()}
    assert gates == {"pct_missing_init_date": (0.0, True), "pct_stale_ongoing": (15.0, True),
                     "pct_unparsed_exposure": (14.2, True), "avg_name_variants": (1.0213, False),
                     "class_i_share": (46.2, True)}


def test_positions_are_distributed_and_exact(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 13).alias("a"), (F.col("id") * 7919 % 5000).alias("b"))
    order = [F.col("a").desc(), F.col("b").asc()]
    ranked = ranking.with_positions(df.repartition(5), order, "pos")
    got = [(r["a"], r["b"]) for r in ranked.orderBy("pos").collect()]
    want = [(r["a"], r["b"]) for r in df.orderBy(*order).collect()]
    assert got == want
    assert [r["pos"] for r in ranked.orderBy("pos").collect()] == list(range(1, 5001))


def test_api_pages_validation_and_flatten(spark):
    # made-up API responses for the test: one good page, one fetched twice, one cut off, one error, odd shapes
    good = json.dumps({"meta": {}, "results": [
        {"recall_number": "F-1", "recalling_firm": "Acme", "state": "NY", "event_id": 123,
         "openfda": {"fei_number": "999"}},
        {"recall_number": "F-2", "openfda": {}}]})
    pages = spark.createDataFrame([
        (1, 0, 200, good), (2, 0, 200, good), (3, 100, 200, good[:40]), (4, 200, 503, '{"error": "busy"}'),
        (5, 300, 200, '{"meta": {}}'), (6, 400, 200, "[1, 2]"), (7, 500, 200, None),
        (8, 600, 200, '{"results": {"a": 1}}'), (9, 700, 200, '{"results": []}'),
    ], "page_id long, request_skip int, http_status int, body string")
    problems = {r["page_id"]: r["problem"] for r in api.api_page_validation(api.parsed_pages(pages)).collect()}
    assert problems == {3: "invalid_json", 4: "http_error", 5: "no_results", 6: "no_results", 7: "invalid_json",
                        8: "no_results"}
    flat = api.scan_api_pages(api.parsed_pages(pages))
    rows = sorted((r["page_id"], r["position"], r["recall_number"], r["event_id"], r["fei_number"])
                  for r in flat.collect())
    assert rows == [(1, 0, "F-1", "123", "999"), (1, 1, "F-2", None, None),
                    (2, 0, "F-1", "123", "999"), (2, 1, "F-2", None, None)]


def test_landing_source_select(spark):
    manifest = spark.createDataFrame([
        (1, "landing/b.json", 10), (2, "landing/a.JSON", 10), (3, "landing/a.jsonl", 10), (4, "landing/0.csv", 10),
        (5, "landing/c.json", 0), (6, "landing/b.json", 10)], "file_id long, path string, size_bytes long")
    (row,) = landing.landing_source_select(manifest).collect()
    assert tuple(row) == (1, "landing/b.json", "json:landing/b.json")
    (row,) = landing.landing_source_select(manifest, "landing/0.csv").collect()
    assert tuple(row) == (4, "landing/0.csv", "json:landing/0.csv")
    (row,) = landing.landing_source_select(manifest, "landing/missing.json").collect()
    assert row["file_id"] == 1
    csv_only = manifest.where(F.col("path").endswith(".csv"))
    assert landing.landing_source_select(csv_only).collect()[0]["source_label"] == "csv:landing/0.csv"
    with pytest.raises(ValueError):
        landing.landing_source_select(manifest.where(F.col("size_bytes") == 0))


def test_bronze_payload_round_trip(spark):
    raw = raw_frame(spark, [rec(1, "F-1", product_description='Café "crème", 12× packs\nline 2'),
                            rec(2, None, firm=None)])
    out = bronze.bronze_enforcement(raw.withColumn("_canonical_firm", F.lit("x"))).collect()
    for r, src in zip(sorted(out, key=lambda r: r["ingest_seq"]), sorted(raw.collect(), key=lambda r: r["ingest_seq"])):
        payload = json.loads(r["payload_json"])
        assert set(payload) == set(rules.PUBLIC_FIELDS)
        assert payload == {c: src[c] for c in rules.PUBLIC_FIELDS}


def test_multi_source_first_occurrence(spark):
    from recallhouse.operators.multisource import multi_source_recalls
    files = raw_frame(spark, [rec(2, "F-1", firm="From File"), rec(1, None, firm="Null File")])
    api_rows = spark.createDataFrame(
        [(1, 0, "F-1", "From Api", None, "Class I", "20200101", None, None, None),
         (1, 1, "F-9", "Api Only", "Listeria", "Class I", "20200101", None, None, None),
         (0, 3, None, "Null Api", None, None, None, None, None, None)],
        "page_id long, position int, recall_number string, recalling_firm string, reason_for_recall string, "
        "classification string, recall_initiation_date string, report_date string, "
        "center_classification_date string, termination_date string")
    got = {r["recall_number"]: (r["source"], r["firm_key"]) for r in multi_source_recalls(files, api_rows).collect()}
    assert got == {"F-1": ("file", "from file"), None: ("file", "null file"), "F-9": ("api", "api only")}


def test_calendar_and_lag_example(spark):
    raw = raw_frame(spark, [{"ingest_seq": 1, "file_id": 1, "recall_number": "A",
                             "recall_initiation_date": "20210105", "report_date": "20201230",
                             "center_classification_date": "20201225"}])
    (row,) = silver.clean_recalls(raw).collect()
    assert (row["initiated_on"], row["reported_on"], row["days_to_report"], row["days_to_classify"],
            row["initiated_year"], row["initiated_month"]) == (dt.date(2020, 12, 30), dt.date(2021, 1, 5), 6, -11,
                                                               2020, 12)


def test_load_landed_dispatches_by_kind(spark):
    root = tempfile.mkdtemp(prefix="recallhouse-landing-")
    os.makedirs(os.path.join(root, "landing"))
    # made-up landed files for the test
    with open(os.path.join(root, "landing", "a.json"), "w") as f:
        json.dump([{"ingest_seq": 1, "recall_number": "F-1", "report_date": "02121207"},
                   {"ingest_seq": 2, "recall_number": "F-2"}], f, indent=2)
    with open(os.path.join(root, "landing", "b.csv"), "w") as f:
        f.write('recall_number,ingest_seq,reason_for_recall\nF-3,3,"Listeria, ""possible""\nsee lot"\n')
    manifest = spark.createDataFrame([(1, "landing/a.json", 10), (2, "landing/b.csv", 10)],
                                     "file_id long, path string, size_bytes long")
    df, label = landing.load_landed(spark, root, manifest)
    assert label == "json:landing/a.json"
    assert sorted((r["ingest_seq"], r["recall_number"], r["report_date"]) for r in df.collect()) == [
        (1, "F-1", "02121207"), (2, "F-2", None)]
    df, label = landing.load_landed(spark, root, manifest.where("file_id = 2"))
    assert label == "csv:landing/b.csv"
    (row,) = df.collect()
    assert (row["ingest_seq"], row["reason_for_recall"]) == (3, 'Listeria, "possible"\nsee lot')
