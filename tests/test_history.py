"""Versions of a recall's status, on records made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from recallhouse.operators.history import recall_version_history


@pytest.mark.parametrize("block", [1, 2, 1_000_000])
def test_versions_do_not_depend_on_blocks(spark, block):
    day = lambda n: dt.datetime(2024, 1, n)
    states = ["Ongoing", "Ongoing", "Terminated", None, "", "Ongoing"]
    rows = [("R1", i, day(i + 1), "Class I", s) for i, s in enumerate(states)] + [(None, 9, day(9), "Class I", "Ongoing")]
    raw = spark.createDataFrame(
        rows, "recall_number string, ingest_seq long, landed_at timestamp, classification string, status string")
    got = recall_version_history(raw, block).orderBy("version_no").collect()
    assert [(r["version_no"], r["status"], r["records"], r["valid_from"], r["valid_to"], r["is_current"]) for r in got] == [
        (1, "Ongoing", 2, day(1), day(3), False), (2, "Terminated", 1, day(3), day(4), False),
        (3, None, 2, day(4), day(6), False), (4, "Ongoing", 1, day(6), None, True)]
