"""Landed files, streams and incremental loads: no record is lost, whatever the layout, age or order. All input is made up."""

from __future__ import annotations

import gzip
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from recallhouse.operators import dedupe
from recallhouse.session import checkpoint_root
from recallhouse.sources import api
from recallhouse.streaming import incremental

ROWS = [{"ingest_seq": i, "recall_number": f"F-{i % 4}", "recalling_firm": f"Firm {i}", "classification": "Class I",
         "reason_for_recall": "Listeria", "recall_initiation_date": f"2020010{i + 1}"} for i in range(6)]


def _folder() -> str:
    return tempfile.mkdtemp(prefix="recallhouse-test-")


def test_api_body_that_is_not_json_is_invalid(spark):
    pages = spark.createDataFrame([(1, 0, 200, '{"results": [{"recall_number": "F-1"}]}'),
                                   (2, 0, 200, '{"results": [{"recall_number": "F-2"}]} <html>'),
                                   (3, 0, 200, "{'results': [{'recall_number': 'F-3'}]}"), (4, 0, 200, '{"results": NaN}')],
                                  "page_id long, request_skip int, http_status int, body string")
    assert [(r["page_id"], r["problem"]) for r in api.api_page_validation(api.parsed_pages(pages)).collect()] == [
        (i, "invalid_json") for i in (2, 3, 4)]
    assert [r["recall_number"] for r in api.scan_api_pages(api.parsed_pages(pages)).collect()] == ["F-1"]


def _land(folder: str, name: str, rows: list[dict], days_ago: int = 0) -> None:
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(map(json.dumps, rows)))
    then = time.time() - days_ago * 86400
    os.utime(path, (then, then))


def test_nothing_is_compacted_without_new_rows(spark):
    folder = tempfile.mkdtemp(prefix="recallhouse-incremental-")
    raw = spark.createDataFrame([(1, "F-1")], "ingest_seq long, recall_number string").withColumn("file_id", F.lit(1).cast("long"))
    for _ in range(2):
        incremental.merge_files(raw, folder)
        incremental.compact(spark, folder)
    assert len(os.listdir(f"{folder}/compacted")) == 1 and incremental.current_recalls(spark, folder).count() == 1


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext, conf = Context(), {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())


def test_only_repeated_keys_are_dealt_out(spark):
    rows = [(1, "a"), (0, "a"), (2, None), (3, None), (4, "b"), (5, ""), (6, "c"), (7, "a")]
    df = spark.createDataFrame(rows, "ingest_seq long, recall_number string")
    got = dedupe.keep_first_of_repeated(df, "recall_number", "ingest_seq")
    assert sorted(r["ingest_seq"] for r in got.collect()) == [0, 2, 4, 5, 6]
    assert got.columns == df.columns
