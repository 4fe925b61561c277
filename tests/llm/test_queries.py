"""The queries over whole tables, and operators on rows with null and repeated ids. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from recallhouse.llm import jaccard, near_vectors, nearest, queries


@pytest.fixture
def folder(spark):
    """Writes tables to a folder of its own."""
    root = tempfile.mkdtemp(prefix="recallhouse-tables-")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
        return root

    return write


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_archived_pages_with_null_and_repeated_ids(spark, folder):
    long, other = "x" * 100, "é" * 9000
    pages = [(1, long), (2, long), (2, other), (2, "short"), (2, "short"), (None, None), (None, long), (None, other), (3, "short")]
    root = folder("pages", [(i, "http://x", h) for i, h in pages], "page_id long, url string, html string")
    want = [(i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
             *(("revisit", first) if h in (long, other) and i != (first := 1 if h == long else 2) else ("response", None)))
            for i, h in pages]
    got = queries.archive_pages(spark, root).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert _rows(got) == sorted(want, key=str)


def test_an_archive_of_no_pages(spark, folder):
    assert queries.archive_pages(spark, folder("pages", [], "page_id long, url string, html string")).count() == 0


def test_vectors_with_null_and_repeated_ids(spark):
    a, b, c = [1.0, 2.0, 3.0], [1.0, 2.0, 3.01], [-3.0, 1.0, 0.5]
    rows = [(None, a), (5, b), (5, c), (None, c), (7, None), (None, None), (None, [9.0, -9.0, 1.0]), (4, [1.0, 2.0, 3.02])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert _rows(near_vectors.near_duplicates(vectors)) == sorted([
        (None, 2, 4, False), (5, 2, 4, False), (4, 2, 4, True), (5, 1, 5, True), (None, 1, 5, False), (7, 0, 7, True),
        (None, 0, None, True), (None, 0, None, True)], key=str)
    best = nearest.top_k(vectors, F.col("vec_id") == 5, F.transform("embedding", lambda x: F.floor(x)), 2)
    assert _rows(best) == sorted([(5, 1, 4, 14), (5, 2, None, 14), (5, 1, None, 10), (5, 2, 4, -1)], key=str)


def test_few_exact_vectors_are_read(spark):
    x = np.random.default_rng(1).normal(size=(3000, 16)) * 100
    x[0, 0] = 1e6  # one component far out doesn't spoil the cells of the others
    rows = [(i, i, i % 50 == 0, v) for i, v in enumerate(x.astype(int).tolist())]
    compared = spark.createDataFrame(rows, "row long, vec_id long, query boolean, numbers array<long>")
    assert nearest.possible_matches(compared, 5).count() < 60 * 3000 / 50
    with pytest.raises(ValueError, match="too large"):
        nearest.possible_matches(compared.select("row", "vec_id", "query", F.array(F.lit(10**9)).alias("numbers")), 5)


def test_similar_documents_with_null_and_repeated_ids(spark):
    words = [str(i) for i in range(60)]
    near = " ".join([*words, "end"])
    rows = [(7, " ".join(words)), (7, "quite another text with some words"), (9, near), (None, near + " too"), (None, "alone here"),
            (3, "quite another text with some words")]
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert _rows(got) == sorted([(7, 58, 7), (7, 4, 3), (9, 59, 7), (None, 60, 7), (None, 1, None), (3, 4, 3)], key=str)
