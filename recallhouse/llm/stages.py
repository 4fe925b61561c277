"""The stages of the corpus pipeline; each takes (spark, docs, folder of tables) and returns a DataFrame.

All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import written
from ..sources.tables import read_table
from . import bpe, jaccard, mixing, quality, surrogates
from .marks import with_mark
from .queries import SURROGATE_KEY, default_tokenizer
from .text import word_count


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier, learnt from all labels, accepts."""
    ranking = quality.train(docs, read_table(spark, folder, "labels"))
    score = _unused(docs, "score")
    return quality.score(docs, ranking, to=score).where(F.col(score) >= quality.THRESHOLD).drop(score)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, that with the smallest doc_id, of each group linked by similar 5-word shingles.

    Rows count by themselves: a doc_id may be null, which comes last, or repeated.
    """
    row = _unused(docs, "row")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()), "rows")  # written, so that the numbers stay
    groups = jaccard.similar_documents(rows.select(F.col(row).alias("doc_id"), "text")).select(
        F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(F.min(order)[row].alias(row))
    dropped = written(rows.select(row).join(kept, row, "left_anti").select(F.col(row).alias("row")), "dropped-rows")
    # Only texts that may have to go are dealt out. As a struct, the input's columns can't clash with others.
    packed = with_mark(rows.select(F.col(row).alias("row"), F.struct(*docs.columns).alias("doc")), dropped)
    unsure = packed.where("marked").join(dropped, "row", "left_anti")
    return packed.where("NOT marked").select("doc.*").unionByName(unsure.select("doc.*"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    count = _unused(docs, "replaced")
    return surrogates.with_surrogates(docs, SURROGATE_KEY, count=count).drop(count)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words come near their target weights."""
    return mixing.mix(docs, word_count(docs["text"]))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each document."""
    return bpe.encode(docs, default_tokenizer())
