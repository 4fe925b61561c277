"""Word search over recall texts: a stored inverted index, ranked by BM25."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = "[a-z0-9]+"
#: How soon further occurrences of a word stop to count, and how much a text's length does.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def build_index(texts: DataFrame, text: Column, key: str, path: str) -> None:
    """Write an index of ``text`` by ``key`` to the new folder ``path``.

    The postings are in order of words, with a frequent word spread over several files, so a search reads
    only the parts that can hold its words.
    """
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)
    split = texts.select(F.col(key).alias("key"), words.alias("words")).withColumn("length", F.size("words"))
    split.agg(F.count(F.lit(1)).alias("texts"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/totals")
    postings = split.select("key", "length", F.explode("words").alias("word")).repartitionByRange("word", "key")
    postings.groupBy("word", "key").agg(F.count(F.lit(1)).alias("times"), F.first("length").alias("length")).sortWithinPartitions(
        "word", "key").write.parquet(f"{path}/postings")


def search(spark: SparkSession, path: str, queries: Mapping[int, str], k: int = 10) -> DataFrame:
    """query_id, rank, key and score of the ``k`` best texts for each of ``queries``, from the index at ``path``.

    Ties go to the lower key. A text without any word of a query is no match.
    """
    asked = [(i, w) for i, query in queries.items() for w in dict.fromkeys(re.findall(WORD, query.lower()))]
    words = spark.createDataFrame(asked, "query_id int, word string")
    postings = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(sorted({w for _, w in asked})))
    totals = spark.read.parquet(f"{path}/totals").first()
    texts, mean = F.lit(totals["texts"]), F.lit(totals["mean_length"])
    rarity = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select(
        "word", F.log(1 + (texts - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"))
    fraction = (SATURATION + 1) * F.col("times") / (
        F.col("times") + SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * F.col("length") / mean)
    scored = postings.join(F.broadcast(words.join(rarity, "word")), "word").groupBy("query_id", "key").agg(
        F.round(F.sum(F.col("rarity") * fraction), 6).alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "key", "score")
