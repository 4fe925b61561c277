"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes has rows that count (inserts) and rows that no longer count
(deletes); a revised count is one of each. Only a batch's sums per key are stored. An attempt
to commit a batch writes them first and a small marker last. A batch with a marker is committed for good: further
commits of it change nothing, so a job can be run again after a failure. Totals add up the
committed sums. Compaction adds up those so far.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_if_written

KEYS = ("source", "lang", "tokenizer")
_SUMS = "source string, lang string, tokenizer string, documents long, tokens long"
_COMMITS = "batch string, attempt string"
_COMPACTIONS = "version int, place string, attempt string"


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows that lead from the counts ``before`` to those ``after``; None stands for no rows.

    Both have source, lang, tokenizer and tokens, one row per document. Inserts
    only: no ``before``. Deletes only: no ``after``. Null tokens count 0.
    """
    signed = [counts.select(*KEYS, F.lit(sign).cast("long").alias("documents"),
                            (F.coalesce("tokens", F.lit(0)) * sign).cast("long").alias("tokens"))
              for counts, sign in ((before, -1), (after, 1)) if counts is not None]
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def _commits(spark: SparkSession, path: str) -> DataFrame:
    """The attempt that counts for each batch. There are several only if they were committed at the very same time."""
    return read_if_written(spark, f"{path}/commits/*", _COMMITS).groupBy("batch").agg(F.min("attempt").alias("attempt"))


def commit(signed: DataFrame, path: str, batch: str) -> bool:
    """Add the changes ``signed`` to the totals at ``path`` as the batch named ``batch``; False if it was committed before."""
    spark = signed.sparkSession
    if _commits(spark, path).where(F.col("batch") == batch).take(1):
        return False
    attempt = f"a{uuid.uuid4().hex}"
    _summed(signed).write.parquet(f"{path}/sums/attempt={attempt}")
    marker = f"{path}/commits/{hashlib.sha256(batch.encode()).hexdigest()}"
    spark.createDataFrame([(batch, attempt)], _COMMITS).coalesce(1).write.mode("append").parquet(marker)
    return True


def _stored(spark: SparkSession, path: str) -> tuple[DataFrame, int, list[str]]:
    """The last compaction's sums and those committed since, that compaction's version, and the attempts since."""
    compactions = read_if_written(spark, f"{path}/compactions", _COMPACTIONS)
    last = compactions.agg(F.max(F.struct("version", "place")).alias("last")).first()["last"]
    # One name for each batch since the last compaction: with them, Spark reads only their folders.
    since = [r["attempt"] for r in _commits(spark, path).join(compactions, "attempt", "left_anti").collect()]
    sums = read_if_written(spark, f"{path}/sums", f"{_SUMS}, attempt string").where(F.col("attempt").isin(since)).drop("attempt")
    return (sums.unionByName(spark.read.schema(_SUMS).parquet(last["place"])) if last else sums), last["version"] if last else 0, since


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Documents and tokens per key over all batches; keys with neither are left out, null keys are keys.

    There are no rows before the first commit.
    """
    return _summed(_stored(spark, path)[0]).where("documents != 0 OR tokens != 0")


def compact(spark: SparkSession, path: str) -> None:
    """Add up all batches committed so far, so that totals read one set of sums and what comes later.

    The sums count once their place is recorded. Batches may be committed meanwhile, but only one compaction may run at a time.
    """
    stored, version, since = _stored(spark, path)
    if since:
        place = f"{path}/compacted/{uuid.uuid4().hex}"
        _summed(stored).write.parquet(place)
        spark.createDataFrame([(version + 1, place, attempt) for attempt in since], _COMPACTIONS).coalesce(1).write.mode(
            "append").parquet(f"{path}/compactions")
