"""Mix sources to target weights by repeating documents.

Tokens (or words) are summed per source. Every source gets a target by weight,
capped at a multiple of its own size, and from it a repetition rate. A document
is emitted floor(rate) times, plus once more when a hash of its id, seen as a
number in [0, 1), lies below the rate's fraction. The hash depends on the id and a
seed chosen from exact sums, so reruns and retried tasks emit the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import with_positions
from ..session import written

CYCLE = (1, 2, 3)
MAX_REPEATS = 3
SEEDS = 16
_FRACTION_BITS = 52


def source_rates(sized: DataFrame, weights: Sequence[int] = CYCLE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target and repetition rate of each source.

    ``sized`` has a row per document with ``source`` and ``size``. Sources in
    code point order, null last, take the weights in turn. All targets add up
    to the total size. A target stops at ``max_repeats`` times its source's size,
    and the excess goes to the others by weight, until none is above.

    Sources get their turn by distributed ranking, and each resharing is one sum over all of them, so there may be very many.

    Returns source, source_size, target, rate. A source of size 0 has target and
    rate 0; an empty input gives no rows.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = with_positions(totals, [F.col("source").asc_nulls_last()], "turn")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("turn") - 1) % len(weights) + 1).cast("int"))
    sources = written(turn.select("source", "source_size", weight.cast("long").alias("weight"),
                                  (F.col("source_size") * max_repeats).alias("cap")), "sources")
    level, full = 0.0, -1
    while True:
        capped = F.col("cap") <= F.col("weight") * level
        size, caps, left, now = sources.agg(
            F.sum(F.col("source_size").cast("decimal(38,0)")), F.sum(F.when(capped, F.col("cap")).otherwise(0).cast("decimal(38,0)")),
            F.sum(F.when(capped, 0).otherwise(F.col("weight"))), F.count_if(capped)).first()
        if not size or now == full:
            break
        level, full = float((size - caps) / left), now
    target = F.least(F.col("cap").cast("double"), F.col("weight") * level)
    return sources.withColumn("target", target).select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)).alias("rate"))


def _draw(doc_id: Column, seed: int | Column) -> Column:
    """A number in [0, 1) from a hash of the seed and the id."""
    return F.shiftrightunsigned(F.xxhash64(seed if isinstance(seed, Column) else F.lit(seed), doc_id), 64 - _FRACTION_BITS) / F.lit(float(1 << _FRACTION_BITS))


def with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """``docs`` with the other columns of their source's row in ``rates``; a null source matches the null source.

    ``rates`` has a row per source, so Spark can broadcast it where it is small,
    and split a source that holds much of the rows where it isn't.
    """
    named = rates.withColumnRenamed("source", "_source")
    return docs.join(named, docs["source"].eqNullSafe(named["_source"])).drop("_source")


def choose_seeds(sized: DataFrame, rates: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """``rates`` with the seed of each source: of 0 to ``seeds - 1``, that whose copies come nearest to the target.

    A single draw can miss the target of a source whose size lies in a few long
    documents. All seeds are summed in one pass over the narrow ``sized``.
    """
    whole = F.floor("rate")
    extra = [F.sum(F.when(_draw(F.col("doc_id"), i) < F.col("rate") - whole, F.col("size")).otherwise(F.lit(0)))
             for i in range(seeds)]
    sums = with_rates(sized, rates).groupBy("source", "source_size", "target", "rate").agg(F.array(*extra).alias("extra"))
    off = F.transform("extra", lambda x, i: F.struct(
        F.abs(whole * F.col("source_size") + x - F.col("target")).alias("off"), i.alias("seed")))
    return sums.select("source", "source_size", "target", "rate", F.array_min(off)["seed"].alias("seed"))


def copies() -> Column:
    """How often a document is emitted, from the columns rate, seed and doc_id."""
    whole = F.floor("rate")
    return whole + (_draw(F.col("doc_id"), F.col("seed")) < F.col("rate") - whole).cast("long")


def mix(docs: DataFrame, size: Column, weights: Sequence[int] = CYCLE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every document of ``docs`` as often as its source's rate says, columns unchanged.

    Documents with equal ids in one source get the same number of copies. A
    document without text has size 0 and is repeated like the others. Documents
    of a source with size 0 are left out, as its rate is 0.
    """
    sized = written(docs.select("doc_id", "source", size.alias("size")), "sizes")
    rates = choose_seeds(sized, source_rates(sized, weights, max_repeats)).select("source", "rate", "seed")
    packed = docs.select(F.struct(*docs.columns).alias("_doc"), "source", "doc_id")
    drawn = with_rates(packed, rates).withColumn("_copies", copies()).where("_copies > 0")
    return drawn.select("_doc", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("_doc.*")
