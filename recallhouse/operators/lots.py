"""Recalls of lots that their firm had recalled before."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, tee
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import rules
from ..session import written

#: Lot numbers have at most 9 digits, so blocks of 16^0 to 16^7 numbers cover any range by few.
_LEVELS = 8
#: Into how many parts the lots of a firm are cut that has more recalls than this.
PARTS, PART_RECALLS = 64, 50_000
_NEVER = (1 << 40, "")


def lot_range(code_info: Column | str, pattern: str = rules.LOT_RANGE) -> tuple[Column, Column]:
    """First and last lot number in the first place where ``code_info`` names a range of lots; null without one."""
    number = lambda group: F.nullif(F.regexp_extract(code_info, pattern, group), F.lit("")).cast("long")
    return number(1), number(2)


def _numbers(start: Column, end: Column) -> Column:
    """The whole numbers from ``start`` to before ``end``."""
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<long>"))


def blocks(first: Column, last: Column) -> Column:
    """Blocks of numbers, each with its level, number and whether it is whole, for the range from ``first`` to ``last``.

    The whole blocks make up the range, each as large as fits. The others are larger ones that hold a part of it. Two
    ranges overlap exactly if they have a block in common that is whole for one of them.
    """
    found = []
    inner = [(F.shiftright(first + (16 ** k - 1), 4 * k), F.shiftright(last + 1, 4 * k)) for k in range(_LEVELS)]
    for k, (start, end) in enumerate(inner):
        level = F.lit(k)
        whole = _numbers(start, end)
        if k + 1 < _LEVELS:
            above, below = inner[k + 1][0] * 16, inner[k + 1][1] * 16
            whole = F.when(above < below, F.concat(_numbers(start, above), _numbers(below, end))).otherwise(whole)
        edges = F.array_distinct(F.array(F.shiftright(first, 4 * k), F.shiftright(last, 4 * k)))
        part = F.filter(edges, lambda b: (b < start) | (b >= end)) if k else F.array().cast("array<long>")
        found += [F.transform(whole, lambda b: F.struct(level.alias("level"), b.alias("block"), F.lit(True).alias("whole"))),
                  F.transform(part, lambda b: F.struct(level.alias("level"), b.alias("block"), F.lit(False).alias("whole")))]
    return F.concat(*found)


def latest_before(rows: Iterable[tuple[int, int, int, str]]) -> Iterator[tuple[int, str] | None]:
    """For each range of lots (day, first, last, number), by day: day and number of the latest one of an earlier day that it overlaps.

    Of several on that day, it is the one with the lowest number. For every lot only the last range that
    covers it is held, as stretches of lots; a later range replaces the stretches that it covers, so there are never more than two for each range.
    """
    starts, latest = [-1], [_NEVER]  # a stretch reaches to the next one's start
    for _, same_day in groupby(rows, key=itemgetter(0)):
        ranges = list(same_day)
        for _, first, last, _ in ranges:
            found = min(latest[bisect_right(starts, first) - 1:bisect_right(starts, last)])
            yield None if found == _NEVER else (-found[0], found[1])
        for day, first, last, number in sorted(ranges, key=itemgetter(3), reverse=True):
            low, high = bisect_left(starts, first), bisect_right(starts, last + 1)
            after = latest[high - 1]
            starts[low:high], latest[low:high] = [first, last + 1], [(-day, number), after]


def _with_latest_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """recall_number and what :func:`latest_before` finds, for rows sorted by firm, part and day."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in (
        "firm_key", "part", "day", "first", "last", "recall_number"))))

    def found() -> Iterator[tuple[str, int, str]]:
        for _, group in groupby(rows, key=itemgetter(0, 1)):
            asked, given = tee(row[2:] for row in group)
            for (*_, number), earlier in zip(asked, latest_before(given)):
                if earlier:
                    yield number, *earlier

    results = found()
    while some := list(islice(results, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), (pa.string(), pa.int32(), pa.string()))],
                                         ["recall_number", "earlier_day", "earlier_recall_number"])


def repeated_lot_recalls(recalls: DataFrame) -> DataFrame:
    """Recalls that share a lot with a recall of the same firm initiated on an earlier day, and the latest such recall.

    ``recalls`` has recall_number, firm_key, initiated_on and code_info. Of several recalls on
    the latest day the lowest number is named. Recalls aren't paired: each firm's are gone through by day. The lots of firms with
    very many recalls are cut into parts, and a recall goes to each part that its lots reach.
    """
    first, last = lot_range("code_info")
    ranged = written(recalls.where(F.col("recall_number").isNotNull() & F.col("initiated_on").isNotNull() & (F.col("firm_key") != "UNKNOWN")).select(
        "recall_number", "firm_key", F.unix_date("initiated_on").alias("day"), first.alias("first"), last.alias("last")).where(
        "first <= last"), "lot-ranges")
    large = ranged.groupBy("firm_key").count().where(F.col("count") > PART_RECALLS).select("firm_key")
    cuts = ranged.join(F.broadcast(large), "firm_key").groupBy("firm_key").agg(
        F.percentile_approx("first", [i / PARTS for i in range(1, PARTS)], 1000).alias("cuts"))
    part = lambda lot: F.when(F.col("cuts").isNull(), 0).otherwise(F.size(F.filter("cuts", lambda cut: cut <= F.col(lot))))
    placed = ranged.join(F.broadcast(cuts), "firm_key", "left").withColumn("part", F.explode(F.sequence(part("first"), part("last")))).drop("cuts")
    found = placed.repartition("firm_key", "part").sortWithinPartitions("firm_key", "part", "day").mapInArrow(
        _with_latest_before, "recall_number string, earlier_day int, earlier_recall_number string")
    latest = found.groupBy("recall_number").agg(F.min(F.struct((-F.col("earlier_day")).alias("day"), "earlier_recall_number")).alias("earlier"))
    return ranged.join(latest, "recall_number").select(
        "recall_number", "firm_key", "earlier.earlier_recall_number", (F.col("day") + F.col("earlier.day")).alias("days_between"))
