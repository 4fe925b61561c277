"""Lasting shifts in the monthly number of a hazard's recalls, found by cumulative sums."""

from __future__ import annotations

from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Months from which a level is taken.
LEVEL_MONTHS = 12
#: In units of the level's square root: what a month may be off without adding up, and the sum that makes a shift.
SLACK = 0.5
LIMIT = 5.0
_ROUNDING = 1e-6


class Shift(NamedTuple):
    """Months are numbered from 0."""

    changed: int
    detected: int
    up: bool
    before: float
    after: float


def _level(counts: list[int], start: int) -> float:
    months = counts[start:start + LEVEL_MONTHS]
    return sum(months) / len(months)


def find_shifts(counts: list[int]) -> list[Shift]:
    """Every month from which on ``counts`` have another level, in order.

    What exceeds the level adds to one sum, what lacks to another, and neither falls below 0. A sum beyond the
    limit shows a shift, which began after the last month without a sum. The search goes on from there with a new level.
    """
    found, start = [], 0
    while True:
        level = _level(counts, start)
        unit = max(level ** 0.5, 1.0)
        sums, since = [0.0, 0.0], [start + LEVEL_MONTHS] * 2
        for month in range(start + LEVEL_MONTHS, len(counts)):
            off = (counts[month] - level) / unit
            for way, excess in enumerate((off, -off)):
                sums[way] = max(0.0, sums[way] + excess - SLACK)
                if sums[way] < _ROUNDING:
                    since[way] = month + 1
            if max(sums) > LIMIT + _ROUNDING:
                break
        else:
            return found
        way = 0 if sums[0] > LIMIT + _ROUNDING else 1
        start = since[way]
        found.append(Shift(start, month, way == 0, level, _level(counts, start)))


def hazard_change_points(months: DataFrame) -> DataFrame:
    """The shifts of every hazard, from the hazard-month mart; months without recalls count 0.

    The series of a hazard has one number per month, so it is small, and one task takes it whole.
    """
    numbered = months.select("hazard_tag", (F.col("initiated_year") * 12 + F.col("initiated_month") - 1).alias("month"), "recalls")
    first, last = numbered.agg(F.min("month"), F.max("month")).first()
    day = lambda number: pd.Timestamp(number // 12, number % 12 + 1, 1).date()

    def shifts(hazard: pd.DataFrame) -> pd.DataFrame:
        counts = hazard.set_index("month")["recalls"].reindex(range(first, last + 1), fill_value=0).tolist()
        return pd.DataFrame([
            (hazard["hazard_tag"].iloc[0], day(first + s.changed), day(first + s.detected), "up" if s.up else "down", s.before, s.after)
            for s in find_shifts(counts)], columns=["hazard_tag", "changed_on", "detected_on", "direction", "level_before", "level_after"])

    return numbered.groupBy("hazard_tag").applyInPandas(
        shifts, "hazard_tag string, changed_on date, detected_on date, direction string, level_before double, level_after double")
