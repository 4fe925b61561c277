"""Exact rounding and severity expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: Column | str, den: Column | str, places: int, scale: int = 1) -> Column:
    """round(scale * num / den, places), computed exactly on integers with an exact
    half going away from zero.

    num and den are integral. A null or non-positive den gives null. No double is
    ever rounded, so 1.005-style ties come out the same on every engine.
    """
    n = _col(num).cast("long") * F.lit(scale * 10 ** places).cast("long")
    d = _col(den).cast("long")
    safe_d = F.when(d > 0, d)
    # (2|n| + d) div 2d is |n|/d rounded half up, on non-negative integers.
    q = F.call_function("div", F.abs(n) * 2 + safe_d, safe_d * 2)
    return F.signum(n) * q / F.lit(float(10 ** places))


def class_rank(classification: Column | str) -> Column:
    """1, 2 or 3 for exactly 'Class I', 'Class II', 'Class III'; otherwise null."""
    c = _col(classification)
    expr = None
    for label, rank in rules.CLASS_RANKS:
        expr = F.when(c == label, F.lit(rank)) if expr is None else expr.when(c == label, F.lit(rank))
    return expr.cast("int")


def is_class_i(classification: Column | str) -> Column:
    """1 when the classification is exactly 'Class I', else 0; never null."""
    return _col(classification).eqNullSafe(rules.CLASS_I).cast("int")


def is_stale_ongoing(status: Column | str, terminated_on: Column | str) -> Column:
    """1 when status is exactly 'Ongoing' and a parsed termination date exists, else 0."""
    return (_col(status).eqNullSafe(rules.STATUS_ONGOING) & _col(terminated_on).isNotNull()).cast("int")
