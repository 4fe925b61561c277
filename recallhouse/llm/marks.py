"""Tell rows that are surely not among given ones from the rest, without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_mark(rows: DataFrame, some: DataFrame) -> DataFrame:
    """``rows`` with a column ``marked``: true for each whose ``row`` is in ``some``, and for few others.

    The column ``row`` is hashed to a bitmap of 2^24 bits: at most 512 rows of 4 KB, so it can
    always be broadcast. With very many ids it only marks more rows.
    """
    place = F.pmod(F.xxhash64("row"), F.lit(1 << 24))
    bits = some.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    bit = F.bitmap_bit_position("_place")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = rows.withColumn("_place", place).join(
        F.broadcast(bits), F.bitmap_bucket_number("_place") == F.col("_bucket"), "left")
    found = F.coalesce(F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1, F.lit(False))
    return placed.select(*rows.columns, found.alias("marked"))
