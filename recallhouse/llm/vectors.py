"""What the operators on embeddings have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(embedding: str = "embedding") -> Column:
    """Whether a vector can be compared with others of its length: not null or empty, all components finite. Never null."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(embedding) > 0) & finite, F.lit(False))


def usable(vectors: DataFrame, embedding: str = "embedding") -> DataFrame:
    """The rows whose ``embedding`` can be compared."""
    return vectors.where(is_usable(embedding))
