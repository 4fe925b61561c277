"""Schema-level steps applied to raw records before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import rules

PRIVATE_PREFIX = "_"


def drop_private_columns(df: DataFrame) -> DataFrame:
    """Remove helper columns whose names start with an underscore; rows are untouched."""
    private = [c for c in df.columns if c.startswith(PRIVATE_PREFIX)]
    return df.drop(*private) if private else df


def flatten_columns(df: DataFrame) -> DataFrame:
    """Lift every nested struct leaf to a top-level column named by its last path segment.

    Top-level scalar columns keep their names and win a clash with a nested leaf;
    two nested leaves with the same name raise ``ValueError``. Empty structs
    contribute nothing.
    """
    top = [f.name for f in df.schema.fields if not isinstance(f.dataType, StructType)]
    taken = set(top)
    nested: dict[str, str] = {}

    def walk(struct: StructType, prefix: list[str]) -> None:
        for f in struct.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, StructType):
                walk(f.dataType, path)
            elif f.name in taken:
                continue
            elif f.name in nested:
                raise ValueError(f"nested fields {nested[f.name]} and {'.'.join(path)} both flatten to {f.name}")
            else:
                nested[f.name] = ".".join(path)

    for f in df.schema.fields:
        if isinstance(f.dataType, StructType):
            walk(f.dataType, [f.name])
    cols = [F.col(f"`{c}`") for c in top]
    cols += [F.col(".".join(f"`{p}`" for p in path.split("."))).alias(leaf) for leaf, path in nested.items()]
    return df.select(*cols)


def conform_schema(df: DataFrame) -> DataFrame:
    """Rename the firm and state columns and make the 17 expected fields exist.

    ``recalling_firm`` becomes ``recalling_firm_raw`` and ``state`` becomes
    ``firm_state``; an absent expected field is added as all-null text; other
    columns are kept unchanged and values are never altered.
    """
    out = df
    for old, new in rules.CONFORM_RENAMES:
        if old in out.columns and new not in out.columns:
            out = out.withColumnRenamed(old, new)
    missing = {c: F.lit(None).cast("string") for c in rules.EXPECTED_FIELDS if c not in out.columns}
    return out.withColumns(missing) if missing else out
