"""Functions over groups of rows whose size is bounded, without the cost of a call to Python for each."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Each run of rows with equal ``keys``; it may cross batches."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = np.stack([table.column(k).to_numpy() for k in keys], axis=1)
        starts = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]).any(axis=1)])
        for start, end in zip(starts, [*starts[1:], len(values)]):
            if last is not None and (values[start] != last).any():
                yield pa.concat_tables(held)
                held = []
            last = values[start]
            held.append(table.slice(start, end - start))
    if held:
        yield pa.concat_tables(held)


def map_groups(df: DataFrame, keys: list[str], function: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each combination of the integer columns ``keys``, which must not be null.

    All rows of a group are in memory together, so callers bound its size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, keys):
            yield function(group)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)
