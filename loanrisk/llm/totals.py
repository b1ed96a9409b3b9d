"""Adds up arrays of counts that many tasks report."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def _add_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, total = None, np.zeros(0, np.int64)

    def row() -> pa.RecordBatch:
        return pa.record_batch({"name": pa.array([last[0]], pa.string()), "block": pa.array([last[1]], pa.int32()),
                                "counts": pa.array([total], pa.list_(pa.int64()))})

    for batch in batches:
        for name, block, counts in zip(batch["name"].to_pylist(), batch["block"].to_pylist(), batch["counts"]):
            counts = counts.values.to_numpy()
            if (name, block) == last:
                total = total + counts
                continue
            if last is not None:
                yield row()
            last, total = (name, block), counts
    if last is not None:
        yield row()


def add_counts(parts: DataFrame) -> DataFrame:
    """One row of ``counts`` (an array of longs) for each ``name`` and ``block``: the sum over all parts.

    Equal keys are sorted next to each other and added as they stream by, so a task holds
    one array however many parts there are.
    """
    return (parts.repartition("name", "block").sortWithinPartitions("name", "block")
            .mapInArrow(_add_runs, "name string, block int, counts array<long>"))
