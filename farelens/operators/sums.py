"""Sums of numeric arrays over a whole table, one partial sum per partition.

For statistics that Spark's aggregates would need a row per cell for, such as
all products between the columns of a wide table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Partial sums that reach the driver; those of more partitions are added up on the executors first.
COLLECTED = 16


def sum_arrays(rows: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """The sum of ``of_batch(batch)`` over all Arrow batches of ``rows``; None without rows.

    ``of_batch`` must give arrays of one shape, whose size must not depend on
    the number of rows.  Each partition adds up its own batches, a few tasks
    add up the partitions, and the driver only sees what those tasks return.
    """

    def packed(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            yield pa.RecordBatch.from_pydict({"shape": [list(total.shape)], "cells": [total.astype("<f8").tobytes()]})

    def unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for shape, cells in zip(*(batch.column(c).to_pylist() for c in ("shape", "cells"))):
            yield np.frombuffer(cells, "<f8").reshape(shape)

    kind = "shape array<long>, cells binary"
    partial = rows.mapInArrow(lambda batches: packed(of_batch(b) for b in batches if b.num_rows), kind)
    added = partial.repartition(COLLECTED).mapInArrow(lambda batches: packed(a for b in batches for a in unpacked(b)), kind)
    found = [np.frombuffer(bytes(r["cells"]), "<f8").reshape(r["shape"]) for r in added.collect()]
    return sum(found) if found else None
