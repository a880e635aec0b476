"""Adding up fixed-size numpy tables that every task fills from its own rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "part int, payload binary"


def as_rows(table: np.ndarray) -> pa.RecordBatch:
    """One task's float64 table, a row for each slice along its first axis."""
    return pa.record_batch(
        [pa.array(range(len(table)), pa.int32()), pa.array([t.astype(np.float64).tobytes() for t in table], pa.binary())],
        names=["part", "payload"],
    )


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, payload in zip(batch.column("part").to_pylist(), batch.column("payload")):
            values = np.frombuffer(payload.as_buffer(), np.float64)
            sums[part] = sums[part] + values if part in sums else values
    yield pa.record_batch(
        [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
        names=["part", "payload"],
    )


def total(rows: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of the tasks' tables. Only the finished table, of a size fixed by ``shape``, reaches the driver."""
    out = np.zeros((shape[0], int(np.prod(shape[1:]))))
    for part, payload in rows.repartition("part").mapInArrow(_added, SCHEMA).collect():
        out[part] += np.frombuffer(payload, np.float64)
    return out.reshape(shape)
