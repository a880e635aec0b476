"""Join helpers that keep broadcasts behind a measured size."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.workspace import cut_lineage

# A lookup table is broadcast to every task only under both limits: rows,
# and bytes measured as text lengths plus 8 bytes per other value.
BROADCAST_ROW_LIMIT = 200_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    widths = [
        F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0))
        if isinstance(f.dataType, (T.StringType, T.BinaryType))
        else F.lit(8)
        for f in df.schema.fields
    ]
    return sum(widths[1:], widths[0]) if widths else F.lit(0)


def sized_broadcast(
    dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """Materialise a lookup table and mark it for broadcast only if it is small.

    A dimension derived from a large table (a ``distinct`` over it) is
    estimated by the planner at the size of its source, so the planner would
    shuffle the large side. Here the dimension is saved once to the shared
    checkpoint folder and measured (rows and bytes, one pass over the saved
    rows); under both limits it is broadcast and the large side is never
    shuffled, above them the plain join is left to the planner and adaptive
    execution (sort-merge with skew splitting).
    """
    saved = cut_lineage(dim)
    rows, size = saved.agg(F.count(F.lit(1)), F.sum(_row_bytes(saved))).first()
    small = rows <= max_rows and (size or 0) <= max_bytes
    return F.broadcast(saved) if small else saved


def sized_broadcasts(dims: dict[str, DataFrame], workers: int = 4) -> dict[str, DataFrame]:
    """:func:`sized_broadcast` for several lookup tables, measured side by side."""
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        futures = {name: pool.submit(sized_broadcast, df) for name, df in dims.items()}
        return {name: future.result() for name, future in futures.items()}
