"""Telling the rows that may repeat from those that cannot, without moving whole rows.

Comparing wide rows by grouping on all their columns sends every row through
a shuffle, though few of them repeat. Here only a 64-bit hash of each row is
counted. Equal rows have equal hashes, so a row whose hash occurs once is
known to be unique; the few others are left for an exact comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.workspace import cut_lineage

# Repeated hashes are sent to every executor up to this many (about 250 MB
# as a lookup table); a table with more of them is compared as a whole.
REPEATED_HASH_LIMIT = 4_000_000

_HASH = "_hash"


def split_repeats(
    df: DataFrame, columns: list[str] | None = None, max_hashes: int = REPEATED_HASH_LIMIT
) -> tuple[DataFrame, DataFrame]:
    """(rows that share their values of ``columns`` with no other row, all other rows).

    ``columns`` are all columns by default; nulls equal each other. The second
    part holds every row that has an equal, and perhaps a few that have none:
    hashes may collide, and where more than ``max_hashes`` of them repeat it is
    the whole table. ``df`` is read again by each part, so it must give the
    same rows every time.
    """
    hashed = df.withColumn(_HASH, F.xxhash64(*[F.col(f"`{c}`") for c in columns or df.columns]))
    repeated = cut_lineage(
        hashed.groupBy(_HASH).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= 2).select(_HASH)
    )
    if repeated.count() > max_hashes:
        return df.limit(0), df
    lookup = F.broadcast(repeated)
    return (
        hashed.join(lookup, on=_HASH, how="left_anti").drop(_HASH),
        hashed.join(lookup, on=_HASH, how="left_semi").drop(_HASH),
    )
