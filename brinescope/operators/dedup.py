"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_rank(df: DataFrame, keys: Sequence[str], carried: Sequence[str], rank: Sequence[str],
                  descending: bool = False) -> DataFrame:
    """Per key, the carried columns of the row with the smallest rank tuple.

    Written as min_by / max_by over structs rather than row_number(): the
    aggregate runs partially before the shuffle, needs no sort, and keeps one
    candidate per key and task in memory.
    """
    pick = F.max_by if descending else F.min_by
    payload = F.struct(*[F.col(c) for c in carried])
    order = F.struct(*[F.col(c) for c in rank])
    out = df.groupBy(*keys).agg(pick(payload, order).alias("_row"))
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in carried])
