"""Joining the log to a small dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimensions up to this size are shipped to every executor instead of shuffling the log.
DEFAULT_BROADCAST_BYTES = 64 << 20


def data_bytes(df: DataFrame) -> int:
    """Size of the rows of ``df`` in memory: eight bytes a value and a row, and the texts themselves."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    fixed = F.lit(8 * (len(df.columns) + 1))
    return df.select(sum(texts, fixed).cast("long").alias("_size")).agg(F.sum("_size")).first()[0] or 0


def join_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``fact`` to ``dimension``, broadcasting the dimension only when it is proven small.

    The dimension is measured first (a cheap job on a small table). Within the bound the join is a
    broadcast hash join and the fact side is never shuffled; beyond it the join is left to the
    planner, where adaptive execution splits skewed keys.
    """
    if data_bytes(dimension) <= max_broadcast_bytes:
        return fact.join(F.broadcast(dimension), on=on, how=how)
    return fact.join(dimension, on=on, how=how)
