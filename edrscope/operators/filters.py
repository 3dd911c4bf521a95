"""Row filters. Written as plain predicates so Catalyst pushes them into the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrscope.functions.measures import REPLY_CODE, is_success


def successful(df: DataFrame, code: str = REPLY_CODE) -> DataFrame:
    """Keep rows with a 2xx reply code; null codes are dropped."""
    return df.where(is_success(code))


def not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where every one of ``columns`` is not null ('' and spaces count as present)."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.where(cond)


def non_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where every one of ``columns`` is not ``''``, the marker for unknown."""
    cond = None
    for c in columns:
        cond = (F.col(c) != "") if cond is None else cond & (F.col(c) != "")
    return df if cond is None else df.where(cond)
