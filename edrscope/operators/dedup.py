"""Removing repeated records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrscope.schema import EDR_COLUMNS

_ARRIVAL = ("edr_id", "ingest_time", "source_file")


def first_received(
    df: DataFrame,
    key: str = "edr_id",
    order: Sequence[str] = ("ingest_time", "source_file"),
) -> DataFrame:
    """One row per ``key``: the copy that arrived first (earliest ``order``), columns unchanged.

    Remaining ties are broken by the other columns in order, nulls last, so the copy kept is
    the same on every run. Few records repeat, so rows are dealt by key first and sorted once,
    after the shuffle.
    """
    tie_breakers = [c for c in df.columns if c != key and c not in order]
    w = Window.partitionBy(key).orderBy(
        *[F.col(c).asc_nulls_last() for c in [*order, *tie_breakers]]
    )
    return df.repartition(key).withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def received_once(log: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the first-received copy of each log record.

    Copies received together from one file may differ; the columns before the last of
    ``columns`` are then read too, since they decide which copy stays. Later ones can't matter.
    """
    last = max(EDR_COLUMNS.index(c) for c in columns if c not in _ARRIVAL)
    deciding = [c for c in EDR_COLUMNS[: last + 1] if c not in _ARRIVAL]
    return first_received(log.select(*_ARRIVAL, *deciding)).select(*columns)
