"""Percentage shares of a group total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrscope.functions.measures import share_pct


def share_of_total(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    total_name: str,
    share_name: str,
) -> DataFrame:
    """Add the sum of ``value`` over each group of ``keys`` and each row's rounded share of it.

    Applied to already aggregated rows, so a group holds a handful of rows (the categories of
    one domain and minute, say) and the window's shuffle is small.
    """
    w = Window.partitionBy(*keys)
    return df.withColumn(total_name, F.sum(value).over(w)).withColumn(
        share_name, share_pct(value, total_name)
    )
