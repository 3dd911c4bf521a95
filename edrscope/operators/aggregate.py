"""Grouped traffic totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrscope.functions.measures import DOWN, UP, is_success


def traffic_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: records, 2xx hits, uplink, downlink and total bytes.

    Byte sums skip nulls and are null when all values are; ``total_bytes`` is the sum of the
    two sums, so it is null when either direction is unknown for the whole group. Null keys
    form their own groups. Spark combines partial sums on the map side, so a hot subscriber
    costs one row per map task in the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(is_success(), F.lit(1))).alias("hits"),
            F.sum(UP).alias("uplink_bytes"),
            F.sum(DOWN).alias("downlink_bytes"),
        )
        .withColumn("total_bytes", F.col("uplink_bytes") + F.col("downlink_bytes"))
    )
