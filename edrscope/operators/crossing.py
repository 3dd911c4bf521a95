"""When a running total reaches a limit, without ordering a busy group's rows in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edrscope.functions.time import minute_start
from edrscope.session import shared_dir


def first_crossing(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    amount: Column,
    reached: Callable[[Column, Column], Column],
) -> DataFrame:
    """Per group of ``keys``, the first ``time`` at which ``reached(running, whole)`` holds.

    ``running`` sums the non-negative ``amount`` of the group's rows up to and including that
    time, ``whole`` that of all its rows. Returns the keys, ``crossed_at``, ``running``, ``whole``,
    ``rows_after`` (rows later than ``crossed_at``), ``rows_all`` and ``last_time``; groups that never
    reach the limit have no row. Keys and times must not be null.

    The minute of the crossing is found from sums by minute. Only the rows of that minute are
    then ordered, so one task never orders more than a minute of a group.
    """
    keys = list(keys)
    shared_dir(rows.sparkSession)
    instants = (
        rows.groupBy(*keys, F.col(time).alias("_at"))
        .agg(F.sum(amount).alias("_amount"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("_minute", minute_start("_at"))
        .checkpoint(eager=True)
    )
    group = Window.partitionBy(*keys)
    so_far = group.orderBy("_minute").rowsBetween(Window.unboundedPreceding, 0)
    minutes = (
        instants.groupBy(*keys, "_minute")
        .agg(F.sum("_amount").alias("_amount"), F.sum("_rows").alias("_rows"), F.max("_at").alias("_last"))
        .withColumn("_running", F.sum("_amount").over(so_far))
        .withColumn("_seen", F.sum("_rows").over(so_far))
        .withColumn("whole", F.sum("_amount").over(group))
        .withColumn("rows_all", F.sum("_rows").over(group))
        .withColumn("last_time", F.max("_last").over(group))
        .where(reached(F.col("_running"), F.col("whole")))
    )
    crossing = minutes.groupBy(*keys, "whole", "rows_all", "last_time").agg(
        F.min(
            F.struct(
                "_minute",
                (F.col("_running") - F.col("_amount")).alias("before"),
                (F.col("_seen") - F.col("_rows")).alias("seen"),
            )
        ).alias("_found")
    )
    within = Window.partitionBy(*keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        instants.join(crossing.withColumn("_minute", F.col("_found._minute")), [*keys, "_minute"])
        .withColumn("running", F.col("_found.before") + F.sum("_amount").over(within))
        .withColumn("_seen", F.col("_found.seen") + F.sum("_rows").over(within))
        .where(reached(F.col("running"), F.col("whole")))
        .groupBy(*keys, "whole", "rows_all", "last_time")
        .agg(F.min(F.struct("_at", "running", "_seen")).alias("_first"))
        .select(
            *keys,
            F.col("_first._at").alias("crossed_at"),
            F.col("_first.running").alias("running"),
            "whole",
            (F.col("rows_all") - F.col("_first._seen")).alias("rows_after"),
            "rows_all",
            "last_time",
        )
    )
