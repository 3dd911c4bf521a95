"""Pairs of neighbouring values in each user's activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrscope.functions.time import minute_start
from edrscope.session import shared_dir


def neighbours(df: DataFrame, user: str, ts: str, tie: str, item: str, gap_seconds: int) -> DataFrame:
    """(user, before, after) for each user's neighbouring rows with different ``item``.

    Rows are ordered by ``ts``, then ``tie``, and count as neighbours when at most ``gap_seconds``
    apart. Rows are ordered minute by minute; only the first and last row of each of a user's
    minutes are then ordered over the user's whole time, which joins the minutes up. A machine
    account with a large part of the log is thus spread over many tasks.
    """
    shared_dir(df.sparkSession)
    this = F.struct(F.col(ts).alias("at"), F.col(tie).alias("tie"), F.col(item).alias("item"))
    in_minute = Window.partitionBy(user, "_minute").orderBy("_this")
    linked = (
        df.select(user, minute_start(ts).alias("_minute"), this.alias("_this"))
        .withColumn("_before", F.lag("_this").over(in_minute))
        .withColumn("_edge", F.col("_before").isNull() | F.lead("_this").over(in_minute).isNull())
        .where(F.col("_edge") | (F.col("_before.item") != F.col("_this.item")))
        .checkpoint(eager=True)
    )
    across = linked.where("_edge").withColumn("_previous", F.lag("_this").over(Window.partitionBy(user).orderBy("_this")))
    pairs = linked.where(F.col("_before").isNotNull()).unionByName(
        across.where(F.col("_before").isNull() & F.col("_previous").isNotNull())
        .withColumn("_before", F.col("_previous"))
        .drop("_previous")
    )
    apart = F.unix_micros("_this.at") - F.unix_micros("_before.at")
    return pairs.where((F.col("_before.item") != F.col("_this.item")) & (apart <= gap_seconds * 1_000_000)).select(
        user, F.col("_before.item").alias("before"), F.col("_this.item").alias("after")
    )
