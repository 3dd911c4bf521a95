"""Subscriber behaviour: daily allowances, moves between domains, and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edrscope.functions.measures import DOWN, UP
from edrscope.functions.time import utc_date
from edrscope.functions.url import domain_name
from edrscope.operators.crossing import first_crossing
from edrscope.operators.dedup import received_once
from edrscope.operators.transitions import neighbours

SUBSCRIBER = "radius_user_name"


def carried_bytes() -> Column:
    """Bytes of one record in both directions; unknown and negative values count as 0."""
    return sum((F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)) for c in (UP, DOWN)), F.lit(0).cast("bigint"))


def daily_quota_breaches(log: DataFrame, quota: int = 1_000_000) -> DataFrame:
    """When each subscriber's traffic of a UTC day first exceeded ``quota`` bytes.

    Records of one instant count together; exactly the quota is no breach. Each record counts once.
    """
    rows = (
        received_once(log, "event_time", SUBSCRIBER, UP, DOWN)
        .where(F.col("event_time").isNotNull() & F.col(SUBSCRIBER).isNotNull())
        .withColumn("event_date", utc_date("event_time"))
    )
    found = first_crossing(
        rows, ["event_date", SUBSCRIBER], "event_time", carried_bytes(), lambda running, whole: running > quota
    )
    return found.select(
        "event_date",
        SUBSCRIBER,
        F.col("crossed_at").alias("exceeded_at"),
        F.col("running").alias("bytes_at_breach"),
        F.col("rows_after").alias("records_after"),
        F.col("whole").alias("day_bytes"),
    )


def domain_transitions(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """How often subscribers go from one domain straight to another within ``gap_seconds``.

    A subscriber's records are ordered by time, then record id; those without a domain are left
    out first. ``share_pct`` is the share of all moves away from ``from_domain``, not rounded.
    """
    rows = (
        received_once(log, "edr_id", "event_time", SUBSCRIBER, "http_url")
        .withColumn("domain_name", domain_name("http_url"))
        .where(F.col("event_time").isNotNull() & F.col(SUBSCRIBER).isNotNull() & (F.col("domain_name") != ""))
    )
    moves = neighbours(rows, SUBSCRIBER, "event_time", "edr_id", "domain_name", gap_seconds)
    counted = (
        moves.groupBy(F.col("before").alias("from_domain"), F.col("after").alias("to_domain"), SUBSCRIBER)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("from_domain", "to_domain")
        .agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("subscribers"))
    )
    away = F.sum("transitions").over(Window.partitionBy("from_domain"))
    return counted.withColumn("share_pct", F.col("transitions") / away * 100)


def subscriber_retention(log: DataFrame) -> DataFrame:
    """How many subscribers of each first day are active again on each later UTC day.

    One shuffle gathers the set of active days per subscriber, which partial aggregation keeps
    as small as the number of days.
    """
    days = (
        log.where(F.col("event_time").isNotNull() & F.col(SUBSCRIBER).isNotNull())
        .groupBy(SUBSCRIBER)
        .agg(F.collect_set(utc_date("event_time")).alias("days"))
        .select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
    )
    active = days.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("active_subscribers")
    )
    size = F.max("active_subscribers").over(Window.partitionBy("cohort_date"))  # all are active on the first day
    return active.withColumn("cohort_size", size).withColumn(
        "retention_pct", F.col("active_subscribers") / F.col("cohort_size") * 100
    )
