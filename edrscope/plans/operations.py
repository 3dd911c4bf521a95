"""Running the network and its reports: busy hours, report readiness, and log exports."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edrscope.functions.content import content_category
from edrscope.functions.measures import DOWN, UP
from edrscope.functions.time import hour_start, minute_start, utc_date
from edrscope.functions.url import site
from edrscope.operators.crossing import first_crossing
from edrscope.operators.dedup import received_once
from edrscope.operators.enrich import with_gateway
from edrscope.plans.behaviour import carried_bytes

_MINUTE, _DAY = 60_000_000, 86_400_000_000  # microseconds


def gateway_busy_hour(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sixty minutes of each UTC day in which each gateway carried most bytes.

    Windows start at a whole minute and stay within the day; the earliest of equal ones wins.
    The earliest busiest window either starts at midnight or ends with a minute that has
    traffic, so only those are summed. Traffic is summed by address and minute before it meets
    the gateway names; each name counts an address once, however often its rules list it.
    """
    by_address = (
        received_once(log, "event_time", "ggsn_ip", UP, DOWN)
        .where(F.col("event_time").isNotNull() & F.col("ggsn_ip").isNotNull())
        .groupBy("ggsn_ip", minute_start("event_time").alias("at"))
        .agg(F.sum(carried_bytes()).alias("bytes"))
    )
    day = F.unix_date("event_date") * F.lit(_DAY)
    minute = ((F.unix_micros("at") - day) / _MINUTE).cast("bigint")
    # Minute 59 is always present, with 0 bytes if need be: its window is the one from midnight.
    entries = F.array(
        F.struct(minute.alias("minute"), F.col("bytes")),
        F.struct(F.lit(59).cast("bigint").alias("minute"), F.lit(0).cast("bigint").alias("bytes")),
    )
    last_hour = Window.partitionBy("ggsn_name", "event_date").orderBy("minute").rangeBetween(-59, 0)
    busiest = F.min(F.when(F.col("minute") >= 59, F.struct((-F.col("in_hour")).alias("less"), "minute")))
    return (
        with_gateway(by_address, pairs.where(F.col("ggsn_name").isNotNull()).distinct())
        .withColumn("event_date", utc_date("at"))
        .select("ggsn_name", "event_date", F.inline(entries))
        .groupBy("ggsn_name", "event_date", "minute")
        .agg(F.sum("bytes").alias("bytes"))
        .withColumn("in_hour", F.sum("bytes").over(last_hour))
        .groupBy("ggsn_name", "event_date")
        .agg(busiest.alias("top"), F.sum("bytes").alias("day_bytes"))
        .select(
            "ggsn_name",
            "event_date",
            F.timestamp_micros(day + (F.col("top.minute") - 59) * F.lit(_MINUTE)).alias("busy_start"),
            (-F.col("top.less")).alias("busy_bytes"),
            "day_bytes",
        )
    )


def gateway_peak_subscribers(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """The most subscribers connected to each gateway at one instant of each UTC day.

    A subscriber is connected from one record on a gateway to the next, both ends included, if
    at most 30 minutes lie between them; a lone record counts for its instant. Half hours are
    summarised first, as records within one always connect. Comings and goings are then added
    up within each minute and the minutes of a gateway after one another, so no task orders all
    of a busy gateway's or subscriber's records.
    """
    half_hour = F.lit(1_800_000_000)
    at = F.unix_micros("event_time")
    ends = F.min("first").alias("first"), F.max("last").alias("last")
    by_address = (
        received_once(log, "event_time", "radius_user_name", "ggsn_ip")
        .where("event_time is not null and radius_user_name is not null and ggsn_ip is not null")
        .groupBy("ggsn_ip", "radius_user_name", F.floor(at / half_hour).alias("slot"))
        .agg(F.min(at).alias("first"), F.max(at).alias("last"))
    )
    named = with_gateway(by_address, pairs.where(F.col("ggsn_name").isNotNull()).distinct())
    one = Window.partitionBy("ggsn_name", "radius_user_name").orderBy("slot")
    before, after = F.lag("last").over(one), F.lead("first").over(one)
    day = F.floor(F.col("first") / F.lit(_DAY)) * F.lit(_DAY)

    def change(when: Column, at: Column, comes: int, goes: int) -> Column:
        return F.when(when, F.struct(at.alias("at"), F.lit(comes).alias("comes"), F.lit(goes).alias("goes")))

    stays = F.coalesce(F.col("first") - before <= half_hour, F.lit(False))
    changes = F.array_compact(
        F.array(
            change(~stays, F.col("first"), 1, 0),
            change(stays & (before < day), day, 0, 0),  # midnight, for those carried over
            change(F.coalesce(after - F.col("last") > half_hour, F.lit(True)), F.col("last"), 0, 1),
        )
    )
    instants = (
        named.groupBy("ggsn_name", "radius_user_name", "slot")
        .agg(*ends)
        .select("ggsn_name", changes.alias("changes"))
        .select("ggsn_name", F.inline("changes"))
        .groupBy("ggsn_name", "at")
        .agg(F.sum("comes").alias("comes"), F.sum("goes").alias("goes"))
        .withColumn("minute", F.floor(F.col("at") / F.lit(_MINUTE)))
    )
    within = Window.partitionBy("ggsn_name", "minute").orderBy("at")
    came = F.sum("comes").over(within.rowsBetween(Window.unboundedPreceding, 0))
    gone = F.coalesce(F.sum("goes").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = Window.partitionBy("ggsn_name").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    return (
        instants.withColumn("more", came - gone)
        .groupBy("ggsn_name", "minute")
        .agg(F.max(F.struct("more", (-F.col("at")).alias("less"))).alias("top"), F.sum(F.col("comes") - F.col("goes")).alias("net"))
        .withColumn("connected", F.col("top.more") + F.coalesce(F.sum("net").over(earlier), F.lit(0)))
        .groupBy("ggsn_name", utc_date(F.timestamp_micros(F.col("minute") * F.lit(_MINUTE))).alias("event_date"))
        .agg(F.max(F.struct("connected", "top.less")).alias("peak"))
        .select(
            "ggsn_name",
            "event_date",
            F.col("peak.connected").alias("peak_subscribers"),
            F.timestamp_micros(-F.col("peak.less")).alias("peak_at"),
        )
    )


def report_readiness(log: DataFrame, percent: float = 99) -> DataFrame:
    """When ``percent`` of each UTC hour's records had arrived, and when all had.

    A record arrives with its first copy. ``percent`` must be above 0 and at most 100.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    rows = (
        received_once(log, "event_time", "ingest_time")
        .where(F.col("event_time").isNotNull())
        .select(hour_start("event_time").alias("event_hour"), "ingest_time")
    )
    found = first_crossing(
        rows, ["event_hour"], "ingest_time", F.lit(1), lambda running, whole: running * 100 >= whole * percent
    )
    return found.select(
        "event_hour",
        F.col("rows_all").alias("records"),
        F.col("crossed_at").alias("ready_at"),
        F.col("rows_after").alias("records_after"),
        F.col("last_time").alias("complete_at"),
    )


def keyed_pseudonym(value: Column | str, secret: str) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, as 64 hex digits; null for null.

    The key is part of the query plan: keep plans and event logs of such jobs as secret as the key.
    """
    if not secret:
        raise ValueError("a pseudonym needs a secret")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = (F.col(value) if isinstance(value, str) else value).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def pseudonymised_log(log: DataFrame, secret: str) -> DataFrame:
    """The log for outside analysts: keyed pseudonyms, hours and sites instead of names, times and pages."""
    used = ("event_time", "radius_user_name", "http_url", "http_content_type", "http_reply_code", UP, DOWN)
    return received_once(log, *used).select(
        keyed_pseudonym("radius_user_name", secret).alias("pseudonym"),
        hour_start("event_time").alias("event_hour"),
        site("http_url").alias("site"),
        content_category("http_content_type").alias("content_category"),
        "http_reply_code",
        UP,
        DOWN,
    )
