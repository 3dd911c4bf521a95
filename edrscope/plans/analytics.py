"""Analyses of the traffic log beyond the five reports.

Each function takes DataFrames and returns one; jobs in :mod:`edrscope.jobs` bind them to
tables. Calendar parts always come from ``event_time`` in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrscope.functions.content import content_category, is_application, keyword_category
from edrscope.functions.measures import DOWN, UP, is_success, reply_class, share_pct, tonnage
from edrscope.functions.time import utc_date, utc_hour, utc_minute
from edrscope.functions.url import domain_name
from edrscope.operators.dedup import received_once
from edrscope.operators.enrich import with_gateway
from edrscope.operators.joins import join_dimension
from edrscope.operators.sampling import bernoulli_sample
from edrscope.operators.ranking import leaderboard, top_k_per_group
from edrscope.operators.sessions import sessions
from edrscope.operators.shares import share_of_total
from edrscope.plans.reports import domain_hits_tonnage
from edrscope.session import shared_dir
from edrscope.sources.dictionary import dictionary_lookup

SUBSCRIBER = "radius_user_name"

def _known_domain(log: DataFrame) -> DataFrame:
    return log.withColumn("domain_name", domain_name("http_url")).where(F.col("domain_name") != "")


def top_content_categories_per_hour(log: DataFrame, k: int = 5) -> DataFrame:
    """Per hour, the content categories with the most successful bytes; top ``k`` with ties."""
    rows = log.where(is_success()).withColumn(
        "content_category", content_category("http_content_type")
    ).where(F.col("content_category") != "")
    per_category = rows.groupBy("hour", "content_category").agg(
        F.count(F.lit(1)).alias("hits"), tonnage().alias("tonnage")
    )
    return top_k_per_group(per_category, ["hour"], "tonnage", k)


def gateway_category_tonnage(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Records and bytes per (hour, gateway name, content category)."""
    matched = with_gateway(log, pairs).withColumn(
        "content_category", content_category("http_content_type")
    )
    return matched.groupBy("hour", "ggsn_name", "content_category").agg(
        F.count(F.lit(1)).alias("records"), tonnage().alias("total_bytes")
    )


def reply_code_mix_per_domain(log: DataFrame) -> DataFrame:
    """Per domain, its records split into success, redirect, client and server error, other."""
    rows = _known_domain(log).withColumn("_class", reply_class())

    def n(cls: str):
        return F.count(F.when(F.col("_class") == cls, F.lit(1))).alias(cls)

    out = rows.groupBy("domain_name").agg(
        F.count(F.lit(1)).alias("records"),
        n("success"),
        n("redirect"),
        n("client_error"),
        n("server_error"),
        n("other"),
    )
    return out.withColumn("success_pct", share_pct("success", "records"))


def unknown_gateway_traffic(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Traffic per (hour, address) from addresses the gateway rule file does not list.

    Null and '' addresses count as unlisted. The listed addresses are a small broadcast side
    of an anti join, so the log is not shuffled to find them.
    """
    listed = pairs.select("ggsn_ip").where(F.col("ggsn_ip").isNotNull()).distinct()
    unknown = join_dimension(log, listed, on="ggsn_ip", how="left_anti")
    return unknown.groupBy("hour", "ggsn_ip").agg(
        F.count(F.lit(1)).alias("records"), tonnage().alias("total_bytes")
    )


def hourly_traffic_summary(log: DataFrame) -> DataFrame:
    """Per hour of day: records, hits, distinct subscribers, distinct domains and bytes."""
    d = domain_name("http_url")
    return log.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(is_success(), F.lit(1))).alias("hits"),
        F.countDistinct(SUBSCRIBER).alias("subscribers"),
        F.countDistinct(F.when(d != "", d)).alias("domains"),
        tonnage().alias("total_bytes"),
    )


def domain_hits_tonnage_by_date(log: DataFrame) -> DataFrame:
    """The domain report keyed by UTC date, hour and minute of the event time."""
    keyed = log.where(F.col("event_time").isNotNull()).select(
        utc_date("event_time").alias("event_date"),
        utc_hour("event_time").alias("hour"),
        utc_minute("event_time").alias("minute"),
        "http_url",
        "http_reply_code",
        UP,
        DOWN,
    )
    return domain_hits_tonnage(keyed, time_keys=("event_date", "hour", "minute"))


def top_subscribers_by_date(log: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC date and hour, the top-``k`` subscribers by total bytes, ties kept."""
    rows = log.where(F.col("event_time").isNotNull()).select(
        utc_date("event_time").alias("event_date"),
        utc_hour("event_time").alias("hour"),
        SUBSCRIBER,
        UP,
        DOWN,
    )
    per_subscriber = rows.groupBy("event_date", "hour", SUBSCRIBER).agg(tonnage().alias("total"))
    return leaderboard(per_subscriber, ["event_date", "hour"], SUBSCRIBER, {"top10_by_total": "total"}, k)


def subscriber_daily_usage(log: DataFrame) -> DataFrame:
    """Per subscriber and UTC day, over de-duplicated records: counts, bytes, domains, span."""
    rows = received_once(log, "event_time", SUBSCRIBER, "http_url", "http_reply_code", UP, DOWN).where(F.col(SUBSCRIBER).isNotNull() & F.col("event_time").isNotNull())
    d = domain_name("http_url")
    return (
        rows.withColumn("event_date", utc_date("event_time"))
        .groupBy("event_date", SUBSCRIBER)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(is_success(), F.lit(1))).alias("hits"),
            F.sum(UP).alias("uplink_bytes"),
            F.sum(DOWN).alias("downlink_bytes"),
            F.countDistinct(F.when(d != "", d)).alias("domains"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
        .withColumn("total_bytes", F.col("uplink_bytes") + F.col("downlink_bytes"))
        .select(
            "event_date", SUBSCRIBER, "records", "hits", "uplink_bytes", "downlink_bytes",
            "total_bytes", "domains", "first_event", "last_event",
        )
    )


# Rank error of the threshold sketch: at most n / _SKETCH_ACCURACY positions.
_SKETCH_ACCURACY = 100_000


def heavy_subscribers(log: DataFrame, percent: float = 1.0) -> DataFrame:
    """Per UTC day, the top ``percent`` of subscribers by total bytes (cut ceil(n*p/100)), ties kept.

    The day's subscribers are not sorted in one task. A quantile sketch per day gives a byte
    threshold low enough to keep at least twice the cut (its rank error is bounded by
    n / accuracy), so every qualifying subscriber is a candidate; the exact rank is then taken
    over the candidates only. Null totals rank last and qualify only when fewer than cut
    subscribers have a total.
    """
    rows = received_once(log, "event_time", SUBSCRIBER, UP, DOWN).where(F.col(SUBSCRIBER).isNotNull() & F.col("event_time").isNotNull())
    totals = rows.withColumn("event_date", utc_date("event_time")).groupBy("event_date", SUBSCRIBER).agg(
        tonnage().alias("total_bytes")
    )
    p = percent / 100.0
    q = max(0.0, 1.0 - 2.0 * p)
    days = totals.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count("total_bytes").alias("_known"),
        F.percentile_approx("total_bytes", q, _SKETCH_ACCURACY).alias("_threshold"),
    ).withColumn("_cut", F.ceil(F.col("subscribers") * F.lit(p)))
    # One row per calendar day: small by construction, so it is broadcast without a count.
    # At least known * (1 - q - 1/accuracy) totals reach the threshold. Where that bound does
    # not cover the cut (small days, or days where most totals are null), every row is a
    # candidate, so the exact rank below never misses a qualifying subscriber.
    sketch_covers = F.col("_known") * F.lit(1.0 - q - 1.0 / _SKETCH_ACCURACY) >= F.col("_cut") + 1
    candidates = totals.join(F.broadcast(days), on="event_date").where(
        (F.col("total_bytes") >= F.col("_threshold")) | ~sketch_covers | F.col("_threshold").isNull()
    )
    ranked = candidates.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("event_date").orderBy(F.col("total_bytes").desc_nulls_last())),
    )
    return ranked.where(F.col("rank") <= F.col("_cut")).select(
        "event_date", SUBSCRIBER, "total_bytes", "rank", "subscribers"
    )


def subscriber_category_mix(log: DataFrame) -> DataFrame:
    """Each subscriber's successful bytes per content category, as rounded percentages."""
    rows = log.where(is_success() & F.col(SUBSCRIBER).isNotNull()).withColumn(
        "content_category", content_category("http_content_type")
    ).where(F.col("content_category") != "")
    per_category = rows.groupBy(SUBSCRIBER, "content_category").agg(tonnage().alias("tonnage"))
    out = share_of_total(per_category, [SUBSCRIBER], "tonnage", "subscriber_tonnage", "share_pct")
    return out.select(
        SUBSCRIBER, "content_category", "tonnage",
        F.col("subscriber_tonnage").cast("bigint").alias("subscriber_tonnage"), "share_pct",
    )


def unmatched_application_types(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Application content types in the log that the dictionary does not list, with volume."""
    keys = dictionary_lookup(dictionary).select("http_content_type")
    app = log.where(is_application("http_content_type"))
    missing = join_dimension(app, keys, on="http_content_type", how="left_anti")
    return missing.groupBy("http_content_type").agg(
        F.count(F.lit(1)).alias("records"), tonnage().alias("total_bytes")
    ).withColumn("keyword_category", keyword_category("http_content_type"))


def domain_first_last_seen(log: DataFrame) -> DataFrame:
    """Per domain: records, distinct subscribers, first and last event, distinct UTC days."""
    return _known_domain(log).groupBy("domain_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct(SUBSCRIBER).alias("subscribers"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.countDistinct(utc_date("event_time")).alias("days_seen"),
    )


def gateway_hourly_load_share(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each gateway's rounded share of the bytes all named gateways carried in the hour."""
    per_gateway = with_gateway(log, pairs).groupBy("hour", "ggsn_name").agg(tonnage().alias("tonnage"))
    out = share_of_total(per_gateway, ["hour"], "tonnage", "hour_tonnage", "share_pct")
    return out.select(
        "hour", "ggsn_name", "tonnage", F.col("hour_tonnage").cast("bigint").alias("hour_tonnage"), "share_pct"
    )


def subscriber_sessions(log: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of each subscriber over de-duplicated records, split by ``gap_seconds`` of silence."""
    rows = received_once(log, "event_time", SUBSCRIBER, "http_url", UP, DOWN).withColumn("domain_name", domain_name("http_url"))
    out = sessions(rows, SUBSCRIBER, "event_time", gap_seconds, item="domain_name")
    return out.select(
        SUBSCRIBER, "session_start", "session_end", "records", "total_bytes",
        F.col("items").alias("domains"),
    )


def late_record_audit(log: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per collector file: rows, rows without event time, late rows and how late."""
    lag_s = F.floor((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / 1_000_000)
    late_micros = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    return log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("event_time").isNull(), F.lit(1))).alias("null_event_rows"),
        F.count(F.when(late_micros > lateness_seconds * 1_000_000, F.lit(1))).alias("late_rows"),
        F.max(lag_s).cast("bigint").alias("max_lateness_seconds"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
        F.min("ingest_time").alias("first_ingest_time"),
    )


def gateway_tonnage_anomalies(log: DataFrame, pairs: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Gateway-hours whose bytes are more than ``threshold`` deviations from that gateway's usual.

    Per (gateway, UTC date, hour) bytes with nulls as 0; per (gateway, hour of day) the mean and
    population deviation over the dates present. A (gateway, hour) group holds one row per date.
    """
    rows = with_gateway(log.where(F.col("event_time").isNotNull()), pairs)
    per_day = rows.groupBy(
        "ggsn_name", utc_date("event_time").alias("event_date"), utc_hour("event_time").alias("hour")
    ).agg(
        (F.coalesce(F.sum(UP), F.lit(0)) + F.coalesce(F.sum(DOWN), F.lit(0))).alias("tonnage")
    )
    w = Window.partitionBy("ggsn_name", "hour")
    scored = per_day.withColumn("mean", F.avg("tonnage").over(w)).withColumn(
        "_sd", F.stddev_pop("tonnage").over(w)
    )
    return scored.where(
        (F.col("_sd") > 0) & (F.abs(F.col("tonnage") - F.col("mean")) > threshold * F.col("_sd"))
    ).select(
        "ggsn_name", "event_date", "hour", "tonnage", "mean",
        ((F.col("tonnage") - F.col("mean")) / F.col("_sd")).alias("z"),
    )


def approx_distinct_subscribers_per_domain(log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct subscribers per domain (relative error ``rsd``)."""
    rows = _known_domain(log).where(F.col(SUBSCRIBER).isNotNull())
    return rows.groupBy("domain_name").agg(
        F.approx_count_distinct(SUBSCRIBER, rsd).alias("subscribers_estimate")
    )


def approx_distinct_domains_per_subscriber_daily(log: DataFrame, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of distinct domains per subscriber and UTC day."""
    rows = _known_domain(log).where(F.col(SUBSCRIBER).isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy(utc_date("event_time").alias("event_date"), SUBSCRIBER).agg(
        F.approx_count_distinct("domain_name", rsd).alias("domains_estimate")
    )


def approx_download_percentiles_by_category(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based 50th, 90th and 99th percentile of downlink bytes per content category.

    Rank error at most n / ``accuracy``; the row count is exact.
    """
    rows = log.where(F.col(DOWN).isNotNull()).withColumn(
        "content_category", content_category("http_content_type")
    )
    q = F.percentile_approx(DOWN, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("content_category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "content_category",
        "rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_heavy_hitter_domains(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Domains carrying at least ``share`` of all successful hits.

    Counts per domain are combined on the map side, so a single shuffle of one row per domain
    and map task finds them; the counts reported are exact, well inside the error the question
    allows. The per-domain counts are checkpointed once; the total is a scalar subquery summing
    them, so the log is scanned once.
    """
    shared_dir(log.sparkSession)
    rows = _known_domain(log.where(is_success()))
    counts = rows.groupBy("domain_name").agg(F.count(F.lit(1)).alias("hits_estimate")).checkpoint(eager=True)
    total = counts.select(F.sum("hits_estimate")).scalar()
    return counts.where(F.col("hits_estimate") >= total * F.lit(share))


def sample_by_hour(log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of log rows; every hour gets close to ``fraction`` of its rows."""
    return bernoulli_sample(log, fraction, seed)
