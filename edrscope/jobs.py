"""Job entry points: ``job(spark, data_dir, ...) -> DataFrame``.

Each job exposes the Parquet tables under ``data_dir`` (``edr_logs``, ``ggsn_config``,
``content_dictionary``) as tables of those names, reads its inputs by name and runs one plan.
Jobs that write take the destination table as a parameter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrscope.functions.content import content_category
from edrscope.functions.measures import is_success, tonnage
from edrscope.functions.url import domain_name
from edrscope.operators import aggregate as agg_ops
from edrscope.operators import enrich, filters, ranking, shares, validation
from edrscope.operators.dedup import first_received
from edrscope.plans import analytics, audience, behaviour, counters, ingest, models, operations, reports, templates
from edrscope.plans.materialize import REPORT_INPUTS
from edrscope.plans.materialize import extend_original_tables as _extend_original_tables
from edrscope.plans.materialize import materialize_report as _materialize_report
from edrscope.session import register_parquet_tables, shared_dir, staged
from edrscope.sources.dictionary import read_dictionary
from edrscope.sources.gateways import gateway_pairs, read_gateway_xml
from edrscope.sources.log import read_log, read_log_files
from edrscope.sources.log import scan_table as _scan_table
from edrscope.sources.tables import merge_partitions, overwrite_partitions, write_table

LOG = "edr_logs"
GATEWAYS = "ggsn_config"
DICTIONARY = "content_dictionary"


def _log(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    register_parquet_tables(spark, data_dir)
    return read_log(spark, LOG, columns)


def _pairs(spark: SparkSession) -> DataFrame:
    return gateway_pairs(spark.table(GATEWAYS))


def _unique_table(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _computed(report: DataFrame) -> DataFrame:
    """``report`` with its rows kept in the shared folder, to be both written and returned."""
    shared_dir(report.sparkSession)
    return report.checkpoint(eager=True)


# ---------------------------------------------------------------- reports written to tables


def domain_hits_tonnage(
    spark: SparkSession, data_dir: str, table: str = "domain_hits_tonnage", fmt: str = "orc"
) -> DataFrame:
    """Domain report appended to ``table`` (partitioned by hour, minute); returns its rows."""
    register_parquet_tables(spark, data_dir)
    log = read_log(spark, LOG, reports_inputs("domain_hits_tonnage"))
    out = _computed(reports.run_report("domain_hits_tonnage", log))
    write_table(out, table, ["hour", "minute"], fmt=fmt)
    return out


def domain_hits_tonnage_as_written(
    spark: SparkSession, data_dir: str, table: str = "domain_hits_tonnage", fmt: str = "orc"
) -> DataFrame:
    """Domain report with total_bytes as downlink added to itself, appended to ``table``."""
    register_parquet_tables(spark, data_dir)
    log = read_log(spark, LOG, reports_inputs("domain_hits_tonnage"))
    out = _computed(reports.domain_hits_tonnage(log, as_written=True))
    write_table(out, table, ["hour", "minute"], fmt=fmt)
    return out


def content_type_contribution(
    spark: SparkSession, data_dir: str, table: str = "content_type_contribution", fmt: str = "orc"
) -> DataFrame:
    """Content mix report appended to ``table`` (partitioned by hour, minute)."""
    register_parquet_tables(spark, data_dir)
    log = read_log(spark, LOG, reports_inputs("content_type_contribution"))
    out = _computed(reports.run_report("content_type_contribution", log))
    write_table(out, table, ["hour", "minute"], fmt=fmt)
    return out


def content_type_contribution_as_written(
    spark: SparkSession, data_dir: str, table: str = "content_type_contribution", fmt: str = "orc"
) -> DataFrame:
    """Content mix report classifying the reply code, appended to ``table``."""
    register_parquet_tables(spark, data_dir)
    log = read_log(spark, LOG, reports_inputs("content_type_contribution"))
    out = _computed(reports.content_type_contribution(log, as_written=True))
    write_table(out, table, ["hour", "minute"], fmt=fmt)
    return out


def top_subscribers(
    spark: SparkSession, data_dir: str, table: str = "top10_subscribers", fmt: str = "orc"
) -> DataFrame:
    """Subscriber leaderboards per hour appended to ``table`` (partitioned by hour)."""
    register_parquet_tables(spark, data_dir)
    log = read_log(spark, LOG, reports_inputs("top_subscribers"))
    out = _computed(reports.run_report("top_subscribers", log))
    write_table(out, table, ["hour"], fmt=fmt)
    return out


def top_subscribers_by_category(
    spark: SparkSession, data_dir: str, table: str = "top5_content_types", fmt: str = "orc"
) -> DataFrame:
    """Subscriber leaderboards per hour and category appended to ``table``."""
    register_parquet_tables(spark, data_dir)
    log = read_log(spark, LOG, reports_inputs("top_subscribers_by_category"))
    out = _computed(reports.run_report("top_subscribers_by_category", log))
    write_table(out, table, ["hour"], fmt=fmt)
    return out


def gateway_tonnage_from_xml(
    spark: SparkSession,
    log_table: str,
    gateway_xml: str,
    table: str = "ggsn_name_tonnage",
    fmt: str = "orc",
) -> DataFrame:
    """Gateway report over ``log_table`` with names from the XML rule file at ``gateway_xml``."""
    log = read_log(spark, log_table, reports_inputs("gateway_tonnage"))
    out = _computed(reports.run_report("gateway_tonnage", log, gateway_pairs(read_gateway_xml(spark, gateway_xml))))
    write_table(out, table, ["hour"], fmt=fmt)
    return out


def reports_inputs(name: str) -> tuple[str, ...]:
    """Log columns report ``name`` reads."""
    return REPORT_INPUTS[name]


def materialize_report(
    spark: SparkSession,
    data_dir: str,
    report: str = "domain_hits_tonnage",
    source_table: str = LOG,
    table: str = "domain_hits_tonnage",
    gateway_xml: str | None = None,
    fmt: str = "orc",
    mode: str = "append",
) -> DataFrame:
    """Run one named report over ``source_table`` and write it to ``table``; one summary row."""
    register_parquet_tables(spark, data_dir)
    return _materialize_report(spark, report, source_table, table, gateway_xml, fmt, mode)


def extend_original_tables(spark: SparkSession, data_dir: str, database: str) -> DataFrame:
    """Append all five reports, under their older definitions, to their tables in ``database``."""
    log = _log(spark, data_dir, sorted({c for columns in REPORT_INPUTS.values() for c in columns}))
    return _extend_original_tables(log, _pairs(spark), read_dictionary(spark, DICTIONARY), database)


def sink_partitioned_append(
    spark: SparkSession, data_dir: str, table: str | None = None, fmt: str = "orc"
) -> DataFrame:
    """Append the domain report twice into a new table and read the whole table back."""
    register_parquet_tables(spark, data_dir)
    table = table or _unique_table("domain_hits_tonnage_appended")
    out = reports.run_report(
        "domain_hits_tonnage", read_log(spark, LOG, reports_inputs("domain_hits_tonnage"))
    ).persist()
    try:
        write_table(out, table, ["hour", "minute"], fmt=fmt)
        write_table(out, table, ["hour", "minute"], fmt=fmt)
    finally:
        out.unpersist()
    return spark.table(table).select("domain_name", "hits", "total_bytes", "hour", "minute")


def report_rerun_idempotent(
    spark: SparkSession, data_dir: str, table: str | None = None, fmt: str = "orc"
) -> DataFrame:
    """Run the domain report twice into one table, replacing the partitions each run produces."""
    register_parquet_tables(spark, data_dir)
    table = table or _unique_table("domain_hits_tonnage_rerun")
    out = reports.run_report(
        "domain_hits_tonnage", read_log(spark, LOG, reports_inputs("domain_hits_tonnage"))
    ).persist()
    try:
        overwrite_partitions(out, table, ["hour", "minute"], fmt=fmt)
        overwrite_partitions(out, table, ["hour", "minute"], fmt=fmt)
    finally:
        out.unpersist()
    return spark.table(table).select("domain_name", "hits", "total_bytes", "hour", "minute")


# ---------------------------------------------------------------- scans and operators


def scan_table(spark: SparkSession, data_dir: str, table: str = LOG) -> DataFrame:
    """The nine report columns of log table ``table``, rows unchanged."""
    register_parquet_tables(spark, data_dir)
    return _scan_table(spark, table)


def gateway_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (ggsn_name, ggsn_ip) pair per rule condition of the gateway rules."""
    register_parquet_tables(spark, data_dir)
    return _pairs(spark)


def filter_successful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with a 2xx reply code, all columns."""
    return filters.successful(_log(spark, data_dir))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with both a URL and a content type, all columns."""
    return filters.not_null(_log(spark, data_dir), "http_url", "http_content_type")


def filter_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows with a known domain and content category."""
    log = _log(spark, data_dir, ["edr_id", "http_url", "http_content_type"])
    enriched = log.transform(enrich.with_domain).transform(enrich.with_content_category)
    return filters.non_empty(enriched, "domain_name", "content_category").select(
        "edr_id", "domain_name", "content_category"
    )


def enrich_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's domain by the split-by-slash rule."""
    return enrich.with_domain(_log(spark, data_dir, ["edr_id", "http_url"]))


def enrich_url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's URL split at every slash."""
    return enrich.with_url_parts(_log(spark, data_dir, ["edr_id", "http_url"]))


def enrich_domain_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's domain, handling bare host names."""
    return enrich.with_domain_fallback(_log(spark, data_dir, ["edr_id", "http_url"]))


def flag_application_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's application-type flag."""
    return enrich.with_application_flag(_log(spark, data_dir, ["edr_id", "http_content_type"]))


def enrich_content_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's content category by the keyword rule."""
    return enrich.with_content_category(_log(spark, data_dir, ["edr_id", "http_content_type"]))


def enrich_content_category_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log row's content category by exact dictionary lookup."""
    log = _log(spark, data_dir, ["edr_id", "http_content_type"])
    return enrich.with_content_category_exact(log, read_dictionary(spark, DICTIONARY))


def enrich_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows matched to gateway names by exact address."""
    log = _log(spark, data_dir, ["edr_id", "ggsn_ip", "hour", "transaction_uplink_bytes",
                                 "transaction_downlink_bytes"])
    return enrich.with_gateway(log, _pairs(spark)).select(
        "edr_id", "ggsn_ip", "ggsn_name", "hour", "transaction_uplink_bytes", "transaction_downlink_bytes"
    )


def content_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content dictionary rebuilt from the application types seen in the log."""
    return enrich.build_content_dictionary(_log(spark, data_dir, ["http_content_type"]))


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, hits and bytes per (hour, subscriber)."""
    log = _log(spark, data_dir, ["hour", "radius_user_name", "http_reply_code",
                                 "transaction_uplink_bytes", "transaction_downlink_bytes"])
    return agg_ops.traffic_totals(log, ["hour", "radius_user_name"])


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each content category's share of its hour's bytes."""
    log = _log(spark, data_dir, ["hour", "http_content_type", "transaction_uplink_bytes",
                                 "transaction_downlink_bytes"])
    per_category = log.withColumn("content_category", content_category("http_content_type")).groupBy(
        "hour", "content_category"
    ).agg(tonnage().alias("tonnage"))
    out = shares.share_of_total(per_category, ["hour"], "tonnage", "hour_tonnage", "share_pct")
    return out.select("hour", "content_category", "tonnage",
                      F.col("hour_tonnage").cast("bigint").alias("hour_tonnage"), "share_pct")


def _subscriber_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir, ["hour", "radius_user_name", "transaction_uplink_bytes",
                                 "transaction_downlink_bytes"])
    return log.groupBy("hour", "radius_user_name").agg(tonnage().alias("total_bytes"))


def rank_in_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscriber's rank within its hour by total bytes."""
    return ranking.rank_in_group(_subscriber_totals(spark, data_dir), ["hour"], "total_bytes")


def top_k_per_group(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per hour, subscribers whose total-bytes rank is at most ``k``."""
    return ranking.top_k_per_group(_subscriber_totals(spark, data_dir), ["hour"], "total_bytes", k)


def leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per hour, top domains by hits, downlink bytes and total bytes."""
    log = _log(spark, data_dir, ["hour", "http_url", "http_reply_code", "transaction_uplink_bytes",
                                 "transaction_downlink_bytes"])
    rows = log.where(is_success()).withColumn("domain_name", domain_name("http_url")).where(
        F.col("domain_name") != ""
    )
    per_domain = rows.groupBy("hour", "domain_name").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum("transaction_downlink_bytes").alias("down"),
        tonnage().alias("total"),
    )
    return ranking.leaderboard(
        per_domain,
        ["hour"],
        "domain_name",
        {"top_domains_by_hits": "hits", "top_domains_by_downlink": "down", "top_domains_by_total": "total"},
        k,
    )



# ---------------------------------------------------------------- analyses


def _full_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir)


def top_content_categories_per_hour(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per hour, the content categories with the most successful bytes."""
    return analytics.top_content_categories_per_hour(_full_log(spark, data_dir), k)


def gateway_category_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and bytes per hour, gateway name and content category."""
    return analytics.gateway_category_tonnage(_full_log(spark, data_dir), _pairs(spark))


def reply_code_mix_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain, its records split by reply-code class."""
    return analytics.reply_code_mix_per_domain(_full_log(spark, data_dir))


def unknown_gateway_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic from addresses the gateway rules do not list."""
    return analytics.unknown_gateway_traffic(_full_log(spark, data_dir), _pairs(spark))


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per hour of day."""
    return analytics.hourly_traffic_summary(_full_log(spark, data_dir))


def domain_hits_tonnage_by_date(
    spark: SparkSession, data_dir: str, table: str = "domain_hits_tonnage_by_date", fmt: str = "orc"
) -> DataFrame:
    """Domain report by UTC date, hour and minute; partitions (event_date, hour) of ``table``
    are replaced by this run's rows."""
    out = _computed(analytics.domain_hits_tonnage_by_date(_full_log(spark, data_dir)))
    # An (event_date, hour) partition holds sixty minutes of every domain: large enough that
    # adaptive rebalancing, which splits big partitions over tasks, suits it better.
    overwrite_partitions(out, table, ["event_date", "hour"], fmt=fmt, aggregated=False)
    return out


def top_subscribers_by_date(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per UTC date and hour, the top subscribers by total bytes."""
    return analytics.top_subscribers_by_date(_full_log(spark, data_dir), k)


def subscriber_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscriber and UTC day usage over de-duplicated records."""
    return analytics.subscriber_daily_usage(_full_log(spark, data_dir))


def heavy_subscribers(spark: SparkSession, data_dir: str, percent: float = 1.0) -> DataFrame:
    """Per UTC day, the top percent of subscribers by total bytes."""
    return analytics.heavy_subscribers(_full_log(spark, data_dir), percent)


def subscriber_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's split of successful bytes across content categories."""
    return analytics.subscriber_category_mix(_full_log(spark, data_dir))


def unmatched_application_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application content types that the dictionary does not list."""
    return analytics.unmatched_application_types(_full_log(spark, data_dir), read_dictionary(spark, DICTIONARY))


def domain_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain first and last sighting, days, subscribers and records."""
    return analytics.domain_first_last_seen(_full_log(spark, data_dir))


def gateway_hourly_load_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gateway's share of the hour's bytes."""
    return analytics.gateway_hourly_load_share(_full_log(spark, data_dir), _pairs(spark))


def subscriber_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions per subscriber split by thirty minutes of silence."""
    return analytics.subscriber_sessions(_full_log(spark, data_dir), gap_seconds)


def edr_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record id: the first-received copy."""
    return first_received(_full_log(spark, data_dir))


def late_record_audit(spark: SparkSession, data_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Per collector file, how many records arrived late and how late."""
    return analytics.late_record_audit(_full_log(spark, data_dir), lateness_seconds)


def gateway_tonnage_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Gateway-hours far from the gateway's usual traffic at that hour of day."""
    return analytics.gateway_tonnage_anomalies(_full_log(spark, data_dir), _pairs(spark), threshold)


def approx_distinct_subscribers_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct subscribers per domain."""
    return analytics.approx_distinct_subscribers_per_domain(_full_log(spark, data_dir))


def approx_distinct_domains_per_subscriber_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct domains per subscriber and day."""
    return analytics.approx_distinct_domains_per_subscriber_daily(_full_log(spark, data_dir))


def approx_download_percentiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch percentiles of downlink bytes per content category."""
    return analytics.approx_download_percentiles_by_category(_full_log(spark, data_dir))


def approx_heavy_hitter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains with at least one percent of successful hits."""
    return analytics.approx_heavy_hitter_domains(_full_log(spark, data_dir))


def sample_edr_by_hour(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible one-percent sample of log rows."""
    return analytics.sample_by_hour(_full_log(spark, data_dir), fraction, seed)


def gateway_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gateway's busiest sixty minutes of every day."""
    return operations.gateway_busy_hour(_full_log(spark, data_dir), _pairs(spark))


def gateway_peak_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most subscribers each gateway served at the same time, per day."""
    return operations.gateway_peak_subscribers(_full_log(spark, data_dir), _pairs(spark))


def report_readiness(spark: SparkSession, data_dir: str, percent: float = 99) -> DataFrame:
    """When enough of each hour's records had arrived to publish its reports."""
    return operations.report_readiness(_full_log(spark, data_dir), percent)


def pseudonymised_log_export(spark: SparkSession, data_dir: str, secret: str) -> DataFrame:
    """The log without names and pages, for outside analysts."""
    return operations.pseudonymised_log(_full_log(spark, data_dir), secret)


def daily_quota_breaches(spark: SparkSession, data_dir: str, quota: int = 1_000_000) -> DataFrame:
    """When each subscriber used up the daily allowance."""
    return behaviour.daily_quota_breaches(_full_log(spark, data_dir), quota)


def domain_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each domain is followed by each other domain."""
    return behaviour.domain_transitions(_full_log(spark, data_dir))


def subscriber_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers active again, by first day and days since."""
    return behaviour.subscriber_retention(_full_log(spark, data_dir))


def domain_communities(spark: SparkSession, data_dir: str, smallest: int = 10, overlap: float = 0.1) -> DataFrame:
    """Domains grouped by the subscribers they share."""
    return audience.domain_communities(_full_log(spark, data_dir), smallest, overlap)


def domain_rolling_audience(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Each domain's subscribers per day and week, from hourly summaries added to ``table``."""
    table = table or _unique_table("domain_audiences")
    write_table(audience.hourly_audiences(_full_log(spark, data_dir)), table, ["event_date"], fmt="parquet", aggregated=False)
    return audience.rolling_audience(spark.table(table))


def gateway_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem found in the gateway rules."""
    register_parquet_tables(spark, data_dir)
    return validation.gateway_issues(spark.table(GATEWAYS))


def content_dictionary_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem found in the content dictionary."""
    register_parquet_tables(spark, data_dir)
    return validation.dictionary_issues(read_dictionary(spark, DICTIONARY))


def edr_ingest(
    spark: SparkSession,
    data_dir: str,
    table: str = "edr_clean",
    quarantine_table: str = "edr_quarantine",
    fmt: str = "parquet",
    source: str | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Load the raw log files into the clean log table and the quarantine.

    Files (``source``, by default ``{data_dir}/edr_logs.parquet``; gzipped collector CSV with
    ``source_format="csv"``) are read with the declared schema. Good records join those that
    ``table`` already has for their (event_date, hour), one per record id; bad records join
    ``quarantine_table`` with their reason. Loading a file twice changes nothing. Returns the good
    records of this load.
    """
    raw = read_log_files(spark, source or f"{data_dir.rstrip('/')}/{LOG}.parquet", fmt=source_format)
    checked = ingest.with_problems(raw)
    good = staged(ingest.good_records(checked))
    merge_partitions(good, table, ["event_date", "hour"], ingest.keep_first, fmt, aggregated=False)
    bad = ingest.bad_records(checked)
    merge_partitions(bad, quarantine_table, ["ingest_date"], ingest.keep_distinct, fmt, aggregated=False)
    return good


# ---------------------------------------------------------------- models


def gateway_traffic_forecast(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Each gateway's hourly bytes for the next day, from the past ``days`` days."""
    return models.gateway_hourly_forecast(_full_log(spark, data_dir), _pairs(spark), days)


def subscriber_usage_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Each subscriber's usage profile (k-means cluster) with records and bytes."""
    assigned, _ = models.subscriber_usage_clusters(_full_log(spark, data_dir), k)
    return assigned.drop("features")


def content_category_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted content category for records whose content type is missing."""
    return models.content_category_from_url(_full_log(spark, data_dir))


def _counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/gateway_counters.parquet")


def counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of the log against the gateways' own counters, per address and hour."""
    return counters.counter_reconciliation(_full_log(spark, data_dir), _counters(spark, data_dir))


def counter_gap_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter series with estimates for missing readings."""
    return counters.counter_gap_filling(_counters(spark, data_dir))


def gateway_level_shifts(spark: SparkSession, data_dir: str, penalty: float = 0.01) -> DataFrame:
    """When each gateway address's share of all traffic changed lastingly."""
    return counters.gateway_level_shifts(_counters(spark, data_dir), penalty)


def url_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which parts of each site carry its traffic."""
    return templates.url_templates(_full_log(spark, data_dir))
