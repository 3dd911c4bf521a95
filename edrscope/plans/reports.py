"""The five traffic reports.

Each report is a function from the log (and, for gateways, the gateway pairs) to the report's
rows, so it composes with ``df.transform`` and is written by :mod:`edrscope.plans.materialize`.

Two reports have an ``as_written`` switch for their legacy definitions, so tables built under
them can be extended consistently: the domain report's total as downlink bytes added to
themselves, and the content report classifying the reply code instead of the content type.
The default is the evident intent.

Two reports take a ``dictionary`` (see :mod:`edrscope.sources.dictionary`): application types then
get the category listed for exactly their value, and rows with an unlisted one are left out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrscope.functions.measures import DOWN, UP, is_success, tonnage
from edrscope.functions.url import domain_name
from edrscope.operators.enrich import with_content_category, with_content_category_exact, with_gateway
from edrscope.operators.ranking import leaderboard
from edrscope.operators.shares import share_of_total

SUBSCRIBER = "radius_user_name"


def with_category(rows: DataFrame, dictionary: DataFrame | None) -> DataFrame:
    return with_content_category(rows) if dictionary is None else with_content_category_exact(rows, dictionary)


def domain_hits_tonnage(
    log: DataFrame, as_written: bool = False, time_keys: Sequence[str] = ("hour", "minute")
) -> DataFrame:
    """Hits and bytes per (time keys, domain) over 2xx rows with a known domain.

    ``hits`` counts rows (null bytes included). ``total_bytes`` is ``sum(up) + sum(down)``;
    with ``as_written`` it is ``sum(down) + sum(down)``. The time keys default to the log's hour
    and minute of day; pass e.g. ``("event_date", "hour", "minute")`` to keep days apart.
    """
    rows = log.where(is_success()).withColumn("domain_name", domain_name("http_url")).where(
        F.col("domain_name") != ""
    )
    total = (F.sum(DOWN) + F.sum(DOWN)) if as_written else tonnage()
    return rows.groupBy(*time_keys, "domain_name").agg(
        F.count(F.lit(1)).alias("hits"), total.alias("total_bytes")
    )


def content_type_contribution(
    log: DataFrame,
    as_written: bool = False,
    time_keys: Sequence[str] = ("hour", "minute"),
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Each content category's percentage of its domain's bytes per (hour, minute, domain).

    Rows: 2xx, non-null URL and content type, known domain and category. ``tonnage_per_domain``
    sums the non-null category tonnages of the domain; ``contribution_per_domain`` is the rounded
    share. With ``as_written`` the category is the reply code as text.
    """
    known = (
        log.where(is_success())
        .where(F.col("http_url").isNotNull() & F.col("http_content_type").isNotNull())
        .withColumn("domain_name", domain_name("http_url"))
        .where(F.col("domain_name") != "")
    )
    if as_written:
        rows = known.withColumn("content_category", F.col("http_reply_code").cast("string"))
    else:
        rows = with_category(known, dictionary).where(F.col("content_category") != "")
    per_category = rows.groupBy(*time_keys, "domain_name", "content_category").agg(
        tonnage().alias("_t")
    )
    return category_contributions(per_category, time_keys)


def category_contributions(per_category: DataFrame, time_keys: Sequence[str] = ("hour", "minute")) -> DataFrame:
    """The content report's rows, from the bytes ``_t`` of each domain's categories."""
    shared = share_of_total(
        per_category,
        [*time_keys, "domain_name"],
        "_t",
        total_name="tonnage_per_domain",
        share_name="contribution_per_domain",
    )
    return shared.select(
        *time_keys,
        "domain_name",
        "content_category",
        "contribution_per_domain",
        F.col("tonnage_per_domain").cast("bigint").alias("tonnage_per_domain"),
    )


# Output column names of the subscriber leaderboards, as the report tables define them.
TOP_SUBSCRIBER_COLUMNS = {
    "top10Subscribers_uploadBytes": "up",
    "top10Subscribers_downloadBytes": "down",
    "top10Subscribers_totalBytes": "total",
}
TOP_BY_CATEGORY_COLUMNS = {
    "top10Subscriber_uploadBytes": "up",
    "top10Subscriber_downloadBytes": "down",
    "top10Subscriber_hits": "hits",
}


def top_subscribers(log: DataFrame, k: int = 10, time_keys: Sequence[str] = ("hour",)) -> DataFrame:
    """Per hour, the top-``k`` subscribers by upload, download and total bytes, ties kept.

    All reply codes count. Rows with a null hour are ignored.
    """
    per_subscriber = log.groupBy(*time_keys, SUBSCRIBER).agg(
        F.sum(UP).alias("up"), F.sum(DOWN).alias("down")
    ).withColumn("total", F.col("up") + F.col("down"))
    return leaderboard(per_subscriber, list(time_keys), SUBSCRIBER, TOP_SUBSCRIBER_COLUMNS, k)


def top_subscribers_by_category(
    log: DataFrame, k: int = 5, time_keys: Sequence[str] = ("hour",), dictionary: DataFrame | None = None
) -> DataFrame:
    """Per hour and content category, the top-``k`` subscribers by upload, download and hits.

    Rows: 2xx with a non-null content type and known category. The column names say top10 for
    compatibility with existing report tables although the default cut is 5.
    """
    known = log.where(is_success() & F.col("http_content_type").isNotNull())
    rows = with_category(known, dictionary).where(F.col("content_category") != "")
    per_subscriber = rows.groupBy(*time_keys, "content_category", SUBSCRIBER).agg(
        F.sum(UP).alias("up"), F.sum(DOWN).alias("down"), F.count(F.lit(1)).alias("hits")
    )
    return leaders_by_category(per_subscriber, k, time_keys)


def leaders_by_category(per_subscriber: DataFrame, k: int = 5, time_keys: Sequence[str] = ("hour",)) -> DataFrame:
    """The category leaderboards, from each subscriber's ``up``, ``down`` and ``hits`` per category."""
    return leaderboard(
        per_subscriber, [*time_keys, "content_category"], SUBSCRIBER, TOP_BY_CATEGORY_COLUMNS, k
    )


def gateway_tonnage(log: DataFrame, pairs: DataFrame, time_keys: Sequence[str] = ("hour",)) -> DataFrame:
    """Bytes per (hour, gateway name, gateway address), names from the gateway rule file.

    All reply codes count. Unknown or null addresses drop out; an address under two names is
    counted under both, and a repeated rule counts twice.
    """
    matched = with_gateway(log.select(*time_keys, "ggsn_ip", UP, DOWN), pairs)
    return matched.groupBy(*time_keys, "ggsn_name", "ggsn_ip").agg(tonnage().alias("total_bytes"))


@dataclass(frozen=True)
class ReportSpec:
    """How a report is stored: default table name and partition columns."""

    name: str
    table: str
    partition_by: tuple[str, ...]
    columns: tuple[str, ...]


REPORTS: dict[str, ReportSpec] = {
    "domain_hits_tonnage": ReportSpec(
        "domain_hits_tonnage",
        "domain_hits_tonnage",
        ("hour", "minute"),
        ("hour", "minute", "domain_name", "hits", "total_bytes"),
    ),
    "content_type_contribution": ReportSpec(
        "content_type_contribution",
        "content_type_contribution",
        ("hour", "minute"),
        (
            "hour",
            "minute",
            "domain_name",
            "content_category",
            "contribution_per_domain",
            "tonnage_per_domain",
        ),
    ),
    "top_subscribers": ReportSpec(
        "top_subscribers",
        "top10_subscribers",
        ("hour",),
        ("hour", *TOP_SUBSCRIBER_COLUMNS),
    ),
    "top_subscribers_by_category": ReportSpec(
        "top_subscribers_by_category",
        "top5_content_types",
        ("hour",),
        ("hour", "content_category", *TOP_BY_CATEGORY_COLUMNS),
    ),
    "gateway_tonnage": ReportSpec(
        "gateway_tonnage",
        "ggsn_name_tonnage",
        ("hour",),
        ("hour", "ggsn_name", "ggsn_ip", "total_bytes"),
    ),
}


def run_report(
    name: str,
    log: DataFrame,
    pairs: DataFrame | None = None,
    dictionary: DataFrame | None = None,
    as_written: bool = False,
) -> DataFrame:
    """Run report ``name`` over ``log``; ``pairs`` are the gateway pairs for gateway_tonnage.

    ``dictionary`` and ``as_written`` matter only to the reports that have them.
    """
    if name == "domain_hits_tonnage":
        out = domain_hits_tonnage(log, as_written)
    elif name == "content_type_contribution":
        out = content_type_contribution(log, as_written, dictionary=dictionary)
    elif name == "top_subscribers":
        out = top_subscribers(log)
    elif name == "top_subscribers_by_category":
        out = top_subscribers_by_category(log, dictionary=dictionary)
    elif name == "gateway_tonnage":
        if pairs is None:
            raise ValueError("gateway_tonnage needs the gateway pairs")
        out = gateway_tonnage(log, pairs)
    else:
        raise ValueError(f"unknown report {name!r}; one of {sorted(REPORTS)}")
    return out.select(*REPORTS[name].columns)
