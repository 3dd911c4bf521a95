"""All five reports from one aggregate of the log, which is read once.

Every report is a grouping of the same bytes and hits: by minute, domain and content; by hour,
subscriber and content; or by hour and gateway address. One aggregation computes the three groupings
side by side, and its rows, far fewer than the log's, are all that the reports need.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrscope.functions.measures import DOWN, UP, is_success
from edrscope.functions.url import domain_name
from edrscope.plans.reports import (
    REPORTS,
    SUBSCRIBER,
    category_contributions,
    gateway_tonnage,
    leaders_by_category,
    top_subscribers,
    with_category,
)
from edrscope.session import shared_dir

_SITES, _SUBSCRIBERS, _GATEWAYS = "sites", "subscribers", "gateways"  # the groupings


def shared_totals(log: DataFrame, dictionary: DataFrame | None = None, as_written: bool = False) -> DataFrame:
    """Records and bytes of ``log`` in the three groupings, written to the shared folder.

    ``grouping`` tells which one a row belongs to; columns of the others are null. ``domain_name`` is
    null unless the record is a 2xx with a known domain, ``content_category`` unless it is a 2xx with
    a content type, and ``shown_category`` is what the content report shows of it.
    """
    counted = is_success() & F.col("http_content_type").isNotNull()
    rows = with_category(log, dictionary).select(
        "hour",
        "minute",
        F.when(is_success() & (domain_name("http_url") != ""), domain_name("http_url")).alias("domain_name"),
        F.when(counted, F.col("http_reply_code").cast("string") if as_written else F.col("content_category")).alias("shown_category"),
        SUBSCRIBER,
        F.when(counted, F.col("content_category")).alias("content_category"),
        "ggsn_ip",
        UP,
        DOWN,
    )
    sites = ["hour", "minute", "domain_name", "shown_category"]
    subscribers = ["hour", SUBSCRIBER, "content_category"]
    gateways = ["hour", "ggsn_ip"]
    every = ["hour", "minute", "domain_name", "shown_category", SUBSCRIBER, "content_category", "ggsn_ip"]
    grouping = F.when(F.grouping("minute") == 0, _SITES).when(F.grouping("ggsn_ip") == 0, _GATEWAYS).otherwise(_SUBSCRIBERS)
    sets = [[F.col(c) for c in keys] for keys in (sites, subscribers, gateways)]
    totals = rows.groupingSets(sets, *every).agg(
        grouping.alias("grouping"), F.count(F.lit(1)).alias("hits"), F.sum(UP).alias(UP), F.sum(DOWN).alias(DOWN)
    )
    path = f"{shared_dir(log.sparkSession)}/report-totals-{uuid4().hex}"
    totals.write.partitionBy("grouping").parquet(path)
    return log.sparkSession.read.schema(totals.schema).parquet(path)


def report_from_totals(name: str, totals: DataFrame, pairs: DataFrame, as_written: bool = False) -> DataFrame:
    """Report ``name`` from :func:`shared_totals`; equal to the report over the log itself."""
    if name in ("domain_hits_tonnage", "content_type_contribution"):
        sites = totals.where((F.col("grouping") == _SITES) & F.col("domain_name").isNotNull())
        keys = ["hour", "minute", "domain_name"]
        if name == "domain_hits_tonnage":
            total = F.sum(DOWN if as_written else UP) + F.sum(DOWN)
            out = sites.groupBy(*keys).agg(F.sum("hits").alias("hits"), total.alias("total_bytes"))
        else:
            known = sites.where("shown_category <> ''")
            out = category_contributions(known.select(*keys, F.col("shown_category").alias("content_category"), (F.col(UP) + F.col(DOWN)).alias("_t")))
    elif name == "gateway_tonnage":
        out = gateway_tonnage(totals.where(F.col("grouping") == _GATEWAYS), pairs)
    else:
        subscribers = totals.where(F.col("grouping") == _SUBSCRIBERS)
        if name == "top_subscribers":
            out = top_subscribers(subscribers)
        else:
            known = subscribers.where("content_category <> ''")
            out = leaders_by_category(known.withColumnsRenamed({UP: "up", DOWN: "down"}))
    return out.select(*REPORTS[name].columns)
