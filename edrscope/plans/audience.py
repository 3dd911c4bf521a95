"""Who uses which domains: audiences over any period, and domains used by the same subscribers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edrscope.functions.time import hour_start, utc_date
from edrscope.functions.url import domain_name
from edrscope.operators.components import connected_components
from edrscope.session import shared_dir

SUBSCRIBER = "radius_user_name"
_DETAIL = 12  # 4096 registers: a standard error of 1.6%, and exact while audiences are small


def _visits(log: DataFrame) -> DataFrame:
    return log.withColumn("domain_name", domain_name("http_url")).where(
        F.col(SUBSCRIBER).isNotNull() & (F.col("domain_name") != "")
    )


# ------------------------------------------------------------------ audiences over time


def hourly_audiences(log: DataFrame) -> DataFrame:
    """A mergeable summary of the distinct subscribers of each domain and UTC hour.

    Summaries of one hour may be made from parts of the log, in any order and more than once:
    merging them counts every subscriber once. Late records thus only add rows to a store.
    """
    return (
        _visits(log)
        .where(F.col("event_time").isNotNull())
        .groupBy("domain_name", hour_start("event_time").alias("event_hour"))
        .agg(F.hll_sketch_agg(SUBSCRIBER, _DETAIL).alias("audience"))
        .withColumn("event_date", utc_date("event_hour"))
    )


def audience_between(store: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Estimated subscribers of each domain from hour ``start`` up to, not including, hour ``end``."""
    hours = store.where((F.col("event_hour") >= F.lit(start)) & (F.col("event_hour") < F.lit(end)))
    return hours.groupBy("domain_name").agg(F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("subscribers"))


def rolling_audience(store: DataFrame, days: int = 7) -> DataFrame:
    """Each domain's subscribers per UTC date, and over the ``days`` dates that end with it.

    ``store`` holds rows of :func:`hourly_audiences`. Every domain has a row for each date from its
    first one to the latest of any domain.
    """
    latest = store.agg(F.max("event_date")).first()[0]
    daily = store.groupBy("domain_name", "event_date").agg(F.hll_union_agg("audience").alias("audience"))
    counts = daily.select(
        "domain_name",
        F.posexplode(F.sequence("event_date", F.date_add("event_date", days - 1))).alias("later", "date"),
        "audience",
    )
    first = store.groupBy("domain_name").agg(F.min("event_date").alias("first"))
    dates = first.select(
        "domain_name",
        F.lit(days).alias("later"),
        F.explode(F.sequence("first", F.lit(latest).cast("date"))).alias("date"),
        F.lit(None).cast("binary").alias("audience"),
    )
    on_date = F.max(F.when(F.col("later") == 0, F.hll_sketch_estimate("audience")))
    return (
        counts.where(F.col("date") <= F.lit(latest))
        .unionByName(dates)
        .groupBy("domain_name", F.col("date").alias("event_date"))
        .agg(
            F.coalesce(on_date, F.lit(0)).cast("long").alias("day_subscribers"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("week_subscribers"),
        )
    )


# ------------------------------------------------------------------ domains used together


def _shared_at_least(size: Column, smallest: int, overlap: float) -> Column:
    """The fewest subscribers that an audience of ``size`` shares with any it is linked to.

    Of a and b subscribers, a linked pair shares ``overlap / (1 + overlap) * (a + b)`` or more, and b
    is no less than ``smallest`` or ``overlap * a``.
    """
    partner = F.greatest(F.lit(float(smallest)), size * F.lit(overlap))
    return F.ceil((size + partner) * F.lit(overlap / (1 + overlap)) - F.lit(1e-6))


def _ordered_audiences(visits: DataFrame, smallest: int, overlap: float) -> DataFrame:
    """``visits`` with where each stands in its audience, subscribers of few domains first.

    ``early`` is false for the last places: linked audiences meet before those of either. Where the
    places end is read off counts per number of domains visited; those level with the last early one
    are early too. ``domain`` tells the size, the name, the ``last`` early number and how many are late.
    """
    reach = visits.groupBy(SUBSCRIBER).agg(F.count("*").alias("reach"))
    reached = visits.join(reach, SUBSCRIBER)
    rare_first = Window.partitionBy("domain_name").orderBy("reach").rowsBetween(Window.unboundedPreceding, -1)
    needed = _shared_at_least(F.col("size"), smallest, overlap)
    ends = (
        reached.groupBy("domain_name", "size", "reach")
        .agg(F.count("*").alias("level"))
        .withColumn("placed", F.coalesce(F.sum("level").over(rare_first), F.lit(0)))
        .where(F.col("placed") <= F.col("size") - needed)
        .groupBy("domain_name")
        .agg(F.max("reach").alias("last"), F.sum("level").alias("placed"))
    )
    domain = F.struct("size", "domain_name", "last", (F.col("size") - F.col("placed")).alias("late"))
    return reached.join(ends, "domain_name").select(
        SUBSCRIBER, domain.alias("domain"), (F.col("reach") <= F.col("last")).alias("early")
    )


def possible_links(ordered: DataFrame, overlap: float) -> DataFrame:
    """Pairs (a, b) of domains that may be linked, with ``met``, the subscribers early in both audiences.

    All others that a pair shares are late in the audience that ends ``first``; pairs that could not
    reach the overlap even with all of those are left out.
    """
    early = ordered.where("early")
    a, b = (early.select(SUBSCRIBER, F.col("domain").alias(side)) for side in "ab")
    fewest = (F.col("a.size") + F.col("b.size")) * F.lit(overlap / (1 + overlap)) - F.lit(1e-6)
    a_first = F.col("a.last") <= F.col("b.last")
    return (
        a.join(b, SUBSCRIBER)
        .where((F.col("a") < F.col("b")) & (F.col("a.size") >= F.col("b.size") * F.lit(overlap) - F.lit(1e-6)))
        .groupBy("a", "b")
        .agg(F.count("*").alias("met"))
        .withColumn("first", F.when(a_first, F.col("a")).otherwise(F.col("b")))
        .withColumn("second", F.when(a_first, F.col("b")).otherwise(F.col("a")))
        .where(F.col("met") + F.col("first.late") >= fewest)
    )


def linked_domains(visits: DataFrame, smallest: int, overlap: float) -> DataFrame:
    """Pairs (a, b) of domains whose audiences share ``overlap`` or more of all their subscribers.

    ``visits`` has one row per ``domain_name``, subscriber and ``size`` of the domain's audience.
    The accounts that visit most domains stand last in every audience and bring no pairs together.
    They are looked up, and the count made complete, only where a link is still possible.
    """
    ordered = _ordered_audiences(visits, smallest, overlap)
    late = ordered.where("not early").select(F.col("domain.domain_name").alias("_late_in"), SUBSCRIBER)
    anywhere = visits.select(F.col("domain_name").alias("_in"), F.col(SUBSCRIBER).alias("_who"))
    shared = (
        possible_links(ordered, overlap)
        .join(late, F.col("first.domain_name") == F.col("_late_in"), "left")
        .join(anywhere, (F.col("second.domain_name") == F.col("_in")) & (F.col(SUBSCRIBER) == F.col("_who")), "left")
        .groupBy("a", "b", "met")
        .agg((F.col("met") + F.count("_who")).alias("shared"))
    )
    either = F.col("a.size") + F.col("b.size") - F.col("shared")
    return shared.where(F.col("shared") / either >= F.lit(overlap)).select(
        F.col("a.domain_name").alias("a"), F.col("b.domain_name").alias("b")
    )


def domain_communities(log: DataFrame, smallest: int = 10, overlap: float = 0.1) -> DataFrame:
    """Domains that the same subscribers use, such as a site and its content hosts.

    Domains with fewer than ``smallest`` subscribers are left out. Two are linked if they share
    ``overlap`` or more of the subscribers of either; a community holds all domains connected by
    links and is named after the first of them.
    """
    shared_dir(log.sparkSession)
    distinct = _visits(log).select("domain_name", SUBSCRIBER).distinct()
    sizes = distinct.groupBy("domain_name").agg(F.count("*").alias("size")).where(F.col("size") >= smallest)
    visits = distinct.join(sizes, "domain_name").checkpoint(eager=True)
    found = connected_components(linked_domains(visits, smallest, overlap))
    placed = (
        visits.join(found.withColumnRenamed("node", "domain_name"), "domain_name", "left")
        .withColumn("community", F.coalesce("component", "domain_name"))
    )
    people = placed.select("community", SUBSCRIBER).distinct().groupBy("community").agg(F.count("*").alias("community_subscribers"))
    domains = placed.select("domain_name", "community", F.col("size").alias("subscribers")).distinct()
    members = domains.groupBy("community").agg(F.count("*").alias("community_domains"))
    return domains.join(members.join(people, "community"), "community").select(
        "domain_name", "community", "subscribers", "community_domains", "community_subscribers"
    )
