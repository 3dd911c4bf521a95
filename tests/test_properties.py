"""Properties of the reports on the odd-rows tables: order and partitioning do not matter,
counts add up, shares add to 100 within rounding, and the one-pass leaderboard equals ranking
each metric separately and joining the lists."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from edrscope import jobs
from edrscope.functions.url import domain_name
from edrscope.plans import reports
from edrscope.sources.log import read_log


@pytest.fixture(scope="module")
def log(spark, data_root):
    jobs.register_parquet_tables(spark, f"{data_root}/odd")
    return read_log(spark, "edr_logs")


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", ["domain_hits_tonnage", "content_type_contribution", "top_subscribers",
                                  "top_subscribers_by_category"])
def test_partitioning_and_order_do_not_matter(log, name):
    shuffled = log.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    assert bag(reports.run_report(name, log)) == bag(reports.run_report(name, shuffled))


def test_hits_equal_qualifying_rows(log):
    qualifying = log.where(F.col("http_reply_code").between(200, 299)).where(domain_name("http_url") != "").count()
    assert reports.domain_hits_tonnage(log).agg(F.sum("hits")).first()[0] == qualifying


def test_shares_add_to_100_within_rounding(log):
    out = reports.content_type_contribution(log)
    # Domains whose category tonnages are all known and positive.
    clean = out.groupBy("hour", "minute", "domain_name").agg(
        F.sum("contribution_per_domain").alias("s"),
        F.count(F.lit(1)).alias("n"),
        F.min("contribution_per_domain").alias("lo"),
        F.count("contribution_per_domain").alias("known"),
        F.min("tonnage_per_domain").alias("total"),
    ).where((F.col("known") == F.col("n")) & (F.col("lo") >= 0) & (F.col("total") > 0))
    rows = clean.collect()
    assert rows
    for r in rows:
        assert abs(r["s"] - 100.0) <= 0.005 * r["n"] + 1e-9


def test_leaderboard_equals_three_ranked_branches_joined(log):
    got = {r["hour"]: tuple(r[1:]) for r in reports.top_subscribers(log).collect()}
    per = log.groupBy("hour", "radius_user_name").agg(
        F.sum("transaction_uplink_bytes").alias("up"), F.sum("transaction_downlink_bytes").alias("down")
    ).withColumn("total", F.col("up") + F.col("down"))
    branches = []
    for metric in ["up", "down", "total"]:
        w = Window.partitionBy("hour").orderBy(F.col(metric).desc_nulls_last())
        ranked = per.withColumn("r", F.rank().over(w)).where((F.col("r") <= 10))
        lists = ranked.groupBy("hour").agg(
            F.sort_array(F.collect_list(F.when(F.col("radius_user_name").isNotNull(),
                                               F.struct("r", "radius_user_name")))).alias(metric)
        )
        branches.append(lists.select("hour", F.col(f"{metric}.radius_user_name").alias(metric)))
    joined = branches[0].join(branches[1], "hour").join(branches[2], "hour")
    want = {r["hour"]: (r["up"], r["down"], r["total"]) for r in joined.collect()}
    assert got == want


def test_heavy_subscribers_with_mostly_unknown_totals(spark):
    import datetime as dt

    from edrscope.plans import analytics
    from edrscope.schema import EDR_SCHEMA

    # Made-up day: 1,000 subscribers, 600 of them with no known byte counts.
    t = dt.datetime(2026, 3, 3, 12, 0, 0)
    rows = []
    for i in range(1000):
        up = None if i < 600 else i
        rows.append((i, t, 12, 0, f"s{i:04d}", None, None, None, 200, up, up, t, "f"))
    log = spark.createDataFrame(rows, EDR_SCHEMA)
    got = sorted((r["radius_user_name"], r["rank"]) for r in analytics.heavy_subscribers(log).collect())
    assert got == sorted((f"s{999 - j:04d}", j + 1) for j in range(10))
