"""Physical plans: built-in expressions only, broadcast dimensions, top-k below the shuffle."""

import pytest

from edrscope import jobs
from edrscope.operators.joins import data_bytes, join_dimension
from edrscope.plans import analytics, reports
from edrscope.sources.gateways import gateway_pairs
from edrscope.sources.log import read_log


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def log(spark, data_root):
    jobs.register_parquet_tables(spark, f"{data_root}/sf0.01")
    return read_log(spark, "edr_logs")


def test_no_python_in_any_plan(spark, log):
    pairs = gateway_pairs(spark.table("ggsn_config"))
    plans = [
        reports.domain_hits_tonnage(log),
        reports.content_type_contribution(log),
        reports.top_subscribers(log),
        reports.top_subscribers_by_category(log),
        reports.gateway_tonnage(log, pairs),
        analytics.subscriber_sessions(log),
        analytics.heavy_subscribers(log),
    ]
    for df in plans:
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_gateway_join_is_broadcast(spark, log):
    text = plan(reports.gateway_tonnage(log, gateway_pairs(spark.table("ggsn_config"))))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_leaderboards_limit_before_shuffle(log):
    for df in (reports.top_subscribers(log), reports.top_subscribers_by_category(log)):
        text = df._jdf.queryExecution().sparkPlan().toString()
        assert "WindowGroupLimit" in text


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, data_root):
    jobs.register_parquet_tables(spark, f"{data_root}/sf0.01")
    log = read_log(spark, "edr_logs", jobs.reports_inputs("domain_hits_tonnage"))
    text = plan(reports.domain_hits_tonnage(log))
    assert "ReadSchema: struct<hour:int,minute:int,http_url:string,http_reply_code:int," in text
    assert "radius_user_name" not in text
    assert "PushedFilters: [IsNotNull(http_reply_code), GreaterThanOrEqual(http_reply_code,200)" in text


def test_only_small_dimensions_are_broadcast(spark):
    fact = spark.range(10).withColumnRenamed("id", "k")
    dimension = spark.createDataFrame([(1, "ü" * 500), (2, None)], "k long, name string")
    assert data_bytes(dimension) == 2 * 24 + 1000
    assert "BroadcastHashJoin" in plan(join_dimension(fact, dimension, "k", max_broadcast_bytes=1048))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" in plan(join_dimension(fact, dimension, "k", max_broadcast_bytes=1047))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
