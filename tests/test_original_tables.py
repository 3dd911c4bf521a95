"""Extending report tables that hold the older definitions, in a database of their own."""

import uuid

import pytest

from edrscope.plans.materialize import extend_original_tables
from edrscope.plans.reports import top_subscribers_by_category
from edrscope.sources.tables import write_table
from tests.test_behaviour import make_log

PAIRS = "ggsn_name string, ggsn_ip string"
DICTIONARY = "http_content_type string, content_category string"


@pytest.fixture
def database(spark):
    name = f"reports_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.fixture
def log(spark):
    record = {
        "hour": 1, "minute": 2, "radius_user_name": "u", "ggsn_ip": "1", "http_url": "http://a/x", "http_reply_code": 200,
        "http_content_type": "application/json", "transaction_uplink_bytes": 10, "transaction_downlink_bytes": 3,
    }
    unlisted = {**record, "http_content_type": "application/ld+json", "radius_user_name": "v"}
    return make_log(spark, record, unlisted, {**record, "hour": None, "http_reply_code": 404})


def test_rows_are_added_under_the_older_definitions(spark, database, log):
    earlier = spark.createDataFrame([("old", 1, 5, 1, 2)], "domain_name string, hits bigint, total_bytes bigint, hour int, minute int")
    write_table(earlier, f"{database}.domain_hits_tonnage", ["hour", "minute"])
    dictionary = spark.createDataFrame([("application/json", "json")], DICTIONARY)
    pairs = spark.createDataFrame([("g", "1")], PAIRS)
    got = sorted((tuple(r) for r in extend_original_tables(log, pairs, dictionary, database).collect()), key=str)
    assert got == [
        ("content_type_contribution", 1, 1, 26),
        ("domain_hits_tonnage", 1, 1, 12),  # downlink bytes added to themselves
        ("ggsn_name_tonnage", 1, 1, 26),
        ("ggsn_name_tonnage", None, 1, 13),
        ("top10_subscribers", 1, 1, 6),
        ("top5_content_types", 1, 1, 3),  # the unlisted type is left out
    ]
    table = spark.table(f"{database}.domain_hits_tonnage")
    assert {r["domain_name"]: r["total_bytes"] for r in table.collect()} == {"old": 5, "a": 12}
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {database}.top5_content_types").collect()
    location = next(r["data_type"] for r in detail if r["col_name"] == "Location")
    assert f"{database}.db/top5_content_types" in location


def test_conflicting_dictionary_leaves_the_tables_alone(spark, database, log):
    dictionary = spark.createDataFrame([("application/json", "json"), ("application/json", "xml")], DICTIONARY)
    with pytest.raises(Exception, match="two categories"):
        extend_original_tables(log, spark.createDataFrame([("g", "1")], PAIRS), dictionary, database)
    assert not spark.catalog.listTables(database) or all(t.isTemporary for t in spark.catalog.listTables(database))


def test_reports_use_the_keyword_rule_without_a_dictionary(log):
    (row,) = top_subscribers_by_category(log).collect()
    assert (row["content_category"], row["top10Subscriber_hits"]) == ("json", ["u", "v"])
