"""Hand-worked results of the analyses for made-up traffic with nulls, ties and a repeated record."""

import pytest

from edrscope.plans import analytics
from tests.test_behaviour import at, make_log


def record(hour, user, url, code, kind, ip, up, down, time=None):
    return {
        "hour": hour, "radius_user_name": user, "http_url": url, "http_reply_code": code, "http_content_type": kind,
        "ggsn_ip": ip, "transaction_uplink_bytes": up, "transaction_downlink_bytes": down, "event_time": time,
    }


@pytest.fixture
def log(spark):
    picture = record(1, "u", "http://a/x", 200, "image/png", "1", 1, 9, at(1))
    return make_log(
        spark,
        picture,
        picture | {"edr_id": 0},
        record(1, "U", "http://a/y", 302, "text/html", "2", None, 5, at(27)),
        record(1, None, "http://b/", 200, "text/html", "1 ", 10, 10),
        record(None, "", "bare", None, None, None, None, None),
    )


@pytest.fixture
def pairs(spark):
    return spark.createDataFrame([("g", "1"), ("h", "2")], "ggsn_name string, ggsn_ip string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_traffic_by_category(log):
    top = analytics.top_content_categories_per_hour(log, k=1).select("hour", "content_category", "hits", "tonnage", "rank")
    assert rows(top) == [(1, "image", 2, 20, 1), (1, "text", 1, 20, 1)]
    assert rows(analytics.subscriber_category_mix(log)) == [("u", "image", 20, 20, 100.0)]


def test_traffic_by_domain(log):
    assert rows(analytics.reply_code_mix_per_domain(log)) == [("a", 3, 2, 1, 0, 0, 0, 66.67), ("b", 1, 1, 0, 0, 0, 0, 100.0)]
    seen = analytics.domain_first_last_seen(log)
    shown = seen.selectExpr("domain_name", "records", "subscribers", "hour(first_seen)", "hour(last_seen)", "days_seen")
    assert rows(shown) == [("a", 3, 2, 1, 3, 2), ("b", 1, 0, None, None, 0)]


def test_traffic_by_hour(log):
    assert rows(analytics.hourly_traffic_summary(log)) == [(1, 4, 3, 2, 2, 45), (None, 1, 0, 1, 0, None)]


def test_traffic_by_gateway(log, pairs):
    assert rows(analytics.unknown_gateway_traffic(log, pairs)) == [(1, "1 ", 1, 20), (None, None, 1, None)]
    assert rows(analytics.gateway_hourly_load_share(log, pairs)) == [(1, "g", 20, 20, 100.0), (1, "h", None, 20, None)]
    assert rows(analytics.gateway_category_tonnage(log, pairs)) == [(1, "g", "image", 2, 20), (1, "h", "text", 1, None)]
