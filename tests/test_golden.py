"""Hand-worked cases: small logs built here, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from edrscope import jobs
from edrscope.functions import content_category, domain_fallback, domain_name, share_pct
from edrscope.operators import leaderboard
from edrscope.plans import reports
from edrscope.schema import REPORT_COLUMNS
from edrscope.sources.gateways import gateway_pairs, read_gateway_xml

# Made-up log rows for the test, with results worked out by hand.
LOG_ROWS = [
    (10, 0, "u1", "192.0.2.1", "http://a.example/x", "text/html", 200, 10, 100),
    (10, 0, "u2", "192.0.2.1", "https://a.example/y", "application/json", 206, 20, 200),
    (10, 0, "u1", "192.0.2.2", "http://a.example/z", "image/png", 200, 5, 65),
    (10, 0, "u3", "192.0.2.2", "http://a.example/d", "application/pdf", 299, 1, 99),
    (10, 0, "u3", "192.0.2.3", "http://a.example/r", "text/html", 300, 7, 70),
    (10, 0, "u2", "192.0.2.9", "http://a.example/i", "text/html", 199, 3, 30),
    (10, 5, "u4", "192.0.2.3", "b.example/p", "text/css", 200, 4, 400),
    (10, 5, "u4", "192.0.2.3", "b.example/p/q", None, 200, 2, 20),
    (10, 5, None, None, None, "video/mp4", 200, 50, 500),
    (11, 0, "u1", "192.0.2.1", "http://z.example:8080/", "text/plain", 204, 0, 0),
    (11, 0, "u2", "192.0.2.2", "http://n.example/", "text/plain", 200, None, 8),
    (11, 0, "u3", "192.0.2.3", "http://n.example/", "text/plain", None, 6, 6),
    (None, 0, "u5", "192.0.2.1", "http://a.example/", "text/html", 200, 1, 2),
]
LOG_SCHEMA = (
    "hour int, minute int, radius_user_name string, ggsn_ip string, http_url string, "
    "http_content_type string, http_reply_code int, transaction_uplink_bytes bigint, "
    "transaction_downlink_bytes bigint"
)

GATEWAY_XML = """<gateways>
  <ggsn name="gw-a">
    <rule><condition value="192.0.2.1">primary</condition></rule>
    <rule><condition value="192.0.2.2"/></rule>
  </ggsn>
  <ggsn name="gw-b">
    <rule><condition value="192.0.2.2"/></rule>
    <rule><condition value="192.0.2.3"/></rule>
  </ggsn>
  <ggsn name="gw-c"></ggsn>
</gateways>
"""


@pytest.fixture(scope="module")
def log(spark):
    assert tuple(c.split()[0] for c in LOG_SCHEMA.split(", ")) == REPORT_COLUMNS
    return spark.createDataFrame(LOG_ROWS, LOG_SCHEMA)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_domain_rules(spark):
    cases = [
        ("http://a.example/x", "a.example", "a.example"),
        ("http://A.example:8080/x", "A.example:8080", "A.example:8080"),
        ("http://a.example?q=1", "a.example?q=1", "a.example?q=1"),
        ("//a.example/x", "a.example", "a.example"),
        ("a.example", "", "a.example"),
        ("a.example/p", "", "a.example"),
        ("a.example/p/", "", ""),
        ("a.example/p/q", "q", "q"),
        ("http://", "", ""),
        ("", "", ""),
        (None, "", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "u string")
    got = df.select("u", domain_name("u"), domain_fallback("u")).collect()
    assert [tuple(r) for r in got] == cases


def test_content_category_rule(spark):
    cases = [
        ("text/html; charset=utf-8", "text"),
        ("application/json; charset=utf-8", "json"),
        ("application/octet-streamapplication/json", "json"),
        ("application/zip, application/octet-stream", "binary stream"),
        ("application/pdf", ""),
        ("Application/json", "Application"),
        ("application", "application"),
        (" text/html", " text"),
        ("/", ""),
        ("", ""),
        ("application/ld+json", "json"),
        ("application/json; charset=UTF-8", "json"),
        (None, ""),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "c string")
    got = df.select("c", content_category("c")).collect()
    assert [tuple(r) for r in got] == cases


def test_share_rounding(spark):
    cases = [(1, 32, 3.12), (3, 32, 9.38), (23, 4000, 0.58), (49, 4000, 1.22), (0, 0, None), (1, 8, 12.5)]
    df = spark.createDataFrame([c[:2] for c in cases], "p bigint, t bigint")
    got = [r[0] for r in df.select(share_pct("p", "t")).collect()]
    assert got == [c[2] for c in cases]


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([("a", 9), ("b", 5), ("c", 5), ("d", 1)], ["a", "b", "c"]),
        ([("a", 9), ("b", 9), ("c", 5)], ["a", "b"]),
        ([(None, 9), ("a", 5), ("b", 1)], ["a"]),
        ([("b", 9), ("a", None)], ["b", "a"]),
    ],
)
def test_leaderboard_ties_and_nulls(spark, rows, expected):
    df = spark.createDataFrame([(1, n, v) for n, v in rows], "g int, name string, m bigint")
    out = leaderboard(df, ["g"], "name", {"top": "m"}, 2).collect()
    assert [r["top"] for r in out] == [expected]


def test_domain_hits_tonnage(log):
    assert bag(reports.domain_hits_tonnage(log)) == sorted(
        [
            (10, 0, "a.example", 4, 500),
            (10, 5, "q", 1, 22),
            (11, 0, "z.example:8080", 1, 0),
            (11, 0, "n.example", 1, None),
            (None, 0, "a.example", 1, 3),
        ],
        key=repr,
    )
    written = {(r[0], r[1], r[2]): r[4] for r in reports.domain_hits_tonnage(log, as_written=True).collect()}
    assert written == {
        (10, 0, "a.example"): 928,
        (10, 5, "q"): 40,
        (11, 0, "z.example:8080"): 0,
        (11, 0, "n.example"): 16,
        (None, 0, "a.example"): 4,
    }


def test_content_type_contribution(log):
    assert bag(reports.content_type_contribution(log)) == sorted(
        [
            (10, 0, "a.example", "text", 27.5, 400),
            (10, 0, "a.example", "json", 55.0, 400),
            (10, 0, "a.example", "image", 17.5, 400),
            (11, 0, "z.example:8080", "text", None, 0),
            (11, 0, "n.example", "text", None, None),
            (None, 0, "a.example", "text", 100.0, 3),
        ],
        key=repr,
    )
    assert bag(reports.content_type_contribution(log, as_written=True)) == sorted(
        [
            (10, 0, "a.example", "200", 36.0, 500),
            (10, 0, "a.example", "206", 44.0, 500),
            (10, 0, "a.example", "299", 20.0, 500),
            (11, 0, "z.example:8080", "204", None, 0),
            (11, 0, "n.example", "200", None, None),
            (None, 0, "a.example", "200", 100.0, 3),
        ],
        key=repr,
    )


def test_top_subscribers(log):
    got = {r[0]: tuple(r[1:]) for r in reports.top_subscribers(log).collect()}
    assert got == {
        10: (["u2", "u1", "u3", "u4"], ["u4", "u2", "u3", "u1"], ["u4", "u2", "u1", "u3"]),
        11: (["u3", "u1", "u2"], ["u2", "u3", "u1"], ["u3", "u1", "u2"]),
    }


def test_top_subscribers_by_category(log):
    got = {(r[0], r[1]): tuple(r[2:]) for r in reports.top_subscribers_by_category(log).collect()}
    assert got == {
        (10, "text"): (["u1", "u4"], ["u4", "u1"], ["u1", "u4"]),
        (10, "json"): (["u2"], ["u2"], ["u2"]),
        (10, "image"): (["u1"], ["u1"], ["u1"]),
        (10, "video"): ([], [], []),
        (11, "text"): (["u1", "u2"], ["u2", "u1"], ["u1", "u2"]),
    }


def test_gateway_tonnage_from_xml(spark, log, tmp_path):
    (tmp_path / "rules.xml").write_text(GATEWAY_XML)
    config = read_gateway_xml(spark, str(tmp_path / "rules.xml"))
    rows = {r["name"]: r["rule"] for r in config.collect()}
    assert rows["gw-c"] is None
    assert rows["gw-a"][0]["condition"][0]["text"] == "primary"
    assert bag(reports.gateway_tonnage(log, gateway_pairs(config))) == sorted(
        [
            (10, "gw-a", "192.0.2.1", 330),
            (10, "gw-a", "192.0.2.2", 170),
            (10, "gw-b", "192.0.2.2", 170),
            (10, "gw-b", "192.0.2.3", 503),
            (11, "gw-a", "192.0.2.1", 0),
            (11, "gw-a", "192.0.2.2", None),
            (11, "gw-b", "192.0.2.2", None),
            (11, "gw-b", "192.0.2.3", 12),
            (None, "gw-a", "192.0.2.1", 3),
        ],
        key=repr,
    )


def test_gateway_xml_shapes(spark, tmp_path):
    # One rule per gateway, a rule with two conditions, a repeated rule and a padded address:
    # the declared schema keeps every shape, with no inference.
    (tmp_path / "r.xml").write_text(
        """<gateways>
  <ggsn name="one"><rule><condition value="10.0.0.1"/></rule></ggsn>
  <ggsn name="two"><rule><condition value="10.0.0.2"/><condition value=" 10.0.0.3 ">x</condition></rule></ggsn>
  <ggsn name="rep"><rule><condition value="10.0.0.4"/></rule><rule><condition value="10.0.0.4"/></rule></ggsn>
</gateways>"""
    )
    pairs = bag(gateway_pairs(read_gateway_xml(spark, str(tmp_path / "r.xml"))))
    assert pairs == sorted(
        [("one", "10.0.0.1"), ("two", "10.0.0.2"), ("two", " 10.0.0.3 "), ("rep", "10.0.0.4"), ("rep", "10.0.0.4")],
        key=repr,
    )


def test_top_k_respects_null_metric_and_null_key(spark):
    from edrscope.operators import top_k_per_group

    df = spark.createDataFrame(
        [(None, "a", 5), (None, "b", None), (1, "c", 3), (1, "d", 3), (1, "e", 1)],
        "hour int, n string, total bigint",
    )
    got = bag(top_k_per_group(df, ["hour"], "total", 1).select("hour", "n", "rank"))
    assert got == sorted([(None, "a", 1), (1, "c", 1), (1, "d", 1)], key=repr)
    ranked = bag(top_k_per_group(df, ["hour"], "total", 5).where(F.col("hour").isNull()).select("n", "rank"))
    assert ranked == [("a", 1), ("b", 2)]


def test_sessions_do_not_depend_on_adaptive_execution(spark, data_root):
    def found():
        return sorted(map(str, jobs.subscriber_sessions(spark, f"{data_root}/sf0.001").collect()))

    adaptive = found()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert found() == adaptive
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
