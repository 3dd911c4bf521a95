"""Hand-worked cases for quota breaches, transitions, readiness, busy hours and the log export."""

import datetime as dt
import hashlib
import hmac

import pytest

from edrscope.plans import analytics, behaviour, operations
from edrscope.schema import EDR_SCHEMA

DAY = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def at(hour, minute=0, second=0):
    return DAY + dt.timedelta(hours=hour, minutes=minute, seconds=second)


def make_log(spark, *records):
    """Log rows from dicts; made up for the tests."""
    rows = []
    for i, r in enumerate(records):
        full = {f.name: None for f in EDR_SCHEMA} | {"edr_id": i, "ingest_time": at(30), "source_file": "f"} | r
        rows.append(tuple(full[f.name] for f in EDR_SCHEMA))
    return spark.createDataFrame(rows, EDR_SCHEMA)


def usage(time, down, user="u", **more):
    return {"event_time": time, "radius_user_name": user, "transaction_downlink_bytes": down, **more}


def utc(value):
    return value.astimezone(dt.timezone.utc)


def test_quota_counts_all_records_of_an_instant_and_ignores_negative_bytes(spark):
    log = make_log(
        spark,
        usage(at(1), 60), usage(at(1, 0, 5), 40), usage(at(2), -5), usage(at(3, 0, 1), 1), usage(at(3, 0, 1), 7),
        usage(at(3, 0, 2), 2), usage(at(4), None), usage(at(5), 100, "exactly the quota"), usage(None, 900),
    )
    (row,) = behaviour.daily_quota_breaches(log, quota=100).collect()
    assert (row["radius_user_name"], utc(row["exceeded_at"])) == ("u", at(3, 0, 1))
    assert (row["bytes_at_breach"], row["records_after"], row["day_bytes"]) == (108, 2, 110)


def visit(time, domain, user="u", **more):
    return {"event_time": time, "radius_user_name": user, "http_url": f"http://{domain}/x", **more}


def test_transitions_within_and_across_minutes(spark):
    log = make_log(
        spark,
        visit(at(1), "a"), visit(at(1, 0, 1), "b"), visit(at(1, 0, 2), "b"), visit(at(1, 30, 2), "a"),
        visit(at(2, 0, 3), "b"), visit(at(2, 0, 3), "c"), visit(at(2, 1), "", "u"), visit(at(2, 2), "b"),
        visit(at(9), "a", "v"), visit(at(9, 1), "b", "v"),
    )
    got = {(r[0], r[1]): tuple(r[2:]) for r in behaviour.domain_transitions(log).collect()}
    # a at 1:30:02 and b at 2:00:03 are a second too far apart.
    assert got == {("a", "b"): (2, 2, 100.0), ("b", "a"): (1, 1, 50.0), ("b", "c"): (1, 1, 50.0), ("c", "b"): (1, 1, 100.0)}


def test_retention_by_first_day(spark):
    log = make_log(spark, usage(at(1), 1), usage(at(2), 1), usage(at(49), 1), usage(at(3), 1, "v"), usage(at(25), 1, "w"))
    got = sorted(tuple(r) for r in behaviour.subscriber_retention(log).collect())
    first = DAY.date()
    assert got == [(first, 0, 2, 2, 100.0), (first, 2, 1, 2, 50.0), (first + dt.timedelta(1), 0, 1, 1, 100.0)]


def test_readiness_ignores_later_copies(spark):
    arrivals = [{"event_time": at(1, i), "ingest_time": at(2, i)} for i in range(4)]
    log = make_log(spark, *arrivals, {"edr_id": 0, "event_time": at(1), "ingest_time": at(20)})
    (row,) = operations.report_readiness(log, percent=75).collect()
    assert [utc(row[c]) for c in ("event_hour", "ready_at", "complete_at")] == [at(1), at(2, 2), at(2, 3)]
    assert (row["records"], row["records_after"]) == (4, 1)


@pytest.mark.parametrize(
    ("traffic", "start", "busy"),
    [
        ([(at(10), 5)], at(9, 1), 5),  # the earliest of all windows that hold the record
        ([(at(0), 5), (at(0, 59), 5), (at(1), 5)], at(0), 10),
        ([(at(23, 59), 5), (at(23, 1), 5)], at(23), 10),
        ([(at(10), 0)], at(0), 0),
    ],
)
def test_busy_hour_starts(spark, traffic, start, busy):
    log = make_log(spark, *[usage(t, b, ggsn_ip="1") for t, b in traffic])
    pairs = spark.createDataFrame([("g", "1"), ("g", "1"), (None, "1"), ("h", "2")], "ggsn_name string, ggsn_ip string")
    (row,) = operations.gateway_busy_hour(log, pairs).collect()
    assert (row["ggsn_name"], utc(row["busy_start"]), row["busy_bytes"]) == ("g", start, busy)
    assert row["day_bytes"] == sum(b for _, b in traffic)


def test_peak_subscribers_are_carried_over_midnight(spark):
    seen = [(23, 40, "u"), (24, 5, "u"), (24, 35, "u"), (23, 50, "v"), (23, 50, "v"), (24, 35, "w"), (26, 0, "x"), (25, 6, "u")]
    log = make_log(spark, *[usage(at(h, m), 1, who, ggsn_ip="1") for h, m, who in seen])
    pairs = spark.createDataFrame([("g", "1"), ("g", "1"), (None, "1"), ("h", "2")], "ggsn_name string, ggsn_ip string")
    got = sorted(tuple(r) for r in operations.gateway_peak_subscribers(log, pairs).collect())
    # u and v meet before midnight; u stays connected, and w arrives at the instant that u's stay ends.
    assert [(g, d, n, utc(t)) for g, d, n, t in got] == [
        ("g", at(0).date(), 2, at(23, 50)), ("g", at(24).date(), 2, at(24, 35))]
    alone = operations.gateway_peak_subscribers(log.where("radius_user_name = 'u'"), pairs).collect()
    assert sorted((r.peak_subscribers, utc(r.peak_at)) for r in alone) == [(1, at(23, 40)), (1, at(24))]


def test_export_hides_names_and_pages(spark):
    urls = {
        "HTTPS://me:pw@Shop.Example:8080/a?b@c": "shop.example", "//É.example?q": "é.example", "a.example/p": "a.example",
        "http://": None, "http:///x": None, "http://http://x": "http", None: None,
    }
    log = make_log(spark, *[{"http_url": u, "radius_user_name": " Ann", "event_time": at(3, 7)} for u in urls])
    rows = operations.pseudonymised_log(log, "made-up secret").collect()
    want = hmac.new(b"made-up secret", b" Ann", hashlib.sha256).hexdigest()
    assert {r["pseudonym"] for r in rows} == {want}
    assert {utc(r["event_hour"]) for r in rows} == {at(3)}
    assert sorted(map(str, (r["site"] for r in rows))) == sorted(map(str, urls.values()))
    with pytest.raises(ValueError):
        operations.pseudonymised_log(log, "")


def test_a_gateway_hour_far_from_its_usual_traffic_is_flagged(spark):
    log = make_log(spark, *[usage(at(24 * day + 5), 1210 if day == 7 else 10, ggsn_ip="1") for day in range(12)])
    pairs = spark.createDataFrame([("g", "1")], "ggsn_name string, ggsn_ip string")
    (row,) = analytics.gateway_tonnage_anomalies(log, pairs).collect()
    # Eleven days of 10 bytes and one of 1210: mean 110, deviation 100 * sqrt(11).
    assert (row["event_date"], row["hour"], row["tonnage"], row["mean"]) == (at(24 * 7).date(), 5, 1210, 110.0)
    assert row["z"] == pytest.approx(11**0.5)
