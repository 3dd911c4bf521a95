"""Audiences against exact counts, and communities against every pair of domains."""

from datetime import date, datetime, timedelta
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from edrscope.operators.components import connected_components
from edrscope.plans import audience
from edrscope.sources.log import read_log_files

VISITS = "event_time timestamp, radius_user_name string, http_url string"
T0 = datetime(2026, 3, 2, 10)


def communities_by_hand(people: dict[str, set], smallest: int, overlap: float) -> set[tuple]:
    people = {d: who for d, who in people.items() if len(who) >= smallest}
    home = {d: d for d in people}
    for a, b in combinations(people, 2):
        if len(people[a] & people[b]) / len(people[a] | people[b]) >= overlap:
            old, new = sorted((home[a], home[b]), reverse=True)
            home = {d: new if h == old else h for d, h in home.items()}
    groups = {h: [d for d in home if home[d] == h] for h in home.values()}
    return {(d, h, len(people[d]), len(groups[h]), len(set().union(*(people[x] for x in groups[h])))) for d, h in home.items()}


def test_communities_equal_those_of_all_pairs(spark, data_root):
    log = read_log_files(spark, f"{data_root}/sf0.01/edr_logs.parquet")
    people: dict[str, set] = {}
    for r in log.select("radius_user_name", "http_url").distinct().collect():
        pieces = (r.http_url or "").split("/")
        if r.radius_user_name is not None and len(pieces) > 2 and pieces[2]:
            people.setdefault(pieces[2], set()).add(r.radius_user_name)
    for smallest, overlap in ((10, 0.1), (3, 0.3)):
        got = {tuple(r) for r in audience.domain_communities(log, smallest, overlap).collect()}
        assert got == communities_by_hand(people, smallest, overlap)


def test_communities_of_planted_groups(spark):
    # Made-up visits: a site with its image host, another site, and an account that opens everything.
    used = {"site.example": range(20), "img.example": range(5, 25), "other.example": range(100, 112), "few.example": range(3)}
    rows = [(T0, f"u{i}", f"http://{d}/x") for d, who in used.items() for i in who]
    rows += [(T0, "machine", f"http://{d}/") for d in used] * 2 + [(T0, None, "http://site.example/"), (T0, "u1", None)]
    got = {tuple(r) for r in audience.domain_communities(spark.createDataFrame(rows, VISITS)).collect()}
    assert got == {
        ("site.example", "img.example", 21, 2, 26),
        ("img.example", "img.example", 21, 2, 26),
        ("other.example", "other.example", 13, 1, 13),
    }
    assert audience.domain_communities(spark.createDataFrame([], VISITS)).collect() == []


def test_audiences_that_meet_by_chance_are_not_compared_in_full(spark):
    # Made-up visits: audiences of 100 that have about two subscribers in common, and one copy.
    draw = Random(5)
    people = {f"d{i:02d}": draw.sample(range(5000), 100) for i in range(40)}
    people["copy"] = people["d00"]
    rows = [(d, f"u{i}", 100) for d, who in people.items() for i in who]
    visits = spark.createDataFrame(rows, "domain_name string, radius_user_name string, size long")
    met = sum(not set(a).isdisjoint(b) for a, b in combinations(people.values(), 2))
    possible = audience.possible_links(audience._ordered_audiences(visits, 10, 0.1), 0.1).count()
    assert met > 600 and possible < 20
    assert [tuple(r) for r in audience.linked_domains(visits, 10, 0.1).collect()] == [("copy", "d00")]


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.format_string("n%03d", F.col("id")).alias("a"), F.format_string("n%03d", F.col("id") + 1).alias("b"))
    more = spark.createDataFrame([("x", "y"), ("y", "x"), ("z", "z")], "a string, b string")
    got = {r.node: r.component for r in connected_components(links.union(more)).collect()}
    assert got == {f"n{i:03d}": "n000" for i in range(61)} | {"x": "x", "y": "x", "z": "z"}


def test_rolling_audience_is_close_to_exact_counts(spark, data_root):
    log = read_log_files(spark, f"{data_root}/sf0.01/edr_logs.parquet").where("event_time is not null and radius_user_name is not null")
    store = audience.hourly_audiences(log)
    got = {(r.domain_name, r.event_date): (r.day_subscribers, r.week_subscribers) for r in audience.rolling_audience(store).collect()}
    seen: dict[str, dict[date, set]] = {}
    for r in log.select(F.split_part("http_url", F.lit("/"), F.lit(3)).alias("d"), F.to_date("event_time").alias("day"), "radius_user_name").distinct().collect():
        if r.d:
            seen.setdefault(r.d, {}).setdefault(r.day, set()).add(r.radius_user_name)
    latest = max(day for days in seen.values() for day in days)
    want = {}
    for d, days in seen.items():
        for i in range((latest - min(days)).days + 1):
            day = min(days) + timedelta(days=i)
            week = set().union(*(days.get(day - timedelta(days=k), set()) for k in range(7)))
            want[d, day] = len(days.get(day, ())), len(week)
    assert got.keys() == want.keys()
    off = sum(abs(g - w) > max(1, 0.06 * w) for k in want for g, w in zip(got[k], want[k], strict=True))
    assert off <= 0.01 * 2 * len(want)
    assert all(got[k][0] == 0 for k in want if want[k][0] == 0)


def test_late_records_join_a_stored_audience(spark):
    def hours(*rows):
        return audience.hourly_audiences(spark.createDataFrame([(T0 + timedelta(hours=h), u, "http://a.example/") for h, u in rows], VISITS))

    store = hours((0, "u1"), (0, "u2"), (200, "u1")).union(hours((0, "u2"), (1, "u3")))
    got = {r.event_date: (r.day_subscribers, r.week_subscribers) for r in audience.rolling_audience(store).collect()}
    assert got[date(2026, 3, 2)] == (3, 3) and got[date(2026, 3, 8)] == (0, 3) and got[date(2026, 3, 9)] == (0, 0)
    assert got[date(2026, 3, 10)] == (1, 1) and len(got) == 9
    one = audience.audience_between(store, T0, T0 + timedelta(hours=1)).collect()
    assert [(r.domain_name, r.subscribers) for r in one] == [("a.example", 2)]
