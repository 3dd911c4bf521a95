"""Approximate queries hold their stated error bounds against exact answers; sampling is stable."""

import math

import pytest

from edrscope import jobs
from tests.compare import duckdb_rows

DOM = "coalesce(split_part(http_url, '/', 3), '')"
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_subscribers_per_domain(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r[0]: r[1] for r in jobs.approx_distinct_subscribers_per_domain(spark, path).collect()}
    exact = dict(duckdb_rows(path, f"""
        SELECT {DOM} AS d, count(DISTINCT radius_user_name) FROM edr_logs
        WHERE {DOM} <> '' AND radius_user_name IS NOT NULL GROUP BY 1"""))
    assert set(got) == set(exact)
    within = sum(1 for d, n in exact.items() if abs(got[d] - n) <= 0.06 * n)
    assert within >= 0.99 * len(exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_domains_per_subscriber_daily(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_domains_per_subscriber_daily(spark, path).collect()}
    exact = {(r[0], r[1]): r[2] for r in duckdb_rows(path, f"""
        SELECT CAST(timezone('UTC', event_time) AS DATE), radius_user_name, count(DISTINCT {DOM})
        FROM edr_logs WHERE {DOM} <> '' AND radius_user_name IS NOT NULL AND event_time IS NOT NULL
        GROUP BY 1, 2""")}
    assert set(got) == set(exact)
    within = sum(1 for k, n in exact.items() if abs(got[k] - n) <= 0.15 * n)
    assert within >= 0.99 * len(exact)


CAT = ("CASE WHEN http_content_type IS NULL THEN '' WHEN starts_with(http_content_type, 'application/') "
       "THEN CASE WHEN contains(http_content_type, 'javascript') THEN 'javascript' "
       "WHEN contains(http_content_type, 'json') THEN 'json' WHEN contains(http_content_type, 'xml') THEN 'xml' "
       "WHEN contains(http_content_type, 'woff') THEN 'woff font' "
       "WHEN contains(http_content_type, 'protobuf') THEN 'protobuffer' "
       "WHEN contains(http_content_type, 'octet') THEN 'binary stream' "
       "WHEN contains(http_content_type, 'zip') THEN 'zip' "
       "WHEN contains(http_content_type, 'encoded') THEN 'encoded url' ELSE '' END "
       "ELSE split_part(http_content_type, '/', 1) END")


@pytest.mark.parametrize("folder", FOLDERS)
def test_download_percentiles(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r[0]: r for r in jobs.approx_download_percentiles_by_category(spark, path).collect()}
    values = {}
    for cat, down in duckdb_rows(path, f"""
            SELECT {CAT}, transaction_downlink_bytes FROM edr_logs
            WHERE transaction_downlink_bytes IS NOT NULL"""):
        values.setdefault(cat, []).append(down)
    assert set(got) == set(values)
    for cat, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[cat]
        assert row["rows"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions, (cat, q, v)
            assert min(abs(p - target) for p in positions) <= 0.01 * n, (cat, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitter_domains(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r[0]: r[1] for r in jobs.approx_heavy_hitter_domains(spark, path).collect()}
    exact = dict(duckdb_rows(path, f"""
        SELECT {DOM}, count(*) FROM edr_logs
        WHERE http_reply_code BETWEEN 200 AND 299 AND {DOM} <> '' GROUP BY 1"""))
    total = sum(exact.values())
    for d, n in exact.items():
        if n >= total / 100:
            assert d in got
        if n < total / 200:
            assert d not in got
    for d, est in got.items():
        assert exact[d] <= est <= exact[d] + total / 200


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_by_hour(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    first = jobs.sample_edr_by_hour(spark, path, fraction=0.05, seed=7)
    rows = first.collect()
    again = jobs.sample_edr_by_hour(spark, path, fraction=0.05, seed=7).repartition(3).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    per_hour = dict(duckdb_rows(path, "SELECT hour, count(*) FROM edr_logs GROUP BY hour"))
    sampled = {}
    for r in rows:
        sampled[r["hour"]] = sampled.get(r["hour"], 0) + 1
    for hour, n in per_hour.items():
        expected = 0.05 * n
        assert abs(sampled.get(hour, 0) - expected) <= 4 * math.sqrt(expected) + 2
    whole = jobs.edr_dedup(spark, path).columns
    assert first.columns == whole
