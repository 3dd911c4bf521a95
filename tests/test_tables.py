"""Report tables: append, partition layout, partition replacement, re-registration, counts."""

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from edrscope import jobs
from edrscope.plans import reports
from edrscope.sources.log import read_log
from edrscope.sources import tables
from edrscope.sources.tables import merge_partitions, overwrite_partitions, write_table


def _report(spark, data_root):
    path = f"{data_root}/sf0.001"
    jobs.register_parquet_tables(spark, path)
    return reports.run_report("domain_hits_tonnage", read_log(spark, "edr_logs", jobs.reports_inputs("domain_hits_tonnage")))


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def _location(spark, table):
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]


def test_append_twice_doubles_rows_and_partitions_by_folder(spark, data_root):
    report = _report(spark, data_root)
    n = report.count()
    table = _name("appended")
    write_table(report, table, ["hour", "minute"])
    write_table(report, table, ["hour", "minute"])
    back = spark.table(table)
    assert back.columns == ["domain_name", "hits", "total_bytes", "hour", "minute"]
    assert back.count() == 2 * n
    root = _location(spark, table).replace("file:", "")
    hours = [d for d in os.listdir(root) if d.startswith("hour=")]
    assert len(hours) == report.select("hour").distinct().count()
    first = os.path.join(root, sorted(hours)[0])
    assert all(d.startswith("minute=") for d in os.listdir(first) if not d.startswith((".", "_")))
    files = [f for f in os.listdir(os.path.join(first, os.listdir(first)[0])) if f.endswith(".orc")]
    assert files


def test_append_keeps_rows_when_catalog_forgot_the_table(spark, data_root):
    report = _report(spark, data_root)
    n = report.count()
    table = _name("forgotten")
    write_table(report, table, ["hour", "minute"])
    spark.sql(f"DROP TABLE {table}")
    write_table(report, table, ["hour", "minute"])
    assert spark.table(table).count() == 2 * n


def test_partition_overwrite_is_idempotent_and_keeps_other_partitions(spark, data_root):
    report = _report(spark, data_root)
    table = _name("rerun")
    overwrite_partitions(report, table, ["hour", "minute"])
    overwrite_partitions(report, table, ["hour", "minute"])
    assert spark.table(table).count() == report.count()
    some = report.where("hour = 3")
    overwrite_partitions(some, table, ["hour", "minute"])
    assert spark.table(table).count() == report.count()


def test_materialize_report_counts_rows(spark, data_root):
    table = _name("materialized")
    path = f"{data_root}/sf0.001"
    first = jobs.materialize_report(spark, path, "top_subscribers", "edr_logs", table).collect()
    second = jobs.materialize_report(spark, path, "top_subscribers", "edr_logs", table).collect()
    assert first[0]["report"] == "top_subscribers" and first[0]["table_name"] == table
    assert first[0]["rows_written"] == second[0]["rows_written"] > 0
    assert spark.table(table).count() == 2 * first[0]["rows_written"]
    assert spark.table(table).columns[-1] == "hour"


def test_ingest_quarantines_with_reasons(spark, data_root):
    path = f"{data_root}/odd"
    clean, quarantine = _name("clean"), _name("quarantine")
    good = jobs.edr_ingest(spark, path, table=clean, quarantine_table=quarantine)
    assert good.count() == spark.table(clean).count()
    bad = spark.table(quarantine)
    reasons = {r[0] for r in bad.selectExpr("explode(split(reason, ',')) AS r").distinct().collect()}
    assert "missing_event_time" in reasons and "bad_reply_code" in reasons
    jobs.edr_ingest(spark, path, table=clean, quarantine_table=quarantine)
    assert spark.table(clean).count() == good.count()


def test_appends_side_by_side_keep_every_row(spark):
    table = _name("parallel")
    rows = spark.range(4000).selectExpr("id", "id % 7 AS part")
    write_table(rows, table, ["part"])
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda _: write_table(rows, table, ["part"]), range(3)))
    assert spark.table(table).count() == 4 * 4000


def test_first_writes_side_by_side_keep_every_row(spark):
    table = _name("first")
    rows = spark.range(4000).selectExpr("id", "id % 7 AS part")
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda _: write_table(rows, table, ["part"]), range(8)))
    assert spark.table(table).count() == 8 * 4000
    assert spark.table(table).where("part = 3").count() == 8 * rows.where("part = 3").count()


def test_a_table_lands_in_its_database(spark):
    database = _name("reports")
    spark.sql(f"CREATE DATABASE {database}")
    write_table(spark.range(3).selectExpr("id", "1 AS part"), f"{database}.t1", ["part"])
    assert f"/{database}.db/t1" in _location(spark, f"{database}.t1")


def _merge(spark, table, rows):
    new = spark.createDataFrame(rows, "id long, value long, part long")
    merge_partitions(new, table, ["part"], lambda present, new: present.join(new, "id", "left_anti").unionByName(new))


def test_merge_survives_a_stop_and_a_forgotten_table(spark, monkeypatch):
    table = _name("merged")
    _merge(spark, table, [(1, 10, 0), (2, 20, 0), (3, 30, 1)])
    with monkeypatch.context() as stopped:
        stopped.setattr(tables, "overwrite_partitions", None)  # stops after the merged rows are staged
        with pytest.raises(TypeError):
            _merge(spark, table, [(2, 21, 0)])
    _merge(spark, table, [(4, 40, 1)])
    spark.sql(f"DROP TABLE {table}")
    _merge(spark, table, [(4, 41, 1)])
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, 10, 0), (2, 21, 0), (3, 30, 1), (4, 41, 1)]


def test_a_later_load_keeps_earlier_records(spark, data_root, tmp_path):
    clean, quarantine = _name("clean"), _name("quarantine")
    log = spark.read.parquet(f"{data_root}/sf0.001/edr_logs.parquet").where("http_reply_code = 200 AND hour = 9 AND minute IS NOT NULL")
    first = log.where("event_time IS NOT NULL").orderBy("edr_id").limit(12)
    first.where("edr_id % 2 = 0").write.parquet(str(tmp_path / "early"))
    first.write.parquet(str(tmp_path / "late"))
    for name in ("early", "late", "early"):
        jobs.edr_ingest(spark, "", clean, quarantine, source=str(tmp_path / name))
    bad = spark.table(quarantine).select("edr_id").distinct().count()
    assert spark.table(clean).count() + bad == first.select("edr_id").distinct().count()
