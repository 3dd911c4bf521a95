"""Erasing made-up subscribers from a small stored log and its report tables."""

import uuid

import pytest

from edrscope.plans import erasure
from edrscope.plans.reports import REPORTS, run_report
from edrscope.sources.tables import write_table
from tests.compare import as_bag
from tests.test_behaviour import make_log


def record(hour, minute, name, down=10, **more):
    return {
        "hour": hour, "minute": minute, "radius_user_name": name, "ggsn_ip": "1", "http_url": "http://a/x", "http_reply_code": 200,
        "http_content_type": "text/html", "transaction_uplink_bytes": 1, "transaction_downlink_bytes": down, **more,
    }


class Stored:
    """A log partitioned by hour, with its five report tables, in a database of its own."""

    def __init__(self, spark, log):
        self.spark, self.database = spark, f"stored_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE DATABASE {self.database}")
        self.log = f"{self.database}.log"
        self.pairs = spark.createDataFrame([("g", "1")], "ggsn_name string, ggsn_ip string")
        self.tables = {name: f"{self.database}.{spec.table}" for name, spec in REPORTS.items()}
        write_table(log, self.log, ["hour"], fmt="parquet", aggregated=False)
        for name, table in self.tables.items():
            write_table(run_report(name, log, self.pairs), table, REPORTS[name].partition_by)

    def erase(self, *names):
        done = erasure.erase_subscribers(self.spark, names, self.log, self.pairs, self.tables)
        return {r["table_name"].split(".")[-1]: tuple(r)[1:] for r in done.collect()}

    def assert_holds(self, log):
        assert as_bag(self.spark.table(self.log).select(*log.columns).collect()) == as_bag(log.collect())
        for name, table in self.tables.items():
            expected = run_report(name, log, self.pairs)
            assert as_bag(self.spark.table(table).select(*expected.columns).collect()) == as_bag(expected.collect()), name

    def files(self, hour):
        return {f for f in self.spark.table(self.log).where(f"hour = {hour}").inputFiles() if f"hour={hour}/" in f}


KEPT = [record(1, 0, "b"), record(1, 0, "b"), record(1, 5, None), record(2, 0, "bob"), record(None, None, "b")]
ERASED = [
    record(1, 0, "Ünal@x", 50),
    record(1, 7, " ünal@X\t"),  # the only record of its minute
    record(3, 0, "ÜNAL@X"),  # the only record of its hour
    record(None, None, "ünal@x", http_reply_code=404),
]


@pytest.fixture
def stored(spark):
    return Stored(spark, make_log(spark, *KEPT, *ERASED))


def test_only_other_subscribers_rows_stay_and_reports_follow(spark, stored):
    untouched = stored.files(2)
    done = stored.erase("ünal@x ", "nobody")
    stored.assert_holds(make_log(spark, *KEPT))
    assert stored.files(2) == untouched
    assert done["log"] == (9, 5, 0)
    assert done["domain_hits_tonnage"] == (6, 4, 1)  # two minutes gone, one with fewer hits
    again = stored.erase("ünal@x")
    assert all(before == after and changed == 0 for before, after, changed in again.values())


@pytest.mark.parametrize("step", ["merge_partitions", "overwrite_partitions"])
def test_a_stopped_run_is_completed_by_the_next(spark, stored, monkeypatch, step):
    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(erasure, step, stop)
        with pytest.raises(KeyboardInterrupt):
            stored.erase("ünal@x")
    stored.erase("ünal@x")
    stored.assert_holds(make_log(spark, *KEPT))


def test_a_subscriber_who_is_all_of_the_log(spark):
    stored = Stored(spark, make_log(spark, *ERASED))
    assert {after for _, after, _ in stored.erase("ünal@x").values()} == {0}
