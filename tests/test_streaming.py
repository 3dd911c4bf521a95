"""Streaming jobs over small feeds written here: restart, late rows, first-received copies."""

import datetime as dt
import os
import time

import pytest

from edrscope.schema import EDR_SCHEMA

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def row(edr_id, minute, ingest_minute, url="http://a.example/x", up=1, down=10, user="u1",
        source="f", code=200, ct="text/html"):
    event = None if minute is None else T0 + dt.timedelta(minutes=minute)
    hour = None if event is None else event.hour
    return (edr_id, event, hour, None if event is None else event.minute, user, "192.0.2.1", url, ct, code,
            up, down, T0 + dt.timedelta(minutes=ingest_minute), source)


class SmallFeed:
    """Collector files written one by one into ``landing`` with increasing modification times."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, str(root)
        self.landing = f"{self.root}/landing"
        os.makedirs(self.landing)
        self.clock = time.time() - 10_000

    def add(self, name, rows):
        df = self.spark.createDataFrame(rows, EDR_SCHEMA)
        target = f"{self.root}/stage-{name}"
        df.coalesce(1).write.parquet(target)
        part = next(f for f in os.listdir(target) if f.endswith(".parquet"))
        path = f"{self.landing}/{name}.parquet"
        os.replace(f"{target}/{part}", path)
        self.clock += 10
        os.utime(path, (self.clock, self.clock))


@pytest.fixture
def feed(spark, tmp_path):
    return SmallFeed(spark, tmp_path)


def test_incremental_report_that_keeps_running_merges_every_batch(spark, feed):
    from edrscope.streaming import incremental

    table, ck = f"merged_live_{os.path.basename(feed.root)}", f"{feed.root}/ck"
    feed.add("f1", [row(1, 0, 1, source="f1")])
    query = incremental.start_incremental_domain_report(spark, feed.landing, table, ck, once=False, compact_every=2)
    try:
        for hits in (1, 2, 3):
            query.processAllAvailable()
            assert [r["hits"] for r in incremental.read_report(spark, table).collect()] == [hits]
            feed.add(f"g{hits}", [row(10 + hits, 0, 1, source=f"g{hits}")])
    finally:
        query.stop()
