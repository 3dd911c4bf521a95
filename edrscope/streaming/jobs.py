"""The streaming jobs.

Each ``start_*`` function starts a query over the collector feed at ``feed`` with its state in
``checkpoint`` and returns it; by default it processes what is available and stops
(``availableNow``), and running it again later with the same checkpoint picks up only new
files. Each ``read_*`` function returns the job's current result from its output folder.

Aggregating streams keep no state and drop no row: each batch writes the sums of its own rows,
and the batches are added up when the result is read. A record counts however late it arrives, and
one with a clock far ahead has no influence on others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from edrscope.functions.content import content_category
from edrscope.functions.measures import DOWN, UP, is_success
from edrscope.functions.time import utc_date
from edrscope.functions.url import domain_name
from edrscope.operators.enrich import with_gateway
from edrscope.operators.ranking import leaderboard
from edrscope.operators.sessions import sessions_from_buckets
from edrscope.operators.shares import share_of_total
from edrscope.plans import ingest
from edrscope.schema import EDR_COLUMNS, EDR_SCHEMA
from edrscope.sources.log import RAW_RECORD
from edrscope.streaming.closing import BUCKET, BUCKET_KEYS, DOMAIN, session_closer
from edrscope.streaming.feed import DEFAULT_FILES_PER_TRIGGER, read_feed
from edrscope.streaming.sinks import (
    batch_writer,
    newest_batch_before,
    read_batches,
    stored_sums,
    totals_per_key,
    write_batch,
)

def _start(df: DataFrame, name: str, checkpoint: str, mode: str, sink, once: bool = True) -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(sink).start()


def _byte_sums(length: str, *keys: str) -> Callable[[DataFrame], DataFrame]:
    """Sums of a batch's bytes each way per event-time window of ``length`` and ``keys``."""

    def summarise(batch: DataFrame) -> DataFrame:
        sums = batch.groupBy(F.window("event_time", length), *keys).agg(F.sum(UP).alias("up"), F.sum(DOWN).alias("down"))
        return sums.select(F.col("window.start").alias("window_start"), *keys, "up", "down")

    return summarise


def _successful_domains(feed: DataFrame) -> DataFrame:
    return (
        feed.where(F.col("event_time").isNotNull() & is_success())
        .withColumn("domain_name", domain_name("http_url"))
        .where(F.col("domain_name") != "")
    )


# ------------------------------------------------------------------ domain hits and bytes

_DOMAIN_MINUTE = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("domain_name", T.StringType()),
        T.StructField("hits", T.LongType()),
        T.StructField("up", T.LongType()),
        T.StructField("down", T.LongType()),
    ]
)
_DOMAIN_KEYS = ["window_start", "window_end", "domain_name"]


def start_domain_hits_tonnage(
    spark: SparkSession,
    feed: str,
    output: str,
    checkpoint: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    once: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Hits and bytes per domain per event-time minute, late rows counted."""

    def summarise(batch: DataFrame) -> DataFrame:
        sums = batch.groupBy(F.window("event_time", "1 minute"), "domain_name").agg(
            F.count(F.lit(1)).alias("hits"), F.sum(UP).alias("up"), F.sum(DOWN).alias("down")
        )
        return sums.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "domain_name", "hits", "up", "down"
        )

    rows = _successful_domains(read_feed(spark, feed, files_per_trigger))
    sink = batch_writer(output, summarise, _DOMAIN_KEYS, _DOMAIN_MINUTE, compact_every)
    return _start(rows, "domain_hits_tonnage", checkpoint, "append", sink, once)


def read_domain_hits_tonnage(spark: SparkSession, output: str) -> DataFrame:
    """Current hits and bytes per (window_start, domain_name)."""
    sums = totals_per_key(spark, output, _DOMAIN_KEYS, _DOMAIN_MINUTE)
    return sums.select(*_DOMAIN_KEYS, "hits", (F.col("up") + F.col("down")).alias("total_bytes"))


# ------------------------------------------------------------------ gateway bytes

_GATEWAY_HOUR = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("ggsn_name", T.StringType()),
        T.StructField("ggsn_ip", T.StringType()),
        T.StructField("up", T.LongType()),
        T.StructField("down", T.LongType()),
    ]
)
_GATEWAY_KEYS = ["window_start", "ggsn_name", "ggsn_ip"]


def start_gateway_tonnage(
    spark: SparkSession,
    feed: str,
    pairs: DataFrame,
    output: str,
    checkpoint: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    once: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Bytes per gateway name and address per event-time hour.

    The gateway pairs are a static table joined to every batch; they are broadcast when their
    row count is within the broadcast bound, otherwise joined by key.
    """
    rows = read_feed(spark, feed, files_per_trigger).where(F.col("event_time").isNotNull())
    matched = with_gateway(rows.select("event_time", "ggsn_ip", UP, DOWN), pairs)
    sink = batch_writer(output, _byte_sums("1 hour", "ggsn_name", "ggsn_ip"), _GATEWAY_KEYS, _GATEWAY_HOUR, compact_every)
    return _start(matched, "gateway_tonnage", checkpoint, "append", sink, once)


def read_gateway_tonnage(spark: SparkSession, output: str) -> DataFrame:
    """Current bytes per (window_start, ggsn_name, ggsn_ip)."""
    sums = totals_per_key(spark, output, _GATEWAY_KEYS, _GATEWAY_HOUR)
    return sums.select(*_GATEWAY_KEYS, (F.col("up") + F.col("down")).alias("total_bytes"))


# ------------------------------------------------------------------ content mix

_CATEGORY_MINUTE = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("domain_name", T.StringType()),
        T.StructField("content_category", T.StringType()),
        T.StructField("up", T.LongType()),
        T.StructField("down", T.LongType()),
    ]
)
_CATEGORY_KEYS = ["window_start", "domain_name", "content_category"]


def start_content_type_contribution(
    spark: SparkSession,
    feed: str,
    output: str,
    checkpoint: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    once: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Byte sums per (event-time minute, domain, content category).

    Shares of the domain total are taken when the result is read, from the current sums, so
    a late row updates both its category and its domain's total.
    """
    rows = (
        _successful_domains(read_feed(spark, feed, files_per_trigger))
        .where(F.col("http_url").isNotNull() & F.col("http_content_type").isNotNull())
        .withColumn("content_category", content_category("http_content_type"))
        .where(F.col("content_category") != "")
    )
    sums = _byte_sums("1 minute", "domain_name", "content_category")
    sink = batch_writer(output, sums, _CATEGORY_KEYS, _CATEGORY_MINUTE, compact_every)
    return _start(rows, "content_type_contribution", checkpoint, "append", sink, once)


def read_content_type_contribution(spark: SparkSession, output: str) -> DataFrame:
    """Each category's rounded share of its domain's bytes per window, from the current sums."""
    sums = totals_per_key(spark, output, _CATEGORY_KEYS, _CATEGORY_MINUTE)
    t = sums.withColumn("_t", F.col("up") + F.col("down"))
    shared = share_of_total(t, ["window_start", "domain_name"], "_t", "tonnage_per_domain", "contribution_per_domain")
    return shared.select(
        "window_start", "domain_name", "content_category", "contribution_per_domain",
        F.col("tonnage_per_domain").cast("bigint").alias("tonnage_per_domain"),
    )


# ------------------------------------------------------------------ subscriber leaderboards

_SUBSCRIBER_HOUR = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("radius_user_name", T.StringType()),
        T.StructField("up", T.LongType()),
        T.StructField("down", T.LongType()),
    ]
)
_SUBSCRIBER_KEYS = ["window_start", "radius_user_name"]


def start_top_subscribers(
    spark: SparkSession,
    feed: str,
    output: str,
    checkpoint: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    once: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Byte sums per (event-time hour, subscriber); the leaderboards are ranked on read."""
    rows = read_feed(spark, feed, files_per_trigger).where(F.col("event_time").isNotNull())
    sink = batch_writer(output, _byte_sums("1 hour", "radius_user_name"), _SUBSCRIBER_KEYS, _SUBSCRIBER_HOUR, compact_every)
    return _start(rows, "top_subscribers", checkpoint, "append", sink, once)


def read_top_subscribers(spark: SparkSession, output: str, k: int = 10) -> DataFrame:
    """Per hour window, the top-``k`` subscribers by upload, download and total bytes, ties kept."""
    sums = totals_per_key(spark, output, _SUBSCRIBER_KEYS, _SUBSCRIBER_HOUR)
    totals = sums.withColumn("total", F.col("up") + F.col("down"))
    return leaderboard(
        totals,
        ["window_start"],
        "radius_user_name",
        {"top10_by_upload": "up", "top10_by_download": "down", "top10_by_total": "total"},
        k,
    )


# ------------------------------------------------------------------ hot subscriber alerts

_ALERT = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("radius_user_name", T.StringType()),
        T.StructField("total_bytes", T.LongType()),
    ]
)
DEFAULT_ALERT_BYTES = 100_000_000


def start_hot_subscriber_alerts(
    spark: SparkSession,
    feed: str,
    output: str,
    checkpoint: str,
    threshold: int = DEFAULT_ALERT_BYTES,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    once: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Bytes per subscriber per five-minute window; windows over ``threshold`` raise alerts.

    Each batch's sums are kept in ``output/state``; a window's first crossing of the threshold is
    appended once to ``output/alerts``.
    """
    rows = read_feed(spark, feed, files_per_trigger).where(
        F.col("radius_user_name").isNotNull() & F.col("event_time").isNotNull()
    )
    state_path, alerts_path = f"{output}/state", f"{output}/alerts"

    def summarise(batch: DataFrame) -> DataFrame:
        carried = F.coalesce(F.col(UP), F.lit(0)) + F.coalesce(F.col(DOWN), F.lit(0))
        sums = batch.groupBy(F.window("event_time", "5 minutes"), "radius_user_name").agg(F.sum(carried).alias("total_bytes"))
        return sums.select(F.col("window.start").alias("window_start"), "radius_user_name", "total_bytes")

    write_sums = batch_writer(state_path, summarise, _SUBSCRIBER_KEYS, _ALERT, compact_every)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_sums(batch, batch_id)
        # Only windows this batch touches can cross the threshold now. The filter on time reaches
        # the Parquet scan, whose statistics skip files of older windows.
        touched = read_batches(batch.sparkSession, state_path, _ALERT).where(F.col("_batch") == batch_id)
        earliest = touched.agg(F.min("window_start")).first()[0]
        recent = F.col("window_start") >= F.lit(earliest)
        raised = read_batches(batch.sparkSession, alerts_path, _ALERT).where((F.col("_batch") < batch_id) & recent)
        over = totals_per_key(batch.sparkSession, state_path, _SUBSCRIBER_KEYS, _ALERT).where(
            recent & (F.col("total_bytes") > threshold)
        )
        new = over.join(touched.select(*_SUBSCRIBER_KEYS), _SUBSCRIBER_KEYS, "left_semi")
        write_batch(new.join(raised.select(*_SUBSCRIBER_KEYS), _SUBSCRIBER_KEYS, "left_anti"), alerts_path, batch_id)

    return _start(rows, "hot_subscriber_alerts", checkpoint, "append", sink, once)


def read_hot_subscriber_alerts(spark: SparkSession, output: str, threshold: int = DEFAULT_ALERT_BYTES) -> DataFrame:
    """Windows whose current total is over ``threshold``: one row per window and subscriber."""
    current = totals_per_key(spark, f"{output}/state", _SUBSCRIBER_KEYS, _ALERT)
    return current.where(F.col("total_bytes") > threshold)


# ------------------------------------------------------------------ de-duplication


# Ids already passed on are kept in RocksDB: on the executors' disks, behind Bloom filters, with
# only the changes of each micro-batch written to the checkpoint. Counting them would look up every
# new id once more.
_IDS_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start_remembering(writer: DataStreamWriter, spark: SparkSession, path: str) -> StreamingQuery:
    """Start a de-duplicating query; it copies the session's settings, which are then put back."""
    before = {key: spark.conf.get(key, None) for key in _IDS_ON_DISK}
    for key, value in _IDS_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        return writer.start(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def first_received_stream(feed: DataFrame) -> DataFrame:
    """Pass each ``edr_id`` on once, as its first-received copy, however late a file arrives.

    Ids are remembered without a time limit, so no record is lost behind a watermark and none
    passes twice. Within one micro-batch both copies of a record can be present; rows are
    hash-partitioned by id and each partition is sorted by arrival (vectorised, in Arrow) before
    the de-duplication, whose own exchange maps every partition onto itself, so the earliest copy
    is the one kept.
    """

    # Arrival first, then every other column, nulls last: the same order the batch
    # de-duplication uses, so copies received at the same time resolve the same way.
    order = ["ingest_time", "source_file"] + [
        c for c in feed.columns if c not in ("edr_id", "ingest_time", "source_file")
    ]

    def sort_partition(batches):
        # Defined here so it is shipped by value to the Python workers.
        import pyarrow as pa
        import pyarrow.compute as pc

        collected = list(batches)
        if not collected:
            return
        table = pa.Table.from_batches(collected)
        indices = pc.sort_indices(
            table, sort_keys=[(c, "ascending") for c in order], null_placement="at_end"
        )
        yield from table.take(indices).to_batches()

    ordered = feed.repartition("edr_id").mapInArrow(sort_partition, feed.schema)
    return ordered.dropDuplicates(["edr_id"])


def start_edr_dedup(
    spark: SparkSession,
    feed: str,
    output: str,
    checkpoint: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    once: bool = True,
) -> StreamingQuery:
    """De-duplicated feed written to Parquet files at ``output`` (exactly once)."""
    deduped = first_received_stream(read_feed(spark, feed, files_per_trigger))
    writer = (
        deduped.writeStream.queryName("edr_dedup")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if once:
        writer = writer.trigger(availableNow=True)
    return _start_remembering(writer, spark, output)


def read_parquet_output(spark: SparkSession, output: str, schema: T.StructType = EDR_SCHEMA) -> DataFrame:
    """Rows of a streaming file sink, as its commit log lists them."""
    return spark.read.schema(schema).parquet(output)


# ------------------------------------------------------------------ ingest

INGESTED_SCHEMA = T.StructType([*EDR_SCHEMA.fields, T.StructField("event_date", T.DateType())])
QUARANTINE_SCHEMA = T.StructType(
    [
        *EDR_SCHEMA.fields,
        T.StructField(RAW_RECORD, T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)


def start_ingest(
    spark: SparkSession,
    feed: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    once: bool = True,
    fmt: str = "parquet",
) -> list[StreamingQuery]:
    """Load new collector files into the clean log (partitioned by event_date, hour) and the
    quarantine (partitioned by ingest_date), each file once. Two queries share the feed.

    A micro-batch's clean rows are brought together by hour before they are written, so it adds one
    file to each hour it has rows for, and not one from every task."""
    checked = ingest.with_problems(read_feed(spark, feed, files_per_trigger, fmt=fmt))
    good = first_received_stream(checked.where(F.size("problems") == 0).select(*EDR_COLUMNS)).withColumn(
        "event_date", utc_date("event_time")
    )
    good = good.repartition("event_date", "hour")
    bad = ingest.bad_records(checked)
    queries = []
    for name, df, path, parts in (
        ("ingest_clean", good, table_path, ["event_date", "hour"]),
        ("ingest_quarantine", bad, quarantine_path, ["ingest_date"]),
    ):
        writer = (
            df.writeStream.queryName(name)
            .format("parquet")
            .partitionBy(*parts)
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .outputMode("append")
        )
        if once:
            writer = writer.trigger(availableNow=True)
        queries.append(_start_remembering(writer, spark, path))
    return queries


# ------------------------------------------------------------------ late rows

_WATERMARK_STATE = T.StructType([T.StructField("max_event_time", T.TimestampType())])


def start_late_rows_quarantine(
    spark: SparkSession,
    feed: str,
    output: str,
    checkpoint: str,
    delay_seconds: int = 3600,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    once: bool = True,
) -> StreamingQuery:
    """Route each row to ``output/on_time`` or ``output/late`` by its file's watermark.

    A file's watermark is the latest event time among all rows of earlier files (ordered by
    their first arrival) minus ``delay_seconds``; a row is late when its event time is null or
    before it. Within a batch, files are ordered and a running maximum over the per-file
    summaries (one row per file) gives each file's watermark; the maximum carried between
    batches is stored per batch id under ``output/state``.
    """
    state_path = f"{output}/state"
    delay = delay_seconds * 1_000_000

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        # Each state row is the running maximum, so only the newest earlier one is read.
        previous = newest_batch_before(spark_, state_path, batch_id)
        carried = None
        if previous is not None:
            carried = spark_.read.schema(_WATERMARK_STATE).parquet(previous).first()["max_event_time"]
        # One row per file of this batch, at most files_per_trigger rows. The batch itself is read again for
        # each output, which costs less than keeping a copy of it.
        files = batch.groupBy("source_file").agg(
            F.min("ingest_time").alias("_arrival"), F.max("event_time").alias("_max_event")
        ).persist()
        order = Window.orderBy("_arrival", "source_file").rowsBetween(Window.unboundedPreceding, -1)
        earlier = F.max("_max_event").over(order)
        if carried is not None:
            earlier = F.greatest(earlier, F.lit(carried))
        marks = files.select(
            "source_file",
            F.timestamp_micros(F.unix_micros(earlier) - F.lit(delay)).alias("_watermark"),
        )
        routed = batch.join(F.broadcast(marks), "source_file").withColumn(
            "is_late",
            F.col("event_time").isNull()
            | F.coalesce(F.col("event_time") < F.col("_watermark"), F.lit(False)),
        ).select(*EDR_COLUMNS, "is_late")
        try:
            write_batch(routed.where(~F.col("is_late")), f"{output}/on_time", batch_id)
            write_batch(routed.where(F.col("is_late")), f"{output}/late", batch_id)
            new_max = files.agg(F.max("_max_event").alias("m")).first()["m"]
        finally:
            files.unpersist()
        top = max([m for m in (carried, new_max) if m is not None], default=None)
        write_batch(spark_.createDataFrame([(top,)], _WATERMARK_STATE), state_path, batch_id)

    return _start(read_feed(spark, feed, files_per_trigger), "late_rows_quarantine", checkpoint, "append", sink, once)


def read_late_rows(spark: SparkSession, output: str) -> DataFrame:
    """Every routed row with ``is_late``, from the on-time and late outputs."""
    schema = T.StructType([*EDR_SCHEMA.fields, T.StructField("is_late", T.BooleanType())])
    return (
        read_batches(spark, f"{output}/on_time", schema)
        .unionByName(read_batches(spark, f"{output}/late", schema))
        .drop("_batch")
    )


# ------------------------------------------------------------------ sessions

SESSION_GAP_SECONDS = 1800


def start_subscriber_sessions(
    spark: SparkSession,
    deduplicated: str,
    output: str,
    checkpoint: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    once: bool = True,
    wait_seconds: int = 300,
    compact_every: int | None = None,
) -> list[StreamingQuery]:
    """Announce sessions as they close, and keep what is needed to show all of them with their domains.

    Reads the de-duplicated feed written by :func:`start_edr_dedup`. Closed sessions are appended to
    ``output/closed`` (see :mod:`edrscope.streaming.closing`); records may take ``wait_seconds`` to
    arrive without a correction. Summaries per subscriber, 30-minute bucket and domain are kept
    besides, from which :func:`read_subscriber_sessions` assembles open and closed sessions.
    """
    rows = read_feed(spark, deduplicated, files_per_trigger)
    closer = session_closer(output, SESSION_GAP_SECONDS, wait_seconds, compact_every)
    return [_start(rows, "subscriber_sessions", checkpoint, "append", closer, once)]


def read_subscriber_sessions(spark: SparkSession, output: str) -> DataFrame:
    """Sessions assembled from the current bucket summaries and the domains in them."""
    path = f"{output}/buckets"
    buckets = totals_per_key(spark, path, BUCKET_KEYS, BUCKET)
    domains = T.StructType([f for f in BUCKET if f.name in BUCKET_KEYS]).add(DOMAIN)
    items = stored_sums(spark, path, domains).where(F.col("domain_name") != "")
    out = sessions_from_buckets(buckets, items, "radius_user_name", SESSION_GAP_SECONDS, "domain_name")
    return out.select(
        "radius_user_name", "session_start", "session_end", "records", "total_bytes",
        F.col("items").alias("domains"),
    )


