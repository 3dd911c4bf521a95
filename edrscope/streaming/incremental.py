"""Keeping the domain report table current as collector files arrive.

Each micro-batch writes the sums of its own rows beside the query's checkpoint, under the batch's
id. The report table is brought up to date from them by replacing only the (hour, minute)
partitions that have new rows: once at the end of a run over the available files, or after every
micro-batch of a query that keeps running. A single micro-batch has rows for most minutes of the
day, so merging each one would write the whole table again every time.

The merge writes the total of all sums of a key, not an increment. A batch replayed after a stop
replaces its own sums, and a merge that was cut short is repeated with the same outcome, so no file
is counted twice or missed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from edrscope.functions.measures import DOWN, UP, is_success
from edrscope.functions.url import domain_name
from edrscope.sources.tables import merge_partitions
from edrscope.streaming.feed import DEFAULT_FILES_PER_TRIGGER, drain, read_feed
from edrscope.streaming.sinks import BATCH, batch_writer, mark_batch, newest_batch, read_batches, totals_per_key

REPORT_KEYS = ("hour", "minute", "domain_name")
REPORT_PARTITIONS = ("hour", "minute")
_SUMS = T.StructType(
    [
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("domain_name", T.StringType()),
        T.StructField("hits", T.LongType()),
        T.StructField("up", T.LongType()),
        T.StructField("down", T.LongType()),
    ]
)


def _same(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> Column:
    """Whether rows of ``a`` and ``b`` agree in ``keys``; null matches null."""
    return reduce(lambda x, y: x & y, [a[c].eqNullSafe(b[c]) for c in keys])


def upsert_partitions(
    updates: DataFrame,
    table: str,
    keys: Sequence[str],
    partition_by: Sequence[str],
    fmt: str = "orc",
) -> None:
    """Insert or replace ``updates`` rows in ``table`` by ``keys`` (null keys match null).

    Only partitions that ``updates`` touches are read and rewritten.
    """

    def replace(present: DataFrame, new: DataFrame) -> DataFrame:
        return present.join(new, _same(present, new, keys), "left_anti").unionByName(new)

    merge_partitions(updates, table, partition_by, replace, fmt)


def _merge_sums(spark: SparkSession, checkpoint: str, table: str, fmt: str, replayed: int | None = None) -> None:
    """Bring ``table`` up to date with the sums that were written since the last merge.

    Sums of batch ``replayed`` and later are merged even if they have been before.
    """
    sums, merged = f"{checkpoint}/sums", f"{checkpoint}/merged"
    newest, done = newest_batch(spark, sums), newest_batch(spark, merged, before=replayed)
    if newest is not None and newest == done:
        return
    written = read_batches(spark, sums, _SUMS)
    new = (written if done is None else written.where(F.col(BATCH) > done)).select(*REPORT_KEYS).distinct()
    totals = totals_per_key(spark, sums, REPORT_KEYS, _SUMS)
    updates = totals.join(new, _same(totals, new, REPORT_KEYS), "left_semi").select(
        *REPORT_KEYS, "hits", (F.col("up") + F.col("down")).alias("total_bytes")
    ).persist()
    try:
        upsert_partitions(updates, table, REPORT_KEYS, REPORT_PARTITIONS, fmt)
    finally:
        updates.unpersist()
    if newest is not None:
        mark_batch(spark, merged, newest)


def start_incremental_domain_report(
    spark: SparkSession,
    feed: str,
    table: str,
    checkpoint: str,
    files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER,
    fmt: str = "orc",
    once: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Process new collector files under ``feed`` and merge their counts into ``table``.

    With ``once`` this returns when all available files are processed and merged. Otherwise the
    query keeps running and merges after every micro-batch; ``compact_every`` then bounds how many
    batches of sums a merge adds up.
    """
    rows = (
        read_feed(spark, feed, files_per_trigger)
        .where(is_success())
        .withColumn("domain_name", domain_name("http_url"))
        .where(F.col("domain_name") != "")
    )

    def summarise(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*REPORT_KEYS).agg(F.count(F.lit(1)).alias("hits"), F.sum(UP).alias("up"), F.sum(DOWN).alias("down"))

    write_sums = batch_writer(f"{checkpoint}/sums", summarise, REPORT_KEYS, _SUMS, compact_every)

    def write_and_merge(batch: DataFrame, batch_id: int) -> None:
        write_sums(batch, batch_id)
        _merge_sums(batch.sparkSession, checkpoint, table, fmt, replayed=batch_id)

    writer = rows.writeStream.queryName("incremental_domain_report").option("checkpointLocation", checkpoint)
    if not once:
        return writer.foreachBatch(write_and_merge).start()
    query = writer.trigger(availableNow=True).foreachBatch(write_sums).start()
    drain(query)
    _merge_sums(spark, checkpoint, table, fmt)
    return query


def read_report(spark: SparkSession, table: str) -> DataFrame:
    """The report table's current rows in report column order."""
    spark.catalog.refreshTable(table)  # a running query replaces its files
    return spark.table(table).select(*REPORT_KEYS, "hits", "total_bytes")
