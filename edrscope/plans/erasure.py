"""Erasing subscribers from the stored log and from the reports made from it.

The reports are put right first and the log last. The log's matching rows tell which hours need new
reports, so a run that stops anywhere is completed by running it again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edrscope.plans.materialize import REPORT_INPUTS
from edrscope.plans.reports import REPORTS, SUBSCRIBER
from edrscope.plans.shared_totals import report_from_totals, shared_totals
from edrscope.session import shared_dir
from edrscope.sources.tables import (
    clear_partitions,
    finish_merges,
    merge_partitions,
    overwrite_partitions,
    partition_columns,
    table_format,
)

ERASURE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("rows_changed", T.LongType()),
    ]
)


def _plain(name: Column | str) -> Column:
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", F.lit("")))


def is_one_of(subscriber: Column | str, names: Iterable[str]) -> Column:
    """True where ``subscriber`` is one of ``names``, whatever the case and the white space around it."""
    return F.coalesce(_plain(subscriber).isin(*[_plain(F.lit(n)) for n in names]), F.lit(False))


def _in_hours(hours: list[int | None]) -> Column:
    listed = F.col("hour").isin([h for h in hours if h is not None])
    return F.coalesce(listed, F.lit(None in hours))


def erase_subscribers(
    spark: SparkSession,
    names: Iterable[str],
    log_table: str,
    pairs: DataFrame,
    tables: dict[str, str] | None = None,
    dictionary: DataFrame | None = None,
    as_written: bool = False,
) -> DataFrame:
    """Delete all rows of subscribers ``names`` from ``log_table`` and make the reports of their hours anew.

    ``log_table`` must be partitioned; only partitions with matching rows are written again. ``tables``
    maps report names to their tables, each holding its report over this log alone; ``pairs``,
    ``dictionary`` and ``as_written`` are those the reports were made with. Nothing else may write to
    the tables meanwhile. Temporary files that stopped runs of other jobs left beside a table are not
    searched. Returns one row per table: table_name (the log's as given, a report's default name),
    rows_before, rows_after, and rows_changed, the rows that equal none the table held before.
    """
    parts, fmt = partition_columns(spark, log_table), table_format(spark, log_table)
    if not parts:
        raise ValueError(f"{log_table} has no partitions")
    finish_merges(spark, log_table, parts, fmt, aggregated=False)
    tables = {**{name: spec.table for name, spec in REPORTS.items()}, **(tables or {})}
    erased = is_one_of(SUBSCRIBER, list(names))
    before = {t: spark.table(t).count() for t in (log_table, *tables.values())}
    changed = dict.fromkeys(before, 0)

    log = spark.table(log_table)
    hours = [r["hour"] for r in log.where(erased).select("hour").distinct().collect()]
    if hours:
        needed = sorted({c for columns in REPORT_INPUTS.values() for c in columns})
        kept = log.where(_in_hours(hours) & ~erased).select(*needed)
        totals = shared_totals(kept, dictionary, as_written)
        for name, table in tables.items():
            report = report_from_totals(name, totals, pairs, as_written)
            changed[table] = _replace_hours(report, table, REPORTS[name].partition_by, hours)
        merge_partitions(
            log.where(erased), log_table, parts, lambda present, _: present.where(~erased), fmt, aggregated=False
        )
        # A merge leaves partitions alone that it has no rows for: those of which nothing is kept.
        clear_partitions(spark.table(log_table).where(erased & _in_hours(hours)).select(*parts), log_table)

    shown = {log_table: log_table} | {tables[name]: spec.table for name, spec in REPORTS.items()}
    rows = [(shown[t], before[t], spark.table(t).count(), changed[t]) for t in before]
    return spark.createDataFrame(rows, ERASURE_SCHEMA)


def _replace_hours(report: DataFrame, table: str, parts: Iterable[str], hours: list[int | None]) -> int:
    """Let ``table`` hold the rows of ``report`` for ``hours``; returns how many of them are new."""
    spark = report.sparkSession
    shared_dir(spark)
    report = report.checkpoint(eager=True)
    present = spark.table(table).where(_in_hours(hours))
    equal = [report[c].eqNullSafe(present[c]) for c in report.columns]
    changed = report.join(present, equal, "left_anti").count()
    filled = report.select(*parts)
    gone = present.select(*parts).join(filled, [present[c].eqNullSafe(filled[c]) for c in parts], "left_anti")
    clear_partitions(gone, table)
    overwrite_partitions(report, table, list(parts), table_format(spark, table))
    return changed
