"""Run reports over a named log table and append them to partitioned report tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edrscope.plans.reports import REPORTS, run_report
from edrscope.plans.shared_totals import report_from_totals, shared_totals
from edrscope.session import shared_dir
from edrscope.sources.dictionary import read_dictionary
from edrscope.sources.gateways import gateway_pairs, read_gateway_xml
from edrscope.sources.log import read_log
from edrscope.sources.tables import write_table

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)

# Log columns each report reads; the scan projects only these.
REPORT_INPUTS: dict[str, tuple[str, ...]] = {
    "domain_hits_tonnage": ("hour", "minute", "http_url", "http_reply_code",
                            "transaction_uplink_bytes", "transaction_downlink_bytes"),
    "content_type_contribution": ("hour", "minute", "http_url", "http_content_type",
                                  "http_reply_code", "transaction_uplink_bytes",
                                  "transaction_downlink_bytes"),
    "top_subscribers": ("hour", "radius_user_name", "transaction_uplink_bytes",
                        "transaction_downlink_bytes"),
    "top_subscribers_by_category": ("hour", "radius_user_name", "http_content_type",
                                    "http_reply_code", "transaction_uplink_bytes",
                                    "transaction_downlink_bytes"),
    "gateway_tonnage": ("hour", "ggsn_ip", "transaction_uplink_bytes",
                        "transaction_downlink_bytes"),
}


def write_counted(df: DataFrame, table: str, partition_by: Iterable[str], fmt: str, mode: str) -> int:
    """Write ``df`` to ``table`` and return the number of rows written.

    The count is observed while the write runs, so the report is computed once.
    """
    observation = Observation()
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    write_table(observed, table, list(partition_by), fmt=fmt, mode=mode)
    return int(observation.get["rows"])


def materialize_report(
    spark: SparkSession,
    report: str,
    source_table: str,
    table: str,
    gateway_xml: str | None = None,
    fmt: str = "orc",
    mode: str = "append",
    dictionary: str | None = None,
    as_written: bool = False,
) -> DataFrame:
    """Run ``report`` over log table ``source_table`` and write it to ``table``.

    The destination is created if missing and partitioned by the report's partition columns
    (hour and minute for the domain and content reports, hour for the others). In append mode
    a second run over the same input doubles every row. ``dictionary`` names a content dictionary
    table; ``as_written`` selects the older definitions (see :mod:`edrscope.plans.reports`). Returns
    one row: report, table_name, rows_written.
    """
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; one of {sorted(REPORTS)}")
    if report == "gateway_tonnage" and gateway_xml is None:
        raise ValueError("gateway_tonnage needs the gateway rule file (gateway_xml)")
    log = read_log(spark, source_table, REPORT_INPUTS[report])
    pairs = gateway_pairs(read_gateway_xml(spark, gateway_xml)) if report == "gateway_tonnage" else None
    listed = read_dictionary(spark, dictionary) if dictionary else None
    rows = write_counted(run_report(report, log, pairs, listed, as_written), table, REPORTS[report].partition_by, fmt, mode)
    return spark.createDataFrame([(report, table, rows)], SUMMARY_SCHEMA)


def materialize_all_reports(
    spark: SparkSession,
    source_table: str,
    gateway_xml: str,
    tables: dict[str, str] | None = None,
    fmt: str = "orc",
    mode: str = "append",
    dictionary: str | None = None,
    as_written: bool = False,
) -> DataFrame:
    """Write all five reports from one reading of the log; one summary row per report.

    The log is read once, into totals that all reports share (see :mod:`edrscope.plans.shared_totals`),
    so every report sees the same snapshot. If a report fails the job stops and names it; tables
    already written are left as they are. ``dictionary`` and ``as_written`` are those of
    :func:`materialize_report`.
    """
    tables = {**{name: spec.table for name, spec in REPORTS.items()}, **(tables or {})}
    needed = sorted({c for cols in REPORT_INPUTS.values() for c in cols})
    pairs = gateway_pairs(read_gateway_xml(spark, gateway_xml))
    listed = read_dictionary(spark, dictionary) if dictionary else None
    totals = shared_totals(read_log(spark, source_table, needed), listed, as_written)
    summary = []
    for name, spec in REPORTS.items():
        try:
            rows = write_counted(report_from_totals(name, totals, pairs, as_written), tables[name], spec.partition_by, fmt, mode)
        except Exception as exc:
            raise RuntimeError(f"report {name} failed: {exc}") from exc
        summary.append((name, tables[name], rows))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def _control_total(report: str) -> Column:
    """Aggregate that receivers recompute to check a load: bytes, or names in all three lists."""
    if "total_bytes" in REPORTS[report].columns:
        return F.sum("total_bytes")
    if "tonnage_per_domain" in REPORTS[report].columns:
        return F.sum("tonnage_per_domain")
    return F.sum(sum((F.size(c) for c in REPORTS[report].columns[-3:]), F.lit(0)))


def extend_original_tables(log: DataFrame, pairs: DataFrame, dictionary: DataFrame, database: str) -> DataFrame:
    """Append all five reports, under their older definitions, to their ORC tables in ``database``.

    Missing tables are created in the database's own location; earlier rows stay. The domain and
    content reports are the as-written ones, and the leaderboards by category look application
    types up in ``dictionary``. All reports are computed before the first is written, so a dictionary
    key with two categories, say, leaves every table as it was. Returns table_name, hour,
    rows_written and control_total for every table and hour that got rows.
    """
    shared_dir(log.sparkSession)
    rows = {
        name: run_report(name, log, pairs, dictionary, as_written=True).checkpoint(eager=True) for name in REPORTS
    }
    summaries = []
    for name, report in rows.items():
        spec = REPORTS[name]
        write_table(report, f"{database}.{spec.table}", spec.partition_by)
        summaries.append(
            report.groupBy(F.lit(spec.table).alias("table_name"), "hour").agg(
                F.count(F.lit(1)).alias("rows_written"), _control_total(name).cast("bigint").alias("control_total")
            )
        )
    return reduce(DataFrame.unionByName, summaries)
