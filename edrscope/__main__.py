"""Command line: ``spark-submit edrscope/__main__.py <command> ...`` (or ``python -m edrscope``).

Commands:

* ``report NAME --source TABLE --table TABLE [--gateways XML] [--format orc] [--mode append]``
  runs one report over a catalog log table and writes it to a partitioned table.
* ``all --source TABLE --gateways XML [--format orc] [--mode append]`` writes all five
  reports from one snapshot of the log to their default tables.

Both take ``--dictionary TABLE`` to look application types up in a content dictionary, and
``--as-written`` to extend tables that hold the reports' older definitions.

The session comes from the submit settings (master, warehouse, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from edrscope.plans.materialize import materialize_all_reports, materialize_report
from edrscope.plans.reports import REPORTS


def parse(argv: list[str]) -> argparse.Namespace:
    """Parse the command line."""
    parser = argparse.ArgumentParser(prog="edrscope", description="Write traffic reports to tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    one = sub.add_parser("report", help="run one report")
    one.add_argument("name", choices=sorted(REPORTS))
    one.add_argument("--source", required=True, help="catalog table holding the traffic log")
    one.add_argument("--table", help="destination table (default: the report's own table)")
    one.add_argument("--gateways", help="gateway rule XML file (gateway_tonnage only)")
    every = sub.add_parser("all", help="run all five reports from one snapshot")
    every.add_argument("--source", required=True, help="catalog table holding the traffic log")
    every.add_argument("--gateways", required=True, help="gateway rule XML file")
    for p in (one, every):
        p.add_argument("--dictionary", help="catalog table listing the categories of application types")
        p.add_argument("--as-written", action="store_true", help="use the reports' older definitions")
        p.add_argument("--format", default="orc")
        p.add_argument("--mode", default="append", choices=["append", "overwrite"])
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run one command; returns the process exit code."""
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"edrscope-{args.command}").getOrCreate()
    options = {"fmt": args.format, "mode": args.mode, "dictionary": args.dictionary, "as_written": args.as_written}
    if args.command == "report":
        table = args.table or REPORTS[args.name].table
        summary = materialize_report(spark, args.name, args.source, table, args.gateways, **options)
    else:
        summary = materialize_all_reports(spark, args.source, args.gateways, **options)
    for row in summary.collect():
        print(f"{row['report']}: {row['rows_written']} rows written to {row['table_name']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
