"""The command line parses its commands and runs a report into a table."""

import uuid

import pytest

from edrscope.__main__ import main, parse
from edrscope.session import register_parquet_tables


def test_parse_rejects_unknown_report():
    with pytest.raises(SystemExit):
        parse(["report", "no_such_report", "--source", "t"])
    args = parse(["all", "--source", "edr_logs", "--gateways", "/x.xml"])
    assert args.mode == "append" and args.format == "orc"


def test_report_command_writes_table(spark, data_root, capsys):
    register_parquet_tables(spark, f"{data_root}/sf0.001")
    table = f"cli_{uuid.uuid4().hex[:8]}"
    assert main(["report", "top_subscribers", "--source", "edr_logs", "--table", table]) == 0
    assert f"rows written to {table}" in capsys.readouterr().out
    assert spark.table(table).count() > 0
