"""Hand-worked cases for the rule-file and dictionary checks and the ingest rules."""

import datetime as dt

from edrscope.operators.validation import dictionary_issues, gateway_issues
from edrscope.schema import GATEWAY_SCHEMA


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def cond(value, text=None):
    return {"value": value, "text": text}


def test_gateway_issues(spark):
    # Made-up rule rows for the test, one of each problem.
    rows = [
        ("gw-a", [{"condition": [cond("10.0.0.1")]}, {"condition": [cond("10.0.0.1")]}]),
        ("gw-b", [{"condition": [cond("10.0.0.1"), cond(" 10.0.0.9 ")]}]),
        ("gw-c", None),
        ("gw-d", [{"condition": [cond(None, "old"), cond("")]}]),
        ("gw-a", [{"condition": [cond("10.0.0.2")]}]),
        ("gw-e", []),
    ]
    config = spark.createDataFrame(rows, GATEWAY_SCHEMA)
    assert bag(gateway_issues(config)) == sorted(
        [
            ("no_rules", "gw-c", None, 1),
            ("no_rules", "gw-e", None, 1),
            ("missing_address", "gw-d", None, 2),
            ("padded_address", "gw-b", " 10.0.0.9 ", 1),
            ("repeated_pair", "gw-a", "10.0.0.1", 2),
            ("shared_address", "gw-a", "10.0.0.1", 2),
            ("shared_address", "gw-b", "10.0.0.1", 1),
            ("repeated_name", "gw-a", None, 2),
        ],
        key=repr,
    )


def test_dictionary_issues(spark):
    # Made-up dictionary entries for the test.
    rows = [
        ("application/json", "json"),
        ("application/json", "json"),
        ("application/x-thing", "json"),
        ("application/x-thing", "xml"),
        ("application/js ", "javascript"),
        ("text/html", "text"),
        ("application/new", "brand new"),
    ]
    df = spark.createDataFrame(rows, "http_content_type string, content_category string")
    assert bag(dictionary_issues(df)) == sorted(
        [
            ("repeated", "application/json", 2),
            ("repeated", "application/x-thing", 2),
            ("conflict", "application/x-thing", 2),
            ("padded", "application/js ", 1),
            ("not_application", "text/html", 1),
            ("unknown_category", "text/html", 1),
            ("unknown_category", "application/new", 1),
        ],
        key=repr,
    )
