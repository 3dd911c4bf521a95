"""Declared schemas of the inputs and the column lists the reports use."""

from __future__ import annotations

from pyspark.sql import types as T

# The traffic log: one row per HTTP transaction seen by a probe.
EDR_SCHEMA = T.StructType(
    [
        T.StructField("edr_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("radius_user_name", T.StringType()),
        T.StructField("ggsn_ip", T.StringType()),
        T.StructField("http_url", T.StringType()),
        T.StructField("http_content_type", T.StringType()),
        T.StructField("http_reply_code", T.IntegerType()),
        T.StructField("transaction_uplink_bytes", T.LongType()),
        T.StructField("transaction_downlink_bytes", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)
EDR_COLUMNS: tuple[str, ...] = tuple(f.name for f in EDR_SCHEMA.fields)

# The nine log columns the five reports read, in report order.
REPORT_COLUMNS: tuple[str, ...] = (
    "hour",
    "minute",
    "radius_user_name",
    "ggsn_ip",
    "http_url",
    "http_content_type",
    "http_reply_code",
    "transaction_uplink_bytes",
    "transaction_downlink_bytes",
)

# Gateway rules as rows: one per ``ggsn`` element, its ``rule`` children in file order, each
# holding its ``condition`` children (address attribute and element text).
CONDITION_TYPE = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("text", T.StringType())]
)
RULE_TYPE = T.StructType([T.StructField("condition", T.ArrayType(CONDITION_TYPE))])
GATEWAY_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("rule", T.ArrayType(RULE_TYPE))]
)

# The same shape as the XML reader sees it: attributes carry a ``_`` prefix and the element
# text is read into ``_text``. Declared so the shape never depends on the file's contents.
XML_CONDITION_TYPE = T.StructType(
    [T.StructField("_value", T.StringType()), T.StructField("_text", T.StringType())]
)
XML_GATEWAY_SCHEMA = T.StructType(
    [
        T.StructField("_name", T.StringType()),
        T.StructField(
            "rule",
            T.ArrayType(T.StructType([T.StructField("condition", T.ArrayType(XML_CONDITION_TYPE))])),
        ),
    ]
)

DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("http_content_type", T.StringType()),
        T.StructField("content_category", T.StringType()),
    ]
)
