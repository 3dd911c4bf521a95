"""Checks of the gateway rule file and the content dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrscope.functions.content import APPLICATION_PREFIX, KNOWN_CATEGORIES


def _null():
    return F.lit(None).cast("string")


def gateway_issues(config: DataFrame) -> DataFrame:
    """Problems in gateway rows: one row per (issue, ggsn_name, ggsn_ip) with occurrences.

    Issues: ``no_rules`` (null or empty rule), ``missing_address`` (condition value null or
    ''), ``padded_address`` (value with surrounding white space), ``repeated_pair`` (a name and
    value pair more than once), ``shared_address`` (a value under two or more names, one row
    per name) and ``repeated_name`` (a name on more than one row).
    """
    named = config.select(F.col("name").alias("ggsn_name"), "rule")
    no_rules = (
        named.where(F.col("rule").isNull() | (F.size("rule") == 0))
        .groupBy("ggsn_name")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit("no_rules").alias("issue"), "ggsn_name", _null().alias("ggsn_ip"), "occurrences")
    )
    pairs = named.select("ggsn_name", F.explode("rule").alias("r")).select(
        "ggsn_name", F.explode("r.condition").alias("c")
    ).select("ggsn_name", F.col("c.value").alias("ggsn_ip"))
    missing = (
        pairs.where(F.col("ggsn_ip").isNull() | (F.col("ggsn_ip") == ""))
        .groupBy("ggsn_name")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit("missing_address").alias("issue"), "ggsn_name", _null().alias("ggsn_ip"), "occurrences")
    )
    padded = (
        pairs.where(F.col("ggsn_ip") != F.trim(F.col("ggsn_ip"), F.lit(" \t\n\r")))
        .groupBy("ggsn_name", "ggsn_ip")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit("padded_address").alias("issue"), "ggsn_name", "ggsn_ip", "occurrences")
    )
    pair_counts = pairs.where(F.col("ggsn_ip").isNotNull()).groupBy("ggsn_name", "ggsn_ip").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    repeated = pair_counts.where(F.col("occurrences") > 1).select(
        F.lit("repeated_pair").alias("issue"), "ggsn_name", "ggsn_ip", "occurrences"
    )
    names_per_ip = pair_counts.where(F.col("ggsn_ip") != "").groupBy("ggsn_ip").agg(
        F.countDistinct("ggsn_name").alias("_names")
    )
    shared = (
        pair_counts.join(names_per_ip.where(F.col("_names") > 1), "ggsn_ip")
        .select(F.lit("shared_address").alias("issue"), "ggsn_name", "ggsn_ip", "occurrences")
    )
    repeated_name = (
        named.groupBy("ggsn_name")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit("repeated_name").alias("issue"), "ggsn_name", _null().alias("ggsn_ip"), "occurrences")
    )
    return (
        no_rules.unionByName(missing)
        .unionByName(padded)
        .unionByName(repeated)
        .unionByName(shared)
        .unionByName(repeated_name)
    )


def dictionary_issues(dictionary: DataFrame) -> DataFrame:
    """Problems in dictionary entries: one row per (issue, http_content_type) with occurrences.

    Issues: ``repeated`` (a key on more than one row), ``conflict`` (a key with two or more
    categories), ``padded`` (surrounding white space), ``not_application`` (a key not starting
    with ``application/``) and ``unknown_category`` (a category the keyword rule never gives).
    """
    known = F.array(*[F.lit(c) for c in KNOWN_CATEGORIES])
    per_key = dictionary.groupBy("http_content_type").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("content_category").alias("_categories"),
        F.max(F.when(~F.array_contains(known, F.col("content_category")), 1).otherwise(0)).alias(
            "_unknown"
        ),
    )
    key = F.col("http_content_type")
    issues = F.array_compact(
        F.array(
            F.when(F.col("occurrences") > 1, F.lit("repeated")),
            F.when(F.col("_categories") > 1, F.lit("conflict")),
            F.when(key != F.trim(key, F.lit(" \t\n\r")), F.lit("padded")),
            F.when(~F.coalesce(key.startswith(APPLICATION_PREFIX), F.lit(False)), F.lit("not_application")),
            F.when(F.col("_unknown") == 1, F.lit("unknown_category")),
        )
    )
    return per_key.select(F.explode(issues).alias("issue"), "http_content_type", "occurrences")
