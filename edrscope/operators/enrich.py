"""Enrichment: add domain, URL pieces, content category and gateway names to log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrscope.functions.content import content_category, is_application, keyword_category
from edrscope.functions.url import domain_fallback, domain_name, url_parts
from edrscope.operators.joins import join_dimension
from edrscope.sources.dictionary import dictionary_lookup

URL = "http_url"
CONTENT_TYPE = "http_content_type"


def with_domain(df: DataFrame, url: str = URL, name: str = "domain_name") -> DataFrame:
    """Add the third ``/``-piece of the URL; ``''`` when unknown."""
    return df.withColumn(name, domain_name(url))


def with_url_parts(df: DataFrame, url: str = URL, name: str = "url_parts") -> DataFrame:
    """Add the URL split at every ``/`` into an array of pieces."""
    return df.withColumn(name, url_parts(url))


def with_domain_fallback(df: DataFrame, url: str = URL, name: str = "domain") -> DataFrame:
    """Add a domain that also handles bare host names."""
    return df.withColumn(name, domain_fallback(url))


def with_application_flag(
    df: DataFrame, content_type: str = CONTENT_TYPE, name: str = "is_application"
) -> DataFrame:
    """Add 1 when the content type begins with ``application/``, else 0 (null gives 0)."""
    return df.withColumn(name, F.coalesce(is_application(content_type).cast("int"), F.lit(0)))


def with_content_category(
    df: DataFrame, content_type: str = CONTENT_TYPE, name: str = "content_category"
) -> DataFrame:
    """Add the content category by the keyword rule; never null, ``''`` when unknown."""
    return df.withColumn(name, content_category(content_type))


def with_content_category_exact(
    df: DataFrame,
    dictionary: DataFrame,
    content_type: str = CONTENT_TYPE,
    name: str = "content_category",
) -> DataFrame:
    """Add the content category by exact lookup of application types in ``dictionary``.

    The dictionary is collapsed to one row per key (a key with two categories fails the job)
    and joined on the raw value, so each log row stays one row.
    """
    lookup = dictionary_lookup(dictionary).select(
        F.col("http_content_type").alias("_dict_key"), F.col("content_category").alias("_dict_category")
    )
    joined = join_dimension(
        df, lookup, on=F.col(content_type) == F.col("_dict_key"), how="left"
    )
    return joined.withColumn(
        name, content_category(content_type, lookup=F.col("_dict_category"))
    ).drop("_dict_key", "_dict_category")


def with_gateway(df: DataFrame, pairs: DataFrame, address: str = "ggsn_ip") -> DataFrame:
    """Attach ``ggsn_name`` by exact address equality with the gateway pairs.

    Inner join: rows with a null or unlisted address drop out, and a row whose address is listed
    under two names, or in a repeated rule, appears once per matching pair.
    """
    dim = pairs.select(F.col("ggsn_ip").alias(address), "ggsn_name")
    return join_dimension(df, dim, on=address, how="inner")


def build_content_dictionary(df: DataFrame, content_type: str = CONTENT_TYPE) -> DataFrame:
    """Distinct application content types seen in the log with their keyword category.

    Values that match no keyword are left out.
    """
    distinct = df.select(F.col(content_type).alias("http_content_type")).where(
        is_application("http_content_type")
    ).distinct()
    return distinct.withColumn("content_category", keyword_category("http_content_type")).where(
        F.col("content_category") != ""
    )
