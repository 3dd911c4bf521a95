"""The content-type dictionary: raw ``application/...`` header value to content category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dictionary(spark: SparkSession, table: str) -> DataFrame:
    """Read the dictionary table ``table`` by name."""
    return spark.table(table).select("http_content_type", "content_category")


def dictionary_lookup(dictionary: DataFrame) -> DataFrame:
    """One row per key; fails the job when a key carries two different categories.

    Repeated entries collapse to one, so a lookup join can never multiply log rows. The check
    is a ``raise_error`` inside the plan, evaluated where the dictionary is aggregated.
    """
    grouped = dictionary.groupBy("http_content_type").agg(
        F.min("content_category").alias("_lo"), F.max("content_category").alias("_hi")
    )
    return grouped.select(
        "http_content_type",
        F.when(
            F.col("_lo") != F.col("_hi"),
            F.raise_error(
                F.concat(F.lit("content dictionary key has two categories: "), F.col("http_content_type"))
            ),
        )
        .otherwise(F.col("_lo"))
        .cast("string")
        .alias("content_category"),
    )
