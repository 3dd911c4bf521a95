"""The gateway rule file: ``ggsn`` elements holding ``rule`` elements holding ``condition``s.

The XML is read with a declared nested schema. An inferred schema would change shape with the
data: a file in which no gateway has two rules, or no rule two conditions, infers a struct where
an array is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrscope.schema import XML_GATEWAY_SCHEMA

ROW_TAG = "ggsn"
ROOT_TAG = "gateways"
# Element text goes to ``_text`` so it cannot collide with the ``value`` attribute.
VALUE_TAG = "_text"


def read_gateway_xml(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``ggsn`` element: ``name``, ``rule`` array of ``condition`` arrays.

    Values keep surrounding spaces. An element without rules has a null ``rule``.
    """
    raw = (
        spark.read.format("xml")
        .option("rowTag", ROW_TAG)
        .option("valueTag", VALUE_TAG)
        .option("ignoreSurroundingSpaces", "false")
        .option("mode", "FAILFAST")
        .schema(XML_GATEWAY_SCHEMA)
        .load(path)
    )
    return raw.select(
        F.col("_name").alias("name"),
        F.transform(
            "rule",
            lambda r: F.struct(
                F.transform(
                    r["condition"],
                    lambda c: F.struct(c["_value"].alias("value"), c["_text"].alias("text")),
                ).alias("condition")
            ),
        ).alias("rule"),
    )


def write_gateway_xml(config: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write gateway rows (``name``, ``rule``) as an XML rule file at ``path``.

    A condition's text is written as element text only when it is not null.
    """
    (
        config.select(
            F.col("name").alias("_name"),
            F.transform(
                "rule",
                lambda r: F.struct(
                    F.transform(
                        r["condition"],
                        lambda c: F.struct(c["value"].alias("_value"), c["text"].alias("_text")),
                    ).alias("condition")
                ),
            ).alias("rule"),
        )
        .coalesce(1)
        .write.format("xml")
        .option("rowTag", ROW_TAG)
        .option("rootTag", ROOT_TAG)
        .option("valueTag", VALUE_TAG)
        .mode(mode)
        .save(path)
    )


def gateway_pairs(config: DataFrame) -> DataFrame:
    """Flatten gateway rows into one ``(ggsn_name, ggsn_ip)`` per condition of every rule.

    Not de-duplicated: a repeated rule or a gateway listed twice gives repeated pairs. A gateway
    without rules, or a rule without conditions, gives none.
    """
    rules = config.select(F.col("name").alias("ggsn_name"), F.explode("rule").alias("r"))
    conditions = rules.select("ggsn_name", F.explode("r.condition").alias("c"))
    return conditions.select("ggsn_name", F.col("c.value").alias("ggsn_ip"))
