"""From raw documents to packed training sequences, in five stages.

``run(spark, data_dir)`` applies ``STAGES`` to ``documents.parquet``. Each stage takes the documents
that the one before kept (written as Parquet and read again) and returns documents with the same
columns; the last returns the pieces of the training sequences with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrscope.llm import language_id, packing, personal_data, quality_classifier, simhash
from edrscope.llm.queries import WORD_TOKENIZER, documents_table, tokenizer_file
from edrscope.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a language: those without a letter go, null texts among them.

    Where no document has a label to learn from, all texts with a letter stay.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(language_id.language("text", model)["lang"] != language_id.UNKNOWN)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.5 or more."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality_classifier.fit_quality_model(docs, labels)
    return docs.filter(quality_classifier.quality_score("text", model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, once.

    Texts are told apart by their hash, so that reused and missing ids lose no text.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = docs.select(text_hash.alias("doc_id"), "text")
    groups = simhash.near_duplicates(texts, shingle=3, distance=3).select(F.col("doc_id").alias("_hash"), "component_id").distinct()
    owners = docs.groupBy(text_hash.alias("_hash")).agg(F.min("doc_id").alias("_id"))
    best = F.min(F.struct(F.col("_id").isNull().alias("missing"), "_id", "_hash")).alias("best")
    first = owners.join(groups, "_hash").groupBy("component_id").agg(best).select("best._id", "best._hash")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    kept = docs.withColumn("_text_hash", text_hash).join(first, same, "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_hash"]).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences of up to 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed training sequences of all documents in ``data_dir``."""
    docs = documents_table(spark, data_dir)
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
