"""Jobs that apply the operators to Parquet tables: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``labels.parquet`` (doc_id, quality). Tokenizer files are looked up in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edrscope.llm import (
    language_id,
    packing,
    personal_data,
    piece_codec,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
)

WORD_TOKENIZER, PIECE_MODEL = "word_bpe_49k.json", "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    documents, held_out = documents_table(spark, data_dir), fold(3) == 1
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out)
    model = quality_classifier.fit_quality_model(documents, labels)
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_classifier.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return quality_rules.clean_documents(documents_table(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences; ids as a checksum."""
    pieces = packing.pack_documents(documents_table(spark, data_dir), tokenizer_file(WORD_TOKENIZER))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(documents_table(spark, data_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed formats, all spans."""
    found = personal_data.find_personal_data(documents_table(spark, data_dir))
    formats = personal_data.KINDS[:-1]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == formats.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] < len(formats))
    return found.select(
        "doc_id",
        *[count(kind) for kind in formats],
        F.sha2(personal_data.describe_spans(base), 256).alias("base_sha256"),
        personal_data.describe_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    documents, held_out = documents_table(spark, data_dir), fold(5) == 0
    model = language_id.fit_language_model(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, as count and checksum, and whether they decode to its text."""
    model = tokenizer_file(PIECE_MODEL)
    text = F.coalesce("text", F.lit(""))
    encoded = documents_table(spark, data_dir).select("doc_id", text.alias("text"), piece_codec.encode("text", model).alias("ids"))
    plain = F.replace(F.col("text"), F.lit(piece_codec.MARKER), F.lit(" "))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        (piece_codec.decode("ids", model) == plain).alias("decodes"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in 24 shards of near equal size; texts as a checksum.

    A document counts as its bytes and 8 more. ``grown_shard`` is null: one more shard moves all cuts.
    """
    text = F.coalesce("text", F.lit(""))
    documents = documents_table(spark, data_dir).select("doc_id", "text")
    return sharding.shard_records(documents, F.octet_length(text) + 8).select(
        "doc_id",
        "size",
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
