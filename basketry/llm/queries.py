"""Each operation applied to the whole `documents` table of a folder, with one digest row for each document.

Texts, spans and token ids are what the operators return; these queries reduce
them to counts and hashes that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import bpe, fingerprints, language_model, languages, mixing, near_duplicates, quality, repeats, surrogates, url_filter

VOCABULARY = "byte_bpe_50k.json"
#: Hosts and paths whose pages are taken or left whatever their address says.
ADDRESS_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def default_vocabulary() -> bpe.Vocabulary:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    docs = _documents(spark, folder).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = bpe.count_tokens(docs, default_vocabulary())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text decoded from them, as hashes."""
    vocabulary = default_vocabulary()
    encoded = bpe.encode_documents(_documents(spark, folder).select("doc_id", "text"), vocabulary)
    return bpe.decode_documents(encoded.drop("text"), vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    return quality.apply_quality_rules(_documents(spark, folder).select("doc_id", "source", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "kept_share"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a fifth of the documents, chosen by the checksum of their id, is held out
    from training. A document without an id is neither held out nor learned from."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = _documents(spark, folder)
    model = languages.train(docs.where(fold != 0))
    held_out = F.coalesce(fold == 0, F.lit(False)).alias("held_out")
    return languages.predict_languages(docs.select("doc_id", "text", held_out), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mix of one epoch's size, with their block and order."""
    mixed = mixing.mix_sources(_documents(spark, folder).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "n_tokens", "pass", "block", "block_order")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near duplicates of each document, and whether it is the one that stays."""
    groups = near_duplicates.group_near_duplicates(_documents(spark, folder).select("doc_id", "text"))
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def replaced_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with personal data and secrets replaced; a fixed key makes runs comparable."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key="digest").select("doc_id", "text", "n_replaced")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited version of it, and how alike they are."""
    found = fingerprints.compare_with_edits(_documents(spark, folder).select("doc_id", "text"))
    return found.withColumn("edited_sha256", F.sha2("edited", 256)).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that lie in strings repeated anywhere in the corpus, and what stays."""
    found = repeats.remove_repeats(_documents(spark, folder).select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is from all others, under a bigram model."""
    return language_model.score_documents(_documents(spark, folder).select("doc_id", "text"))


def address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used by its address, and the rule that decided, if one did."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_filter.judge_addresses(pages, ADDRESS_RULES).select("page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft")
