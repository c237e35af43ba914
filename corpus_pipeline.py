"""Preparation of a training corpus: the stages that `documents` passes, in order."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import bpe, languages, mixing, near_duplicates, surrogates
from basketry.llm.queries import default_vocabulary

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Documents whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.5
#: Environment variable with the secret that surrogates are derived from. Without it each run draws its own.
KEY_VARIABLE = "SURROGATE_KEY"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled documents teach, and label them with it."""
    model = languages.train(docs)
    found = languages.keep_learned(docs, model, MIN_LANGUAGE_SCORE)
    return found.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(COLUMNS)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by surrogates."""
    replaced = surrogates.replace_personal_data(docs, os.environ.get(KEY_VARIABLE) or secrets.token_hex(32))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents so that sources have their target weights, in training order."""
    mixed = mixing.mix_sources(docs)
    return mixed.repartitionByRange("block", "block_order").sortWithinPartitions("block", "block_order").select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed for training jobs."""
    encoded = bpe.encode_documents(docs.select("doc_id", "source", "lang", "text"), default_vocabulary())
    return encoded.drop("text").withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", remove_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the `documents` of a folder; each stage's result is written to the
    shared checkpoint folder and read again, so a lost executor repeats one stage at most."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, sf_dir).checkpoint()
    return docs
