"""Prepare a corpus of documents for training, from raw rows to token ids.

The stages run in order, each over all that the one before it kept:

1. drop documents whose text is in none of the corpus's languages,
2. keep one of each group of equal texts,
3. keep one of each group of near-equal texts,
4. take documents so that the sources reach their target weights,
5. encode the texts.

``run`` stores what each stage returns in the cluster's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import exact_dedup, language_id, ngram_join, piece_tokens, source_mix
from changeflow.session import new_run_dir, read_table


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are in none of the corpus's languages, and name the language of the others."""
    return language_id.keep_languages(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id."""
    return exact_dedup.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of texts linked by similar word sequences, keep the document with the smallest id."""
    return ngram_join.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks for: not at all, once or twice."""
    return source_mix.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, by the model ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_tokens.encode_column(docs.select("doc_id", "source", "text"), model_file)
    return encoded.select("doc_id", "source", F.size("tokens").cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("language_id", keep_languages),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the encoded corpus."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
