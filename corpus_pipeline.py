"""Prepare a document corpus for training, one stage after the other.

Each stage takes the documents its predecessor kept. All but the last return
documents with the columns they came with; the last returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stationflow.llm import bytebpe, decontaminate, language, simhash
from stationflow.sinks.workspace import fresh_folder
from stationflow.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told."""
    return language.drop_undetermined(docs, language.train(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id``, ``n_tokens`` and ``ids``."""
    return bytebpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` of a table folder.

    Every stage's result is written as Parquet to the shared folder and read
    again, so a stage is computed once and a lost executor costs only its tasks.
    """
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
