"""Named corpus jobs: each applies one operator to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm import bytebpe, chat, decontaminate, hostrules, language, pagetree, sharding, simhash, tokencount, tokenfiles, vptree
from stationflow.sinks.workspace import fresh_folder
from stationflow.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among its near copies."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str, context: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows a context of ``context`` tokens."""
    counts = tokencount.token_counts(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > context)


def tokenized_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to ORC files in the shared folder and describe what is read back."""
    path = fresh_folder(spark, "token_files")
    tokenfiles.write_token_files(_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"))
    stored = tokenfiles.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", tokenfiles.crc32_of_ids("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    docs, ranks = _table(spark, data_dir, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = bytebpe.encode(docs, ranks)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bytebpe.decode(F.col("ids"), ranks, docs), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    return language.predict_languages(docs, language.train(docs))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the passage."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def corpus_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal numbers, equal texts together."""
    return sharding.balanced_shards(_table(spark, data_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return vptree.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20, relax=1.5)


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that is no beginning of a longer one, rendered as text."""
    return chat.collapse_snapshots(_table(spark, data_dir, "conversations"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return pagetree.extract(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether it passes the rules for itself and for its host."""
    return hostrules.judge(_table(spark, data_dir, "documents"))
