"""Write a corpus as token ids in ORC files and read it back.

Documents are put in id order over the files, so each file and each stripe
covers a narrow range of ids. ORC stores the ids by integer run-length encoding
and keeps row indexes and Bloom filters on the document id; a reader takes
stripes in parallel and skips those whose metadata rule a document out.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationflow.llm import pretokens

#: Words a worker remembers; the same number from before stays at hand.
REMEMBERED = 300_000

#: Contractions, words, single digits and runs of other signs: the word-end vocabularies' split pattern.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: The same for a lower-case word of ASCII characters.
ASCII_PATTERN = r"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^a-z0-9]+"

#: Signs that often end a word.
CLOSING = ".,;:!?)"


class WordEncoder:
    """A lower-casing BPE tokenizer that drops white space, applied to each distinct word once.

    Words are what stands between ASCII white space. Nothing such a tokenizer
    does reaches across white space, so a text's ids are its words' ids in
    order. A word that holds a special string goes through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        special = [re.escape(t["content"].encode()) for t in json.loads(tokenizer_json)["added_tokens"]]
        self.special = re.compile(b"|".join(special) or b"(?!)")
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.letters = pretokens.byte_letters()
        self.ascii, self.any = re.compile(ASCII_PATTERN), regex.compile(PATTERN)

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            spelled = part.encode().decode("latin-1").translate(self.letters)
            if len(self.parts) >= 2 * REMEMBERED:
                self.parts = {}
            ids = self.parts[part] = _packed([t.id for t in self.model.tokenize(spelled)])
        return ids

    def _word(self, word: bytes) -> bytes:
        if self.special.search(word):
            return _packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
        if word.isascii():
            text, pattern = word.lower().decode(), self.ascii
        else:
            text, pattern = self.normalizer.normalize_str(word.decode()), self.any
        letters = text.rstrip(CLOSING)
        if letters.isalpha():  # most words, so they are spared the pattern
            return self._part(letters) + self._part(text[len(letters) :]) if len(letters) < len(text) else self._part(letters)
        return b"".join(map(self._part, pattern.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        words = text.encode().split()
        new = set(words).difference(self.words)
        if new:
            if len(self.words) + len(new) > REMEMBERED:
                self.older, self.words, new = self.words, {}, set(words)
            for word in new:
                self.words[word] = self.older.get(word) or self._word(word)
        return b"".join(map(self.words.__getitem__, words))


def _packed(ids) -> bytes:
    return array("i", ids).tobytes()


@lru_cache(maxsize=1)
def _loaded(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a worker, so that a word is not encoded again in each."""
    return WordEncoder(tokenizer_json)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenize ``docs`` and write ORC files to the new folder ``path``.

    A row holds ``doc_id``, ``ids`` (``end_id`` appended), ``n_tokens``, the
    ``file_no`` and ``first``, the number of ids before it in its file. Rows are
    in ascending id order within and over the files, null ids first; rows that
    share an id are ordered by their text's hash, so an id on very many rows
    spreads over several files. Null and empty texts are the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, first = _loaded(tokenizer_json.value), TaskContext.get().partitionId(), 0
        for batch in (whole.slice(k, 1000) for whole in batches for k in range(0, len(whole), 1000)):
            ids = [encoder.encode(text.as_py() or "") + _packed([end_id]) for text in batch.column("text")]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(ids), number, np.int32)),
                    pa.array(first + ends[:-1]),
                    pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32))),
                ],
                ["doc_id", "file_no", "first", "n_tokens", "ids"],
            )
            first += int(ends[-1])

    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    ordered = kept.withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    id_type = kept.schema["doc_id"].dataType.simpleString()
    (
        ordered.mapInArrow(run, f"doc_id {id_type}, file_no int, first long, n_tokens long, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", 1000)
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder written by :func:`write_token_files`: ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    A filter on ``doc_id`` reaches the files' row indexes and Bloom filters.
    """
    rows = spark.read.schema("doc_id long, file_no int, first long, n_tokens long, ids array<int>").orc(path)
    sizes = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file_no", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    # one row for each file, so small enough to send to every task
    return rows.join(F.broadcast(starts), "file_no").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids")


def crc32_of_ids(ids: Column) -> Column:
    """The unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("long")
    def of(column: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.asarray(x, "<u4").tobytes()) for x in column], dtype="int64")

    return of(ids)
