"""Encode and decode texts with a byte-level BPE vocabulary run by sentencepiece.

The vocabulary is a list of byte strings with ranks. Every byte becomes one
printable character, and the pieces, scored by negative rank, are serialised as
a sentencepiece BPE model with identity normalisation. That library merges the
pair with the best score first, which is the pair with the lowest rank, so each
pre-token gets the ids that rank-based merging gives it. Ids are decoded by the
inverse mapping, piece by piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from stationflow.llm import pretokens

#: Distinct pre-tokens a worker remembers before it starts afresh.
REMEMBERED = 400_000


def read_ranks(data: bytes) -> list[bytes]:
    """The pieces of a rank file (``base64 rank`` per line) in rank order; ranks count from 0 without gaps."""
    ranked = {int(rank): base64.b64decode(piece) for piece, rank in (line.split() for line in data.splitlines() if line.strip())}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError("ranks must count from 0 without gaps")
    return [ranked[k] for k in range(len(ranked))]


def model_bytes(pieces: list[bytes]) -> bytes:
    """The pieces as a serialised sentencepiece BPE model; a piece's id is its rank."""
    letters = pretokens.byte_letters()
    model = sentencepiece_model_pb2.ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=piece.decode("latin-1").translate(letters), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class ByteBpe:
    """A vocabulary in use. Ids are held as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: bytes):
        self.pieces = read_ranks(ranks)
        self.letters = pretokens.byte_letters()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(self.pieces))
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = pretokens.split(text)
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known = {}
                new = list(set(words))
            spelled = [w.encode().decode("latin-1").translate(self.letters) for w in new]
            for word, ids in zip(new, self.model.encode(spelled, num_threads=1), strict=True):
                self.known[word] = np.array(ids, "<u4").tobytes()
        return b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _loaded(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens`` and ``ids``, the
    token ids as little-endian unsigned 32-bit integers.

    Each match of the split pattern is encoded by itself, without special
    tokens. Null and empty texts have no ids (an empty binary). The rank file is
    read here and sent to the executors; its size does not depend on the data.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(ranks.value)
        for batch in batches:
            ids = [bpe.encode(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "ids"],
            )

    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary")


def decode(ids: Column, ranks_path: str, docs: DataFrame) -> Column:
    """The bytes that a column of token ids, as :func:`encode` returns them, stands for; null stays null."""
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.pandas_udf("binary")
    def of(column: pd.Series) -> pd.Series:
        bpe = _loaded(ranks.value)
        return pd.Series([None if x is None else bpe.decode(x) for x in column], dtype="object")

    return of(ids)
