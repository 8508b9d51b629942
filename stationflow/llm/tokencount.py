"""Count a corpus's tokens without tokenizing it document by document.

Most words of a corpus repeat. Documents are cut into pre-tokens. Those that are
a single piece of the vocabulary are known to count one. For the others each
block of documents keeps one row per distinct pre-token with the documents it
occurs in. The rows of a pre-token meet in one partition, where the tokenizer
counts its pieces once and the count is added to every occurrence. No token ids
are kept, and what is shuffled is far smaller than the texts' occurrences.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stationflow.llm import pretokens

#: A block closes at this many documents or bytes of text, whichever comes first.
BLOCK_DOCS = 4096
BLOCK_BYTES = 8 << 20
#: Blocks whose sums a task holds at a time.
OPEN_BLOCKS = 64


@lru_cache(maxsize=1)
def _loaded(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def single_pieces(tokenizer: Tokenizer) -> frozenset[str]:
    """The texts of the vocabulary that the tokenizer leaves whole; as many as it has entries at most."""
    texts = [t for k in range(tokenizer.get_vocab_size()) if "\ufffd" not in (t := tokenizer.decode([k], skip_special_tokens=False))]
    return frozenset(t for t, e in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True) if len(e) == 1)


def _occurrences(special: list[str], single):
    """Rows for each block: its other distinct pre-tokens with a document number per occurrence,
    and one row without a pre-token for its documents and the tokens known so far."""
    apart = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def close(block, words, ids, sizes, known, id_type):
        numbers, longs = pa.list_(pa.int16()), pa.list_(pa.int64())
        types = [pa.int64(), pa.string(), numbers, pa.list_(id_type), longs, longs]

        def rows(*columns):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["block", "pretoken", "docs", "ids", "sizes", "known"])

        yield rows([block], [None], [range(len(sizes))], [ids], [sizes], [known])
        spelled = list(words)
        for first in range(0, len(spelled), 1 << 14):
            part = spelled[first : first + (1 << 14)]
            none = [[]] * len(part)  # not null: Spark writes long runs of null arrays in quadratic time
            yield rows([block] * len(part), part, [words[w] for w in part], none, none, none)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, 0
        words, ids, sizes, known = defaultdict(list), [], [], []
        whole = single.value
        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                text, number, one = text.as_py() or "", len(sizes), 0
                parts = apart.split(text) if apart and apart.search(text) else [text]
                for k, part in enumerate(parts):
                    for word in [part] if k % 2 else pretokens.split(part):
                        if word in whole:
                            one += 1
                        else:
                            words[word].append(number)
                ids.append(doc_id.as_py())
                sizes.append(len(text.encode()))
                known.append(one)
                held += sizes[-1]
                if len(sizes) == BLOCK_DOCS or held >= BLOCK_BYTES:
                    yield from close(block, words, ids, sizes, known, id_type)
                    block, held = block + 1, 0
                    words, ids, sizes, known = defaultdict(list), [], [], []
        if sizes:
            yield from close(block, words, ids, sizes, known, id_type)

    return run


def _counted(tokenizer_json):
    """Sums over the pre-tokens in a partition: for each block the documents they occur in and their tokens there."""
    names = ["block", "docs", "n_tokens", "ids", "sizes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(tokenizer_json.value)
        pieces: dict[str, int] = {}
        sums: dict[int, np.ndarray] = {}

        def flush() -> pa.RecordBatch:
            docs = [np.flatnonzero(s).astype(np.int16) for s in sums.values()]
            tokens = [s[d] for s, d in zip(sums.values(), docs, strict=True)]
            columns = [pa.array(list(sums), pa.int64()), pa.array(docs, pa.list_(pa.int16())), pa.array(tokens, pa.list_(pa.int64()))]
            sums.clear()
            return pa.RecordBatch.from_arrays([*columns, *(pa.nulls(len(docs), t) for t in listed)], names)

        for batch in batches:
            listed = batch.column("ids").type, batch.column("sizes").type
            whole = batch.filter(batch.column("pretoken").is_null())
            if len(whole):
                yield pa.RecordBatch.from_arrays([whole.column(c) for c in ("block", "docs", "known", "ids", "sizes")], names)
            rows = batch.filter(batch.column("pretoken").is_valid())
            words = rows.column("pretoken").to_pylist()
            new = list(set(words).difference(pieces))
            pieces.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
            docs = rows.column("docs")
            lengths = np.diff(docs.offsets.to_numpy())
            tokens = np.repeat(np.fromiter(map(pieces.__getitem__, words), np.int64, len(words)), lengths)
            blocks, numbers = np.repeat(rows.column("block").to_numpy(), lengths), docs.flatten().to_numpy()
            for block in np.unique(blocks).tolist():
                if block not in sums:
                    if len(sums) == OPEN_BLOCKS:
                        yield flush()
                    sums[block] = np.zeros(BLOCK_DOCS, np.int64)
                own = blocks == block
                np.add.at(sums[block], numbers[own], tokens[own])
        if sums:
            yield flush()

    return run


def _totals(block: pa.Table) -> pa.Table:
    """The documents of a block with all their tokens."""
    docs, tokens, ids, sizes = (block.column(c).combine_chunks().flatten() for c in ("docs", "n_tokens", "ids", "sizes"))
    total = np.zeros(len(ids), np.int64)
    np.add.at(total, docs.to_numpy(), tokens.to_numpy())
    return pa.table({"doc_id": ids, "n_bytes": sizes, "n_tokens": total})


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_path`` is a byte-level BPE tokenizer of the tokenizers library
    (.json) with the standard split pattern. Its special strings count as one
    token wherever a text holds them; begin and end tokens are not added. Null
    and empty texts have 0 bytes and 0 tokens. Repeated rows and ids each keep
    their own row. ``docs`` must give the same rows in the same order when a
    lost task is run again, as a scan does.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        text = file.read()
    special = [token["content"] for token in json.loads(text)["added_tokens"]]
    context = docs.sparkSession.sparkContext
    tokenizer_json, single = context.broadcast(text), context.broadcast(single_pieces(_loaded(text)))
    kept = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = kept.schema["doc_id"].dataType.simpleString()
    listed = f"ids array<{id_type}>, sizes array<long>"
    occurrences = kept.mapInArrow(
        _occurrences(special, single), f"block long, pretoken string, docs array<smallint>, {listed}, known array<long>"
    )
    by_word = occurrences.repartition(F.coalesce(F.xxhash64("pretoken", F.when(F.col("pretoken").isNull(), F.col("block")))))
    counted = by_word.mapInArrow(_counted(tokenizer_json), f"block long, docs array<smallint>, n_tokens array<long>, {listed}")
    return counted.groupBy("block").applyInArrow(_totals, f"doc_id {id_type}, n_bytes long, n_tokens long")
