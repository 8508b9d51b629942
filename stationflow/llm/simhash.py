"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``max_bits`` of them, and a component is everything reachable over links.

Equal fingerprints are first reduced to one row, so a text copied a million
times costs one comparison partner. Candidates are pairs that agree on some of
the blocks the 64 bits are cut into: with two more blocks than allowed
differences, any pair within the limit agrees on at least two. For every
fingerprint the Hamming distances to sixteen reference fingerprints are
computed beforehand. By the triangle inequality two fingerprints within
``max_bits`` have distances to any reference that differ by no more than that,
so a pair with a larger coordinate difference is discarded without comparing
the fingerprints; the survivors are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.lineage import cut
from stationflow.operators.components import connected_components

PIECE_BYTES = 1 << 20
REFERENCES = 16
SEED = 42


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _word_runs(data: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of a text in runs of about a megabyte; each run repeats the last ``overlap`` words of the one before."""
    carried: list[bytes] = []
    start = 0
    while start < len(data):
        end = start + PIECE_BYTES
        while end < len(data) and data[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        words = carried + data[start:end].split()
        start = end
        if len(words) > overlap or start >= len(data):
            yield words
            carried = words[len(words) - overlap :] if overlap else []
        else:
            carried = words


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The fingerprint as an unsigned integer.

    Words are runs without ASCII white space, A-Z lower-cased. Every shingle of
    ``shingle_words`` consecutive words, repeats included, is hashed with XXH64;
    a bit is set if it is set in over half of the hashes. A text with fewer
    words is one shingle; one without words, or null, has fingerprint 0.
    """
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    total, ones = 0, np.zeros(64, np.int64)
    for words in _word_runs((text or "").encode().lower(), shingle_words - 1):
        if len(words) < shingle_words:
            if total or not words:
                continue
            shingles = [b" ".join(words)]
        else:
            shingles = list(map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False)))
        for first in range(0, len(shingles), 1 << 16):
            part = shingles[first : first + (1 << 16)]
            hashes = np.fromiter(map(digest, part), np.uint64, len(part))
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(shingles)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text column as a (signed) long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(simhash(t, shingle_words)) for t in texts], dtype="int64")

    return of(text)


def close_pairs(prints: DataFrame, max_bits: int = 4, blocks: int | None = None) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of the distinct longs in ``prints(fingerprint)`` that differ in 1 to ``max_bits`` bits.

    ``blocks`` (``max_bits + 2`` by default) trades table size for candidates:
    more blocks mean longer keys and more rows per fingerprint. Each pair comes
    out once, from the first group of blocks it agrees on.
    """
    blocks = blocks or max_bits + 2
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [F.lit(_signed(sum(chosen))) for chosen in combinations(parts, blocks - max_bits)]
    references = [_signed(xxhash.xxh64_intdigest(b"reference %d" % k, seed=SEED)) for k in range(REFERENCES)]
    table = prints.select(
        "fingerprint",
        *(F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(r))).cast("byte").alias(f"to_{k}") for k, r in enumerate(references)),
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(m) for m in masks))).alias("masked", "key"),
    )
    a, b = table.alias("a"), table.alias("b")
    near_all_references = reduce(Column.__and__, (F.abs(F.col(f"a.to_{k}") - F.col(f"b.to_{k}")) <= max_bits for k in range(REFERENCES)))
    differing = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first_agreed = F.coalesce(*(F.when(differing.bitwiseAND(m) == 0, F.lit(k)) for k, m in enumerate(masks)))
    return a.join(
        b,
        (F.col("a.masked") == F.col("b.masked"))
        & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & near_all_references
        & (F.bit_count(differing) <= max_bits)
        & (first_agreed == F.col("a.masked")),
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """Each row's id, text hash and fingerprint with its component: the smallest fingerprint (``root``) and id."""
    text = F.col(text_col)
    marked = cut(
        docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash"), fingerprint(text, shingle_words).alias("fingerprint"))
    )
    classes = cut(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_pairs(classes, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = cut(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"))
    return marked.join(components, "fingerprint")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own
    included; null only where no document of the component has an id. Null and
    empty texts have fingerprint 0 and are linked like any other. Repeated rows
    come back as often as they went in. Other columns of ``docs`` are not read.
    """
    return _grouped(docs, shingle_words, max_bits, id_col, text_col).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id; all columns stay.

    A document without an id stays only if no document of its component has one.
    Of rows that repeat both id and text, one stays.
    """
    grouped = _grouped(docs, shingle_words, max_bits, id_col, text_col)
    first = grouped.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("kept"))
    kept = first.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    chosen = docs.join(
        kept, docs[id_col].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs[text_col]) == kept["kept_hash"]), "left_semi"
    )
    return chosen.dropDuplicates([id_col, text_col])
