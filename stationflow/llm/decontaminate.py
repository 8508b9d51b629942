"""Find benchmark items inside documents, also where a few characters were changed.

An item of m characters that occurs in a text with at most k edits shares at
least ``m + 1 - q (k + 1)`` of its q-character groups with the text (the q-gram
lemma), and all of them lie on neighbouring diagonals: text position minus item
position changes by no more than k. So for each item the shared groups are
counted in overlapping bands of diagonals; bands below the bound are ruled out,
and the others are verified by an alignment confined to the band. Items too short
for this bound are looked for as they are, as whole words.

Texts are compared by their letters and digits, lower-cased, with one space for
whatever stands between words.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of benchmark text that are indexed, and sent to the executors, at a time.
INDEX_CHARS = 4_000_000
#: Characters of documents that are searched together.
SEARCH_CHARS = 1 << 20
SPACE = 32
#: Where scripts written without spaces between words begin and end, in turn: Thai and Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = np.array([0x0E00, 0x0F00, 0x1000, 0x10A0, 0x1780, 0x1800, 0x2E80, 0xA4D0, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x20000, 0x40000], np.uint32)


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """One byte for every character: letters and digits by their lower case, all else a space."""

    def fold(code: int) -> int:
        char = chr(code)
        if not char.isalnum():
            return SPACE
        low = ord(char.lower()[0])
        mixed = (low ^ low >> 8 ^ low >> 16) & 0xFF
        return mixed if mixed != SPACE else 1

    return np.fromiter(map(fold, range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)


@lru_cache(maxsize=1)
def _lowered() -> np.ndarray:
    """For every character its lower case if it is a letter, digit or mark on a letter, else a space."""
    lower = (c.lower()[0] if c.isalnum() or unicodedata.category(c)[0] == "M" else " " for c in map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(map(ord, lower), np.uint32, sys.maxunicode + 1)


def fold(text: str, exact: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The characters that count, one byte each or, if ``exact``, whole, and where in the text each stands."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    chars = (_lowered() if exact else _folded())[codes]
    kept = np.flatnonzero((chars != SPACE) | np.r_[False, chars[:-1] != SPACE][: len(chars)])
    if len(kept) and chars[kept[-1]] == SPACE:
        kept = kept[:-1]
    return chars[kept], kept


def _groups(chars: np.ndarray, q: int) -> np.ndarray:
    """A 64-bit hash of the q characters from each position on."""
    n = len(chars) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    pairs = chars[:-1].astype(np.uint64) | chars[1:].astype(np.uint64) << np.uint64(8)
    fours = pairs[:-2] | pairs[2:] << np.uint64(16)
    head, tail = fours[:n], fours[q - 4 : q - 4 + n]
    hashed = head | tail << np.uint64(32)
    for start in range(4, q - 4, 4):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) ^ fours[start : start + n]
    return hashed * np.uint64(0x9E3779B97F4A7C15)


def _hashes(chars: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` characters from each of ``starts`` on."""
    hashed = np.zeros(len(starts), np.uint64)
    for k in range(size):
        hashed = (hashed ^ chars[starts + k]) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(32)
    return hashed


def banded_distance(item: np.ndarray, region: np.ndarray, limit: int) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into some part of ``region``, and where that part ends.

    Only diagonals 0 to ``len(region) - len(item)`` are looked at; a result over
    ``limit`` may be too high.
    """
    m, width = len(item), len(region) - len(item) + 1
    if width < 1:
        return limit + 1, 0
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i in range(m):
        best = row + (region[i : i + width] != item[i])
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
        if row.min() > limit:
            return limit + 1, 0
    end = int(row.argmin())
    return int(row[end]), m + end


class ShortItems:
    """Items that are looked for without edits, as whole words."""

    def __init__(self, items: list[tuple[object, str]]):
        self.keys: dict[bytes, list[object]] = {}
        sizes: dict[int, list[np.ndarray]] = {}
        for key, text in items:
            chars = fold(text, exact=True)[0]
            if len(chars):
                self.keys.setdefault(chars.tobytes(), []).append(key)
                sizes.setdefault(len(chars), []).append(chars)
        self.hashes = {size: np.unique(_hashes(np.concatenate(found), np.arange(len(found)) * size, size)) for size, found in sizes.items()}

    def search(self, text: str) -> Iterator[tuple[object, int, int]]:
        """Key, start and end of the first occurrence of each item found."""
        if not self.hashes:
            return
        chars, places = fold(text, exact=True)
        if not len(chars):
            return
        apart = (chars == SPACE) | (np.searchsorted(UNSPACED, chars, side="right") % 2 == 1)
        border = np.r_[True, apart[1:] | apart[:-1], True]
        for size, wanted in self.hashes.items():
            starts = np.flatnonzero(border[:-size] & border[size:])
            hashed = _hashes(chars, starts, size)
            real = np.isin(hashed, wanted)
            for start in starts[real][np.unique(hashed[real], return_index=True)[1]]:
                for key in self.keys.get(chars[start : start + size].tobytes(), ()):
                    yield key, int(places[start]), int(places[start + size - 1]) + 1


class Index:
    """The q-character groups of some benchmark items."""

    def __init__(self, items: list[tuple[object, str]], q: int, edit_rate: float):
        self.q = q
        folded = [(key, text, fold(text)[0]) for key, text in items]
        self.items = [(key, chars) for key, _, chars in folded if len(chars) >= 2 * q]
        self.short = ShortItems([(key, text) for key, text, chars in folded if len(chars) < 2 * q])
        sizes = np.array([len(c) for _, c in self.items], np.int64)
        # an item so short that its budget would leave nothing to count gets a smaller one
        self.edits = np.minimum((sizes * edit_rate).astype(np.int64), np.maximum(0, sizes // q - 2))
        self.bound = sizes + 1 - q * (self.edits + 1)
        groups = [_groups(c, q) for _, c in self.items]
        hashed = np.concatenate([np.zeros(0, np.uint64), *groups])
        order = np.argsort(hashed, kind="stable")
        self.item = np.repeat(np.arange(len(groups)), [len(g) for g in groups])[order].astype(np.int64)
        self.position = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in groups)])[order].astype(np.int64)
        self.values, self.first, self.times = np.unique(hashed[order], return_index=True, return_counts=True)
        self.longest = int(sizes.max(initial=0))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.values >> np.uint64(42)] = True

    def bands(self, chars: np.ndarray) -> Iterator[tuple[int, int]]:
        """Item number and lowest diagonal of every band that meets the item's bound."""
        groups = _groups(chars, self.q)
        at = np.flatnonzero(self.maybe[groups >> np.uint64(42)])
        if not len(at) or not len(self.values):
            return
        slot = np.minimum(np.searchsorted(self.values, groups[at]), len(self.values) - 1)
        real = self.values[slot] == groups[at]
        at, slot = at[real], slot[real]
        times = self.times[slot]
        where = np.repeat(self.first[slot] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, position = self.item[where], self.position[where]
        shift = len(chars) + self.longest
        diagonal = np.repeat(at, times) - position + shift
        # bands of 2 (k + 1) diagonals, one every k + 1: any k + 1 neighbours lie within one of them
        band = diagonal // (self.edits[item] + 1)
        keys = item * (2 * shift) + band
        keys, item, position = np.concatenate([keys, keys - 1]), np.tile(item, 2), np.tile(position, 2)
        order = np.argsort(keys, kind="stable")
        keys, item, position = keys[order], item[order], position[order]
        values, first, counts = np.unique(keys, return_index=True, return_counts=True)
        for k in np.flatnonzero(counts >= self.bound[item[first]]):
            number = int(item[first[k]])
            # a group of the item counts once, however often the text repeats it
            if len(np.unique(position[first[k] : first[k] + counts[k]])) >= self.bound[number]:
                yield number, int((values[k] - number * 2 * shift) * (self.edits[number] + 1) - shift)

    def search(self, chars: np.ndarray) -> dict[int, tuple[int, int, int]]:
        """For each item found: edits, first and last character of its best occurrence."""
        found: dict[int, tuple[int, int, int]] = {}
        for start in range(0, len(chars), SEARCH_CHARS):
            part = chars[start : start + SEARCH_CHARS + 2 * self.longest]
            for number, diagonal in self.bands(part):
                best = found[number][0] if number in found else int(self.edits[number]) + 1
                if not best:
                    continue
                item = self.items[number][1]
                end = diagonal + 2 * int(self.edits[number]) + 1 + len(item)
                region = np.pad(part[max(0, diagonal) : max(0, end)], (max(0, -diagonal), max(0, end - len(part))))
                at = region.tobytes().find(item.tobytes())
                distance, last = (0, at + len(item)) if at >= 0 else banded_distance(item, region, best - 1)
                if distance < best:
                    stop = min(diagonal + last, len(part))
                    found[number] = (distance, start + max(0, stop - len(item)), start + stop - 1)
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The benchmark's items in blocks of a bounded number of characters."""
    block, held = [], 0
    for key, text in benchmark.toLocalIterator():
        if block and held + len(text) > INDEX_CHARS:
            yield block
            block, held = [], 0
        block.append((key, text))
        held += len(text)
    yield block


def leaks(text: Column, benchmark: DataFrame, q: int = 10, edit_rate: float = 0.08, item_col: str = "item_id", text_col: str = "text") -> Column:
    """The benchmark items that occur in a text: an array of ``item_id``,
    ``edits``, and ``start`` and ``end``, the passage's character offsets.

    An occurrence may differ from the item in ``edit_rate`` of its characters. An
    item with fewer than ``2 q`` letters, digits and spaces must occur without
    edits and as whole words, so an item of one word is found wherever that word
    stands; null texts hold nothing and are no items. The
    benchmark is indexed in blocks of bounded size, all searched in one pass.
    """
    if not 8 <= q <= 16:
        raise ValueError("q must be 8 to 16")
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    item_type = items.schema["item_id"].dataType.simpleString()
    context = benchmark.sparkSession.sparkContext

    def searched(block: list[tuple[object, str]]) -> Column:
        shared = context.broadcast(Index(block, q, edit_rate))

        @F.pandas_udf(f"array<struct<item_id: {item_type}, edits: int, start: long, end: long>>")
        def of(texts: pd.Series) -> pd.Series:
            def found(value: str | None) -> list[dict]:
                chars, places = fold(value or "")
                return [
                    {"item_id": shared.value.items[number][0], "edits": edits, "start": int(places[first]), "end": int(places[last]) + 1}
                    for number, (edits, first, last) in sorted(shared.value.search(chars).items())
                ] + [{"item_id": key, "edits": 0, "start": start, "end": end} for key, start, end in shared.value.short.search(value or "")]

            return pd.Series([found(value) for value in texts], dtype="object")

        return of(text)

    return F.concat(*map(searched, _blocks(items)))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per row of ``docs`` and benchmark item that occurs in it: ``doc_id``
    and the fields of :func:`leaks`, which takes the ``options``."""
    found = docs.select(F.col(id_col).alias("doc_id"), leaks(F.col(text_col), benchmark, **options).alias("leaks"))
    return found.select("doc_id", F.inline("leaks"))


def _size(text: Column) -> Column:
    """How many letters, digits and spaces of a text count."""

    @F.pandas_udf("int")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([len(fold(value or "")[0]) for value in texts], dtype="int32")

    return of(text)


def short_items(benchmark: DataFrame, q: int = 10, text_col: str = "text") -> DataFrame:
    """The items of ``benchmark`` with fewer than ``2 q`` letters, digits and spaces, which :func:`drop_leaks` does not look for."""
    return benchmark.where(_size(F.col(text_col)) < 2 * q)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", q: int = 10, **options) -> DataFrame:
    """``docs`` without those that hold a benchmark item; null texts stay.

    Items shorter than ``2 q`` characters are no reason to drop a document, as common words
    would be enough; :func:`short_items` lists them, and :func:`find_leaks` finds them too.
    """
    long = benchmark.where(_size(F.col("text")) >= 2 * q)
    return docs.where(F.size(leaks(F.col(text_col), long, q=q, **options)) == 0)
