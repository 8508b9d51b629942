"""Group spelling variants: words one edit apart, and for each the form most people write.

Words that differ by one inserted, deleted or replaced character still share most of
their grams, short runs of characters. Short grams stand in too many words to tell
them apart, so a gram that is frequent in the vocabulary is extended by the next
character, up to a limit; rare grams stay short. Every place of a word thus has one
gram of variable length, and it is known for each word how many of its grams a single
edit can touch at most. All others are left in the other word too. Candidates therefore
share one of the few rarest grams of either word, and enough grams overall; the edit
distance verifies them.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.lineage import stored

SHORTEST_GRAM = 2
#: A gram is frequent if it makes up more than one in so many of all grams of its length, so there can only be as many.
FREQUENT_SHARE = 20_000
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the texts, with A-Z in lower case."""
    runs = F.explode(F.regexp_extract_all(F.col(text_col), F.lit(LETTERS), 0))
    return docs.select(F.col(id_col).alias("doc_id"), runs.alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def grams(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The gram at each place of a word: extended while it is frequent, at most to ``longest`` characters."""
    found = []
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end - start < longest and end < len(word) and word[start:end] in frequent:
            end += 1
        found.append(word[start:end])
    return found


def most_affected(found: list[str]) -> int:
    """How many of a word's grams (one for each place) a single edit can touch at most."""
    touched = Counter(place for start, gram in enumerate(found) for place in range(start, start + len(gram)))
    return max(touched.values(), default=0)


def rarest_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[str, int]]:
    """The rarest of a word's grams with their places: so many that an edit leaves one of them untouched.

    Of the grams that are left, the first in this order comes after touched ones only. So it is
    among these in the other word as well, as far from the start or from the end.
    """
    found = grams(word, frequent, longest)
    order = sorted((frequent.get(gram, 0), gram, place) for place, gram in enumerate(found))
    return [(gram, place) for _, gram, place in order[: most_affected(found) + 1]]


def _listed(vocabulary: DataFrame, frequent: dict[str, int], longest: int) -> DataFrame:
    """``word``, ``size``, ``gram``, ``start`` and ``end`` for the rarest grams of every word; places are counted from the word's start and end."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(frequent)

    @F.pandas_udf("array<struct<gram: string, start: int>>")
    def of(column: pd.Series) -> pd.Series:
        return pd.Series([[{"gram": g, "start": k} for g, k in rarest_grams(word, shared.value, longest)] for word in column], dtype="object")

    listed = vocabulary.select("word", F.length("word").alias("size"), F.inline(of("word")))
    return listed.withColumn("end", F.col("size") - F.col("start"))


def _frequent_grams(vocabulary: DataFrame, longest: int) -> dict[str, int]:
    """The frequent grams and their numbers; at most FREQUENT_SHARE of each length."""
    total = vocabulary.agg(F.sum(F.length("word") - SHORTEST_GRAM + 1)).first()[0] or 0

    def of_length(size: int) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length("word") - size + 1), lambda at: F.substring(F.col("word"), at, F.lit(size)))

    every = F.flatten(F.array(*(of_length(size) for size in range(SHORTEST_GRAM, longest + 1))))
    counted = vocabulary.select(F.explode(every).alias("gram")).groupBy("gram").count().where(F.col("count") > total / FREQUENT_SHARE)
    return {r["gram"]: r["count"] for r in counted.collect()}


def near_words(vocabulary: DataFrame, min_length: int = 6) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct words in ``vocabulary(word)`` that are one edit apart, each pair once.

    Words have at least ``min_length`` characters, 5 or more. Grams are at most
    ``min_length - 2`` long, so that even the shortest word keeps one gram that an edit does not touch.
    """
    if min_length < SHORTEST_GRAM + 3:
        raise ValueError("words must have at least 5 characters")
    longest = min_length - SHORTEST_GRAM
    listed = stored(_listed(vocabulary, _frequent_grams(vocabulary, longest), longest), "grams")

    def key(side: str, size: Column) -> Column:
        return F.xxhash64("gram", F.lit(side), side, size)

    size = F.col("size")
    # the shorter word, or either of two equally long ones, looks for words of its size and of the next
    a = listed.select("word", "size", F.explode(F.array(key("start", size), key("start", size + 1), key("end", size + 1))).alias("key")).alias("a")
    b = listed.select("word", "size", F.explode(F.array(key("start", size), key("end", size))).alias("key")).alias("b")
    once = (F.col("a.size") < F.col("b.size")) | (F.col("a.word") < F.col("b.word"))
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & once & (F.levenshtein("a.word", "b.word", 1) == 1))
    return met.select(F.col("a.word").alias("a"), F.col("b.word").alias("b")).distinct()


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root``, the end of the chain that starts with ``word`` and its ``form``; chains have at most ``steps`` links."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        # every word's chain is extended by the chain of its end, which doubles its length
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def variants(words: DataFrame, min_length: int = 6, min_count: int = 5, dominance: int = 5, word_col: str = "word") -> DataFrame:
    """One row per distinct word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has one row for each time a word was written (see :func:`words`); those written
    fewer than ``min_count`` times (``n``) or with fewer than ``min_length`` characters, and
    nulls, are left out. ``n_near`` counts the words one edit away. A word's ``form`` is the most
    frequent of them (of equals the first in code-point order), if it is at least ``dominance``
    times as frequent (``form_n``) as the word, else null. Following forms to the end gives
    the ``root``, which is the word itself if it has no form. Other columns are not read.
    """
    if dominance < 2:
        raise ValueError("dominance must be 2 or more")
    written = words.select(F.col(word_col).alias("word")).where(F.length("word") >= min_length)
    vocabulary = stored(written.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "vocabulary")
    pairs = stored(near_words(vocabulary.select("word"), min_length), "pairs")
    beside = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).unionByName(pairs.select(F.col("b").alias("word"), F.col("a").alias("near")))
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = beside.join(known, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    dominated = -F.col("best.n") >= dominance * F.col("n")
    formed = stored(
        vocabulary.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(dominated, F.col("best.near")).alias("form"),
            F.when(dominated, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    # each link of a chain multiplies the frequency by the dominance
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    roots = _roots(formed.where(F.col("form").isNotNull()), steps=int(math.log(most, dominance)) + 1)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
