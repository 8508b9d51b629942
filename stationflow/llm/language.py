"""Language identification in two steps: the family, then the language within it.

Languages of one family share much of their spelling, so a single classifier
spends its weights on telling families apart. Here one set of linear support
vector machines decides the family, and another, one for each pair of languages
in that family, decides the language.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Language families by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nl", "no", "nb", "nn", "sv", "yi"),
    "romance": ("an", "ca", "co", "es", "fr", "gl", "it", "la", "oc", "pt", "ro", "sc"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu", "se"),
    "turkic": ("az", "ba", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "sd", "si", "ur"),
    "semitic": ("am", "ar", "he", "mt", "ti"),
    "celtic": ("br", "cy", "ga", "gd", "gv", "kw"),
}

FEATURES = 4096
PIECE = 1 << 20
UNDETERMINED = "und"


def family_of(lang: str) -> str:
    code = lang.lower().replace("_", "-").split("-")[0]
    return next((family for family, codes in FAMILIES.items() if code in codes), lang)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every character its lower case, or 0 where it is no letter."""
    lower = (c.lower()[0] if c.isalpha() else "\0" for c in map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(map(ord, lower), np.uint32, sys.maxunicode + 1)


def letter_profile(text: str | None) -> np.ndarray | None:
    """Relative weights of a whole text's hashed one-, two- and three-letter groups; None without a letter.

    Case, digits and signs do not count; a word's edges do.
    """
    counts = np.zeros(FEATURES, np.int64)
    text = text or ""
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[start : start + PIECE].encode("utf-32-le", "replace"), np.uint32)
        letters = _letters()[codes]
        letters = letters[(letters > 0) | np.r_[True, letters[:-1] > 0]]
        if not letters.any():
            continue
        letters = np.concatenate(([0], letters, [0])).astype(np.uint32)
        groups = letters[1:]
        pairs = letters[:-1] * np.uint32(0x01000193) ^ groups
        triples = pairs[:-1] * np.uint32(0x01000193) ^ groups[1:]
        for values in (groups[groups > 0], pairs, triples):
            counts += np.bincount((values * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    if not counts.any():
        return None
    weights = np.sqrt(counts)
    return (weights / np.linalg.norm(weights)).astype(np.float32)


def _train_svm(x: np.ndarray, positive: np.ndarray, epochs: int = 30, strength: float = 1e-3) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss, by accelerated gradient descent; the last one is the bias."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = 1 / (2 * 2 + strength)  # rows have norm sqrt(2)
    for step in range(epochs * 10):
        gap = np.maximum(0, 1 - y * (x @ ahead))
        moved = ahead - rate * (strength * ahead - 2 * ((share * y * gap) @ x))
        ahead = moved + step / (step + 3) * (moved - w)
        w = moved
    return w


@dataclass
class Choice:
    """One-versus-one machines between the labels of a group."""

    labels: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, given: np.ndarray) -> Choice:
        labels = sorted(set(given))
        pairs = [_train_svm(x[among], given[among] == a) for a, b in combinations(labels, 2) for among in [np.isin(given, (a, b))]]
        return cls(labels, np.array(pairs, np.float32).reshape(-1, x.shape[1] + 1))

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The label with the most wins (ties: the larger sum of margins), and how clearly it beats its closest rival (0 to 1)."""
        n, k = len(x), len(self.labels)
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        against = np.full((n, k, k), np.inf)
        for column, (a, b) in enumerate(combinations(range(k), 2)):
            against[:, a, b], against[:, b, a] = margins[:, column], -margins[:, column]
        finite = np.where(np.isinf(against), 0, against)
        best = ((finite > 0).sum(2) + 0.5 + np.tanh(finite.sum(2)) / 2.01).argmax(1)
        closest = against[np.arange(n), best].min(1)
        return best, 1 / (1 + np.exp(-4 * closest))


class LanguageModel:
    """Family machines and, for each family, language machines, learned from profiles."""

    def __init__(self, profiles: np.ndarray, langs: list[str]):
        langs = np.array(langs, dtype=object)
        families = np.array([family_of(x) for x in langs], dtype=object)
        self.families = Choice.fit(profiles, families)
        self.within = {f: Choice.fit(profiles[families == f], langs[families == f]) for f in self.families.labels}

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.decide(profiles)
        langs = np.empty(len(profiles), dtype=object)
        for k, name in enumerate(self.families.labels):
            own = np.flatnonzero(family == k)
            if len(own):
                choice = self.within[name]
                lang, sure = choice.decide(profiles[own])
                langs[own] = np.array(choice.labels, dtype=object)[lang]
                score[own] *= sure
        return langs, score


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all ids, by CRC-32 of the id as text. Null ids are."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, per_language: int = 500, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Learn from documents with a language and a letter that are not held out.

    About ``per_language`` documents of each language are used, chosen by a hash
    over all of them (all of a rarer language); their profiles, 16 KB each, are
    all that reaches the driver. None if there is nothing to learn from.
    """
    labelled = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(min(1.0, per_language / n))) for lang, n in counts.items()))
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share * (1 << 20)

    @F.pandas_udf("binary")
    def profile(texts: pd.Series) -> pd.Series:
        found = (letter_profile(t) for t in texts)
        return pd.Series([None if p is None else p.tobytes() for p in found], dtype="object")

    sample = labelled.where(drawn).limit(2 * per_language * len(counts)).select("lang", profile("text").alias("profile"))
    rows = sorted((r["lang"], bytes(r["profile"])) for r in sample.collect() if r["profile"] is not None)
    if not rows:
        return None
    return LanguageModel(np.array([np.frombuffer(p, np.float32) for _, p in rows]), [lang for lang, _ in rows])


def predict(model: LanguageModel | None, text: Column, docs: DataFrame) -> Column:
    """A struct of ``lang_pred``, ``score`` (0 to 1) and ``has_letter`` for each whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, has_letter boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        langs, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        lettered = np.zeros(len(texts), bool)
        for start in range(0, len(texts), 1000):
            found = {k: p for k, t in enumerate(texts[start : start + 1000], start) if (p := letter_profile(t)) is not None}
            at = list(found)
            lettered[at] = True
            if found and shared.value is not None:
                langs[at], scores[at] = shared.value.predict(np.array(list(found.values())))
        return pd.DataFrame({"lang_pred": langs, "score": scores, "has_letter": lettered})

    return of(text)


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``."""
    found = docs.select(F.col(id_col).alias("doc_id"), predict(model, F.col(text_col), docs).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.lang_pred", "found.score")


def drop_undetermined(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` without those whose text is null or has no letter, so that no language can be told.

    All others stay, also if there is no model to name their language.
    """
    return docs.where(predict(model, F.col(text_col), docs)["has_letter"])
