"""Host rules, spelling variants and whitening against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.llm import hostrules, spelling, whitening

ODD = [None, "", " \n\t\n ", "a", "b b b b", "x y x y x y", "# $5 <b> & |", "same line\nsame line\n\n\nsame line ", "a b \x1c c", "one two three " * 20000]


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_a_plain_version(spark):
    rng = np.random.default_rng(4)
    texts = ODD + [" ".join(rng.choice(list("abcdefé"), n)) + "\n" * (n % 3) for n in range(40)] * 2
    table = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").repartition(3)
    found = {r["k"]: tuple(r["m"]) for r in table.select("k", hostrules.measures(F.col("t")).alias("m")).collect()}
    assert found == {k: plain_measures(t) for k, t in enumerate(texts)}


def test_bad_hosts_lose_all_their_documents(spark):
    good = " ".join(f"word{k}" for k in range(60))
    hosts = {"good": (1900, 100), "bad": (10, 90), "new": (1, 1), None: (3, 1)}
    rows = [(k, text, host, 0, True) for host, (fine, short) in hosts.items() for k, text in enumerate([good] * fine + ["too short"] * short)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, kept boolean").repartition(4)
    kept = Counter((r["host"], r["base_failed"], r["kept"]) for r in hostrules.judge(docs).collect())
    assert kept == {
        ("good", False, True): 1900, ("good", True, False): 100,
        ("bad", False, False): 10, ("bad", True, False): 90,
        ("new", False, True): 1, ("new", True, False): 1,
        (None, False, True): 3, (None, True, False): 1,
    }
    assert hostrules.judge(docs.limit(0)).count() == 0


def test_prior_follows_the_spread_between_hosts(spark):
    rng = np.random.default_rng(6)
    for a, b in ((2.0, 8.0), (30.0, 30.0)):
        sizes = rng.integers(20, 400, 3000)
        rows = [(int(n), int(rng.binomial(n, rng.beta(a, b)))) for n in sizes]
        found = hostrules.beta_prior(spark.createDataFrame(rows, "n long, failed long"))
        assert found == pytest.approx((a, b), rel=0.15)


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def test_variants_match_a_plain_version(spark):
    rng = np.random.default_rng(7)
    letters = list("abcñé𐐨")
    written = Counter()
    for _ in range(300):
        word = "".join(rng.choice(letters, rng.integers(5, 12)))
        written[word] += int(rng.choice([4, 5, 30, 200, 1100]))
        for _ in range(3):
            k = rng.integers(len(word))
            word = word[:k] + str(rng.choice(["", "a", "ba"])) + word[k + 1 :]
            written[word] += int(rng.choice([4, 5, 6, 40]))
    written |= {"a" * 6: 5, "a" * 7: 25, "a" * 8: 125, "ab" * 5000: 5, "ab" * 5000 + "a": 30}
    words = {w: n for w, n in written.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 5 * words[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame([*written.items(), (None, 9)], "word string, n int").select("word", F.explode(F.array_repeat(F.lit("clash"), F.col("n"))).alias("form"))
    found = {r["word"]: tuple(r)[1:] for r in spelling.variants(table).collect()}
    assert found == {w: (form[w], root(w), words[w], len(near[w]), words[form[w]] if form[w] else None) for w in words}
    assert spelling.variants(table.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Élan ÉLAN it's x2y"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.words(docs).collect()] == [(1, w) for w in ("Élan", "Élan", "it", "s", "x", "y")]


def test_whitening_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(700, 40)) @ np.diag(np.linspace(1, 3, 40)) @ np.linalg.qr(rng.normal(size=(40, 40)))[0] + 1e5
    vectors[600:] = vectors[0]
    bad = [(900, None), (901, [None] + [1.0] * 39), (902, [float("nan")] * 40), (903, [float("-inf")] * 40)]
    rows = [(k % 650, v.tolist()) for k, v in enumerate(vectors)] + bad
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, whitened string").repartition(3)
    found, model = whitening.whiten(table, components=5, spare=5)
    values, directions = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert model.n == 700 and model.identity_error < 1e-9
    assert model.variances == pytest.approx(values[::-1][:5], rel=1e-9) and model.total == pytest.approx(values.sum(), rel=1e-9)
    assert np.abs((model.directions * directions[:, ::-1][:, :5]).sum(0)) == pytest.approx(1, abs=1e-9)
    got = np.array([r["whitened"] for r in found.collect()])
    assert np.abs(np.cov(got.T, bias=True) - np.eye(5)).max() < 1e-6 and np.abs(got.mean(0)).max() < 1e-6


def test_whitening_of_few_or_flat_vectors(spark):
    table = spark.createDataFrame([(k, [float(k % 3), 1.0, 2.0 * (k % 3)]) for k in range(9)], "vec_id long, embedding array<float>")
    found, model = whitening.whiten(table)
    assert model.directions.shape == (3, 1) and {len(r["whitened"]) for r in found.collect()} == {1}
    assert whitening.whiten(table.where("vec_id = 1"))[1].directions.shape == (3, 0)
    nothing, model = whitening.whiten(table.limit(0))
    assert model is None and nothing.count() == 0
