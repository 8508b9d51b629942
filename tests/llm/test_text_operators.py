"""Corpus operators on small tables against brute-force versions and round trips. All texts are made up for the tests."""

from __future__ import annotations

import os
import zlib
from itertools import combinations

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from stationflow.llm import bytebpe, decontaminate, language, pretokens, simhash, tokencount, tokenfiles
from stationflow.operators.components import connected_components

ODD = [None, "", " \n\t ", "a", "one two three", "<|endoftext|> it's  12² été!?\n\n x", "\x1c\x1f 　 İ é", "long " * 30000]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    words = "river stone light wind paper cloud north signal harbour table".split()
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(words, 60)) for _ in range(12)]
    near = [t.replace("river", "rivers", 1) for t in base[:6]]
    texts = ODD + base + base[:5] + near
    rows = [(k, t, "clash", 0) for k, t in enumerate(texts)] + [(3, "a", "clash", 0), (None, base[0], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, component_id string, n_tokens int").repartition(3)


def rows_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def ordered(rows):
    return sorted(rows, key=repr)


def naive_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs):
    rows = [(i, naive_simhash(t)) for i, t in rows_of(docs)]
    root = {f: f for _, f in rows}
    for _ in root:
        for a, b in combinations(root, 2):
            if (a ^ b).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    first = {r: min((i for i, f in rows if root[f] == r and i is not None), default=None) for r in root.values()}
    want = [(i, f"{f:016x}", first[root[f]]) for i, f in rows]
    assert ordered(want) == ordered(tuple(r) for r in simhash.near_duplicates(docs).collect())
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(first.values())


def test_close_pairs_find_every_pair_within_the_limit(spark):
    rng = np.random.default_rng(1)
    centre = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.choice(63, n, replace=False)) for c in centre for n in range(7)}
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    want = {(a, b) for a, b in combinations(sorted(prints), 2) if (a ^ b).bit_count() <= 4}
    found = [tuple(r) for r in simhash.close_pairs(table).collect()]
    assert set(found) == want and len(found) == len(want)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_token_counts_match_the_tokenizer(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in rows_of(docs)]
    assert ordered(want) == ordered(tuple(r) for r in tokencount.token_counts(docs, path).collect())


def test_byte_bpe_matches_rank_merging_and_round_trips(docs):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {piece: rank for rank, piece in enumerate(bytebpe.read_ranks(file.read()))}
    own = tiktoken.Encoding("own", pat_str=pretokens.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = bytebpe.encode(docs, path)
    back = encoded.select("doc_id", "n_tokens", "ids", bytebpe.decode(encoded["ids"], path, docs).alias("data")).collect()
    want = [(i, np.array(own.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in rows_of(docs)]
    assert ordered(want) == ordered((r["doc_id"], bytes(r["ids"]), bytes(r["data"])) for r in back)
    assert all(r["n_tokens"] * 4 == len(r["ids"]) for r in back)


def test_token_files_read_back_in_id_order(spark, docs, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenfiles.write_token_files(docs, f"{scratch}/ids", path)
    stored = tokenfiles.read_token_files(spark, f"{scratch}/ids")
    rows = sorted(stored.withColumn("crc", tokenfiles.crc32_of_ids(stored["ids"])).collect(), key=lambda r: r["start"])
    want = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t in rows_of(docs)]
    assert ordered(want) == ordered((r["doc_id"], r["ids"]) for r in rows)
    assert [r["start"] for r in rows] == np.cumsum([0, *(len(r["ids"]) for r in rows)])[:-1].tolist()
    assert [r["doc_id"] or -1 for r in rows][1:] == sorted(r["doc_id"] or -1 for r in rows)[1:]
    assert all(r["crc"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in rows)


def test_language_accuracy_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.predict_languages(docs, language.train(docs)).join(docs, "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_language_of_odd_texts(spark, docs):
    labelled = docs.selectExpr("doc_id", "text", "'en' as lang")
    for table in (labelled, labelled.selectExpr("doc_id", "text", "cast(null as string) as lang"), labelled.limit(0)):
        found = language.predict_languages(docs, language.train(table)).collect()
        assert len(found) == docs.count()
        assert {r["lang_pred"] for r in found} <= {"en", "und"}
        assert all(r["lang_pred"] == "und" for r in found if r["doc_id"] in (0, 1, 2))


def test_texts_with_letters_stay_when_no_language_is_labelled(docs):
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) as lang")
    kept = language.drop_undetermined(unlabelled, language.train(unlabelled)).collect()
    assert ordered((r["doc_id"], r["text"]) for r in kept) == ordered((k, t) for k, t in rows_of(docs) if any(map(str.isalpha, t or "")))


def test_characters_beyond_16_bits_count_by_their_own_class(spark):
    adlam = " ".join("".join(map(chr, range(0x1E900 + k, 0x1E908 + k))) for k in range(0, 24, 3))
    texts = spark.createDataFrame([(0, adlam), (1, "\U0001f914 \U0001f914\U0001f914"), (2, "plain words")], "doc_id long, text string")
    model = language.LanguageModel(np.array([language.letter_profile("plain words")]), ["en"])
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict_languages(texts, model).collect()}
    assert found == {0: "en", 1: "und", 2: "en"}
    benchmark = texts.where("doc_id = 0").withColumnRenamed("doc_id", "item_id")
    assert [(r["doc_id"], r["edits"]) for r in decontaminate.find_leaks(texts, benchmark).collect()] == [(0, 0)]


def test_leaks_are_found_with_edits_and_clean_documents_left_alone(spark):
    item = "The keeper of the northern lighthouse counted seven ships before the fog rolled over the harbour wall"
    other = "A baker who never measured flour still won the village prize for bread nine years in a row, they say"
    edited = item.replace("seven", "sewen").replace("harbour", "harbor")
    texts = [None, "", item, f"Before. {item.upper()}! After", f"x {edited} y", item[:50], "the keeper of the fog " * 50, f"{'word ' * 300000}{other}", edited[1:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "short")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(2, 1, 0), (3, 1, 0), (4, 1, 2), (7, 2, 0), (8, 1, 3)}
    for r in found:
        if not r["edits"]:
            assert texts[r["doc_id"]][r["start"] : r["end"]].lower() == {1: item, 2: other}[r["item_id"]].lower()
    assert {r["doc_id"] for r in decontaminate.drop_leaks(docs, benchmark).collect()} == {0, 1, 5, 6}
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    items = ["月亮为什么会发光？", "Who built it?", "who built it", "की", "?!"]
    texts = ["问题：月亮为什么会发光？因为", "So: WHO  built it, then", "who built items", "कि", "", None, "x की", "月亮为什么"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["edits"], texts[r["doc_id"]][r["start"] : r["end"]]) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 0, 0, "月亮为什么会发光"), (1, 1, 0, "WHO  built it"), (1, 2, 0, "WHO  built it"), (6, 3, 0, "की")}
    assert decontaminate.drop_leaks(docs, benchmark).count() == len(texts)
    assert {r["item_id"] for r in decontaminate.short_items(benchmark).collect()} == set(range(len(items)))


@pytest.mark.parametrize("job", ["near", "counts", "bpe"])
def test_empty_tables_give_empty_results(docs, job):
    none = docs.limit(0)
    found = {
        "near": lambda: simhash.near_duplicates(none),
        "counts": lambda: tokencount.token_counts(none, tokenizer_file("byte_bpe_50k.json")),
        "bpe": lambda: bytebpe.encode(none, tokenizer_file("byte_bpe_multi_50k.tiktoken")),
    }[job]()
    assert found.count() == 0
