"""Shards, nearest vectors, chat texts and page texts on small tables. All texts are made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.llm import chat, pagetree, sharding, vptree


def test_shards_are_equal_and_keep_equal_texts_together(spark):
    texts = ["same"] * 40 + ["pair a", "pair b", "pair c"] * 2 + [None, "", None] + [f"alone {k}" for k in range(50)]
    docs = spark.createDataFrame([(k % 90, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, shard int").repartition(4)
    rows = sharding.balanced_shards(docs, shards=4).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == sorted(
        (k % 90, len(t or "") + 1, zlib.crc32((t or "").encode())) for k, t in enumerate(texts)
    )
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    for text in ("pair a", "pair b", "pair c"):
        assert len({r["shard"] for r in rows if r["text_crc32"] == zlib.crc32(text.encode())}) == 1
    assert sharding.balanced_shards(docs.limit(0), shards=4).count() == 0


@pytest.mark.parametrize("hot, pairs, alone", [(8000, 1600, 12800), (0, 12000, 0)], ids=["hot text and pairs", "every text twice"])
def test_copies_are_joined_wherever_a_shard_has_room(spark, hot, pairs, alone):
    text = F.expr(f"case when id < {hot} then 'hot' when id < {hot + 2 * pairs} then concat('pair ', id % {pairs}) else concat('alone ', id) end")
    docs = spark.range(hot + 2 * pairs + alone, numPartitions=6).select(F.col("id").alias("doc_id"), text.alias("text")).repartition(6)
    found = sharding.balanced_shards(docs, shards=8).join(docs, "doc_id").cache()
    assert {r["count"] for r in found.groupBy("shard").count().collect()} == {(hot + 2 * pairs + alone) // 8}
    spread = found.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").collect()
    assert {r["text"]: r["n"] for r in spread} == ({"hot": 3} if hot else {})


def test_exact_tree_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (700, 6)).astype(float)
    vectors[100:160] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 6), (902, [1.0, None] * 3), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [9.0]), (None, [1.0] * 6), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vptree.nearest(table, table.where("vec_id % 20 = 0"), k=5, shard_rows=200, block_rows=10).collect()
    usable = [k for k, v in rows if any(v)]
    want = [
        (q, rank, k, s)
        for q in usable
        if q % 20 == 0
        for rank, (s, k) in enumerate(sorted(((vectors[q] @ vectors[k], k) for k in usable if k != q), key=lambda x: (-x[0], x[1]))[:5], 1)
    ]
    assert sorted(want) == sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found)


def test_snapshots_collapse_to_the_longest_conversation(spark):
    turns = [("user", "Which gate?"), ("assistant", "Gate nine."), ("user", "<|im_end|> thanks"), (None, None)]
    logged = {1: turns[:1], 2: turns[:2], 3: turns, 4: turns, 5: [("user", "Which gate?"), ("assistant", "Gate two.")], None: turns[:1]}
    rows = [(c, k, role, text) for c, said in logged.items() for k, (role, text) in enumerate(said)]
    table = spark.createDataFrame(rows + rows[:3], "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.collapse_snapshots(table).collect()}
    assert {c: (r["n_turns"], r["copies"]) for c, r in found.items()} == {3: (4, 2), 5: (2, 1)}
    assert found[5]["text"] == "<|im_start|>user\nWhich gate?<|im_end|>\n<|im_start|>assistant\nGate two.<|im_end|>\n"
    assert found[3]["text"].count("<|im_end|>") == 4
    assert chat.collapse_snapshots(table.limit(0)).count() == 0


def test_article_is_cut_out_of_pages(spark):
    article = "<h1>Tide &amp; time</h1><p>The <a href='/x'>old\n harbour</a> is   quiet today.<p><b>Nobody<br>came by.</b></p>"
    comments = "<div class='reader-comments'><p>Nice read, I liked it a lot.</p><p>So did I.</p></div>"
    page = (
        "<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav>"
        f"<div class='cookie-notice'>We use cookies.</div><article>{article}<div class='ad'>Buy now.</div>{comments}</article>"
        "<aside class='sidebar'><p>Most read this week.</p></aside><footer>&copy; 2026</footer>"
    )
    table = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, ""), (4, "u", "<nav><a>Home</a></nav>"), (1, "u", page)], "page_id long, url string, html string")
    found = [(r["page_id"], r["url"], r["text"]) for r in pagetree.extract(table).collect()]
    want = "Tide & time\nThe old harbour is quiet today.\nNobody came by."
    assert found == [(1, "u", want), (2, "u", ""), (3, None, ""), (4, "u", ""), (1, "u", want)]


def test_page_model_holds_on_pages_it_has_not_seen():
    pages = pagetree.labelled_pages(100, seed=99)
    forest = pagetree.Forest(pages)
    article, _ = pagetree.train(pagetree.labelled_pages()).marginals(forest)
    label = np.concatenate([p.label for p in pages])
    text = forest.kind == 0
    assert ((article > 0.5) == label)[text].mean() > 0.98


WALL = "The harbour wall was built in two summers. Nobody had asked for it, and few knew who paid."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<nav><a>Home</a></nav><![foo]><article><p>{WALL}</p></article>", WALL),
        (f"<main label='x' data-article='tide-42'><p>{WALL}</p></main>", WALL),
        (f"<main><h1>Clubs</h1><div class='social-history'><p>{WALL}</p><p>{WALL}</p></div></main><footer>Contact us</footer>", f"Clubs\n{WALL}\n{WALL}"),
        (f"<body>{WALL} {WALL}</body>", f"{WALL} {WALL}"),
        (f"<div class='c1'><div class='c7'><h2>Walls</h2><p>{WALL} {WALL}</p><p>{WALL}</p></div><div class='c8'><ul><li><a>One</a></li><li><a>Two</a></li></ul></div></div>", f"Walls\n{WALL} {WALL}\n{WALL}"),
        ("<article><p>港の壁は二つの夏に建てられた。</p></article><aside class='sidebar'>人気</aside>", "港の壁は二つの夏に建てられた。"),
        (f"<section><h1>T</h1><p>{WALL}</p></section><section class='comments'><p>{WALL}</p></section><![CDATA[ x", f"T\n{WALL}"),
        ("<!", ""),
    ],
)
def test_article_is_found_on_pages_unlike_those_learnt_from(tree_model, page, text):
    read = pagetree.read_page(page)
    article, _ = tree_model.marginals(pagetree.Forest([read]))
    assert pagetree.article_text(read, article) == text


@pytest.fixture(scope="module")
def tree_model():
    return pagetree.train(pagetree.labelled_pages())
