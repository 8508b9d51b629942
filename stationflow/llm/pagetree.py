"""The main text of web pages, found with a graphical model over their DOM trees.

Every node of a page either belongs to the article or not. Its tag, the words in
its class and id, and the length of its text speak for one or the other, and a
node tends to be what its parent is. Passing messages up and down the tree
(sum-product) combines both into the exact probability of each node. The weights
are learned from labelled pages by gradient ascent on the likelihood.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 4096
PAGES_AT_ONCE = 200
#: Ends of sentences in several scripts.
STOPS = "[.!?。！？।؟]"

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SILENT = frozenset("script style template noscript title textarea select button svg iframe object".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements that end when another of the same group begins.
SELF_CLOSING = {tag: group for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for tag in group}
#: Elements that an open paragraph ends at.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
#: Elements inside which the search for an element to close stops.
SCOPE = frozenset("article aside body div footer form header main nav ol section table ul".split())


@dataclass
class Page:
    """A page's nodes in page order; node 0 is the page itself. Text nodes have no tag."""

    parent: list[int] = field(default_factory=lambda: [-1])
    depth: list[int] = field(default_factory=lambda: [0])
    tag: list[str | None] = field(default_factory=lambda: ["#page"])
    words: list[str] = field(default_factory=lambda: [""])
    text: list[str] = field(default_factory=lambda: [""])
    label: list[int] = field(default_factory=lambda: [0])
    #: Text nodes and the starts and ends of blocks (-1) in page order.
    flow: list[int] = field(default_factory=list)


class _Reader(HTMLParser):
    """Builds a page's tree. ``label_attribute`` names the attribute that labels training pages."""

    def __init__(self, label_attribute: str | None = None):
        super().__init__(convert_charrefs=True)
        self.page, self.open, self.label_attribute = Page(), [0], label_attribute

    def parse_marked_section(self, i, report=1):
        # outside of XML, <![ begins a comment that ends at the next >
        return self.parse_bogus_comment(i)

    def _add(self, tag, words="", text="", label=None) -> int:
        page, above = self.page, self.open[-1]
        page.parent.append(above)
        page.depth.append(page.depth[above] + 1)
        page.tag.append(tag)
        page.words.append(words)
        page.text.append(text)
        page.label.append(page.label[above] if label is None else label)
        return len(page.tag) - 1

    def _close(self, tags, scope=frozenset()) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.page.tag[self.open[at]]
            if tag in tags:
                del self.open[at:]
                return
            if tag in scope:
                return

    def handle_starttag(self, tag, attrs):
        if tag in ENDS_PARAGRAPH:
            self._close(("p",), SCOPE)
        if tag in SELF_CLOSING:
            self._close(SELF_CLOSING[tag], SCOPE)
        if tag not in INLINE:
            self.page.flow.append(-1)
        given = dict(attrs)
        words = " ".join(given.get(name) or "" for name in ("class", "id", "role", "itemprop"))
        label = given.get(self.label_attribute) if self.label_attribute else None
        node = self._add(tag, words, label=None if label is None else int(label))
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.page.flow.append(-1)
        self._close((tag,), () if tag in SCOPE or tag == "html" else SCOPE)

    def handle_data(self, data):
        if self.page.tag[self.open[-1]] not in SILENT:
            self.page.flow.append(self._add(None, text=data))


def read_page(html: str | None, label_attribute: str | None = None) -> Page:
    """Parse a page as far as it goes; unclosed and stray tags are tolerated, character references decoded."""
    reader = _Reader(label_attribute)
    try:
        reader.feed(html or "")
        reader.close()
    except AssertionError:  # the parser's answer to markup it has no rule for; what was read before stays
        pass
    return reader.page


def _amounts(page: Page) -> tuple[list[int], list[int]]:
    """For each node the characters of text in it, and how many of them are in links."""
    text, linked = [len(t.strip()) for t in page.text], [0] * len(page.text)
    for node in range(len(text) - 1, 0, -1):
        if page.tag[node] == "a":
            linked[node] = text[node]
        text[page.parent[node]] += text[node]
        linked[page.parent[node]] += linked[node]
    return text, linked


def _features(page: Page) -> Iterator[set[str]]:
    """What speaks for or against each node of a page being part of the article."""
    amount, linked = _amounts(page)
    for node, tag in enumerate(page.tag):
        above = page.tag[page.parent[node]] if node else ""
        if tag is None:
            text = page.text[node]
            yield {"text", f"size {min(9, len(text.strip()).bit_length())}", f"stops {min(3, len(re.findall(STOPS, text)))}", f"text in {above}"}
            continue
        found = {"element", f"tag {tag}", f"tag {tag} in {above}"}
        for name in page.words[node].split():
            words = re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower())
            # a word says more alone than as part of a longer name
            found |= {f"{'word' if len(words) == 1 else 'part'} {w.removesuffix('s')}" for w in words}
            # and the last word of a name says what it is: reader-comments are comments
            found |= {f"last {w.removesuffix('s')}" for w in words[-1:]}
        if _kind(tag) == 2:
            share = 4 * linked[node] // (amount[node] or 1)
            found |= {f"holds {min(12, amount[node].bit_length())}", f"links {share}"}
        yield found


def _kind(tag: str | None) -> int:
    return 0 if tag is None else 1 if tag in INLINE else 2


class Forest:
    """The nodes of several pages side by side, ready for message passing."""

    def __init__(self, pages: list[Page]):
        starts = np.cumsum([0, *(len(p.tag) for p in pages)])
        self.starts = starts
        self.parent = np.concatenate([np.array(p.parent) + s for p, s in zip(pages, starts, strict=False)])
        depth = np.concatenate([np.array(p.depth) for p in pages])
        self.kind = np.array([_kind(t) for p in pages for t in p.tag])
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        hashed = [[zlib.crc32(f.encode()) % FEATURES for f in found] for p in pages for found in _features(p)]
        self.owner = np.repeat(np.arange(len(hashed)), [len(h) for h in hashed])
        self.feature = np.array([x for h in hashed for x in h])


@dataclass
class TreeModel:
    """``weights`` of the features for "article", and for each kind of child the
    ``ties`` between a parent's state (rows) and its child's (columns)."""

    weights: np.ndarray
    ties: np.ndarray

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """The probability of "article" for each node, and of each pair of states for a node and its parent."""
        n = len(forest.parent)
        below = np.zeros((n, 2))  # a node's own evidence and the messages from its children
        below[:, 1] = np.bincount(forest.owner, self.weights[forest.feature], n)
        upward, above, pairs = np.zeros((n, 2)), np.zeros((n, 2)), np.zeros((n, 2, 2))
        for level in forest.levels[:0:-1]:
            upward[level] = np.logaddexp.reduce(self.ties[forest.kind[level]] + below[level][:, None, :], axis=2)
            np.add.at(below, forest.parent[level], upward[level])
        for level in forest.levels[1:]:
            parent = forest.parent[level]
            others = above[parent] + below[parent] - upward[level]
            joint = self.ties[forest.kind[level]] + others[:, :, None]
            above[level] = np.logaddexp.reduce(joint, axis=1)
            joint = joint + below[level][:, None, :]
            pairs[level] = np.exp(joint - np.logaddexp.reduce(joint.reshape(-1, 4), axis=1)[:, None, None])
        gap = (above + below)[:, 0] - (above + below)[:, 1]
        return 1 / (1 + np.exp(np.clip(gap, -500, 500))), pairs


def train(pages: list[Page], steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> TreeModel:
    """Fit a model to pages whose nodes carry labels (Adam on the exact gradient of the likelihood)."""
    forest = Forest(pages)
    label = np.concatenate([np.array(p.label) for p in pages])
    child = np.setdiff1d(np.arange(len(label)), forest.starts)
    seen = np.zeros((3, 2, 2))
    np.add.at(seen, (forest.kind[child], label[forest.parent[child]], label[child]), 1)
    values, mean, spread = np.zeros(FEATURES + 12), np.zeros(FEATURES + 12), np.zeros(FEATURES + 12)
    for step in range(1, steps + 1):
        article, pairs = TreeModel(values[:FEATURES], values[FEATURES:].reshape(3, 2, 2)).marginals(forest)
        expected = np.zeros((3, 2, 2))
        np.add.at(expected, forest.kind[child], pairs[child])
        slope = np.concatenate([np.bincount(forest.feature, (label - article)[forest.owner], FEATURES), (seen - expected).ravel()])
        slope = slope / len(pages) - decay * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return TreeModel(values[:FEATURES], values[FEATURES:].reshape(3, 2, 2))


#: Elements that hold articles, and elements that hold anything else, as pages commonly mark them.
ARTICLES = """article main div.content div.post-content div.article-body section.entry-content div.story div#main-content
div section div.post article.post div.text div.page-content""".split()
CLUTTER = """nav nav.menu div.navigation ul.menu div.breadcrumbs header header.site-header div.masthead footer div.footer
div.copyright aside aside.sidebar div.sidebar div#sidebar div.widget div.related div.recommended div.ad div.ads div.advert
div.advertisement aside.ad div.banner div.sponsored div.promo div.notice div.cookie-notice div.cookie-banner div.consent div.alert
div.newsletter div.subscribe form form.search div.login-form div.share div.social div.comments section.comments section#comments
div.comment ol.comment-list div.reader-comments div.discussion div.replies div.responses div.popup div.modal div.disclaimer div.tags""".split()


#: Class names that say nothing.
PLAIN = "wrap inner row col grid box block item module layout region panel left right center css sc".split()


def labelled_pages(count: int = 300, seed: int = 1) -> list[Page]:
    """Training pages put together from common layouts; the attribute ``label`` marks what belongs to the article.

    Some class names mean nothing, and some articles have one that otherwise marks something else.
    """
    draw = Random(seed)

    def words(low: int, high: int, stop: str = "") -> str:
        return " ".join("word" for _ in range(draw.randint(low, high))) + stop

    def prose() -> str:
        parts = [words(1, 25, ".") for _ in range(draw.randint(1, 6))]
        if draw.random() < 0.3:
            parts.insert(draw.randint(0, len(parts)), draw.choice(["<a>{}</a>", "<b>{}</b>", "<em>{}</em>", "<a><span>{}</span></a>"]).format(words(1, 4)))
        return " ".join(parts)

    def element(spec: str, inner: str, label: int | None = None) -> str:
        tag, kind, name = re.fullmatch(r"(\w+)([.#]?)(.*)", spec).groups()
        named = f' {"class" if kind == "." else "id"}="{name}"' if kind else ""
        return f"<{tag}{named}" + ("" if label is None else f' label="{label}"') + f">{inner}</{tag}>"

    def menu() -> str:
        return "<ul>" + "".join(f"<li><a>{words(1, 4)}</a></li>" for _ in range(draw.randint(1, 8))) + "</ul>"

    def clutter() -> str:
        inner = draw.choice([menu(), prose(), f"<p>{prose()}</p>", f"<h3>{words(1, 4)}</h3><p>{prose()}</p>", words(1, 12), f"<div><p>{prose()}</p><p>{prose()}</p></div>"])
        return element(draw.choice(CLUTTER), inner, 0) if draw.random() < 0.95 else element(f"div.{draw.choice(PLAIN)}", menu(), 0)

    def article() -> str:
        blocks = [f"<p>{prose()}</p>" for _ in range(draw.randint(1, 9))]
        for extra in ("<h2>{}</h2>", "<ul><li>{}</li><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>", "<pre>{}</pre>", "<table><tr><td>{}</td><td>{}</td></tr></table>", "<div>{}</div>", "<figure><figcaption>{}</figcaption></figure>"):
            if draw.random() < 0.15:
                blocks.insert(draw.randint(0, len(blocks)), extra.format(words(1, 9), words(1, 30, ".")))
        if draw.random() < 0.7:
            blocks.insert(0, f"<h1>{words(1, 12)}</h1>")
        for _ in range(draw.choice([0, 0, 1, 2])):
            blocks.insert(draw.randint(1, len(blocks)), clutter())
        return "".join(blocks)

    def misnamed(inner: str) -> str:
        """An article, or the longer part of one, whose class holds a word that usually marks something else."""
        word = draw.choice([spec.partition(".")[2] for spec in CLUTTER if "." in spec]).split("-")[0]
        whole = element(f"div.{word}-{draw.choice(['history', 'story', 'report', 'essay', 'topic'])}", inner, 1)
        return element(draw.choice(["main", "article", "div.content"]), whole, 1)

    def page() -> str:
        before, after = ("".join(clutter() for _ in range(draw.randint(0, 5))) for _ in range(2))
        kind = draw.random()
        if kind < 0.1:  # text directly in the body
            text = article() if draw.random() < 0.5 else "<br>".join(prose() for _ in range(draw.randint(1, 5)))
            return f'<html><head><title>{words(2, 9)}</title></head><body label="1">{before}{text}{after}</body></html>'
        if kind < 0.15:  # a table that places the parts of the page
            return f'<html><body><table><tr><td label="0">{menu()}</td><td label="1">{article()}</td></tr></table>{after}</body></html>'
        if kind < 0.3:
            middle = misnamed(article())
        else:
            middle = element(f"div.{draw.choice(PLAIN)}" if kind < 0.4 else draw.choice(ARTICLES), article(), 1)
        inner = before + middle + after
        if draw.random() < 0.3:
            inner = element(draw.choice(["div", "div.wrapper", "div#page", "div.container", f"div.{draw.choice(PLAIN)}"]), inner)
        return f"<html><head><title>{words(2, 9)}</title></head><body>{inner}</body></html>"

    return [read_page(page(), label_attribute="label") for _ in range(count)]


def article_text(page: Page, article: np.ndarray) -> str:
    """The text of the nodes that belong to the article: one line for each block, white space within it as one space."""
    blocks, block = [], []
    for node in [*page.flow, -1]:
        if node >= 0:
            if article[node] > 0.5:
                block.append(page.text[node])
        elif block:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n".join(b for b in blocks if b)


def main_text(html: Column, pages: DataFrame, model: TreeModel) -> Column:
    """The article of each page; empty for a null or empty page and where there is none."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def of(column: pd.Series) -> pd.Series:
        texts = []
        for start in range(0, len(column), PAGES_AT_ONCE):
            read = [read_page(html) for html in column[start : start + PAGES_AT_ONCE]]
            forest = Forest(read)
            article, _ = shared.value.marginals(forest)
            texts += [article_text(p, article[s:]) for p, s in zip(read, forest.starts, strict=False)]
        return pd.Series(texts, dtype="object")

    return of(html)


def extract(pages: DataFrame, model: TreeModel | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url`` and ``text``, which is empty for null and
    empty pages and where no article is found. Broken markup never fails: of a page that
    cannot be read to its end, the part before counts. Other columns are not read."""
    text = main_text(F.col(html_col), pages, model or train(labelled_pages()))
    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), text.alias("text"))
