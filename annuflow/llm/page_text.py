"""Main text of web pages: gradient-boosted trees judge the nodes, one decision over the whole tree keeps or drops them.

There are no labelled pages, so the trees learn from pages that are laid out anew: text of real pages is put into
articles, menus, notices, adverts, comments and so on, marked up in the many ways sites do, with the part known.
"""

from __future__ import annotations

import random
import re
import zlib
from html import escape

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from annuflow.llm.arrow import ddl, map_column, record_batch, slices
from annuflow.llm.corpus import bounded_sample
from annuflow.llm.dom import Page
from annuflow.sources.tables import read_table

#: Pages whose text is laid out anew for learning, about, and layouts made of each.
LEARNED_FROM, LAYOUTS = 300, 3

#: How sites mark up what is not the article: the element, and class or id values of which one is taken.
ASIDE_PARTS = [
    ("nav", ["", "menu", "main-nav", "breadcrumb"]), ("div", ["menu", "navbar", "nav-links", "breadcrumbs"]), ("ul", ["menu", "nav"]),
    ("header", ["", "site-header", "masthead"]), ("div", ["header", "topbar", "logo"]),
    ("footer", ["", "site-footer"]), ("div", ["footer", "copyright", "legal"]),
    ("aside", ["", "sidebar", "related"]), ("div", ["sidebar", "widget", "related-posts", "right-rail"]),
    ("div", ["cookie-notice", "notice", "consent-banner", "alert", "popup"]), ("section", ["notice", "newsletter", "related"]),
    ("div", ["ad", "ads", "advert", "advertisement", "sponsored", "promo"]), ("aside", ["ad", "advertisement"]),
    ("form", ["", "search", "newsletter-signup", "login"]),
    ("div", ["comments", "comment-list", "comment", "disqus"]), ("section", ["comments"]), ("ol", ["comment-list"]),
    ("div", ["share", "social", "subscribe"]),
]
ARTICLE_PARTS = [
    ("article", ["", "post", "entry"]), ("main", ["", "content"]), ("div", ["content", "post", "article-body", "entry-content", "story", "text", ""]),
    ("section", ["article", "content", ""]),
]


def _element(dice: random.Random, choices: list, inner: str, part: str) -> str:
    name, marks = dice.choice(choices)
    mark = dice.choice(marks)
    attribute = f' {dice.choice(["class", "class", "id"])}="{mark}"' if mark else ""
    return f'<{name}{attribute} data-part="{part}">{inner}</{name}>'


def _aside(dice: random.Random, texts: list[str]) -> str:
    """A menu-like list of links, short lines, or paragraphs such as comments have."""
    kind = dice.random()
    if kind < 0.35:
        words = [" ".join(dice.choice(texts).split()[: dice.randint(1, 3)]) for _ in range(dice.randint(2, 9))]
        inner = "".join(f'<li><a href="#">{escape(w)}</a></li>' for w in words)
        return _element(dice, ASIDE_PARTS, f"<ul>{inner}</ul>" if dice.random() < 0.7 else re.sub("</?li>", " ", inner), "aside")
    if kind < 0.7:
        line = " ".join(dice.choice(texts).split()[: dice.randint(2, 25)])
        return _element(dice, ASIDE_PARTS, escape(line), "aside")
    paragraphs = dice.choices(texts, k=dice.randint(1, 4))
    return _element(dice, ASIDE_PARTS, "".join(f"<p>{escape(p[:400])}</p>" for p in paragraphs), "aside")


def _table(dice: random.Random, texts: list[str]) -> str:
    """Facts side by side: a table with or without heads, or a list of terms."""
    words = [escape(" ".join(dice.choice(texts).split()[: dice.randint(1, 6)])) for _ in range(2 * dice.randint(2, 7))]
    pairs = list(zip(words[::2], words[1::2]))
    if dice.random() < 0.3:
        return "<dl>" + "".join(f"<dt>{a}</dt><dd>{b}</dd>" for a, b in pairs) + "</dl>"
    head = dice.choice(["th", "td"])
    rows = "".join(f"<tr><{head}>{a}</{head}><td>{b}</td></tr>" for a, b in pairs)
    return f"<table><tbody>{rows}</tbody></table>" if dice.random() < 0.5 else f"<table>{rows}</table>"


def lay_out(texts: list[str], dice: random.Random) -> str:
    """A page whose parts are marked: ``main`` for the article, ``aside`` for all else, nothing for what holds both."""
    # Plain pages have no element or attribute that tells what a part is.
    plain = dice.random() < 0.25
    paragraph = "div" if dice.random() < (0.7 if plain else 0.1) else "p"
    blocks = [f"<h1>{escape(' '.join(dice.choice(texts).split()[:9]))}</h1>"] if dice.random() < 0.8 else []
    for text in dice.choices(texts, k=dice.choice([1, 1, 2, 3, 5, 8, 12])):
        wrap = dice.random() if not plain else dice.choice([0.0, 0.99])
        inner = escape(text if dice.random() < 0.7 else " ".join(text.split()[: dice.randint(1, 12)]))
        if wrap < 0.75:
            blocks.append(f"<{paragraph}>{inner}</{paragraph}>")
        elif wrap < 0.83:
            blocks.append(f"<h2>{escape(' '.join(text.split()[:6]))}</h2>")
        elif wrap < 0.9:
            blocks.append(f"<ul><li>{inner}</li><li>{inner[:80]}</li></ul>".replace("&", "and"))
        elif wrap < 0.93:
            blocks.append(f"<blockquote>{inner}</blockquote>")
        elif wrap < 0.96:
            blocks.append(dice.choice(["<pre><code>{}</code></pre>", "<pre>{}</pre>", "<figure><img src='x.png'><figcaption>{}</figcaption></figure>"]).format(inner[:200]))
        else:
            blocks.append(f"{inner}<br>")
        if dice.random() < 0.12:
            blocks.append(_table(dice, texts))
        if dice.random() < 0.08:
            blocks.append(_aside(dice, texts))
    article = _element(dice, [("div", [""])] if plain else ARTICLE_PARTS, "".join(blocks), "main")
    # Some pages are nothing but the article.
    most = dice.choice([0, 4, 4, 4])
    before = [_aside(dice, texts) for _ in range(dice.randint(0, most))]
    after = [_aside(dice, texts) for _ in range(dice.randint(0, most))]
    if plain and dice.random() < 0.5:
        return f'<html><body data-part="main">{"".join(before + blocks + after)}</body></html>'
    if dice.random() < 0.4:
        article = f'<div class="{dice.choice(["wrapper", "container", "page", "row"])}">{"".join(before[:1])}{article}{"".join(after[:1])}</div>'
        before, after = before[1:], after[1:]
    return f"<html><body>{''.join(before)}{article}{''.join(after)}</body></html>"


def learning_rows(pages: DataFrame) -> DataFrame:
    """``label, features`` of the nodes of newly laid out pages. A node that holds any of the article has label 1."""
    fields = {"label": "double", "features": "array<double>"}

    def make(batches):
        for batch in slices(batches):
            for html in batch.column(0).to_pylist():
                texts = [text.strip() for _, _, text in Page(html).runs if len(text.split()) > 2]
                dice = random.Random(zlib.crc32(html.encode()))
                for _ in range(LAYOUTS if texts else 0):
                    page = Page(lay_out(texts, dice))
                    holds = [part == "main" for part in page.parts]
                    for i in range(len(holds) - 1, 0, -1):
                        if holds[i]:
                            holds[page.parents[i]] |= page.parts[page.parents[i]] != "aside"
                    yield record_batch(list(zip(map(float, holds), page.features().tolist())), fields)

    return pages.select("html").where("html IS NOT NULL").mapInArrow(make, ddl(fields))


class Trees:
    """Fitted boosted trees as arrays, to judge many nodes at once inside a task."""

    def __init__(self, description: str, weights: list[float]):
        """``description`` is the model's printed form: nested If, Else and Predict lines."""
        lines = iter(re.findall(r"(If|Else|Predict:?) ?\(?(?:feature (\d+) (?:<=|>) )?([-\d.E]+)?", description))
        self.weights = weights
        self.trees = [self._read(lines) for _ in weights]

    def _read(self, lines) -> list[tuple[int, float, int, int]]:
        """Nodes as (feature, threshold, left, right); a leaf has feature -1 and its value as threshold."""
        nodes: list = []

        def read() -> int:
            kind, feature, value = next(lines)
            at = len(nodes)
            nodes.append((-1, float(value), 0, 0))
            if kind == "If":
                left = read()
                next(lines)
                nodes[at] = int(feature), float(value), left, read()
            return at

        read()
        return nodes

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Per row the chance of label 1."""
        total = np.zeros(len(rows))
        for nodes, weight in zip(self.trees, self.weights):
            feature, threshold, left, right = (np.array(c) for c in zip(*nodes))
            at = np.zeros(len(rows), np.int64)
            while (inner := feature[at] >= 0).any():
                lower = rows[np.arange(len(rows)), feature[at]] <= threshold[at]
                at = np.where(inner, np.where(lower, left[at], right[at]), at)
            total += weight * threshold[at]
        return 1 / (1 + np.exp(-2 * total))


def learn_trees(pages: DataFrame) -> Trees | None:
    """Trees fitted on about `LEARNED_FROM` of ``pages`` (``page_id, html``); none if there is nothing to learn from."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    rows = learning_rows(bounded_sample(pages, "page_id", LEARNED_FROM)).select("label", array_to_vector("features").alias("features"))
    rows = rows.coalesce(4).cache()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        fitted = GBTClassifier(maxIter=15, maxDepth=5, stepSize=0.3, seed=5).fit(rows)
    finally:
        rows.unpersist()
    return Trees(fitted.toDebugString, list(fitted.treeWeights))


def kept_nodes(parents: list[int], chances: np.ndarray) -> np.ndarray:
    """The likeliest choice for all nodes together in which everything below a dropped node is dropped, too."""
    chances = np.clip(chances, 0.001, 0.999)
    keep, drop = np.log(chances).tolist(), np.log(1 - chances).tolist()
    for i in range(len(parents) - 1, 0, -1):
        keep[parents[i]] += max(keep[i], drop[i])
        drop[parents[i]] += drop[i]
    kept = np.zeros(len(parents), bool)
    kept[0] = True
    for i in range(1, len(parents)):
        kept[i] = kept[parents[i]] and keep[i] > drop[i]
    return kept


def extract_text(pages: DataFrame, trees: Trees | None, keys: list[str]) -> DataFrame:
    """``keys, text, n_chars`` per page: the article's blocks in order, joined by an empty line.

    A null or empty html gives an empty text. Without trees every node is kept. Repeated rows give repeated results.
    """

    def convert(values):
        parsed = [Page(value or "") for value in values]
        if trees:
            chances = trees.chances(np.concatenate([page.features() for page in parsed]))
        rows, at = [], 0
        for page in parsed:
            size = len(page.names)
            text = page.text(kept_nodes(page.parents, chances[at : at + size]) if trees else np.ones(size, bool))
            rows.append((text, len(text)))
            at += size
        return rows

    return map_column(pages, keys, "html", lambda: convert, {"text": "string", "n_chars": "bigint"})


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = read_table(spark, base_dir, "pages")
    return extract_text(pages, learn_trees(pages), ["page_id", "url"])
