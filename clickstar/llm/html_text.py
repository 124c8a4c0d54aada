"""Main text of web pages from a tree-structured graphical model.

The elements of a page are the nodes of a tree; each is content or not.  Features
speak for an element, and parents and children tend to agree.  Sum-product
messages upward and downward give each element's marginal, which decides on the
text that stands directly in it.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.llm.common import ready
from clickstar.llm.fields import fit_field, tree_beliefs

TRAINING_PAGES = 300  # labelled pages the model is fitted on, at most
# A quote opens a quoted value only right after an equals sign; elsewhere it is a character like others.
ATTRIBUTES = r"""(?:=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*)?|[^>=])*+"""
PIECE = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg)\b.*?(?:</\1\s*>|\Z)"""
                   rf"""|<(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S | re.I)
INLINE = set("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
# Elements that end an open paragraph.
BLOCKS = set("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
             "header hr main menu nav ol p pre section table ul".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dd".split())
WHOLE = {"", "html", "body"}
FRAME = set("nav header footer aside form button select menu dialog iframe head".split())
FRAME_NAMES = re.compile(r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*\b(?<!has-)(?<!with-)(?<!no-)"
                         r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|comments?|respond|repl(?:y|ies)|sidebar|menu|nav\w*|"
                         r"breadcrumbs?|footer|header|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|share|"
                         r"social|related|login|search)(?:\b|[_-])", re.I)
SENTENCE = re.compile(r"[.!?\u3002\uff01\uff1f]+(?=\s|$)")
# Weights before training: frame element, named as frame, prose element, share of link text, text length, sentences,
# paragraphs, depth, constant; and how strongly parents and children agree.
PRIOR = (-9.0, -9.0, 2.0, -5.0, 0.5, 1.5, 1.0, 0.0, -0.5, 3.0)
WRAPPED = 0.75  # share of the page's text outside links from which a form or a named element is a wrapper, no frame


class Page:
    """The elements of a page in page order, and its texts with the element each stands in."""

    def __init__(self, source: str):
        self.parents, self.tags, self.named = [-1], [""], [False]
        self.texts: list[tuple[int, str]] = []
        # Of the open elements: the number of each tag, and how deep the last one that is not inline lies.
        stack, at, opened, blocks = [0], 0, Counter(), [0]

        def close(depth: int) -> None:
            opened.subtract(self.tags[node] for node in stack[depth:])
            del stack[depth:], blocks[depth:]
        for m in PIECE.finditer(source):
            self._text(stack[-1], source[at:m.start()])
            at = m.end()
            if not m[3]:
                continue
            tag = m[3].lower()
            if tag not in INLINE:
                self.texts.append((stack[-1], " "))
            if m[2]:
                if opened[tag] > 0:
                    depth = len(stack) - 1
                    while self.tags[stack[depth]] != tag:
                        depth -= 1
                    close(depth)
            elif tag not in EMPTY:
                if tag in BLOCKS and self.tags[stack[blocks[-1]]] == "p":
                    close(blocks[-1])
                self.parents.append(stack[-1])
                self.tags.append(tag)
                self.named.append(tag not in WHOLE and bool(FRAME_NAMES.search(m[4])))
                if not m[4].endswith("/"):
                    blocks.append(blocks[-1] if tag in INLINE else len(stack))
                    stack.append(len(self.tags) - 1)
                    opened[tag] += 1
        self._text(stack[-1], source[at:])
        self._measure()

    def _text(self, node: int, text: str) -> None:
        if text:
            self.texts.append((node, html.unescape(text)))

    def _measure(self) -> None:
        """Characters, characters in links, sentences and paragraphs in each element, and its depth."""
        n = len(self.tags)
        self.length, self.linked, self.sentences = [0] * n, [0] * n, [0] * n
        self.paragraphs, self.depth = [int(t == "p") for t in self.tags], [0] * n
        for node, text in self.texts:
            self.length[node] += len(text.strip())
            self.sentences[node] += len(SENTENCE.findall(text))
        for i in range(n - 1, 0, -1):
            up = self.parents[i]
            if self.tags[i] == "a":
                self.linked[i] = self.length[i]
            for counts in (self.length, self.linked, self.sentences, self.paragraphs):
                counts[up] += counts[i]
        for i in range(1, n):
            self.depth[i] = self.depth[self.parents[i]] + 1

    def features(self) -> list[list[float]]:
        """What speaks for each element in any layout; inline elements are judged by the text of their block."""
        rows: list[list[float]] = []
        least = max(WRAPPED * (self.length[0] - self.linked[0]), 1)
        for i, tag in enumerate(self.tags):
            if tag in INLINE:
                rows.append([0.0, float(self.named[i]), *rows[self.parents[i]][2:]])
            else:
                wrapper = (tag == "form" or tag not in FRAME) and self.length[i] - self.linked[i] >= least
                rows.append([float(tag in FRAME and not wrapper), float(self.named[i] and not wrapper), float(tag in PROSE),
                             self.linked[i] / max(self.length[i], 1), math.log10(1 + self.length[i]) - 1.5,
                             math.log10(1 + self.sentences[i]), math.log10(1 + self.paragraphs[i]),
                             min(self.depth[i], 20) / 10, 1.0])
        return rows

    def links(self) -> list[int]:
        """Parents as far as they bear on their children: the page as a whole holds content and frame alike."""
        return [-1 if p < 0 or self.tags[p] in WHOLE else p for p in self.parents]

    def labels(self) -> list[int | None] | None:
        """Content by the page's own markup, if it marks one article.

        Elements around the article hold both kinds and have no label.  A frame inside
        the article is no content, unless it wraps most of the article's text.
        """
        if self.tags.count("article") != 1:
            return None
        article = self.tags.index("article")
        found: list[int | None] = [0] * len(self.tags)
        for i in range(article, len(self.tags)):
            framed = (self.tags[i] in FRAME or self.named[i]) and 2 * self.length[i] <= self.length[article]
            found[i] = int(i == article or bool(found[self.parents[i]]) and not framed)
        up = self.parents[article]
        while up >= 0:
            found[up] = None
            up = self.parents[up]
        return found


def fit_pages(sources: list[str]) -> tuple[list[float], float]:
    """Node weights and agreement learned from the pages that mark their article.

    The article element itself is no feature, so the weights hold for pages without one.
    """
    features, labels, edges = [], [], []
    for page in map(Page, sources):
        marked = page.labels()
        if marked:
            at = {}
            for i, (row, label, up) in enumerate(zip(page.features(), marked, page.links())):
                if label is not None:
                    at[i] = len(labels)
                    features.append(row)
                    labels.append(label)
                    if up in at:
                        edges.append((at[i], at[up], 0))
    if not labels:
        return list(PRIOR[:-1]), PRIOR[-1]
    weights, agreement = fit_field(features, labels, edges, PRIOR)
    return weights, agreement[0]


def main_text(source: str, weights: list[float], agreement: float) -> str:
    """The text of all content elements, white space and block ends turned into single blanks."""
    page = Page(source)
    own = [sum(w * x for w, x in zip(weights, row)) for row in page.features()]
    content = tree_beliefs(own, page.links(), agreement)
    return " ".join("".join(t if content[n] > 0 else " " for n, t in page.texts).split())


def extract_text(pages: DataFrame, most: int = TRAINING_PAGES) -> DataFrame:
    """Main text of every page.

    The model is fitted on up to ``most`` pages drawn by a hash of their id.  A NULL
    or empty page has an empty text; repeated rows are read each; other columns than
    page_id, url and html are ignored; an empty table gives an empty result.

    Returns page_id, url, text, n_chars.
    """
    ready(pages.sparkSession)
    # The ids are drawn first, so that only the drawn pages are fetched whole.
    drawn = (pages.filter("html IS NOT NULL AND page_id IS NOT NULL").select(F.col("page_id").alias("_id")).distinct()
             .orderBy(F.xxhash64("_id"), "_id").limit(most))
    sample = (pages.select("page_id", "html").join(F.broadcast(drawn), F.col("page_id") == F.col("_id"))
              .groupBy("page_id").agg(F.min("html").alias("html")).orderBy("page_id").collect())
    weights, agreement = fit_pages([r["html"] for r in sample])

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            texts = [main_text(x or "", weights, agreement) for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
