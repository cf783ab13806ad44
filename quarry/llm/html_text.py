"""Main text of web pages from flat text blocks and a small decision tree.

A page is cut into blocks at block-level tags. Each block is described by its
number of words, its share of linked words, the same of both neighbours, and
the kind of element around it. A decision tree trained on the labelled pages
below tells article text from menus, notices and other page furniture.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import text_or_empty
from quarry.session import read_table

BLOCK_TAGS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead title tr ul".split())
HIDDEN_TAGS = frozenset("button canvas datalist head iframe noscript object option script select "
                        "style svg template textarea title".split())
# Any other element ends a head without an end tag.
HEAD_TAGS = frozenset("noscript script style template title".split())
FURNITURE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ARTICLE_TAGS = frozenset("article main".split())
# Controls never hold articles or page furniture, so one left open ends where these start.
CONTROL_TAGS = frozenset("button datalist option select".split())
# Elements without an end tag never hold text.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class names and ids of page furniture.
FURNITURE_WORDS = re.compile(
    "ads?|advert.*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disclaimer|disqus|footer|"
    "login|masthead|menu|modal|nav.*|newsletter|notice|pagination|popup|promo.*|related|replies|respond|"
    "search|share|sharing|sidebar|signup|social|sponsor.*|subscribe|toolbar|widget")
# Furniture whose articles are comments or teasers.
EXTRA_WORDS = frozenset("comment comments disqus related replies respond sidebar".split())
# Words that only say which part is meant: "site-footer" is a footer, but "share-price" is no share button.
PART_WORDS = frozenset("area bar block bottom box buttons container content form global header inner item items "
                       "left links list main outer page primary right secondary section site top wrap "
                       "wrapper".split())
# EXTRA is furniture for good; an article may still lie inside other furniture.
PLAIN, ARTICLE, FURNITURE, HIDDEN, EXTRA = 0, 1, 2, 3, 4

# Labelled pages: each block's surroundings, words, linked words, and 1 for main text.
LABELLED_PAGES = [
    [(FURNITURE, 1, 1, 0), (FURNITURE, 2, 2, 0), (FURNITURE, 12, 0, 0), (ARTICLE, 9, 0, 1),
     (ARTICLE, 80, 0, 1), (ARTICLE, 3, 0, 1), (ARTICLE, 45, 4, 1), (FURNITURE, 10, 1, 0)],
    [(FURNITURE, 60, 2, 0), (ARTICLE, 1, 0, 1), (FURNITURE, 25, 0, 0), (ARTICLE, 12, 12, 1),
     (ARTICLE, 200, 10, 1), (FURNITURE, 90, 0, 0), (FURNITURE, 40, 1, 0)],
    [(ARTICLE, 2, 0, 1), (ARTICLE, 5, 5, 1), (ARTICLE, 30, 0, 1), (FURNITURE, 4, 0, 0)],
    [(PLAIN, 1, 1, 0), (PLAIN, 2, 2, 0), (PLAIN, 1, 1, 0), (PLAIN, 8, 0, 1), (PLAIN, 70, 3, 1),
     (PLAIN, 55, 0, 1), (PLAIN, 20, 0, 1), (PLAIN, 2, 2, 0), (PLAIN, 6, 0, 0)],
    [(PLAIN, 5, 5, 0), (PLAIN, 3, 3, 0), (PLAIN, 40, 0, 1), (PLAIN, 9, 0, 1), (PLAIN, 120, 6, 1),
     (PLAIN, 4, 4, 0), (PLAIN, 7, 7, 0), (PLAIN, 5, 0, 0)],
    [(FURNITURE, 3, 3, 0), (PLAIN, 15, 0, 1), (PLAIN, 33, 1, 1), (PLAIN, 28, 0, 1),
     (FURNITURE, 14, 0, 0), (FURNITURE, 150, 0, 0)],
    [(PLAIN, 25, 0, 1)],
    [(PLAIN, 30, 28, 0), (PLAIN, 2, 2, 0), (PLAIN, 18, 16, 0), (PLAIN, 60, 0, 1), (PLAIN, 3, 3, 0)],
]


def named_kind(names: str) -> int:
    """What the class names and id of an element say about it; only whole names count."""
    kind = PLAIN
    for name in names.lower().split():
        words = [w for w in re.split("[-_]+", name) if w]
        furniture = [w for w in words if FURNITURE_WORDS.fullmatch(w)]
        if furniture and all(w in furniture or w in PART_WORDS for w in words):
            kind = max(kind, EXTRA if EXTRA_WORDS.intersection(words) else FURNITURE)
    return kind


class _Blocks(HTMLParser):
    """Collects blocks of text with their words, linked words and surroundings."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self._parts, self._linked = [], [], 0
        self._open, self._hidden, self._links = [], False, 0

    def _flush(self):
        text = " ".join("".join(self._parts).split())
        if text:
            kind = self._around()
            self.blocks.append((text, FURNITURE if kind == EXTRA else kind, len(text.split()), self._linked))
        self._parts, self._linked = [], 0

    def _keep_open(self, elements: list):
        self._open = elements
        self._hidden = any(kind == HIDDEN for _, kind in elements)

    def _close(self, tag: str):
        """End the innermost ``tag`` and all that was left open inside it."""
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                self._keep_open(self._open[:at])
                break

    def _around(self) -> int:
        """The kind of the innermost article or furniture that is open."""
        return next((kind for _, kind in reversed(self._open) if kind in (ARTICLE, FURNITURE, EXTRA)), PLAIN)

    def _kind(self, tag: str, attrs: list) -> int:
        around, inside = self._around(), any(kind == ARTICLE for _, kind in self._open)
        if around == EXTRA or around == FURNITURE and (inside or tag not in ARTICLE_TAGS):
            return around
        named = named_kind(" ".join(value or "" for name, value in attrs if name in ("class", "id", "role")))
        if tag in ARTICLE_TAGS:
            return EXTRA if named == EXTRA else ARTICLE
        # The header and footer of an article belong to it.
        if tag in FURNITURE_TAGS and not (inside and tag in ("header", "footer")):
            return FURNITURE if tag == "form" else EXTRA
        return PLAIN if tag in ("html", "body") else named

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._parts.append(" ")
        if tag in VOID_TAGS and tag != "hr":
            return
        if tag in BLOCK_TAGS:
            self._flush()
        if tag not in HEAD_TAGS and self._open and self._open[-1][0] == "head":
            self._close("head")
        if tag == "body":
            self._keep_open([e for e in self._open if e[1] != HIDDEN])
        elif tag in ARTICLE_TAGS or tag in FURNITURE_TAGS:
            self._keep_open([e for e in self._open if e[0] not in CONTROL_TAGS])
        elif tag == "option" and self._open and self._open[-1][0] == tag:
            self._close(tag)
        if tag in HIDDEN_TAGS:
            self._open.append((tag, HIDDEN))
            self._hidden = True
        elif tag in BLOCK_TAGS:
            if tag not in ("p", "hr"):
                self._open.append((tag, self._kind(tag, attrs)))
            elif tag == "p" and self._kind(tag, attrs) in (FURNITURE, EXTRA):
                self._open.append((tag, FURNITURE))
        if tag == "a":
            self._links = 1

    def handle_startendtag(self, tag, attrs):
        if tag == "br":
            self._parts.append(" ")
        elif tag in BLOCK_TAGS:
            self._flush()

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._flush()
        if tag in BLOCK_TAGS or tag in HIDDEN_TAGS:
            self._close(tag)
        if tag == "a":
            self._links = 0

    def handle_data(self, data):
        if not self._hidden:
            self._parts.append(data)
            if self._links:
                self._linked += len(data.split())


def text_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """Blocks of a page in order: text, surroundings, words, linked words."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._flush()
    return parser.blocks


def block_features(blocks: list[tuple[int, int, int]]) -> list[list[float]]:
    """Surroundings, then words and link density of each block, the one before and the one after."""
    own = [(float(words), min(linked / words, 1.0)) for _, words, linked in blocks]
    around = [(0.0, 0.0), *own, (0.0, 0.0)]
    return [[float(kind == ARTICLE), float(kind == FURNITURE), *around[i + 1], *around[i],
             *around[i + 2]] for i, (kind, _, _) in enumerate(blocks)]


def train_block_tree(spark: SparkSession, pages: list = LABELLED_PAGES) -> tuple:
    """Decision tree over labelled pages as nested ``(feature, threshold, low, high)``; leaves
    are 0 or 1."""
    rows = [(features, float(block[3])) for page in pages
            for features, block in zip(block_features([b[:3] for b in page]), page)]
    table = spark.createDataFrame(rows, "features array<double>, label double").coalesce(1)
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(
        table.withColumn("features", array_to_vector("features")))

    def nested(node):
        if node.subtreeDepth() == 0:
            return int(node.prediction())
        split = node.split()
        return (split.featureIndex(), split.threshold(), nested(node.leftChild()),
                nested(node.rightChild()))

    return nested(model._call_java("rootNode"))


def is_main(tree, features: list[float]) -> bool:
    """Follow the tree to a leaf."""
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree == 1


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``main_text``: the article's blocks in page order, one to a line.

    Character references are decoded, white space inside a block is one space.
    Null and empty pages, and pages without article text, give an empty text.
    A column named ``main_text`` is replaced.
    """
    tree = train_block_tree(pages.sparkSession)

    def main(page: str) -> str:
        blocks = text_blocks(page)
        features = block_features([b[1:] for b in blocks])
        return "\n".join(b[0] for b, f in zip(blocks, features) if is_main(tree, f))

    @F.pandas_udf("string")
    def main_text(pages: pd.Series) -> pd.Series:
        return pages.map(main)

    return pages.drop("main_text").withColumn("main_text", main_text(text_or_empty(html)))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page of the pages table."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", F.col("main_text").alias("text"),
                                           F.length("main_text").cast("long").alias("n_chars"))
