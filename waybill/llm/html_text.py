"""The main text of web pages, from flat text blocks and a small decision tree.

A page is cut into flat blocks of text at its block-level tags. What a block is
shows in a few numbers: its words, the share of them in links, the same of the
blocks before and after it, and whether its enclosing elements are named as part
of the article or of the page around it. A decision tree learnt from a small
table of labelled blocks tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tags that don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold the article, and elements of the page around it.
ARTICLE = frozenset("article main".split())
AROUND = frozenset("nav header footer aside form menu dialog button select fieldset".split())
#: Words in an element's class, id or role that name it as part of the page around the article.
AROUND_NAMES = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|header|footer|foot"
    r"|comments?|respond|repl(?:y|ies)|disqus|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup"
    r"|share|social|related|recommended|widget|login|search|copyright|complementary|contentinfo|navigation)(?:$|[_-])",
    re.IGNORECASE,
)
#: Starts of names that tell an element's topic or state, not what it is.
STATE_NAMES = re.compile(r"(?:category|tag|topic|has|no|with|without|is)[_-]", re.IGNORECASE)
#: Elements whose names describe the whole page or article.
WHOLE = ARTICLE | {"html", "body"}
#: Names of reader comments; an article element in or with one of them is a comment.
COMMENT_NAMES = re.compile(
    r"(?:\w+[_-])?(?:comments?|respond|repl(?:y|ies)|disqus)(?:[_-](?:area|body|content|item|list|section|thread|wrapper|\d+))?",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|(?!<svg\b[^>]*/>)<(?P<hidden>script|style|noscript|template|title|svg|textarea|iframe|object)(?=[\s/>])[^>]*+>"
    r".*?(?:</(?P=hidden)(?=[\s/>])[^>]*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@dataclass(frozen=True)
class Element:
    """An open element: whether it holds the article, is around it, or holds reader comments."""

    tag: str
    article: bool
    around: bool
    comments: bool


def open_element(tag: str, attributes: str, inside: list[Element]) -> Element:
    """What the element is by its tag, its class, id and role, and the elements it is ``inside``."""
    names = " ".join("".join(groups) for groups in _NAMED.findall(attributes)).split()
    comments = any(COMMENT_NAMES.fullmatch(name) for name in names) and tag not in ("html", "body")
    if tag in ARTICLE and (comments or any(element.comments for element in inside)):
        return Element(tag, False, True, True)
    named = tag not in WHOLE and any(AROUND_NAMES.search(name) and not STATE_NAMES.match(name) for name in names)
    return Element(tag, tag in ARTICLE, tag in AROUND or named, comments)


@dataclass
class Block:
    """A flat block of text: its text, words in links, and place in the page."""

    text: str
    link_words: int
    in_article: bool
    around: bool


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    parts: list[tuple[str, bool]] = field(default_factory=list)

    def close(self, open_tags: list[Element]) -> None:
        """End the block whose text was gathered so far."""
        text = " ".join(html.unescape("".join(part for part, _ in self.parts)).split())
        if text:
            links = sum(len(part.split()) for part, linked in self.parts if linked)
            inside = [k for k, element in enumerate(open_tags) if element.article]
            around = any(element.around for element in open_tags[inside[-1] if inside else 0 :])
            self.blocks.append(Block(text, links, bool(inside), around))
        self.parts = []


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order; scripts, styles, comments and the title have none."""
    found, open_tags, links, at = _Page(), [], 0, 0
    for match in _MARKUP.finditer(page):
        found.parts.append((page[at : match.start()], links > 0))
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if match["end"] else 1
        if tag in INLINE:
            if tag == "br":
                found.parts.append((" ", False))
            continue
        found.close(open_tags)
        links = 0
        if match["end"]:
            depth = max((k for k, element in enumerate(open_tags) if element.tag == tag), default=len(open_tags))
            del open_tags[depth:]
        elif tag not in VOID and not match["more"].endswith("/"):
            if tag in ("p", "li") and open_tags and open_tags[-1].tag == tag:
                open_tags.pop()  # its end tag may be left out
            open_tags.append(open_element(tag, match["more"], open_tags))
    found.parts.append((page[at:], links > 0))
    found.close(open_tags)
    return found.blocks


#: Labelled blocks: words, link density, those of the block before and after,
#: inside an article element, inside an element around the article; main text.
LABELLED_BLOCKS = """
1 1.0 0 0.0 1 1.0 0 1 0
1 1.0 1 1.0 1 1.0 0 1 0
2 1.0 1 1.0 8 0.0 0 1 0
9 0.0 1 1.0 12 0.0 0 1 0
14 0.0 1 1.0 10 0.0 0 1 0
38 0.0 2 1.0 11 0.0 0 1 0
11 0.0 9 0.0 64 0.0 1 0 1
12 0.0 14 0.0 3 0.0 1 0 1
64 0.0 11 0.0 3 0.0 1 0 1
3 0.0 64 0.0 120 0.0 1 0 1
120 0.02 3 0.0 2 0.0 1 0 1
2 0.0 120 0.02 7 0.0 1 0 1
1 0.0 30 0.0 9 0.0 1 0 1
45 0.1 20 0.0 33 0.0 1 0 1
6 1.0 45 0.0 52 0.0 1 0 1
7 0.0 2 0.0 0 0.0 0 1 0
22 0.0 3 0.0 0 0.0 0 1 0
90 0.0 40 0.0 0 0.0 0 1 0
8 0.4 80 0.0 5 1.0 0 1 0
5 0.6 40 0.0 25 0.0 1 1 0
25 0.0 5 0.6 18 0.0 1 1 0
60 0.0 25 0.0 30 0.0 0 1 0
30 0.0 60 0.0 4 0.5 1 1 0
4 0.0 30 0.0 55 0.0 1 1 0
1 1.0 0 0.0 1 1.0 0 0 0
2 1.0 1 1.0 2 1.0 0 0 0
3 1.0 2 1.0 3 0.0 0 0 0
3 0.0 3 1.0 9 0.0 0 0 0
5 0.8 70 0.0 4 1.0 0 0 0
4 0.0 4 1.0 0 0.0 0 0 0
6 0.5 3 1.0 5 0.8 0 0 0
9 0.0 3 0.0 75 0.0 0 0 1
75 0.0 9 0.0 48 0.03 0 0 1
48 0.03 75 0.0 12 0.0 0 0 1
12 0.0 48 0.03 66 0.0 0 0 1
66 0.0 12 0.0 4 1.0 0 0 1
31 0.1 0 0.0 40 0.0 0 0 1
40 0.0 31 0.1 0 0.0 0 0 1
24 0.9 50 0.0 12 1.0 0 0 0
5 0.0 6 0.6 4 1.0 1 0 1
14 0.0 40 0.0 0 0.0 0 0 1
60 0.0 6 0.6 60 0.0 0 0 1
5 0.0 4 1.0 4 1.0 1 0 1
30 0.45 4 1.0 0 0.0 1 0 1
60 0.0 40 0.0 4 1.0 1 0 1
2 0.0 40 0.0 60 0.0 1 0 1
2 0.0 40 0.0 60 0.0 0 0 1
14 0.0 40 0.0 60 0.0 0 0 1
2 0.0 6 0.6 4 1.0 1 0 1
14 0.0 40 0.0 4 1.0 0 0 1
2 0.0 6 0.6 0 0.0 1 0 1
60 0.0 40 0.0 0 0.0 0 0 1
30 0.45 4 1.0 4 1.0 1 0 1
2 0.0 40 0.0 0 0.0 0 0 1
5 0.0 4 1.0 60 0.0 1 0 1
30 0.45 40 0.0 60 0.0 1 0 1
5 0.0 40 0.0 4 1.0 0 0 1
2 0.0 6 0.6 60 0.0 1 0 1
5 0.0 4 1.0 60 0.0 0 0 1
14 0.0 4 1.0 0 0.0 1 0 1
30 0.45 6 0.6 0 0.0 1 0 1
2 0.0 4 1.0 4 1.0 1 0 1
14 0.0 40 0.0 60 0.0 1 0 1
60 0.0 40 0.0 4 1.0 0 0 1
14 0.0 4 1.0 4 1.0 1 0 1
30 0.45 40 0.0 60 0.0 0 0 1
2 0.0 4 1.0 60 0.0 1 0 1
14 0.0 6 0.6 60 0.0 0 0 1
60 0.0 4 1.0 0 0.0 1 0 1
2 1.0 1 1.0 60 0.0 0 0 0
3 1.0 0 0.0 40 0.0 0 0 0
6 1.0 45 0.0 52 0.0 1 0 1
5 1.0 60 0.0 60 0.0 1 0 1
6 1.0 45 0.0 52 0.0 0 0 1
"""


def labelled_blocks() -> np.ndarray:
    """The labelled table; the last column is 1 for main text."""
    return np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)


@dataclass(frozen=True)
class Split:
    """A question of the tree: is the feature at most the value?"""

    feature: int
    value: float
    low: Split | bool
    high: Split | bool


def grow_tree(rows: np.ndarray) -> Split | bool:
    """Split the labelled rows by Gini impurity until each leaf has one label."""
    labels = rows[:, -1]
    best = None
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for value in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= value
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(value), low
    if best is None or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)
    _, feature, value, low = best
    return Split(feature, value, grow_tree(rows[low]), grow_tree(rows[~low]))


def _is_main(tree: Split | bool, features: tuple[float, ...]) -> bool:
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] <= tree.value else tree.high
    return tree


def main_text(page: str | None, tree: Split | bool) -> str:
    """The blocks of main text in page order, joined by line breaks."""
    blocks = text_blocks(page or "")
    sizes = [len(block.text.split()) for block in blocks]
    own = [(0, 0.0), *[(n, min(1.0, b.link_words / n)) for b, n in zip(blocks, sizes, strict=True)], (0, 0.0)]
    return "\n".join(
        block.text
        for k, block in enumerate(blocks, 1)
        if _is_main(tree, (*own[k], *own[k - 1], *own[k + 1], block.in_article, block.around))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``main_text`` from their ``html``.

    A null or empty page and one without main text have an empty text. Broken
    markup is read as far as it goes: an unclosed script or comment runs to the
    end, other unclosed elements end with the one around them. Pages of any length
    are read whole. Repeated rows each get their text, an empty table stays empty,
    and a column named ``main_text`` is replaced.
    """
    tree = grow_tree(labelled_blocks())

    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        return pd.Series([main_text(t, tree) for t in texts], dtype=object)

    return pages.withColumn("main_text", extract("html"))
