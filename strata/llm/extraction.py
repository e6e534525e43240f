"""Main text of HTML pages from flat text blocks.

A page becomes a flat list of blocks: the text between two block-level tags, white space reduced to
single blanks. A decision tree decides for each block whether it belongs to the article, from its
number of words and link density, those of the blocks before and after it, and whether it stands in
a part that its tag, class, id or role marks as page furniture. The tree is trained on the labelled
blocks below. A page needs no article element.

Inside an article, only names that as a whole mean furniture count: "related-posts" does, "related-work"
does not, and ids of headings and sections are taken from their titles.

Scripts, styles, comments in the markup, forms' controls, drawings and hidden elements have no text; a
control or drawing that is never closed hides nothing. Null and
empty pages give an empty text; truncated pages give the text up to the break. Each row is
handled on its own.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
# What follows is text up to the end tag, whatever it looks like.
_RAW = frozenset("script style title textarea".split())
_SILENT = frozenset("noscript template select svg iframe object audio video canvas button datalist annotation annotation-xml".split())
_TITLED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead tr caption ul".split()
)
_FURNITURE_TAGS = frozenset("nav footer aside form menu head dialog search".split())
_FURNITURE = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion sidebar rail widget widgets menu nav navbar "
    "navigation breadcrumb breadcrumbs pagination pager toc footer cookie cookies consent gdpr notice notices notification alert disclaimer "
    "comment comments commentlist disqus replies reply respond discussion share sharing social related recommended recommendations newsletter subscribe "
    "subscription signup login popup modal overlay toolbar masthead copyright complementary contentinfo skip hidden".split()
)
_FURNITURE_OUTSIDE = frozenset("header topbar".split())
# Inside an article, these are also names of its own parts, and the second group only says what kind of box it is.
_TOPICS = frozenset("discussion notice notices notification alert disclaimer copyright promotion recommendations subscription".split())
_BOXES = frozenset(
    "area articles bar block body box btn button buttons container content entry form icons inner item items links list outer post posts section slot "
    "text top bottom left right title unit wrap wrapper".split()
)
_TOKEN = re.compile(r"[a-z]+|[0-9]+")


@dataclass
class Block:
    text: str
    words: int
    links: float  # share of words inside links
    furniture: bool


def _name_words(name: str) -> set[str]:
    return set(_TOKEN.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()))


def _means_furniture(name: str) -> bool:
    """Whether a class, id or role inside an article as a whole means page furniture."""
    words = {w for w in _name_words(name) if not w.isdigit()}
    return bool(words & _FURNITURE) and words <= _FURNITURE | _BOXES and not words <= _TOPICS


def _is_furniture(tag: str, attributes: str, article: bool) -> bool:
    if tag in _FURNITURE_TAGS or (tag == "header" and not article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    titled = tag in _TITLED or re.search(r"""\bclass\s*=\s*["']?(?:[^"'>]*\s)?section\b(?!-)""", attributes, re.I)
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true") or (name == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            return True
        if name in ("class", "id", "role"):
            if article:
                found = not (name == "id" and titled) and any(map(_means_furniture, value.split()))
            else:
                found = _name_words(value) & (_FURNITURE | _FURNITURE_OUTSIDE)
            if found:
                return True
    return False


def _element_ends(page: str, name: str) -> dict[int, int]:
    """Where each closed element of a name ends, by where it begins."""
    ends, opened = {}, []
    for tag in re.finditer(rf"<(/?){re.escape(name)}(?=[\s/>])[^>]*>", page, re.I):
        if not tag[1]:
            opened.append(tag.start())
        elif opened:
            ends[opened.pop()] = tag.end()
    return ends


def page_blocks(page: str) -> list[Block]:
    """The flat text blocks of a page in order."""
    blocks: list[Block] = []
    parts: list[tuple[str, bool]] = []
    stack: list[tuple[str, bool, bool]] = []
    opened, inside = Counter(), Counter()
    closed: dict[str, dict[int, int]] = {}

    def flush() -> None:
        text = " ".join("".join(t for t, _ in parts).split())
        if text:
            words = len(text.split())
            linked = sum(len(t.split()) for t, link in parts if link)
            blocks.append(Block(text, words, min(linked / words, 1.0), inside["furniture"] > 0))
        parts.clear()

    def close(tag: str) -> None:
        while True:
            name, article, furniture = stack.pop()
            if furniture:
                flush()
            opened[name] -= 1
            inside["article"] -= article
            inside["furniture"] -= furniture
            if name == tag:
                return

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        data = page[at : tag.start() if tag else len(page)]
        if data:
            parts.append((html.unescape(data) if "&" in data else data, opened["a"] > 0))
        if not tag:
            break
        at = tag.end()
        ends, name, attributes = (tag[1] or tag[4] or ""), (tag[2] or tag[5] or "").lower(), tag[3] or tag[6] or ""
        if not name:
            continue
        if name in _BLOCK:
            flush()
        elif name in ("br", "td", "th"):
            parts.append((" ", False))
        if ends:
            if opened[name]:
                close(name)
        elif name in _SILENT:
            if name not in closed:
                closed[name] = _element_ends(page, name)
            if not attributes.endswith("/"):
                at = closed[name].get(tag.start(), at)
        elif name in _RAW:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif name not in _VOID:
            if name in _BLOCK and opened["p"] and stack[-1][0] == "p":
                close("p")
            article = name in ("article", "main")
            furniture = _is_furniture(name, attributes, inside["article"] > 0)
            if furniture:
                flush()
            stack.append((name, article, furniture))
            opened[name] += 1
            inside["article"] += article
            inside["furniture"] += furniture
    flush()
    return blocks


# Labelled blocks: words, links, words before, links before, words after, links after, in page furniture;
# 1 if the block belongs to the main text.
LABELLED = """
45 0.00 8 0.00 60 0.05 0 1
3 0.00 9 0.00 80 0.00 0 1
1 0.00 12 0.00 0 0.00 0 1
9 1.00 40 0.00 35 0.00 0 1
6 1.00 70 0.05 8 0.00 0 1
120 0.10 30 0.00 15 0.00 0 1
2 0.00 2 0.00 2 0.00 0 1
15 0.00 0 0.00 9 0.00 0 1
3 0.00 1 1.00 3 0.00 0 1
4 0.00 2 1.00 1 0.00 0 1
2 0.00 5 1.00 40 0.00 0 1
3 0.00 3 0.00 1 0.00 0 1
5 0.00 1 1.00 0 0.00 0 1
12 0.00 3 0.80 4 0.90 0 1
60 0.02 55 0.00 70 0.00 0 1
35 0.00 80 0.03 12 0.50 0 1
24 0.05 40 0.00 38 0.00 0 1
18 0.10 6 0.00 50 0.00 0 1
90 0.20 5 0.90 40 0.10 0 1
7 0.00 4 1.00 75 0.02 0 1
10 0.00 60 0.00 55 0.00 0 1
250 0.01 3 0.00 4 1.00 0 1
8 0.60 90 0.00 30 0.10 0 1
1 0.00 17 0.10 5 1.00 0 1
8 0.00 20 0.00 2 1.00 0 1
8 0.00 5 1.00 2 1.00 0 1
11 0.00 4 1.00 3 1.00 0 1
6 0.00 30 0.00 1 1.00 0 1
3 0.00 12 0.00 2 1.00 0 1
5 1.00 1 0.00 8 0.00 0 1
4 1.00 20 0.00 12 0.00 0 1
2 0.00 3 1.00 2 1.00 0 0
3 1.00 12 0.00 3 1.00 0 0
2 1.00 60 0.00 4 1.00 0 0
3 1.00 3 1.00 0 0.00 0 0
2 1.00 4 1.00 40 0.00 0 0
1 0.00 2 1.00 4 1.00 0 0
3 0.00 6 0.90 5 1.00 0 0
2 1.00 2 1.00 2 1.00 0 0
5 0.90 3 1.00 4 1.00 0 0
7 1.00 2 0.00 6 1.00 0 0
4 1.00 5 1.00 9 0.00 0 0
3 1.00 0 0.00 3 1.00 0 0
12 0.80 10 0.90 14 0.70 0 0
30 0.75 20 0.80 25 0.90 0 0
1 1.00 0 0.00 1 1.00 1 0
14 0.00 6 1.00 9 0.00 1 0
80 0.00 40 0.00 60 0.00 1 0
45 0.02 70 0.00 30 0.00 1 0
12 0.00 90 0.00 40 0.00 1 0
5 1.00 50 0.00 5 1.00 1 0
150 0.05 3 0.00 90 0.00 1 0
9 0.20 120 0.00 0 0.00 1 0
25 0.00 30 0.00 28 0.00 1 0
200 0.00 150 0.00 90 0.00 1 0
70 0.00 65 0.00 80 0.00 1 0
33 0.00 12 0.00 45 0.00 1 0
18 0.00 25 0.00 200 0.00 1 0
2 0.00 2 0.00 3 0.00 1 0
"""


def _grow(x: np.ndarray, y: np.ndarray, depth: int) -> tuple | bool:
    """A decision tree: (column, limit, tree at or below the limit, tree above) or the majority's class."""
    if depth == 0 or y.all() or not y.any():
        return bool(y.mean() >= 0.5)
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    splits = []
    for column in range(x.shape[1]):
        values = np.unique(x[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, column] <= limit
            splits.append((impurity(y[low]) + impurity(y[~low]), column, limit))
    if not splits:
        return bool(y.mean() >= 0.5)
    _, column, limit = min(splits)
    low = x[:, column] <= limit
    return column, limit, _grow(x[low], y[low], depth - 1), _grow(x[~low], y[~low], depth - 1)


def train_tree(labelled: str = LABELLED, depth: int = 6) -> tuple | bool:
    """Train on lines of features with the class last, splitting where impurity falls most."""
    table = np.array([line.split() for line in labelled.strip().splitlines()], float)
    return _grow(table[:, :-1], table[:, -1], depth)


def main_text(page: str, tree: tuple | bool) -> str:
    """The blocks that the tree takes for the article, one per line."""
    blocks = page_blocks(page)
    none = Block("", 0, 0.0, False)
    kept = []
    for before, block, after in zip([none, *blocks], blocks, [*blocks[1:], none]):
        x = (block.words, block.links, before.words, before.links, after.words, after.links, block.furniture)
        node = tree
        while not isinstance(node, bool):
            column, limit, low, high = node
            node = low if x[column] <= limit else high
        if node:
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(page: Column | str) -> Column:
    """Main text of an HTML column; empty if there is none."""
    tree = train_tree()

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", tree) for p in pages], pa.string())

    return F.arrow_udf(extract, "string")(page)
