"""The main text of web pages, from flat text blocks that a decision tree classifies.

A page is cut into blocks at its block-level tags. Each block is described by its number of words
and link density, by those of its neighbours and by the elements around it. The tree that tells
article text from the rest is learned from the small table `LABELLED`.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
HIDDEN = ("button", "canvas", "datalist", "head", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title")
# Elements that hold something else than the article.
OTHER_CONTENT = frozenset(("aside", "dialog", "footer", "header", "menu", "nav"))
# Elements that don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that can't hold others, or whose end tag may be missing.
UNNESTED = frozenset("base col dd dt h1 h2 h3 h4 h5 h6 hr input li link meta option p source td th tr track".split())
# Names in a class, id or role that mark something else than the article, also with the affixes below.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice popup promo related replies sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
PREFIXES = frozenset("article blog bottom entry global header js main mobile page post primary secondary site top wp".split())
SUFFIXES = frozenset(
    "above area articles bar below block body bottom box button buttons container form icons inner item items label link links list media message outer panel posts primary secondary section slot stories text title top unit wrap wrapper x".split()
)
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(HIDDEN)})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "other", "article", "has_article")
# Blocks, described by FEATURES, and whether they are article text: links are the share of words in
# links; other, article and has_article say whether a block stands in an element for other content,
# in an article, and on a page with an article.
LABELLED = (
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 1, 0), (6, 1.0, 1, 1.0, 12, 0.0, 1, 0, 1, 0), (14, 0.0, 6, 1.0, 9, 0.0, 1, 0, 1, 0),
    (40, 0.0, 80, 0.0, 3, 0.0, 1, 1, 1, 0), (3, 0.0, 90, 0.0, 0, 0.0, 1, 0, 1, 0), (120, 0.0, 60, 0.0, 40, 0.0, 1, 1, 1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0, 0), (25, 0.1, 4, 1.0, 90, 0.0, 1, 0, 0, 0), (60, 0.0, 20, 0.0, 70, 0.0, 1, 0, 0, 0),
    (9, 0.0, 14, 0.0, 80, 0.0, 0, 1, 1, 1), (1, 0.0, 80, 0.0, 2, 0.0, 0, 1, 1, 1), (150, 0.0, 9, 0.0, 60, 0.1, 0, 1, 1, 1),
    (1, 0.0, 14, 0.0, 1, 0.0, 0, 1, 1, 1), (4, 1.0, 60, 0.0, 70, 0.0, 0, 1, 1, 1), (80, 0.3, 1, 0.0, 12, 0.0, 0, 1, 1, 1),
    (12, 0.0, 30, 0.0, 9, 0.0, 0, 1, 1, 1), (30, 0.8, 50, 0.2, 40, 0.0, 0, 1, 1, 1), (2, 0.0, 1, 1.0, 5, 0.0, 0, 1, 1, 1),
    (12, 0.0, 9, 1.0, 9, 0.0, 0, 0, 1, 0), (60, 0.0, 80, 0.0, 8, 0.0, 0, 0, 1, 0), (3, 0.5, 2, 1.0, 70, 0.0, 0, 0, 1, 0),
    (5, 1.0, 4, 1.0, 6, 1.0, 0, 0, 1, 0), (90, 0.1, 30, 0.0, 20, 0.0, 0, 0, 1, 0), (8, 0.0, 120, 0.0, 3, 1.0, 0, 0, 1, 0),
    (80, 0.0, 9, 0.0, 60, 0.0, 0, 0, 0, 1), (25, 0.1, 60, 0.0, 70, 0.0, 0, 0, 0, 1), (8, 0.0, 3, 1.0, 80, 0.0, 0, 0, 0, 1),
    (4, 0.0, 70, 0.0, 60, 0.0, 0, 0, 0, 1), (12, 0.0, 80, 0.0, 2, 1.0, 0, 0, 0, 1), (140, 0.2, 0, 0.0, 0, 0.0, 0, 0, 0, 1),
    (2, 1.0, 3, 1.0, 2, 1.0, 0, 0, 0, 0), (4, 0.9, 60, 0.0, 3, 1.0, 0, 0, 0, 0), (30, 0.8, 70, 0.0, 40, 0.9, 0, 0, 0, 0),
    (15, 0.7, 2, 1.0, 60, 0.0, 0, 0, 0, 0), (6, 1.0, 80, 0.0, 90, 0.0, 0, 0, 0, 0), (3, 0.6, 0, 0.0, 5, 1.0, 0, 0, 0, 0),
)
Tree = bool | tuple[int, float, "Tree", "Tree"]


def learned_tree(x: np.ndarray, y: np.ndarray) -> Tree:
    """A binary decision tree, split at the threshold of least Gini impurity until its leaves are pure.

    Ties go to the first feature and the lowest threshold; rows that no feature tells apart are
    decided by their majority.
    """
    if y.all() or not y.any():
        return bool(y[0])
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= threshold
            impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(threshold), low)
    if best is None:
        return bool(y.mean() >= 0.5)
    _, feature, threshold, low = best
    return feature, threshold, learned_tree(x[low], y[low]), learned_tree(x[~low], y[~low])


def decide(tree: Tree, row: tuple) -> bool:
    while not isinstance(tree, bool):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


@dataclass
class Block:
    """Text with the element that makes it article text, if any, and the marked elements around that one."""

    text: str
    words: int
    links: float
    other: bool
    article: str
    marks: int


def names_other_content(attributes: str) -> bool:
    """Whether a whole name in a tag's class, id or role marks something else than the article.

    `site-footer` does; `has-sidebar` and `comments-open` only say how an article is shown.
    """
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            words = [word.lower() for word in _WORD.findall(name.split("--")[0])]
            for i, word in enumerate(words):
                if word in OTHER_NAMES and PREFIXES | OTHER_NAMES >= set(words[:i]) and SUFFIXES | OTHER_NAMES >= set(words[i + 1 :]):
                    return True
    return False


def blocks_of(page: str) -> list[Block]:
    """The text blocks of a page in order, with character references decoded and white space as single spaces."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    around: list[tuple[str, bool, bool]] = []
    own, in_link, at = False, False, 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            n = text.count(" ") + 1
            share = min(1.0, len(html.unescape(" ".join(linked)).split()) / n)
            names = [name for name, _, _ in around]
            article = next((name for name in ("article", "main") if name in names), "")
            inside = len(names) - names[::-1].index(article) if article else 0
            other = own or any(tag for _, tag, _ in around) or any(named for _, _, named in around[inside:])
            blocks.append(Block(text, n, share, other, article, sum(named for _, _, named in around[:inside])))
        parts.clear()
        linked.clear()

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            if in_link:
                linked.append(parts[-1])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        if name == "br":
            parts.append(" ")
        if not name or name in INLINE:
            continue
        end_block()
        own = False
        if tag[2]:
            opened = [i for i, (other, _, _) in enumerate(around) if other == name]
            if opened:
                del around[opened[-1] :]
            continue
        named = names_other_content(tag[4])
        if name in UNNESTED:
            own = named
        elif not tag[4].endswith("/"):
            title = name == "header" and any(n == "article" for n, _, _ in around)
            named = named and name not in ("html", "body", "main") or name == "form"
            around.append((name, name in OTHER_CONTENT and not title, named))
    parts.append(page[at:])
    end_block()
    return blocks


def article_text(page: str, tree: Tree) -> str:
    """The blocks of a page that the tree takes for article text, joined by empty lines.

    The name of an article or of an element around it, or a form around it, only counts against it
    if the page has another article with fewer such marks, as a page with comments has.
    """
    blocks = blocks_of(page)
    has_article = any(b.article for b in blocks)
    fewest = {a: min((b.marks for b in blocks if b.article == a and not b.other), default=0) for a in ("", "article", "main")}
    ends = Block("", 0, 0.0, False, "", 0)
    kept = []
    for before, block, after in zip([ends, *blocks], blocks, [*blocks[1:], ends], strict=False):
        row = (block.words, block.links, before.words, before.links, after.words, after.links)
        row += (block.other or block.marks > fewest[block.article], bool(block.article), has_article)
        if decide(tree, row):
            kept.append(block.text)
    return "\n\n".join(kept)


def main_text(page: str) -> Column:
    """The article text of a column of HTML pages; empty for a null page or one without an article's text."""
    table = np.array(LABELLED, float)
    tree = learned_tree(table[:, :-1], table[:, -1] == 1)

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([article_text(page or "", tree) for page in pages.to_pylist()], pa.string())

    return extracted(F.col(page))
