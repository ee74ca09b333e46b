"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and commas and passes them to the
elements around it, less the further out they are.  An element's points are
discounted by the share of its text that stands in links.  The best element is
the article; siblings that score nearly as well belong to it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermend.llm.common import text_batches

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(?:!|\?)[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
HINT = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp".split())
# Elements that never hold article text.
SKIPPED = frozenset("script style textarea title noscript iframe xmp head nav footer aside form button select "
                    "template svg object canvas dialog menu".split())
# Names in class, id or role that mark what stands around an article ...
AROUND = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                   "complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar "
                   "navigation newsletter notice notices popup promo promotion related replies respond share sharing "
                   "sidebar social sponsor sponsored subscribe toolbar widget".split())
# ... also joined with words for a place or part of the page, as in "site-footer" or "comment-list".
PARTS = frozenset("area article bar block bottom box button buttons container content icons inner item items left links "
                  "list main page post posts right section site slot text top unit wrap wrapper".split())
OPEN_ENDED = frozenset("p li dt dd tr td th option".split())
CONTAINERS = frozenset("html body main article".split())
SIBLING_SHARE = 0.2


class Element:
    __slots__ = ("tag", "parent", "skipped", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, skipped: bool):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.points = self.chars = self.linked = 0.0


def stands_around(tag: str, attributes: str, parent: Element, in_article: bool) -> bool:
    """Whether an element is a menu, notice, advert or the like, by its tag or its names."""
    if parent.skipped or tag in SKIPPED:
        return True
    if tag == "header":
        return not in_article
    if tag in CONTAINERS or "=" not in attributes:
        return False
    names = " ".join("".join(m) for m in HINT.findall(attributes)).lower().split()
    words = [set(re.findall(r"[a-z]+", name)) for name in names]
    return any(w & AROUND and w <= AROUND | PARTS for w in words)


def read_blocks(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """The page's elements, outer ones first, and its text blocks, each with the element that it stands in."""
    here = Element("html", None, False)
    elements, open_tags = [here], Counter()
    blocks: list[tuple[Element, str]] = []
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text and not here.skipped:
            blocks.append((here, text))
            score(here, text, min(linked, len(text)))
        linked = 0

    def leave() -> None:
        nonlocal here
        open_tags[here.tag] -= 1
        here = here.parent

    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        parts.append(text)
        linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if tag[1] else 1
            elif name == "br":
                parts.append(" ")
            continue
        end_block()
        if tag[1]:
            if open_tags[name]:
                while here.tag != name or here.parent is None:
                    leave()
                leave()
        elif name in RAW:
            close = re.compile(f"</{name}\\b[^>]*>", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            # A new block ends an open paragraph, a new item or cell the one before it.
            while here.tag == "p" or (here.tag in OPEN_ENDED and name == here.tag):
                leave()
            here = Element(name, here, stands_around(name, tag[3], here, open_tags["article"] > 0))
            elements.append(here)
            open_tags[name] += 1
        links = 0
    end_block()
    for element in reversed(elements[1:]):  # half the points, and all of the text, count one element further out
        outer = element.parent
        outer.points += element.points / 2
        outer.chars += element.chars
        outer.linked += element.linked
    return elements, blocks


def score(element: Element, text: str, linked: int) -> None:
    """Give a block's points to its container."""
    if element.tag in OPEN_ENDED or re.fullmatch("h[1-6]|pre|blockquote", element.tag):
        element = element.parent
    element.points += 1 + text.count(",") + min(len(text) / 100, 3)
    element.chars += len(text)
    element.linked += linked


def worth(element: Element) -> float:
    named = 2.0 if element.tag in ("article", "main") else 1.0
    return named * element.points * (1 - element.linked / element.chars) if element.chars else 0.0


def main_text(page: str) -> str:
    """The article of a page, one line per block; empty if there is none."""
    elements, blocks = read_blocks(page)
    scored = [e for e in elements if e.chars]
    if not scored:
        return ""
    best = max(scored, key=worth)
    least = worth(best) * SIBLING_SHARE
    kept = {best} | {e for e in scored if e.parent is best.parent and worth(e) >= least}
    for element in elements:
        if element.parent in kept:
            kept.add(element)
    return "\n".join(text for element, text in blocks if element in kept)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Replace ``html`` of ``pages`` by ``text``, the page's main text, and its length ``n_chars``.

    Null, empty and textless pages give an empty text.  Rows, repeated ones
    included, and all other columns stay; columns named text or n_chars are
    replaced.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda page: main_text(page) if page else "")

    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]
    found = text_batches(pages).select(*kept, extract("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
