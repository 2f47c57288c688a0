"""The main text of web pages, from flat text blocks and a decision tree.

A page is cut into blocks at every block-level tag; inline elements never split or
hide text, whatever their names. Each block is described by
its words, the share of them in links, the same of the blocks before and after
it, whether it lies in an element marked as page furniture (by tag, role, class
or id) and whether it lies in one marked as the article. A tree learnt from the
labelled blocks below decides which blocks are main text.

A form, or an element that only its class or id marks as furniture, may as well
wrap the whole page. It does so if it holds `main`, or most of the words and
either an article or, for a form, anything; then it marks nothing.

Defined results: null and empty pages have an empty text. Missing end tags,
pages cut off anywhere and stray end tags are read as far as they go. A quote in
a tag encloses a value only right behind an equals sign.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.decision_tree import Tree, grow

#: Blocks of invented pages, labelled by hand: words and link share of the block, of the one before and of the one
#: after; in page furniture; in an article; main text.
LABELLED_BLOCKS = """
  6 1.0   0 0.0   9 1.0  1 0  0
  1 1.0   1 1.0   1 1.0  1 0  0
 12 0.0   1 1.0   8 0.0  1 0  0
 60 0.0   5 0.0  40 0.0  1 0  0
  9 0.1  80 0.0   0 0.0  1 0  0
 25 0.0  90 0.0  30 0.0  1 1  0
  3 0.0  70 0.0  12 0.5  1 1  0
 45 0.0  50 0.0  45 0.0  1 1  0
  8 0.0   9 0.0  60 0.0  0 1  1
 60 0.0   8 0.0  75 0.0  0 1  1
  2 0.0  50 0.0  10 0.1  0 1  1
  1 0.0   0 0.0   0 0.0  0 1  1
 12 1.0  30 0.0  40 0.0  0 1  1
  4 1.0   4 1.0   4 1.0  0 1  1
 90 0.2   2 0.0   9 0.1  0 1  1
 10 0.0  12 0.0   7 0.1  0 1  1
  5 0.0   6 1.0  50 0.0  0 0  1
  9 0.0   3 1.0  35 0.0  0 0  1
 50 0.0   5 0.0  60 0.0  0 0  1
 35 0.1  60 0.0   4 0.0  0 0  1
 80 0.0   3 1.0   3 1.0  0 0  1
 22 0.0   5 0.0   6 0.2  0 0  1
 15 0.0  60 0.0  40 0.0  0 0  1
  4 0.0  45 0.0  70 0.0  0 0  1
  1 1.0   1 1.0   1 1.0  0 0  0
  6 1.0   0 0.0  60 0.0  0 0  0
  1 1.0   1 1.0  25 0.0  0 0  0
 14 0.7  60 0.0  50 0.0  0 0  0
  5 1.0   0 0.0   8 0.0  0 0  0
  7 1.0   7 1.0   7 1.0  0 0  0
 20 0.9   5 0.0   9 1.0  0 0  0
 30 0.8  60 0.0   3 0.0  0 0  0
  3 0.0   2 1.0   4 1.0  0 0  0
  2 0.0   0 0.0   5 1.0  0 0  0
  6 0.0   3 0.0   2 0.0  0 0  0
  8 0.2   6 1.0   0 0.0  0 0  0
  5 0.0   9 0.9   3 0.0  0 0  0
"""
#: Elements whose content is never text of the page. The raw ones reach to the end of the page if they have no end tag;
#: the others then count as empty, as all do that close themselves.
RAW = "script|style|title|textarea|iframe"
HIDDEN = "noscript|template|select|svg|object|math|audio|video|canvas"
#: Elements that hold page furniture whatever their names, and roles that say the same.
FURNITURE_TAGS = {"nav", "footer", "aside", "button", "dialog", "menu", "head"}
FURNITURE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar"}
#: Words in a class or id that mark page furniture.
FURNITURE_NAMES = set(
    """ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer disqus discussion footer form gdpr header login masthead menu modal nav navbar
    navigation newsletter notice notices notification overlay pagination pager popup promo promoted promotion related
    replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar
    widget widgets""".split()
)
#: Those of them that hold comments or related links, which may look like articles but wrap no page.
ASIDE_NAMES = set("comment comments discussion disqus related replies reply respond".split())
ARTICLE_NAMES = {"article", "content", "entry", "story", "post", "main"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
UNSEEN = {*RAW.split("|"), *HIDDEN.split("|")}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

TOKENS = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <(?P<raw>{RAW})(?=[\s/>])(?>=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+(?<!/)>.*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<hidden>{HIDDEN})(?=[\s/>])(?>=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+(?<!/)>(?:(?!<(?P=hidden)[\s/>]).)*?</(?P=hidden)\s*>
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?>=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z) | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


@dataclass
class Wrapper:
    """An element that is page furniture unless it wraps the page, and what it holds; `outer` is the place of the one around it."""

    outer: int
    is_form: bool
    words: int = 0
    has_article: bool = False
    has_main: bool = False


def marks(tag: str, rest: str, in_article: bool) -> tuple[bool, bool, bool]:
    """Whether an element is page furniture, whether it is so unless it wraps the page, and whether it is the article."""
    names: set[str] = set()
    for kind, value in NAMES.findall(rest):
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower())
        if kind.lower() == "role" and FURNITURE_ROLES.intersection(words):
            return True, False, False
        names.update(words)
    if tag in ("html", "body", "main"):
        return False, False, tag == "main"
    furniture = tag in FURNITURE_TAGS or tag == "header" and not in_article
    if tag == "article":
        return bool(names & {"comment", "comments", "reply"}), False, True
    return furniture or bool(names & ASIDE_NAMES), tag == "form" or bool(names & FURNITURE_NAMES), bool(names & ARTICLE_NAMES)


def marking(wrappers: list[Wrapper], words: int) -> list[bool]:
    """Which wrappers mark what they hold, on a page of so many words; the last answer is for text in none."""
    for own in reversed(wrappers):
        if own.outer >= 0:
            outer = wrappers[own.outer]
            outer.words += own.words
            outer.has_article |= own.has_article
            outer.has_main |= own.has_main
    marked = [False] * (len(wrappers) + 1)
    for i, own in enumerate(wrappers):
        wraps = own.has_main or 2 * own.words > words and (own.is_form or own.has_article)
        marked[i] = marked[own.outer] or not wraps
    return marked


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Text, words, linked words, furniture and article mark of every block that has text."""
    wrappers: list[Wrapper] = []
    blocks = list(wrapped_blocks(page, wrappers))
    for _, words, _, furniture, _, wrapper in blocks:
        if wrapper >= 0 and not furniture:
            wrappers[wrapper].words += words
    marked = marking(wrappers, sum(words for _, words, _, furniture, _, _ in blocks if not furniture))
    return [(*block[:3], block[3] or marked[block[5]], block[4]) for block in blocks]


def wrapped_blocks(page: str, wrappers: list[Wrapper]) -> Iterator[tuple[str, int, int, bool, bool, int]]:
    """The blocks, each with the place of the innermost wrapper around it or -1; adds the wrappers to the list."""
    open_elements: list[tuple[str, bool, bool, int]] = [("", False, False, -1)]
    parts: list[str] = []
    linked, link_at, at = 0, None, 0

    def block() -> Iterator[tuple[str, int, int, bool, bool, int]]:
        nonlocal linked, link_at
        if link_at is not None:
            linked += len("".join(parts[link_at:]).split())
            link_at = 0
        if words := "".join(parts).split():
            yield " ".join(words), len(words), linked, *open_elements[-1][1:]
        parts.clear()
        linked = 0

    for token in TOKENS.finditer(page):
        if token.start() > at:
            parts.append(html.unescape(page[at : token.start()]))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag or tag in UNSEEN:
            continue
        if tag == "a":
            if link_at is not None:
                linked += len("".join(parts[link_at:]).split())
            link_at = None if token["end"] else len(parts)
        if tag in INLINE:
            continue
        yield from block()
        if token["end"]:
            if any(e[0] == tag for e in open_elements):
                while open_elements.pop()[0] != tag:
                    pass
        elif tag not in VOID and not token["rest"].endswith("/"):
            while open_elements[-1][0] == "p" or open_elements[-1][0] == tag == "li":
                open_elements.pop()
            _, furniture, article, wrapper = open_elements[-1]
            is_furniture, may_wrap, is_article = marks(tag, token["rest"], article)
            if is_article and wrapper >= 0 and not furniture and not is_furniture:
                wrappers[wrapper].has_article = True
                wrappers[wrapper].has_main |= tag == "main"
            if may_wrap:
                wrappers.append(Wrapper(wrapper, tag == "form", has_article=is_article))
                wrapper = len(wrappers) - 1
            open_elements.append((tag, furniture or is_furniture, article or is_article, wrapper))
    if at < len(page):
        parts.append(html.unescape(page[at:]))
    yield from block()


@cache
def block_tree() -> Tree:
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return grow(table[:, :-1], table[:, -1] == 1)


def main_text(page: str | None) -> str:
    """The blocks of a page that are main text, in order, joined by spaces."""
    blocks = text_blocks(page or "")
    sizes = [(0, 0.0), *((words, linked / words) for _, words, linked, _, _ in blocks), (0, 0.0)]
    return " ".join(
        text
        for i, (text, _, _, furniture, article) in enumerate(blocks)
        if block_tree().decide((*sizes[i + 1], *sizes[i], *sizes[i + 2], furniture, article))
    )


@F.arrow_udf(T.StringType())
def extracted_text(pages: pa.Array) -> pa.Array:
    """Main text of each HTML page."""
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def run_html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return pages.select("page_id", "url", extracted_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
