"""The main text of web pages: the best contiguous run of words against tags.

A page becomes a sequence of text blocks.  Words raise a block's score and the
tags before it lower it; one linear scan finds the run of blocks with the
highest sum.  The weights are log-odds counted on labelled pages, those that
mark their article with an ``article`` or ``main`` element.  Each such page
teaches two views: with its marks, and as a page without any.

Menus, notices, adverts, forms, comments and the like are known by element name
or by the words of their class, id or role.  They never reach the result, also
not from within the best run, where they don't divide it either.

Defined cases: null, empty and tagless pages give the text they hold, or an
empty one; a page of any length is read whole in one pass; repeated rows give
equal rows; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_PAGES = 2_000
LIMIT = 8.0

MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*>?)""", re.DOTALL)
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is no markup, or is never shown as text.
RAW = {"script", "style", "textarea", "title", "iframe", "noframes", "noembed", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that begin and end a block.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div",
          "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
          "hgroup", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary",
          "table", "tbody", "tfoot", "thead", "tr", "ul"}
SPACED = {"br", "td", "th", "option"}
# Elements that hold no part of an article.
ASIDES = {"nav", "header", "footer", "aside", "menu", "dialog", "button", "select", "noscript", "template", "svg",
          "canvas", "object", "audio", "video", "search", "head"}
# Words in the class, id or role of such parts.  Those in REPEATED hold articles of their own.
NAMED_ASIDES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
                "complementary", "consent", "contentinfo", "cookie", "cookies", "footer", "gdpr", "masthead", "menu", "modal",
                "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion",
                "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
REPEATED = {"comment", "comments", "disqus", "recommended", "related", "replies", "respond", "teaser", "teasers"}
# Words that say the element around an article, not beside it.
AROUND = {"article", "body", "content", "entry", "has", "main", "no", "page", "post", "story", "with", "without", "wrapper"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Where text stands: in what may be the article, beside it unless an article element
# follows within, always beside it, or in an article's own header, whose headings count.
INSIDE, UNLESS_MARKED, ALWAYS, HEADER = range(4)


class Block(NamedTuple):
    text: str
    words: int
    linked: int  # words in links
    tags: list[str]  # since the block before
    article: bool
    main: bool


def aside_kind(name: str, attributes: str) -> int:
    """How far an element is beside the article: not, unless an article element follows within, or always."""
    if name in ASIDES:
        return ALWAYS
    if name in ("html", "body", "main") or ("=" not in attributes and name != "form"):
        return INSIDE
    words = {word.lower() for found in NAMING.findall(attributes) for word in NAME_WORD.findall("".join(found))}
    if words & REPEATED and not words & {"has", "no", "with", "without"}:
        return ALWAYS
    return UNLESS_MARKED if name == "form" or (words & NAMED_ASIDES and not words & AROUND) else INSIDE


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page that hold words, without those of its asides."""
    blocks: list[Block] = []
    tags: list[str] = []
    parts: list[str] = []
    linked = at = 0
    # open elements with the state around them: (name, aside kind, in a link, in an article, in main)
    stack: list[tuple[str, int, bool, bool, bool]] = []
    open_names: Counter[str] = Counter()
    aside, link, article, main = INSIDE, False, False, False

    def close_block() -> None:
        nonlocal parts, linked, tags
        words = html.unescape("".join(parts)).split()
        if words:
            blocks.append(Block(" ".join(words), len(words), min(linked, len(words)), tags, article, main))
            tags = []
        parts, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not aside:
            parts.append(text)
            linked += len(text.split()) if link else 0

    size = len(page)
    while at < size:
        found = MARKUP.search(page, at)
        if not found:
            add(page[at:])
            break
        add(page[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        name, closing = found[2].lower(), found[1]
        if name in BLOCKS:
            close_block()
        elif name in SPACED and not aside:
            parts.append(" ")
        if not aside:
            tags.append(name)
        if closing:
            if open_names[name]:
                while stack:
                    opened, aside, link, article, main = stack.pop()
                    open_names[opened] -= 1
                    if opened == name:
                        break
        elif name in RAW:
            end = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
            at = end.start() if end else size
        elif name not in VOID and not found[3].endswith("/>"):
            stack.append((name, aside, link, article, main))
            open_names[name] += 1
            kind = aside_kind(name, found[3])
            if name == "header" and article:
                aside = aside or HEADER
            elif name == "body" or (name in HEADINGS and aside == HEADER) or (
                    name in ("article", "main") and aside == UNLESS_MARKED and kind < ALWAYS):
                aside = INSIDE
            else:
                aside = max(aside, kind)
            link = link or name == "a"
            article = article or (name == "article" and not aside)
            main = main or (name == "main" and not aside)
    close_block()
    return blocks


def marks(blocks: list[Block]) -> list[bool] | None:
    """Which blocks the page itself marks as its article; None if it marks none."""
    for found in ([b.article for b in blocks], [b.main for b in blocks]):
        if any(found):
            return found
    return None


def tokens(block: Block, marked: bool | None) -> Iterator[tuple[str, int]]:
    """What a block's score is made of: kinds of words and names of tags, with their numbers."""
    where = {None: "", True: " marked", False: " unmarked"}[marked]
    yield f"word{where}", block.words - block.linked
    yield f"linked word{where}", block.linked
    for name, count in Counter(block.tags).items():
        yield f"<{name}>", count


def label_counts(page: str) -> Counter[tuple[str, bool]]:
    """Tokens of a labelled page by whether they lie in its article."""
    counts: Counter[tuple[str, bool]] = Counter()
    blocks = text_blocks(page)
    for block, inside in zip(blocks, marks(blocks) or []):
        for marked in (inside, None):
            for token, count in tokens(block, marked):
                if count and (marked is None or token[0] != "<"):
                    counts[token, inside] += count
    return counts


def learn_weights(pages: DataFrame, html_column: str = "html", labelled: int = LABELLED_PAGES) -> dict[str, float]:
    """Log-odds of every token from at most ``labelled`` pages that mark their article."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch.column(0):
                total.update(label_counts(page.as_py()))
        yield pa.record_batch([pa.array([token for token, _ in total], pa.string()),
                               pa.array([inside for _, inside in total], pa.bool_()),
                               pa.array(list(total.values()), pa.int64())], ["token", "inside", "n"])

    marked = pages.filter(F.col(html_column).rlike("(?i)<(article|main)[ >]"))
    draw = F.xxhash64(*pages.columns)
    # only the drawn numbers are sorted, not the pages
    last = marked.select(draw.alias("draw")).orderBy("draw").limit(labelled).agg(F.max("draw")).first()[0]
    sample = marked.filter(draw <= F.lit(last)).select(html_column)
    rows = (sample.mapInArrow(count, "token string, inside boolean, n long").groupBy("token")
            .agg(F.sum(F.expr("if(inside, n, 0)")).alias("inside"), F.sum(F.expr("if(inside, 0, n)")).alias("outside")).collect())
    # what is taken for granted where no page tells otherwise
    weights = {"word": 1.0, "word marked": LIMIT, "word unmarked": -LIMIT,
               "linked word": -0.5, "linked word marked": LIMIT, "linked word unmarked": -LIMIT}
    for token, inside, outside in rows:
        odds = max(-LIMIT, min(LIMIT, math.log((inside + 1) / (outside + 1))))
        if token[0] == "<":
            weights[token] = min(-0.05, odds)
        elif token == "word":
            weights[token] = max(0.05, odds)
        elif token == "linked word":
            weights[token] = odds
    return weights


def best_run(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous run with the highest positive sum; the longest of equal ones."""
    best = total = 0.0
    first = low = high = 0
    for k, score in enumerate(scores):
        if total < 0:
            total, first = 0.0, k
        total += score
        if total > best or (total == best and k + 1 - first > high - low and total > 0):
            best, low, high = total, first, k + 1
    return low, high


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the page's best run, one a line."""
    blocks = text_blocks(page)
    marked = marks(blocks)
    steps: list[float] = []  # tags and words in turn, so that a run need not take the tags before it
    for k, block in enumerate(blocks):
        tags = words = 0.0
        for token, count in tokens(block, marked and marked[k]):
            if token[0] == "<":
                tags += count * weights.get(token, -0.2)
            else:
                words += count * weights[token]
        steps += [tags if not marked or not marked[k] else max(tags, -0.5), words]
    low, high = best_run(steps)
    return "\n".join(block.text for block in blocks[low // 2:(high + 1) // 2])


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None, id_column: str = "page_id",
                      url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(id, url, text, n_chars) of every page; weights are learnt from ``pages`` if not given."""
    weights = weights or learn_weights(pages, html_column)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], [id_column, url_column, "text", "n_chars"])

    kinds = [pages.schema[name].dataType.simpleString() for name in (id_column, url_column)]
    return pages.select(id_column, url_column, html_column).mapInArrow(
        extract, f"`{id_column}` {kinds[0]}, `{url_column}` {kinds[1]}, text string, n_chars long")
