"""Main text of web pages by maximum-scoring subsequence.

A page becomes a sequence of tokens: words score above zero, tags below, and one linear
scan finds the contiguous region with the highest sum; the element around it is the main
text.  The weights are log-odds learned from pages that label themselves, that is, whose
markup names the article.  Elements that declare another purpose (menus, adverts, comments
and the like) are left out, inside the main text too.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, elements whose content is no markup, tags, and text.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)/?>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

# Elements that start a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol option p pre section summary table tbody tfoot thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements, and names in class, id or role, that declare something other than the main text.
OTHER_ELEMENTS = frozenset("aside button dialog footer form head header menu nav select".split())
OTHER_WORDS = frozenset(
    "ad ads adbox adsense advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr hidden login masthead menu menubar modal nav navbar navigation "
    "newsletter notice notices notification pagination pager popup promo promotion related replies reply respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
# Words that may stand beside those in one name: "main-menu" is a menu, but "has-sidebar" and "related-work" are neither.
QUALIFIERS = frozenset(
    "area article articles bar block bottom box button buttons container form global icon icons inner item items left link links list main "
    "overlay page panel post posts primary right secondary section site slot stories top unit wrap wrapper".split())
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
ARTICLE = frozenset(("article", "main"))
_CLOSED_BY_BLOCK = frozenset(("p",))
# Blocks that are a part of a text and never all of it.
_PARTS = HEADINGS | frozenset("blockquote dd dl dt figcaption figure li ol p pre table tbody tfoot thead tr ul".split())


def _declares(value: str) -> frozenset[str]:
    """The words of another purpose in the names of an attribute; a name counts only as a whole."""
    found: set[str] = set()
    for name in value.split():
        words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())) - {""}
        if words <= OTHER_WORDS | QUALIFIERS:
            found |= words & OTHER_WORDS
    return frozenset(found)


def _purpose(tag: str, attributes: str, in_article: bool) -> str:
    """``comments``, ``other``, or nothing for an element that may hold main text."""
    if tag in ("body", "html"):
        return ""
    found = "other" if tag in OTHER_ELEMENTS else ""
    if not attributes.strip():
        return found
    for m in _ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), (m[2] or "").strip("\"'")
        if name in ("class", "id", "role", "itemprop"):
            # Headings, and sections of an article, have their titles as ids.
            if name == "id" and (tag in HEADINGS or tag == "section" and in_article):
                continue
            words = _declares(value)
            if words & COMMENT_WORDS:
                return "comments"
            if words and tag not in ARTICLE:
                found = "other"
        elif tag not in ARTICLE and (name == "hidden" or name == "aria-hidden" and value.lower() == "true"
                                     or name == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            found = "other"
    return found


class Element:
    """An element of a page; ``begin`` and ``end`` are places in `Page.events`, ``words`` those of the page before it and up to its end."""

    __slots__ = ("tag", "parent", "purpose", "begin", "end", "words", "article", "kind", "block", "holds_blocks", "titled")

    def __init__(self, tag: str, parent: Element | None, purpose: str, begin: int, words: int):
        self.tag, self.parent, self.purpose, self.begin, self.end, self.words = tag, parent, purpose, begin, -1, (words, words)
        self.article = tag in ARTICLE and not purpose or parent is not None and parent.article
        self.block = tag if tag in BLOCKS or parent is None else parent.block
        above = parent and parent.parent
        self.kind = "text:a" if "a" in (tag, parent and parent.tag, above and above.tag) else f"text:{self.block}"
        self.holds_blocks = self.titled = False

    def holds(self, other: Element) -> bool:
        return self.begin <= other.begin and other.end <= self.end


class Page:
    """The elements of a page, and its texts, opening tags and closing tags in order."""

    def __init__(self, page: str):
        self.events: list[tuple[str, str, Element]] = []  # what, text or tag, element around it
        root = here = Element("body", None, "", -1, 0)
        declared, articles, depth, words = [], [], Counter(), 0

        def leave() -> Element:
            here.end, here.words = len(self.events), (here.words[0], words)
            depth[here.tag] -= 1
            return here.parent

        for m in _TOKEN.finditer(page):
            text, tag = m[5], (m[3] or "").lower()
            if text is not None:
                words += len(text.split())
                self.events.append(("text", text, here))
            elif not tag:
                continue
            elif m[2]:
                if depth[tag] <= 0:
                    continue
                while here.tag != tag:
                    here = leave()
                here = leave()
                self.events.append(("close", tag, here))
            else:
                if tag in BLOCKS and here.tag in _CLOSED_BY_BLOCK or tag == here.tag == "li":
                    here = leave()
                if tag in VOID:
                    self.events.append(("void", tag, here))
                    continue
                element = Element(tag, here, _purpose(tag, m[4], here.article), len(self.events), words)
                here.holds_blocks |= tag in BLOCKS
                if element.purpose:
                    declared.append(element)
                elif tag in ARTICLE:
                    articles.append(element)
                if tag == "h1":
                    above = here
                    while above is not None and not above.titled:
                        above.titled, above = True, above.parent
                self.events.append(("open", tag, element))
                depth[tag] += 1
                here = element
        while here is not root:
            here = leave()
        root.end, root.words = len(self.events), (0, words)
        # An element around the article, or around most of the words if none is marked, is no menu or advert whatever it is called.
        # Only comments are often longer than the text that they are about.
        longest = max(articles, key=lambda e: e.words[1] - e.words[0], default=None)
        self.skipped = {e.begin: e for e in declared if not (
            e.holds(longest) if longest else 2 * (e.words[1] - e.words[0]) > words and (e.purpose != "comments" or e.titled))}

    def tokens(self) -> Iterator[tuple[str, str, bool, int]]:
        """The page as (kind, content, inside an article, place): kind is ``text:<block>``, ``tag:<name>``, ``block`` or ``other``.

        ``block`` says that a new block begins.  An element of another purpose is the single
        token ``other``, however long it is.
        """
        at = 0
        while at < len(self.events):
            what, content, element = self.events[at]
            if what == "text":
                yield element.kind, content, element.article, at
            else:
                inside = (element.parent if what == "open" else element).article
                if content in BLOCKS:
                    yield "block", "", inside, at
                if what == "open" and at in self.skipped:
                    yield "other", "", inside, at
                    at = max(at + 1, element.end)
                    continue
                yield f"tag:{content}", "", inside, at
                if content in ("br", "td", "th"):
                    yield "text:br", " ", inside, at
            at += 1

    def around(self, first: int, last: int) -> tuple[int, int]:
        """The places of the article around a region, or else of the smallest element around it that is more than a part of a text."""
        element = self.events[first][2]
        while element.parent and (element.end <= last or element.tag in _PARTS or not element.holds_blocks):
            element = element.parent
        article = element
        while article and article.tag not in ARTICLE:
            article = article.parent
        return (article or element).begin, (article or element).end


def count_tokens(page: str) -> Counter:
    """How often each kind of token is inside and outside the article, if the page has one."""
    found: Counter = Counter()
    for kind, text, inside, _ in Page(page).tokens():
        if kind != "block" and kind[4:] not in ARTICLE:
            found[kind, inside] += len(text.split()) if kind.startswith("text:") else 1
    return found if any(inside for _, inside in found) else Counter()


def fit_weights(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Log-odds of being in the article, kept above zero for words and below for tags."""
    kinds = {k for k, _ in counts}
    inside = sum(n for (_, i), n in counts.items() if i) + len(kinds)
    outside = sum(n for (_, i), n in counts.items() if not i) + len(kinds)
    weights = {}
    for kind in kinds:
        odds = math.log((counts.get((kind, True), 0) + 1) / inside) - math.log((counts.get((kind, False), 0) + 1) / outside)
        weights[kind] = min(3.0, max(0.3, odds)) if kind.startswith("text:") else max(-3.0, min(-0.05, odds))
    return weights


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text around the best region: white space inside a block is one space, blocks are parted by an empty line.

    The region only finds the article; all of the element around it is returned, so that
    short paragraphs, lists and tables at its edges stay.
    """
    parsed = Page(page or "")
    found = list(parsed.tokens())
    best, best_sum, total, begin = (0, 0), 0.0, 0.0, None
    for kind, text, _, at in found:
        if kind.startswith("text:"):
            words = len(text.split())
            if words and begin is None:
                total, begin = 0.0, at
            total += words * weights.get(kind, 0.3 if kind == "text:a" else 1.0)
            if words and total >= best_sum:
                best, best_sum = (begin, at), total
        elif kind != "block" and begin is not None:
            # The edge of an article outweighs a short text beyond it.
            total += -20.0 if kind[4:] in ARTICLE else weights.get(kind, -1.0)
            if total <= 0:
                begin = None
    if not best_sum:
        return ""
    first, end = parsed.around(*best)
    blocks: list[list[str]] = [[]]
    for kind, text, _, at in found:
        if first <= at < end:
            if kind == "block":
                blocks.append([])
            elif kind.startswith("text:"):
                blocks[-1].append(text)
    return "\n\n".join(text for pieces in blocks if (text := " ".join(html.unescape("".join(pieces)).split())))


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Weights from all pages that hold an ``article`` or ``main`` element."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for page in batch["html"].to_pylist():
                found.update(count_tokens(page))
        yield pa.RecordBatch.from_pylist([{"kind": k, "inside": i, "n": c} for (k, i), c in found.items()],
                                         pa.schema([("kind", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    labelled = pages.filter(F.col("html").rlike(r"(?i)<(article|main)[\s>]"))
    rows = (labelled.select("html").mapInArrow(count, "kind string, inside boolean, n long")
            .groupBy("kind", "inside").agg(F.sum("n").alias("n")).orderBy(F.desc("n")).limit(1000).collect())
    return fit_weights({(r.kind, r.inside): r.n for r in rows})


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` (empty if none) and ``n_chars``.

    Character references are decoded.  A null page has an empty text; repeated rows are
    treated each on its own; other columns are ignored.
    """
    weights = learn_weights(pages)
    extract = F.pandas_udf(lambda column: column.map(lambda page: main_text(page, weights)), "string")
    found = pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
