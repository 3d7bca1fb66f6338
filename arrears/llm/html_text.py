"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of tags and words.  Words score by the kind of
place they stand in and tags score against, with weights fitted to labelled
pages.  One scan finds the contiguous region with the highest score, which is
the content; what lies inside it in menus, adverts, forms, comments and the
like is left out.  An element's name only hints at such a place, since wrappers
of whole articles are named after them too (``has-sidebar``): the hint is weighed
against what the element holds, with odds from the same labelled pages.

The text of the region has its character references decoded and all white
space, block ends included, turned into single spaces.  A null or empty page,
or one without any content, has the empty text.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from arrears.llm.common import pages, per_row
from arrears.llm.labelled_pages import LABELLED_PAGES

#: Elements whose content is not text of the page.
RAW = ("script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select", "object")
#: Elements that never hold main text.
ASIDE = {"nav", "header", "footer", "aside", "button", "head", "menu", "dialog", "fieldset"}
#: Words in class, id and role that hint at such places in other elements; so does the element name ``form``.
ASIDE_NAMES = set(
    """ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs
    header masthead topbar footer sidebar aside complementary widget comment comments reply replies disqus discussion respond cookie cookies consent
    gdpr notice notices alert popup modal overlay form login signup subscribe newsletter search share sharing social related recommended recommendations
    pagination pager toolbar copyright disclaimer contentinfo""".split()
)
#: Words that name the container of the main text.
MAIN_NAMES = set("article articlebody body content main maincontent post entry story".split())
#: Elements inside a line; all others end a block.
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that a start tag ends, if they are open inside the nearest of the named ancestors.
LIST_PLACES = ("ul", "ol", "menu", "dl", "table", "td", "th", "section", "article", "aside", "main", "nav", "header", "footer", "blockquote", "form", "fieldset", "figure", "details")
ROW_GROUPS = ("thead", "tbody", "tfoot")
ENDS = {
    "li": (("li",), LIST_PLACES),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), LIST_PLACES)),
    **dict.fromkeys(("td", "th"), (("td", "th", "caption"), ("table",))),
    "tr": (("tr", "td", "th", "caption"), ("table",)),
    **dict.fromkeys(ROW_GROUPS, ((*ROW_GROUPS, "tr", "caption", "colgroup"), ("table",))),
    **dict.fromkeys(("option", "optgroup"), (("option",), ("datalist",))),
}

#: Cost of a tag that labelled pages show in main text only: a thousand of them don't outweigh one word.
LEAST_TAG_COST = 0.001
#: Weight of a tag that no labelled page has.
UNKNOWN_TAG = -0.5

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*+(?<=/)>"
    rf"|<(?P<raw>{'|'.join(RAW)})\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:"[^"]*+"|'[^']*+'|[^'">])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMING = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")

Piece = tuple[str, str, str]


class Hint:
    """An element that is named like a place beside the main text, the one around it, and what it holds."""

    def __init__(self, parts: set[str], around: Hint | None) -> None:
        self.parts = parts
        self.around = around
        self.words = self.linked = 0
        self.headed = False

    def traits(self, page_words: int) -> list[str]:
        held = ("most" if 2 * self.words > page_words else "few", "links" if 2 * self.linked > self.words else "prose", "headed" if self.headed else "bare")
        return ["?", *(f"?{trait}" for trait in held), *(f"?name {part}" for part in sorted(self.parts))]


def _place(name: str, attributes: str) -> tuple[str, set[str]]:
    """What an element says about the text in it: aside, article, main or nothing; and its words if they hint at an aside."""
    named = [next(filter(None, m), "") for m in NAMING.findall(attributes)] if attributes else []
    parts = {p.lower() for value in named for p in NAME_PART.findall(value)} | {re.sub(r"[^a-z]", "", value.lower()) for value in named}
    if name in ASIDE:
        return "aside", set()
    if name in ("body", "html"):
        return "", set()
    hint = parts | {name} - {"div"} if name == "form" or parts & ASIDE_NAMES else set()
    if name == "article" or "articlebody" in parts:
        return "article", hint
    return "main" if name == "main" or parts & MAIN_NAMES and not hint and name not in INLINE else "", hint


class OpenElements:
    """The elements that are open at a place of the page, innermost last.

    Where each name stands is kept beside them, so no tag has to search them all.
    """

    def __init__(self) -> None:
        self.elements: list[tuple[str, str, Hint | None]] = []  # name, and place and hint, which inner elements inherit
        self.at: dict[str, list[int]] = defaultdict(list)
        self.places: Counter[str] = Counter()

    def innermost(self) -> tuple[str, str, Hint | None]:
        return self.elements[-1] if self.elements else ("", "", None)

    def last(self, names: Iterable[str]) -> int:
        """Where the innermost element with one of the names stands, or -1."""
        return max((self.at[name][-1] for name in names if self.at[name]), default=-1)

    def open(self, name: str, place: str, under: Hint | None) -> None:
        self.at[name].append(len(self.elements))
        self.places[place] += 1
        self.elements.append((name, place, under))

    def close(self, first: int) -> None:
        """Close the element that stands at ``first`` and all inside it."""
        while len(self.elements) > first:
            name, place, _ = self.elements.pop()
            self.at[name].pop()
            self.places[place] -= 1

    def make_room(self, name: str) -> None:
        """Close what the start tag of a block ends without an end tag."""
        if name in ENDS:
            ended, within = ENDS[name]
            around = self.last(within)
            open_ones = [self.at[n][bisect_right(self.at[n], around)] for n in ended if self.at[n] and self.at[n][-1] > around]
            if open_ones:
                self.close(min(open_ones))
        while self.elements and (self.elements[-1][0] in INLINE or self.elements[-1][0] == "p"):
            self.close(len(self.elements) - 1)


def _scan(page: str) -> tuple[list[Piece], list[Hint | None], list[Hint], int]:
    """The pieces of a page without regard to hints, the hint that each stands under, all hints, and the words they are compared with.

    A hint comes after the one around it.
    """
    pieces: list[Piece] = []
    under_hints: list[Hint | None] = []
    hints: list[Hint] = []
    opened = OpenElements()

    def add_text(text: str) -> None:
        name, place, under = opened.innermost()
        pieces.append((place or "plain", "", html.unescape(text)))
        under_hints.append(under)
        if under:
            words = len(text.split())
            under.words += words
            under.linked += words if name == "a" else 0

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            add_text(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        marked = next((place for place in ("article", "main") if opened.places[place]), "")
        pieces.append((f"<{marked or name}>", name, ""))
        under_hints.append(None)
        if token["end"]:
            if opened.at[name]:
                opened.close(opened.at[name][-1])
        elif name not in VOID and not token["attributes"].endswith("/"):
            if name not in INLINE:
                opened.make_room(name)
            own, parts = _place(name, token["attributes"])
            _, place, under = opened.innermost()
            if under and (own in ("article", "main") or name == "h1"):
                under.headed = True
            if own == "article" and not opened.at["article"] or name == "main" and not marked:
                place, under = "", None  # never part of a menu left open before it, nor of what a wrapper's name says
            if parts:
                under = Hint(parts, under)
                hints.append(under)
            opened.open(name, "aside" if "aside" in (place, own) else "article" if place == "article" else own or place, under)
    if at < len(page):
        add_text(page[at:])
    for hint in reversed(hints):
        if hint.around:
            hint.around.words += hint.words
            hint.around.linked += hint.linked
            hint.around.headed |= hint.headed
    page_words = sum(len(text.split()) for kind, _, text in pieces if kind != "aside") if hints else 0
    return pieces, under_hints, hints, page_words


def read_page(page: str, weights: dict[str, float]) -> list[Piece]:
    """The page as (kind, name, text), where only tags have a name and only text has a text.

    The kind of a text is its place: ``article``, ``main``, ``aside``, or
    ``plain`` for all other text.  If the page marks its article, or else its
    main part, then text outside it is ``beside``.  The kind of a tag is
    ``<article>`` or ``<main>`` anywhere inside such an element, otherwise the
    tag itself.  Text under a hint is ``aside`` unless the weights of the
    hint's traits speak for main text.
    """
    pieces, under_hints, hints, page_words = _scan(page)
    asides: set[Hint | None] = set()
    for hint in hints:
        if hint.around in asides or sum(weights.get(trait, 0.0) for trait in hint.traits(page_words)) <= 0:
            asides.add(hint)
    pieces = [("aside", name, text) if under in asides else (kind, name, text) for (kind, name, text), under in zip(pieces, under_hints)]
    found = {kind for kind, _, text in pieces if text.strip()}
    beside = {"main", "plain"} if "article" in found else {"plain"} if "main" in found else set()
    return [("beside" if kind in beside else kind, name, text) for kind, name, text in pieces]


def fit_hints(labelled: Iterable[str]) -> dict[str, float]:
    """Weights of hints' traits: the log odds of elements that hold most of the main text, as in naive Bayes."""
    holding: Counter[str] = Counter()
    beside: Counter[str] = Counter()
    for page in labelled:
        before, main, after = re.split(r"{{|}}", page)
        pieces, under_hints, hints, page_words = _scan(before + main + after)
        first, last = len(_scan(before)[0]), len(_scan(before + main)[0])
        sizes = [len(text.split()) for *_, text in pieces]
        held: Counter[Hint | None] = Counter()
        for under, size in zip(under_hints[first:last], sizes[first:last]):
            held[under] += size
        for hint in reversed(hints):
            held[hint.around] += held[hint]
        for hint in hints:
            (holding if 2 * held[hint] > sum(sizes[first:last]) else beside).update(hint.traits(page_words))
    n, m = holding["?"] + 1, beside["?"] + 1
    odds = {trait: math.log((holding[trait] + 0.5) / n) - math.log((beside[trait] + 0.5) / m) for trait in holding | beside}
    return odds | {"?": math.log(n / m)}


def fit_weights(labelled: Iterable[str]) -> dict[str, float]:
    """Weights from pages whose main text stands between ``{{`` and ``}}``.

    A place's words weigh the log odds of lying in the main text, never below
    zero; a tag weighs minus its log odds of lying outside, at least a trifle.
    """
    labelled = list(labelled)
    hints = fit_hints(labelled)
    inside: Counter[str] = Counter()
    outside: Counter[str] = Counter()
    for page in labelled:
        before, main, after = re.split(r"{{|}}", page)
        pieces = read_page(before + main + after, hints)
        first, last = len(_scan(before)[0]), len(_scan(before + main)[0])
        for i, (kind, name, text) in enumerate(pieces):
            (inside if first <= i < last else outside)[kind] += 1 if name else len(text.split())
    odds = {key: math.log((inside[key] + 0.5) / (outside[key] + 0.5)) for key in inside | outside}
    return hints | {key: min(value, -LEAST_TAG_COST) if key[0] == "<" else max(value, 0.0) for key, value in odds.items()}


@lru_cache(maxsize=1)
def default_weights() -> dict[str, float]:
    return fit_weights(LABELLED_PAGES)


def main_region(pieces: list[Piece], weights: dict[str, float]) -> tuple[int, int]:
    """The contiguous pieces with the highest total score; the first and shortest of equals."""
    best = score = 0.0
    region = (0, 0)
    start = 0
    for i, (kind, name, text) in enumerate(pieces):
        score += weights.get(kind, UNKNOWN_TAG) if name else weights.get(kind, 0.0) * len(text.split())
        if score <= 0:
            score, start = 0.0, i + 1
        elif score > best:
            best, region = score, (start, i + 1)
    return region


def main_text(page: str, weights: dict[str, float] | None = None) -> str:
    weights = weights or default_weights()
    pieces = read_page(page, weights)
    start, end = main_region(pieces, weights)
    parts = []
    for kind, name, text in pieces[start:end]:
        if name:
            parts.append("" if name in INLINE else " ")
        elif weights.get(kind, 0.0) > 0:
            parts.append(text)
    return " ".join("".join(parts).split())


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Each page's main text: page_id, url, text, n_chars (code points)."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.binary()), ("text", pa.string()), ("n_chars", pa.int64())])

    def extract(page_id: int | None, url: bytes | None, page: bytes) -> tuple:
        text = main_text(page.decode("utf-8", "replace"), weights)
        return page_id, url, text, len(text)

    columns = pages.select(pages["page_id"].cast("long"), pages["url"].cast("binary"), pages["html"])
    texts = columns.mapInArrow(per_row(extract, schema), "page_id long, url binary, text string, n_chars long")
    return texts.withColumn("url", texts["url"].cast("string"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(pages(spark, root))
