"""Main text of web pages by tree scoring.

Every paragraph earns points for its length and its commas and passes them to
the elements around it; links in an element discount its points. The best
element is the article, together with those siblings that score well or hold
text with few links.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is never article text.
SKIPPED = frozenset("head script style noscript template iframe object svg canvas nav footer aside form button select textarea dialog menu audio video map".split())
# Elements that end a line of text.
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr "
                   "html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark page furniture.
FURNITURE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|comments?|commentlist|respond|disqus\w*|replies|cookies?|consent|gdpr|notice|alert|popup|modal|"
                       r"overlay|newsletter|subscribe|signup|sidebar|side|widget|related|recommended|share|sharing|social|nav|navbar|navigation|menu|breadcrumbs?|"
                       r"pagination|pager|footer|masthead|toolbar|skip|complementary|contentinfo|search|copyright|colophon|imprint|byline)(?=$|[\s_-])", re.I)
# A paragraph of an article is only left out for these; other words may just name what it is about.
PARAGRAPH_FURNITURE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|comments?|cookies?|consent|gdpr|notice|newsletter|subscribe|signup|share|sharing|social|"
                                 r"breadcrumbs?|footer|copyright|byline)(?=$|[\s_-])", re.I)
# Elements beside the article that are text by their nature; others must read like it.
TEXT_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6 ul ol dl pre table blockquote figure".split())
_SENTENCE = re.compile(r"[.!?\u2026\u3002][\"'\u201d\u2019)\]]*$")
_IMPRINT = re.compile(r"^(?:\u00a9|\(c\)|copyright\b|posted (?:by|on)\b|all rights reserved)", re.I)
# A list of comments can outgrow its article, so its size does not make it the article.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|comments?-?(?:list|section|area|wrapper)|respond|disqus\w*|replies)(?=$|\s)", re.I)
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|iframe|svg|textarea)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)|"
                    r"<(/?)([a-zA-Z][\w:-]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[a-zA-Z/][^>]*(?:>|\Z)", re.S | re.I)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
# A new one of these closes an open one, since their end tags may be left out.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
MAIN_SHARE = 0.2


@dataclass
class Element:
    name: str
    parent: Element | None = None
    dropped: bool = False
    marked: bool = False  # named like page furniture
    comments: bool = False
    parts: list = field(default_factory=list)  # texts and elements in page order
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    in_article: bool = False
    block: Element | None = None  # the nearest element around the text that ends lines, or this one


def parse(html: str) -> Element:
    """The page as a tree; unclosed and stray tags are mended the way browsers do for common cases.

    Every element is opened and closed once, so the time grows with the length of the page, however badly it is closed.
    """
    root = at = Element("html")
    is_open = Counter()
    end = 0

    def leave(last: Element) -> Element:
        """Close all elements up to ``last``."""
        up = at
        while up is not last.parent:
            is_open[up.name] -= 1
            up = up.parent
        return up

    for m in _TOKEN.finditer(html):
        if m.start() > end:
            at.parts.append(unescape(html[end:m.start()]))
        end = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if m[2]:
            if is_open[name]:
                up = at
                while up.name != name or not up.parent:
                    up = up.parent
                at = leave(up)
            continue
        closes = _CLOSES.get(name, set()) | ({"p"} if name in BLOCKS else set())
        while at.block and at.block.name in closes:
            at = leave(at.block)
        marks = " ".join(a or b or c for a, b, c in _MARKS.findall(m[4]))
        free = name in ("html", "body", "article", "main")
        furniture = name in SKIPPED or not free and bool(_HIDDEN.search(m[4])) or name == "header" and not at.in_article
        in_article = at.in_article or name == "article"
        named = FURNITURE if name != "p" or not in_article else PARAGRAPH_FURNITURE
        new = Element(name, at, furniture, not free and bool(named.search(marks)), bool(COMMENTS.search(marks)), in_article=in_article)
        new.block = new if name in BLOCKS else at.block
        at.parts.append(new)
        if name not in VOID and not m[4].rstrip().endswith("/"):
            at = new
            is_open[name] += 1
    if end < len(html):
        at.parts.append(unescape(html[end:]))
    return root


def _inside(at: Element | None, name: str) -> bool:
    while at and at.name != name:
        at = at.parent
    return at is not None


def walk(top: Element):
    """Elements that may hold article text, children after parents."""
    todo = [top]
    while todo:
        at = todo.pop()
        yield at
        todo += [x for x in at.parts if isinstance(x, Element) and not x.dropped]


def drop_furniture(root: Element) -> None:
    """Drop the elements named like page furniture, but not one around the page's article.

    Such a wrapper holds all article and main elements of the page, or most of its paragraph points and
    one of these elements if there are any.
    """
    elements = list(walk(root))
    if not any(at.marked for at in elements):
        return
    points = paragraph_points(elements)
    held, articles = {}, {}
    for at in reversed(elements):
        inner = [x for x in at.parts if isinstance(x, Element) and not x.dropped]
        held[id(at)] = points.get(id(at), 0) + sum(held[id(x)] for x in inner)
        articles[id(at)] = (at.name in ("article", "main")) + sum(articles[id(x)] for x in inner)
    for at in elements:
        if at.marked:
            most = 2 * held[id(at)] > held[id(root)]
            only = 0 < articles[id(at)] == articles[id(root)]
            wrapper = only or most and (articles[id(at)] > 0 or not articles[id(root)])
            at.dropped = not wrapper or at.comments and held[id(at)] < held[id(root)]


def paragraph_points(elements: list[Element]) -> dict[int, float]:
    """Measure the elements and give each one with text of its own points for length and commas, less those for links."""
    for at in reversed(elements):
        own = [x for x in at.parts if isinstance(x, str)]
        inner = [x for x in at.parts if isinstance(x, Element) and not x.dropped]
        at.chars = sum(len(x.strip()) for x in own) + sum(x.chars for x in inner)
        at.link_chars = at.chars if at.name == "a" else sum(x.link_chars for x in inner)
        commas = sum(x.count(",") for x in own) + sum(x.points for x in inner if x.name not in BLOCKS)
        at.points = float(commas)  # commas of inline elements belong to the paragraph around them
    found = {}
    for at in elements:
        text = at.name in BLOCKS and any(isinstance(x, str) and x.strip() or isinstance(x, Element) and x.name not in BLOCKS and x.chars for x in at.parts)
        if text and at.chars:
            found[id(at)] = (1 + at.points + min(at.chars / 100, 3)) * (1 - at.link_chars / at.chars)
    return found


def score(root: Element) -> list[Element]:
    """Give every element its points and return those that got some."""
    elements = list(walk(root))
    found = paragraph_points(elements)
    earned: dict[int, float] = {}
    for at in elements:
        points = found.get(id(at))
        if points is None:
            continue
        up, share = at.parent or at, 1.0
        for depth in range(2, 6):
            earned[id(up)] = earned.get(id(up), 0) + points * share
            if not up.parent:
                break
            up, share = up.parent, 1 / depth
    for at in elements:
        at.points = earned.get(id(at), 0) * (1 - at.link_chars / max(at.chars, 1))
    return [at for at in elements if at.points > 0]


def reads_like_text(at: Element) -> bool:
    """Whether a short element beside the article belongs to it: it has a sentence, and is no imprint or byline."""
    lines = text_lines(at)
    return bool(lines) and not _IMPRINT.search(lines[0]) and (at.name in TEXT_ELEMENTS or any(_SENTENCE.search(line) for line in lines))


def main_parts(root: Element) -> list[Element]:
    """The best element and its siblings that score well or hold prose; an article or main element around it wins as a whole."""
    drop_furniture(root)
    scored = score(root)
    if not scored:
        return []
    best = max(scored, key=lambda x: x.points)
    for name in ("article", "main"):
        if _inside(best, name):
            while best.name != name:
                best = best.parent
            break
    if not best.parent:
        return [best]
    parts = []
    for x in best.parent.parts:
        if isinstance(x, Element) and not x.dropped:
            links = x.link_chars / max(x.chars, 1)
            if x is best or x.points >= MAIN_SHARE * best.points or x.chars and links < 0.25 and reads_like_text(x):
                parts.append(x)
    return parts


def text_lines(top: Element) -> list[str]:
    """The text under an element, a line for each block, white space folded."""
    lines: list[list[str]] = [[]]
    todo: list = [top]
    while todo:
        at = todo.pop()
        if at is None:
            lines.append([])
        elif isinstance(at, str):
            lines[-1].append(at)
        elif at.name == "br":
            lines[-1].append(" ")
        elif not at.dropped:
            edge = [None] if at.name in BLOCKS else []
            todo += [*edge, *reversed(at.parts), *edge]
    return [line for line in (" ".join("".join(x).split()) for x in lines) if line]


def article_text(html: str | None) -> str:
    """The article of a page: one line for each of its blocks, in page order; empty if there is none."""
    return "\n".join(line for part in main_parts(parse(html or "")) for line in text_lines(part))


def article_column(html: Column) -> Column:
    """``article_text`` of a column; null and empty pages give an empty text."""
    @F.pandas_udf("string")
    def articles(pages: pd.Series) -> pd.Series:
        return pd.Series([article_text(p) for p in pages], dtype=object)

    return articles(html)
