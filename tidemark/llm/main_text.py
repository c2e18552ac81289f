"""The main text of web pages by composite text density.

A page becomes a tree of elements. Elements that by tag, role, class or id hold
navigation, adverts, notices, forms or comments are left out. Each remaining
element has a composite density: characters per tag, adjusted for the share of
its characters and tags that are links. The element whose children have the
largest sum of densities holds the longest part of the article. The article is
all of the outermost ``article`` or ``main`` around it, however short its other
parts are, and on the way from there up to the body also neighbours that are at
least as dense as the thinnest element of that way. On a page without these two
elements, the part around its only ``h1`` takes their place, so that density decides
on columns beside it; lists of links beside the way are left out there. Without such
a heading the page is kept whole, but for these lists.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_columns

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<svg\b[^>]*/>
    |<(script|style|noscript|template|iframe|textarea|title|svg)\b[^>]*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>
    |<[!?/][^>]*>""", re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""")

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td "
             "tfoot th thead tr ul".split())
#: Elements that hold other blocks; only these can be the article.
HOLDERS = set("article blockquote body center div main section table tbody td tr".split())
#: A start tag of a key ends open elements of its values.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
#: An element is not ended from inside one of these.
WALLS = set("table ul ol dl menu article section div body select".split())

LEFT_OUT = set("aside button datalist dialog footer form head menu nav object select".split())
LEFT_OUT_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in a class or id that mark what is not part of the article.
LEFT_OUT_WORDS = set(
    "ad ads adbox advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo "
    "promoted related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
KEPT = set("html body main article h1".split())
#: Beginnings of class names that tell of a part elsewhere on the page, as in has-sidebar.
ELSEWHERE = ("has-", "with-", "no-", "without-")
#: Marks of readers' remarks, which can be longer than the article.
REMARKS = set("comment comments disqus replies reply".split())
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


class Element:
    __slots__ = ("tag", "children", "out", "sure", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, out: bool = False):
        self.tag, self.children, self.out, self.sure = tag, [], out, False
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


def left_out(tag: str, attributes: str, inside: list[Element]) -> bool:
    """Whether an element is not part of any article by its tag or attributes."""
    if tag in LEFT_OUT:
        return True
    if tag == "header" and not any(x.tag in ("article", "main") for x in inside):
        return True
    if tag in KEPT or not attributes:
        return False
    named = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    names = f"{named.get('class', '')} {named.get('id', '')}".lower().split()
    words = {word for name in names if not name.startswith(ELSEWHERE) for word in re.split(r"[^a-z0-9]+", name)}
    return (bool(words & LEFT_OUT_WORDS) or named.get("role", "").lower() in LEFT_OUT_ROLES
            or named.get("aria-hidden") == "true" or "display:none" in named.get("style", "").replace(" ", "").lower()
            or re.search(r"(?:^|\s)hidden(?:\s|=|$)", re.sub(r"""=\s*("[^"]*"|'[^']*')""", "", attributes)) is not None)


def holds_article(x: Element, page_chars: int) -> bool:
    """Whether an element marked as something else is in fact around the article.

    Some pages are a single form, or name their layout after one of its columns.
    """
    inside = in_order(x)
    return any(y.tag in ("article", "main") for y in inside) or 2 * own_chars(inside) > page_chars


def own_chars(elements: list[Element]) -> int:
    """Characters of the texts directly in these elements, but for those in links."""
    return sum(len(text.strip()) for x in elements if x.tag != "a" for text in x.children if isinstance(text, str))


def prune(root: Element) -> Element:
    """Drop the elements that are not part of any article, but for those around it."""
    page_chars, open_ = own_chars(in_order(root)), [root]
    while open_:
        x = open_.pop()
        x.children = [child for child in x.children if isinstance(child, str) or not child.out
                      or child.tag in ("form", "div", "section") and not child.sure and holds_article(child, page_chars)]
        open_ += [child for child in x.children if isinstance(child, Element)]
    return root


def parse(html: str) -> Element:
    """The page's elements and texts, without what is left out."""
    root = Element("body")
    open_, place = [root], 0

    def add_text(text: str) -> None:
        if text:
            open_[-1].children.append(unescape(text))

    for token in TOKEN.finditer(html, 0, html.rfind(">") + 1):  # what follows the last tag is text
        add_text(html[place:token.start()])
        place = token.end()
        if not (tag := (token[3] or "").lower()):
            continue
        if token[2]:
            at = next((k for k in range(len(open_) - 1, 0, -1) if open_[k].tag == tag), 0)
            if at and (tag in BLOCKS or not any(x.tag in BLOCKS for x in open_[at:])):
                del open_[at:]
            continue
        ended = ENDS.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
        for k in range(len(open_) - 1, 0, -1) if ended else ():
            if open_[k].tag in ended:
                del open_[k:]
                break
            if open_[k].tag in WALLS:
                break
        element = Element(tag, left_out(tag, token[4], open_))
        element.sure = element.out and (bool(REMARKS & set(re.split(r"[^a-z0-9]+", token[4].lower())))
                                        or HIDDEN.search(token[4]) is not None)
        open_[-1].children.append(element)
        if tag not in EMPTY and not token[4].endswith("/"):
            open_.append(element)
    add_text(html[place:])
    return prune(root)


def in_order(root: Element) -> list[Element]:
    """All elements, each before its children."""
    found = [root]
    for element in found:
        found += [child for child in element.children if isinstance(child, Element)]
    return found


def weigh(root: Element) -> None:
    """Set the composite density of every element and the sum over its children."""
    elements = in_order(root)
    for x in reversed(elements):
        below = [child for child in x.children if isinstance(child, Element)]
        x.chars = (sum(len(text.strip()) for text in x.children if isinstance(text, str))
                   + sum(child.chars for child in below))
        x.tags = len(below) + sum(child.tags for child in below)
        if x.tag == "a":
            x.link_chars, x.link_tags = x.chars, x.tags + 1
        else:
            x.link_chars, x.link_tags = sum(c.link_chars for c in below), sum(c.link_tags for c in below)
    linked = root.link_chars / max(root.chars, 1)
    for x in reversed(elements):
        if x.chars:
            plain = max(x.chars - x.link_chars, 1)
            base = log(x.chars / plain * x.link_chars + linked * x.chars + e)
            share = x.chars / max(x.link_chars, 1) * max(x.tags, 1) / max(x.link_tags, 1)
            x.density = x.chars / max(x.tags, 1) * max(log(share) / base, 0.0) if share > 1 else 0.0
        x.sum = sum(child.density for child in x.children if isinstance(child, Element))


def article(root: Element) -> list[Element | str]:
    """The parts of the page that make up the article, in page order."""
    weigh(root)
    parents = {child: x for x in in_order(root) for child in x.children if isinstance(child, Element)}
    best = max((x for x in in_order(root) if x.tag in HOLDERS), key=lambda x: x.sum)
    way = [best]
    while way[-1] is not root:
        way.append(parents[way[-1]])
    threshold = min(x.density for x in way)
    around = max((k for k, x in enumerate(way) if x.tag in ("article", "main")), default=None)
    titled = len(way) if around is None else 0  # how far up everything but lists of links is kept
    titles = [x for x in parents if x.tag == "h1" and x.chars]
    if around is None and len(titles) == 1:
        above, levels = titles[0], {x: level for level, x in enumerate(way)}
        while above not in levels:
            above = parents[above]
        titled = levels[above]
    parts: list[Element | str] = [way[around or 0]]
    for level, (inner, outer) in enumerate(zip(way[around or 0:], way[(around or 0) + 1:]), 1):
        at = next(k for k, child in enumerate(outer.children) if child is inner)
        kept = [child if isinstance(child, str) or child.density >= threshold or level <= titled and not only_links(child)
                else None for child in outer.children]
        parts = [*kept[:at], *parts, *kept[at + 1:]]
    return [part for part in parts if part is not None]


def only_links(x: Element) -> bool:
    """Whether an element has several links and no other text, as navigation without a mark has."""
    return x.link_tags > 1 and x.link_chars == x.chars


def blocks(parts: list[Element | str]) -> list[str]:
    """The texts of the blocks, with every run of white space as one space."""
    found, line = [], []

    def end() -> None:
        if text := " ".join("".join(line).split()):
            found.append(text)
        line.clear()

    rest: list[Element | str | None] = parts[::-1]
    while rest:
        part = rest.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag in BLOCKS:
            end()
            rest += [None, *part.children[::-1]]
        else:
            if part.tag == "br":
                line.append(" ")
            rest += part.children[::-1]
    end()
    return found


def main_text(html: str | None) -> str:
    return "\n".join(blocks(article(parse(html)))) if html else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by a line break. A null or empty page has an
    empty text; repeated rows are extracted alike.
    """

    def start():
        def compute(batch):
            return {"page_id": batch["page_id"], "url": batch["url"], "text": [main_text(h) for h in batch["html"]]}
        return compute

    return map_columns(pages.select(F.col("page_id").cast("long"), "url", "html"), start,
                       "page_id long, url string, text string")
