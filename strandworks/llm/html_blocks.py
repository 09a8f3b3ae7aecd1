"""Text blocks of an HTML page, and the tree of the elements that they stand in.

Reading takes time and memory in proportion to the page's length, also for broken or deeply nested markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

import xxhash

START = re.compile(r"<(?:/?[a-zA-Z]|[!?])")
#: A quote only counts behind an equals sign. Nothing that has matched is tried again in another way.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'=/>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?+""")

#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line of text. They leave no trace in the tree.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "button", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Open elements that end when one of these starts, besides paragraphs.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
CELLS = {"td", "th"}

#: Elements that never belong to the main text, and those of them that an article can't be part of.
ASIDE = {"nav", "aside", "footer", "menu", "dialog", "noscript", "template", "select", "svg", "canvas", "object"}
LEFT_BY_ARTICLES = {"nav", "menu", "header", "footer"}
#: Words in class names, ids and roles of what isn't main text, and words that may stand beside them:
#: "cookie-notice-wrapper" counts, "no-sidebar" and "share-price" don't.
ASIDE_WORDS = {"ad", "ads", "adsbygoogle", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav",
               "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "recommended", "related", "replies", "respond", "search",
               "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
PLACE_WORDS = {"area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "global", "group", "icons", "inner", "items",
               "left", "link", "links", "list", "main", "outer", "page", "panel", "posts", "primary", "right", "secondary", "section", "side", "site", "slot", "sub",
               "top", "unit", "wrap", "wrapper"}
JOINED_WORDS = {place + word for place in PLACE_WORDS for word in ASIDE_WORDS}
MAIN, MAIN_NAMES = {"article", "main"}, {"main", "articleBody"}


@dataclass
class Page:
    """Blocks in page order, and the elements around them, each behind the one that it stands in."""

    blocks: list[tuple[int, str, bool]] = field(default_factory=list)  # element, text, whether the names around it allow it as main text
    nodes: list[int] = field(default_factory=list)  # hash of the tags and classes from the root to the element
    parents: list[int] = field(default_factory=list)
    texts: list[int] = field(default_factory=list)  # hash of all text in the element; 0: none
    looks: list[int] = field(default_factory=list)  # hash of its children's tags and classes
    inside: list[bool] = field(default_factory=list)  # whether it holds, or is part of, what seems to be the main part

    def text(self) -> str:
        return "\n".join(text for _, text, main in self.blocks if main)


@dataclass
class Element:
    tag: str
    at: int  # its place in the page's lists
    aside: str  # the element around it, or itself, that is never main text; empty: none
    main: bool
    named: int  # the innermost element around it, or itself, whose name says that it isn't main text; 0: none
    flows: bool = False  # its text goes on in the same block
    endless: bool = False  # it has no end tag, so that it ends with its first child
    children: list[str] = field(default_factory=list)


@dataclass
class Aside:
    """An element inside a line that may not belong to the text."""

    tag: str
    depth: int  # number of block elements around it
    sure: bool
    nested: int = 1


@lru_cache(100_000)
def _says_aside(name: str) -> int:
    """Number of words of a name that says that its element isn't main text; else 0."""
    words = re.sub(r"([a-z])([A-Z])", r"\1-\2", name).replace("_", "-").lower().strip("-").split("-")
    says = [w in ASIDE_WORDS or w in JOINED_WORDS for w in words]
    return len(words) if any(says) and all(s or w in PLACE_WORDS or w.isdigit() for s, w in zip(says, words)) else 0


def _attributes(tag: str, text: str) -> tuple[str, int, bool]:
    """Classes for the element's place in the tree, how far its names say "aside", and whether it is the main part."""
    classes, says, main = set(), 0, False
    for kind, value in ATTRIBUTE.findall(text):
        kind, value = kind.lower(), value.strip("\"'")
        if kind == "hidden":
            says = 2
        main |= kind in ("role", "itemprop") and value in MAIN_NAMES
        if kind in ("class", "role") or (kind == "id" and not re.fullmatch("h[1-6]", tag)):  # a heading's id repeats its text
            says = max([says, *map(_says_aside, value.split())])
        if kind == "class":
            classes.update(re.sub(r"\d+", "", n) for n in value.split())
    return "".join(f".{n}" for n in sorted(classes)), says, main


class _Reader:
    def __init__(self, source: str):
        self.source, self.page = source, Page()
        self.stack: list[Element] = []
        self.open: Counter[str] = Counter()
        self.parts: list[tuple[str, int]] = []  # text, and 1 or 2 if it may not, or does not, belong to its block
        self.inline: Aside | None = None
        self.around = [0]  # for each element with an aside name, the next one around it
        self.of_block: list[tuple[int, bool]] = []  # named element, and whether it is in an article, for each block
        self.last_ends: dict[str, int] = {}
        self.push(Element("", 0, "", False, 0), "")

    def push(self, element: Element, style: str) -> None:
        page, above = self.page, self.stack[-1] if self.stack else None
        element.at = len(page.nodes)
        page.nodes.append(xxhash.xxh64_intdigest(element.tag + style, page.nodes[above.at] if above else 0) >> 1)
        page.parents.append(above.at if above else 0)
        page.texts.append(0)
        page.looks.append(0)
        if above:
            above.children.append(element.tag + style)
        self.stack.append(element)
        self.open[element.tag] += 1

    def pop(self) -> None:
        if not self.stack[-1].flows:
            self.close_block()
        done = self.stack.pop()
        self.open[done.tag] -= 1
        self.page.looks[done.at] = xxhash.xxh64_intdigest(">".join(done.children)) >> 1
        if self.inline and self.inline.depth > len(self.stack):
            self.inline = None

    def close_block(self) -> None:
        own = any(level == 0 and not text.isspace() for text, level in self.parts if text)
        text = " ".join("".join(text for text, level in self.parts if level < 2 or not own).split())
        self.parts.clear()
        if text:
            top = self.stack[-1]
            self.page.blocks.append((top.at, text, own and not top.aside))
            self.of_block.append((top.named, top.main))
            self.page.texts[top.at] += xxhash.xxh64_intdigest(text)

    def text(self, start: int, end: int) -> None:
        if end > start:
            self.parts.append((html.unescape(self.source[start:end]), (1 + self.inline.sure) if self.inline else 0))

    def has_end(self, tag: str, at: int) -> bool:
        if tag not in self.last_ends:
            self.last_ends[tag] = max((m.start() for m in re.finditer(rf"</{re.escape(tag)}(?=[\s/>])", self.source, re.I)), default=-1)
        return self.last_ends[tag] >= at

    def end_tag(self, tag: str) -> None:
        if tag in INLINE:
            if self.inline and self.inline.tag == tag:
                self.inline.nested -= 1
                self.inline = self.inline if self.inline.nested else None
            return
        if tag not in CELLS and tag != "br":
            self.close_block()
        if self.open[tag]:
            while self.stack[-1].tag != tag:
                self.pop()
            self.pop()
            while self.stack[-1].endless:
                self.pop()

    def start_tag(self, tag: str, rest: str, at: int) -> None:
        style, says, main = _attributes(tag, rest) if rest.strip() else ("", 0, False)
        if tag in INLINE:
            if self.inline:
                self.inline.nested += self.inline.tag == tag
            elif says or tag == "button":
                self.inline = Aside(tag, len(self.stack), says > 1)
            return
        flows = tag in CELLS and not says
        if not flows:
            self.close_block()
            ends = ENDS.get(tag, set())
            while self.stack[-1].tag == "p" or self.stack[-1].tag in ends:
                self.pop()
        above = self.stack[-1]
        main = above.main or main or tag in MAIN
        aside = "" if tag in MAIN and above.aside in LEFT_BY_ARTICLES else above.aside
        own = tag in ASIDE or (tag == "header" and not main)
        named = above.named
        if tag == "form" or (says and tag not in ("html", "body", "article", "main")):
            self.around.append(named)
            named = len(self.around) - 1
        self.push(Element(tag, 0, aside or (tag if own else ""), main, named, flows, own and not self.has_end(tag, at)), style)

    def read(self) -> Page:
        source, at = self.source, 0
        while start := START.search(source, at):
            found = TAG.match(source, start.start())
            if not found:  # no tag ends behind this place
                break
            self.text(at, found.start())
            at = found.end()
            tag = (found.group(2) or "").lower()
            if tag and found.group(1):
                self.end_tag(tag)
            elif tag in RAW:
                last = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(source, at)
                at = source.find(">", last.end()) + 1 if last else 0
                at = at or len(source)
            elif tag:
                if tag in CELLS or tag in ("br", "wbr"):
                    self.parts.append((" ", 0))
                if tag == "hr":
                    self.close_block()
                if tag not in VOID:
                    self.start_tag(tag, found.group(3), at)
        self.text(at, len(source))
        while len(self.stack) > 1:
            self.pop()
        self.pop()
        return self.finish()

    def finish(self) -> Page:
        """Decide on named elements by their share of the text, and pass what blocks tell on to the elements around them."""
        page = self.page
        keeps = _largest(self.around, [(named, len(text)) for (_, text, main), (named, _) in zip(page.blocks, self.of_block) if main])
        page.blocks = [(at, text, main and keeps[named]) for (at, text, main), (named, _) in zip(page.blocks, self.of_block)]
        size = Counter()
        for (_, text, main), (_, article) in zip(page.blocks, self.of_block):
            size[article] += len(text) * main
        page.inside = [False] * len(page.nodes)
        for (at, _, main), (_, article) in zip(page.blocks, self.of_block):
            page.inside[at] |= main and (article or size[False] > size[True])
        for at in range(len(page.nodes) - 1, 0, -1):
            page.texts[page.parents[at]] += page.texts[at]
            page.inside[page.parents[at]] |= page.inside[at]
        page.texts = [t % (1 << 63) for t in page.texts]
        return page


def read_page(source: str | None) -> Page:
    """Blocks and elements of a page; null and empty pages have no blocks.

    Elements that are never main text, such as menus and footers, mark their blocks so. Elements that only have
    such a name do it too, unless they hold several blocks and most of the page's text; so do forms. Text
    beside an article or a main part counts as well, as that may be no more than a teaser. A link or button
    inside a sentence belongs to it.
    """
    return _Reader(source or "").read()


def _largest(around: list[int], blocks: list[tuple[int, int]]) -> list[bool]:
    """Whether each element, and all in `around` it, has several blocks and over half of the text."""
    size, count = [0] * len(around), [0] * len(around)
    for at, length in blocks:
        size[at] += length
        count[at] += 1
    for at in range(len(around) - 1, 0, -1):
        size[around[at]] += size[at]
        count[around[at]] += count[at]
    keeps = [True]
    for at in range(1, len(around)):
        keeps.append(keeps[around[at]] and count[at] > 1 and 2 * size[at] > size[0])
    return keeps
