"""Main text of web pages by composite text density.

Each page becomes a tree of elements. An element's density is its characters per
tag, raised or lowered by how much of its text and how many of its tags are links. The container whose children
have the largest sum of densities is the core of the article. The smallest density on the way from there up to
the body is the threshold. Blocks of links below it are left out of the core, and large blocks
beside the core that reach it belong to the article too. If the core is no narrower than the page and not named as the article, its short blocks before and after the dense ones are
taken for menus and notices. Class words and forms are hints: they only count against blocks that are
less dense than the core and do not hold most of the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.text import map_texts
from martlet.sources import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
SKIPPED = frozenset(
    "head script style noscript template nav header footer aside button select textarea iframe svg canvas "
    "object video audio dialog menu".split()
)
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hgroup html legend li main ol p pre section summary table tbody tfoot thead tr ul".split()
)
# An opening tag that ends an open element of the same group.
ENDS = {**dict.fromkeys(["li"], {"li"}), "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
# Blocks that hold running text themselves; all others may hold a whole article.
TEXT_BLOCKS = HEADINGS | frozenset("p li dd dt pre caption figcaption legend summary address blockquote".split())
# Elements that hold running text or a stretch of it; no article has one of them as its container.
TEXTUAL = TEXT_BLOCKS | frozenset("a abbr b big cite code em font i label mark q s small span strong sub sup time u".split())
PART = 0.1  # share of the core's characters that a block beside it needs to be a part of the article
# Words in class, id or role that mark menus, notices, adverts, sidebars and reader comments.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|popup|promo|related|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|widget)(?:$|[\s_-])"
)
# Class words and ids of a block of reader comments. Words of the page's layout, like comments-open, are not among them.
COMMENTS = frozenset("comment comments comment-list commentlist comments-area comment-section disqus_thread respond replies".split())
SPACE = re.compile(r"\s+")
UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!?]")


class Element:
    __slots__ = ("tag", "parent", "parts", "skipped", "hinted", "chars", "tags", "link_chars", "link_tags", "sum", "density")

    def __init__(self, tag: str, parent: "Element | None", skipped: bool = False, hinted: bool = False):
        self.tag, self.parent, self.parts, self.skipped, self.hinted = tag, parent, [], skipped, hinted
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.sum = self.density = 0.0


class PageTree(HTMLParser):
    """Builds the tree; unclosed and misnested tags are mended the way browsers show them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        self.elements = [self.root]
        self.unclosed = Counter()  # open elements by tag, so a stray end tag costs no walk through all of them
        self.comments = []

    def leave(self, last: Element) -> None:
        """Closes all open elements up to ``last``."""
        while self.open is not last.parent:
            self.unclosed[self.open.tag] -= 1
            self.open = self.open.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        at = self.open
        ended = ENDS.get(tag) or ({"p"} if tag in BLOCKS else ())
        ended = [t for t in ended if self.unclosed[t]]
        while ended and at.parent and at.tag not in ("div", "article", "section", "ul", "ol", "table", "dl"):
            if at.tag in ended:
                self.leave(at)
                break
            at = at.parent
        if self.open.tag == "head" and tag in BLOCKS:
            self.leave(self.open)
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        skipped = self.open.skipped or hidden or tag in SKIPPED
        element = Element(tag, self.open, skipped, tag == "form" or bool(marks and ASIDE.search(marks)))
        self.open.parts.append(element)
        self.elements.append(element)
        if not COMMENTS.isdisjoint(marks.split()):
            self.comments.append(element)
        if tag not in VOID:
            self.open = element
            self.unclosed[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if not self.unclosed[tag]:
            return
        at = self.open
        while at.tag != tag:
            at = at.parent
        self.leave(at)

    def handle_data(self, data):
        self.open.parts.append(data)


def skip_comments(page: PageTree) -> None:
    """Marks blocks of reader comments as skipped, however long they are, unless they hold the page's title or <main>."""
    holding = set()
    for x in page.elements:
        if x.tag in ("h1", "main"):
            while x and x not in holding:
                holding.add(x)
                x = x.parent
    for x in page.comments:
        x.skipped = x.skipped or x not in holding
    for x in page.elements:  # parents stand before their children
        x.skipped = x.skipped or bool(x.parent and x.parent.skipped)


def measure(elements: list[Element]) -> None:
    """Characters, tags and composite densities of all elements; children stand after their parents."""
    for x in reversed(elements):
        if x.skipped:
            continue
        x.chars += sum(len(t) - t.count(" ") - t.count("\n") for t in x.parts if t.__class__ is str)
        if x.tag == "a":
            x.link_chars, x.link_tags = x.chars, x.tags + 1
        if x.parent:
            p = x.parent
            p.chars += x.chars
            p.tags += x.tags + 1
            p.link_chars += x.link_chars
            p.link_tags += x.link_tags
    body = elements[0]
    share = body.link_chars / max(1, body.chars)
    for x in elements:
        if x.chars and not x.skipped:
            plain = max(1, x.chars - x.link_chars)
            base = log(x.chars * x.link_chars / plain + share * x.chars + e)
            links = x.chars / max(1, x.link_chars) * max(1, x.tags) / max(1, x.link_tags)
            x.density = x.chars / max(1, x.tags) * log(max(links, 1) + 1) / log(base + 1)
            if x.parent:
                x.parent.sum += x.density


def plain_chars(x: Element) -> int:
    return x.chars - x.link_chars


def article_parts(elements: list[Element]) -> list[Element]:
    """The elements that hold the main text, in page order; what does not belong to it inside them becomes ``skipped``."""
    page = elements[0]
    doubtful = set()  # elements marked as something else than the article, with all they hold
    named = any(x.tag in ("article", "main") and not x.skipped and x.chars for x in elements)
    for x in elements:
        # One bare line of text beside an <article> is not the article, even if it is the longer of the two.
        x.hinted = x.hinted and (2 * plain_chars(x) <= plain_chars(page) or named and not x.tags)
        if x.hinted or x.parent in doubtful:
            doubtful.add(x)
    for x in doubtful:
        if x.parent and x.parent not in doubtful:
            x.parent.sum -= x.density
    core = max((x for x in elements if x not in doubtful and x.tag not in TEXTUAL), key=lambda x: x.sum)
    if core.sum <= 0:
        core = page
    way = [core]
    while way[-1].parent:
        way.append(way[-1].parent)
    threshold = min(x.density for x in way)

    def dense(x: Element) -> bool:
        return x.density >= threshold and 2 * x.link_chars <= x.chars and x not in doubtful

    def inner(x: Element) -> list[Element]:
        return [c for c in x.parts if c.__class__ is Element and c.chars and not c.skipped]

    # A page with one dense block that can hold an article: that block is the core.
    while len(full := [c for c in inner(core) if dense(c)]) == 1 and full[0].tag in BLOCKS - TEXT_BLOCKS:
        if any(t.__class__ is str and t.strip() for t in core.parts):
            break
        way.insert(0, core := full[0])
    parts, above = {core}, set(way)
    for x in way[1:]:
        parts.update(c for c in inner(x) if c not in above and dense(c) and plain_chars(c) >= PART * core.chars)
    if core.chars == page.chars and full and core.tag not in ("article", "main"):
        _trim(core, dense)
    for x in elements:
        if x.parent and x.parent.skipped:
            x.skipped = True
        elif x.tag in BLOCKS and x not in parts and x not in above:
            links = 2 * x.link_chars > x.chars and x.density < threshold
            x.skipped |= links or x.hinted and x.density < core.density
        elif x.hinted and x not in parts and x not in above:
            x.skipped |= x.density < core.density
    return [x for x in elements if x in parts]


def _trim(core: Element, dense: Callable[[Element], bool]) -> None:
    """Skips the blocks of ``core`` before the first and after the last dense one; headings right before it stay."""
    at = [i for i, c in enumerate(core.parts) if c.__class__ is str and c.strip() or c.__class__ is Element and dense(c)]
    first, last = at[0], at[-1]
    while first and (core.parts[first - 1].__class__ is str or core.parts[first - 1].tag in HEADINGS):
        first -= 1
    for c in core.parts[:first] + core.parts[last + 1 :]:
        if c.__class__ is Element and c.tag in BLOCKS:
            c.skipped = True


def block_texts(root: Element) -> list[str]:
    """Texts of the blocks below ``root`` in page order, white space made single."""
    texts, run = [], []

    def close():
        if text := SPACE.sub(" ", "".join(run)).strip():
            texts.append(text)
        run.clear()

    stack = [iter(root.parts)]
    ends = [True]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if ends.pop():
                close()
        elif part.__class__ is str:
            run.append(part)
        elif part.tag in ("br", "hr", "td", "th") and not part.skipped:
            run.append(" ")
            stack.append(iter(part.parts))
            ends.append(False)
        elif not part.skipped:
            if part.tag in BLOCKS:
                close()
            stack.append(iter(part.parts))
            ends.append(part.tag in BLOCKS)
    return texts


def main_text(html: str) -> str:
    """Article text of a page: its blocks, one a line; empty if there is none.

    A tag that the page ends in is left out. The time grows with the length of the page, also if its tags are broken.
    """
    unfinished = UNFINISHED_TAG.search(html, html.rfind(">") + 1)
    page = PageTree()
    page.feed(html[: unfinished.start()] if unfinished else html)
    page.close()
    if page.comments:
        skip_comments(page)
    measure(page.elements)
    return "\n".join(t for part in article_parts(page.elements) for t in block_texts(part))


def extract_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Adds ``text``, the article of each page, and ``n_chars``, its code points; NULL counts as an empty page.

    An input column with the name of a new one is replaced.
    """

    def extract(pages: pa.Array) -> list:
        texts = [main_text(html) for html in pages.to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return map_texts(pages, html_col, "text STRING, n_chars BIGINT", extract)


def page_texts(spark, tables_dir: str) -> DataFrame:
    """Article text and its length for every page."""
    return extract_texts(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")
