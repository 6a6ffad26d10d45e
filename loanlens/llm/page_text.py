"""Main text of web pages, found by the density of text in their element trees.

Articles hold much text under few tags and few links; menus and other furniture
do not.  Every element gets a composite density (characters per tag, adjusted
for links), every parent the sum of its children's, and the element with the
largest sum holds the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm import words

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

# Elements whose content is no text of the page.
HIDDEN = frozenset("head title noscript template iframe object svg canvas math audio video map".split())

# Elements around the article.
FURNITURE = frozenset("nav footer aside form menu dialog button select textarea fieldset label".split())

# Elements that flow within a block; every other one starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset("p ul ol dl pre blockquote table figure".split())

# Start tags that end an open element of the kinds given.
ENDS = {tag: frozenset({"p"}) for tag in "address article aside blockquote div dl fieldset figure footer form header hr main nav ol p pre section table ul".split()}
ENDS |= {tag: HEADINGS | {"p"} for tag in HEADINGS}
ENDS |= {"li": frozenset({"li", "p"}), "dt": frozenset({"dt", "dd", "p"}), "dd": frozenset({"dt", "dd", "p"}), "option": frozenset({"option"})}
ENDS |= {"tr": frozenset({"tr", "td", "th", "p"}), "td": frozenset({"td", "th", "p"}), "th": frozenset({"td", "th", "p"})}
SCOPES = frozenset("ul ol dl table article section div main body blockquote aside nav header footer".split())

# Words in a class, id or role that mark what readers wrote, and other page furniture.
_COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|replies|respond|disqus)(?:$|[\s_-])", re.IGNORECASE)
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|widget|footer|masthead|topbar"
    r"|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|signup|login"
    r"|share|sharing|social|related|recommended|pagination|pager|contentinfo|complementary|search)(?:$|[\s_-])",
    re.IGNORECASE,
)

# Names that say what an article is about.
_SUBJECT_NAMES = re.compile(r"(?:^|(?<=\s))(?:tag|category|cat|topic|keyword)-\S+", re.IGNORECASE)

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*+)[^>]*>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDING = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An element with its texts and children in page order, and totals over its subtree."""

    tag: str
    parent: Element | None
    attributes: str = ""
    content: list[str | Element] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def parse(page: str) -> tuple[Element, list[Element]]:
    """The element tree of a page and its elements, parents first.  Missing end tags are implied.

    What follows the last ``>`` is text, or the rest of an unfinished script, style or comment.
    """
    root = Element("body", None)
    elements, node, at, last = [root], root, 0, page.rfind(">") + 1
    still_open: Counter[str] = Counter()

    def closed(until: Element) -> Element:
        """Closes ``until`` and all that is open within it; returns the element around it."""
        inner = node
        while inner is not until.parent:
            still_open[inner.tag] -= 1
            inner = inner.parent
        return inner

    for match in _TAG.finditer(page, 0, last):
        if match.start() > at:
            node.content.append(html.unescape(page[at : match.start()]))
        at = match.end()
        if at == last and _unfinished(match):
            at = len(page)
        tag = (match["tag"] or match["tag2"] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if match["end"] or match["end2"]:
            if still_open[tag]:
                open_one = node
                while open_one.tag != tag:
                    open_one = open_one.parent
                node = closed(open_one)
            continue
        ended, open_one = ENDS.get(tag, frozenset()), node
        while any(still_open[x] for x in ended) and open_one is not root and (open_one.tag in ended or open_one.tag not in SCOPES):
            if open_one.tag in ended:
                node = closed(open_one)
            open_one = open_one.parent
        child = Element(tag, node, match["attributes"] or "")
        node.content.append(child)
        elements.append(child)
        if tag not in VOID and not (match["attributes"] or "").endswith("/"):
            node = child
            still_open[tag] += 1
    if at < len(page):
        node.content.append(html.unescape(page[at:]))
    return root, elements


def _unfinished(match: re.Match) -> bool:
    """Whether a comment, script or style lacks its end."""
    if match["raw"]:
        return not re.search(rf"</{match['raw']}\s*>$", match[0][-200:], re.IGNORECASE)
    return match[0].startswith("<!--") and not match[0].endswith("-->")


def _names(element: Element) -> str:
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(element.attributes))
    return _SUBJECT_NAMES.sub("", names)


def _by_name(elements: list[Element]) -> set[Element]:
    """Elements that their names mark as furniture, or that are hidden.

    One that holds most of what is neither furniture nor comments, and every
    title or article element of the page, is the article whatever its name.
    """
    named, removed, size, titles = set(), set(), Counter(), Counter()
    for element in reversed(elements):
        size[element] += sum(len(x.strip()) for x in element.content if isinstance(x, str))
        titles[element] += element.tag in ("article", "main", "h1")
        titles[element.parent] += titles[element]
        if element.attributes and element.tag not in HEADINGS:
            names = _names(element)
            if _HIDING.search(element.attributes) or _COMMENT_NAMES.search(names):
                removed.add(element)
            elif _FURNITURE_NAMES.search(names):
                named.add(element)
        if element.parent is not None and element not in removed and element.tag not in HIDDEN | FURNITURE:
            size[element.parent] += size[element]
    return removed | {x for x in named if 2 * size[x] <= size[elements[0]] or titles[x] < titles[elements[0]]}


def _remove_furniture(elements: list[Element], by_name: bool) -> list[Element]:
    """Takes menus, notices, adverts and the like out of the tree; what holds the page's title stays whatever its name."""
    holds_title, removed, in_article = set(), set(), set()
    named = _by_name(elements) if by_name else set()
    for element in reversed(elements[1:]):
        if element.tag in HIDDEN or element.tag in FURNITURE or (element in named and element not in holds_title):
            removed.add(element)
        elif element.tag in ("main", "h1") or element in holds_title:
            holds_title.add(element.parent)
    for element in elements[1:]:
        if element.parent in in_article or element.parent.tag in ("article", "main"):
            in_article.add(element)
        if element.tag == "header" and element not in removed:
            if element not in in_article:
                removed.add(element)
            else:  # an article's own header: its title stays
                removed.update(x for x in element.content if isinstance(x, Element) and x.tag not in HEADINGS)
        if element.parent in removed:
            removed.add(element)
    for element in elements:
        if element not in removed:
            element.content = [x for x in element.content if isinstance(x, str) or x not in removed]
    return [x for x in elements if x not in removed]


def _add_up(element: Element) -> None:
    """Totals of an element from its texts and its children's totals."""
    for part in element.content:
        if isinstance(part, str):
            element.chars += len(part.strip())
        else:
            element.chars += part.chars
            element.tags += part.tags + 1
            element.link_chars += part.link_chars
            element.link_tags += part.link_tags
    if element.tag == "a":
        element.link_chars, element.link_tags = element.chars, element.link_tags + 1


def _density(element: Element, body: Element) -> float:
    """Composite text density: characters per tag, less where links hold much of the text."""
    chars, links = element.chars, element.link_chars
    if not chars:
        return 0.0
    base = math.log(chars * links / max(1, chars - links) + body.link_chars / max(1, body.chars) * chars + math.e)
    ratio = chars / max(1, links) * max(1, element.tags) / max(1, element.link_tags)
    return chars / max(1, element.tags) * max(0.0, math.log(max(ratio, 1.0)) / base)


def _measure(elements: list[Element]) -> None:
    """Composite text density of every element and the sums over its children."""
    for element in reversed(elements):
        _add_up(element)
    for element in reversed(elements):
        element.density = _density(element, elements[0])
        if element.parent is not None:
            element.parent.density_sum += element.density


def _dense(parts: list[str | Element], threshold: float, body: Element) -> list[Element]:
    """The blocks among neighbouring parts that are dense enough; text outside any block is a block of its own."""
    blocks = []
    for loose, run in groupby(parts, lambda x: isinstance(x, str) or x.tag in INLINE):
        if loose:
            block = Element("p", None, content=list(run))
            _add_up(block)
            block.density = _density(block, body)
            blocks.append(block)
        else:
            blocks.extend(run)
    return [x for x in blocks if x.chars and x.density >= threshold]


def _article(root: Element, elements: list[Element]) -> list[Element]:
    """The element with the largest density sum, or the article around it, and text beside the way from it to the body.

    What stands beside that way belongs to the text if it is at least as dense
    as the sparsest element on the way.
    """
    best = max(elements, key=lambda x: (x.density_sum, x.density))
    way = [best]
    while way[-1].parent is not None:
        way.append(way[-1].parent)
    around = [i for i, x in enumerate(way) if x.tag in ("article", "main")]
    if around:
        return [way[around[-1]]]
    while len(way) > 1 and way[0].tag in INLINE | TEXT_BLOCKS:
        way.pop(0)
    threshold = min(x.density for x in way)
    chosen = [way[0]]
    for inner, element in zip(way, way[1:]):
        at = element.content.index(inner)
        chosen = [*_dense(element.content[:at], threshold, root), *chosen, *_dense(element.content[at + 1 :], threshold, root)]
    return chosen


def _blocks(chosen: list[Element]) -> list[str]:
    blocks: list[list[str]] = [[]]
    stack: list[str | Element | None] = list(reversed(chosen))
    while stack:
        part = stack.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            blocks[-1].append(part)
        elif part.tag == "br":
            blocks[-1].append(" ")
        else:
            if part.tag not in INLINE:
                blocks.append([])
                stack.append(None)
            stack.extend(reversed(part.content))
    return [text for text in (" ".join("".join(block).split()) for block in blocks) if text]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, a blank line between them."""
    if not page:
        return ""
    for by_name in (True, False):  # names mislead on pages that they would leave empty
        root, elements = parse(page)
        elements = _remove_furniture(elements, by_name)
        _measure(elements)
        if root.chars:
            return "\n\n".join(_blocks(_article(root, elements)))
    return ""


def page_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Main text of every page: page_id, url, text and its length n_chars.

    Scripts, styles, menus, headers, footers, sidebars, notices, adverts, forms
    and reader comments are left out; character references are decoded and white
    space within a block is one space.  A NULL, empty or textless page gives an
    empty text; repeated rows repeat; NULL ids and urls stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "html"):
            texts = [main_text(value) for value in batch["html"].to_pylist()]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), sizes], names=["page_id", "url", "text", "n_chars"]
            )

    narrow = pages.select(
        F.col(page_id).cast("bigint").alias("page_id"), F.col(url).cast("string").alias("url"), F.col(page).cast("string").alias("html")
    )
    return narrow.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
