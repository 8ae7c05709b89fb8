"""Block elements of a web page, with their texts and features.

Inline markup is left out of the tree; a block's text runs on through it. Tags that were
never closed are closed where the next block begins, as browsers do for the usual cases.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np

# Only a quote behind an equals sign begins a value; others are part of a broken tag.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[/!?][^>]*>""",
    re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_LETTERS = re.compile(r"[a-z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content is never text of the page. The head is not among them: its end tag may be left
#: out, and all it may hold is hidden or void.
HIDDEN = frozenset("script style template noscript noframes svg math iframe object textarea select "
                   "title".split())
#: Only these can be closed within their own start tag.
FOREIGN = frozenset(("svg", "math"))
#: A new element of the first kind ends an open one of these, up to its list or table.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}),
        "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}),
        "th": ({"td", "th"}, {"tr"})}

#: Words in tag names, classes, ids and roles that mark the article.
ARTICLE_WORDS = frozenset("article main content post entry story".split())
#: Words that mark anything else; they win over the ones above.
OTHER_WORDS = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion disqus footer form header "
    "masthead menu modal nav navbar navigation newsletter notice popup promo promoted related "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split())

#: A class name with one of these says what the page has elsewhere or is laid out for, as in
#: "with-sidebar", and nothing about the element's own text.
MENTIONS = frozenset("with has no without layout enabled disabled".split())

FEATURES = ("mark", "steps_to_mark", "depth", "text", "link_share", "text_per_block", "sentences",
            "siblings", "same_siblings", "place", "sibling_text", "list_item")
#: Features that repeat what the weak labels are made from.
MARKS = 2


@dataclass
class Page:
    """Elements in page order; element 0 is the page itself."""
    tags: list[str] = field(default_factory=lambda: ["#page"])
    parents: list[int] = field(default_factory=lambda: [-1])
    marks: list[int] = field(default_factory=lambda: [0])
    #: Element, text and characters within links of each block of text.
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def _mark(tag: str, attributes: str) -> int:
    if tag in ("html", "body"):
        return 0
    words = {tag}
    if attributes:
        for found in _NAMES.findall(attributes):
            for name in "".join(found).lower().split():
                own = _LETTERS.findall(name)
                if MENTIONS.isdisjoint(own):
                    words.update(own)
    return -1 if words & OTHER_WORDS else 1 if words & ARTICLE_WORDS else 0


def parse_page(html: str) -> Page:
    """The block elements and texts of a page; broken markup never fails."""
    page, stack = Page(), [0]
    parts: list[str] = []
    links = 0
    in_link = False

    def text(raw: str) -> None:
        nonlocal links
        if raw:
            parts.append(unescape(raw) if "&" in raw else raw)
            if in_link:
                links += len(raw)

    def end_block() -> None:
        nonlocal links
        if parts:
            if joined := " ".join("".join(parts).split()):
                page.blocks.append((stack[-1], joined, min(links, len(joined))))
            parts.clear()
        links = 0

    at = 0
    while found := _TAG.search(html, at):
        text(html[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        closing, tag = bool(found[1]), found[2].lower()
        if tag == "head":
            continue
        if tag in HIDDEN:
            if not closing and not (tag in FOREIGN and found[3].endswith("/")):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>|\Z", re.I).search(html, at)
                at = end.end()
        elif tag in INLINE:
            if tag == "a":
                in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in VOID:
            end_block()
        elif closing:
            if any(page.tags[i] == tag for i in stack):
                end_block()
                while page.tags[stack.pop()] != tag:
                    pass
        else:
            end_block()
            in_link = False
            if page.tags[stack[-1]] == "p":
                stack.pop()
            ended, within = ENDS.get(tag, ((), ()))
            for place in range(len(stack) - 1, 0, -1):
                if page.tags[stack[place]] in within:
                    break
                if page.tags[stack[place]] in ended:
                    del stack[place:]
                    break
            page.tags.append(tag)
            page.parents.append(stack[-1])
            page.marks.append(_mark(tag, found[3]))
            stack.append(len(page.tags) - 1)
    text(html[at:])
    end_block()
    return page


def element_features(page: Page) -> np.ndarray:
    """One row of FEATURES for each element."""
    n = len(page.tags)
    sizes, links, sentences = [0] * n, [0] * n, [0] * n
    for element, text, linked in page.blocks:
        sizes[element] += len(text)
        links[element] += linked
        sentences[element] += text.count(". ") + text.count("! ") + text.count("? ") + (
            text[-1] in ".!?")
    elements = [1] * n
    mark, steps, depth, place = [0] * n, [0] * n, [0] * n, [0] * n
    children: list[list[int]] = [[] for _ in range(n)]
    for i in range(1, n):
        parent = page.parents[i]
        depth[i] = depth[parent] + 1
        place[i] = len(children[parent])
        children[parent].append(i)
        if page.marks[i]:
            mark[i] = page.marks[i]
        elif mark[parent]:
            mark[i], steps[i] = mark[parent], steps[parent] + 1
    for i in range(n - 1, 0, -1):
        parent = page.parents[i]
        for values in sizes, links, sentences, elements:
            values[parent] += values[i]
    same, around, count = [0.0] * n, [0.0] * n, [1] * n
    for own in children:
        tags: dict[str, int] = {}
        for i in own:
            tags[page.tags[i]] = tags.get(page.tags[i], 0) + 1
        total = sum(sizes[i] for i in own)
        for i in own:
            count[i], same[i], around[i] = len(own), tags[page.tags[i]] / len(own), total / len(own)
    size = np.maximum(1, sizes)
    return np.column_stack([
        mark, steps, depth, np.log1p(sizes), np.array(links) / size, size / elements,
        100 * np.array(sentences) / size, np.log(count), same, np.array(place) / count,
        np.log1p(around), [tag in ("li", "ul", "ol", "td", "tr", "option") for tag in page.tags],
    ]).astype(np.float64)
