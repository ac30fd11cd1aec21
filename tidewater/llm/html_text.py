"""The main text of web pages by composite text density.

A page is read into a tree of block elements; inline markup only counts as
tags of its block.  Elements that seldom hold an article (navigation, forms,
adverts, comments and the like, told by tag, role, class or id) are left out.
Some pages are one large form, though: where nothing outside such elements looks
like an article, one that holds headings or paragraphs is let in.
Every node then gets its characters per tag, adjusted by how much of the text
is links, and the node whose children's densities sum highest is the content.
The lowest density on the way from there to the body is the threshold that a
block beside that way has to reach to belong to the content as well.  Where the
content lies in an article element, that element is the answer as it stands.
"""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|template|noscript|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>\"[^\"]*\"|'[^']*'|[^>\"'])*+|[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address details summary fieldset hr header footer nav aside form menu dialog "
    "center head".split())
#: Blocks that an opening block tag ends when they are still open.
ENDED_BY_BLOCK = frozenset(("p", "h1", "h2", "h3", "h4", "h5", "h6"))
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their text is never part of an article, however much of it there is.
CONTROLS = frozenset("button select option label input".split())
LEFT_OUT = CONTROLS | frozenset("head nav aside footer form menu dialog".split())
#: A whole class name or id; names like has-sidebar belong to what stands around or beside such a block.
SIDE_NAME = re.compile(
    r"(?:(?:top|bottom|left|right|main|site|page|post|user|primary|secondary)[_-])?"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|nav(?:bar|igation)?|menu|breadcrumbs?|footer|masthead|"
    r"comments?|disqus\w*|replies|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|share|sharing|"
    r"social|related|pagination|pager|widget)"
    r"(?:[_-](?:area|bar|box|buttons|links|list|section|posts|articles|stories|\d+))?"
    r"|(?:about-)?author[_-](?:area|bio|box|card|info|section)", re.I)
#: Of those, names whose blocks never wrap a whole page.
NEVER_NAME = re.compile(
    r"(?:.*[_-])?(?:advert|sponsor|promo|nav|menu|breadcrumb|comments?|disqus|replies|related|author|cookie|consent|"
    r"newsletter|subscribe|shar(?:e|ing)|social|paginat|pager|footer).*", re.I)
NEVER_TAGS = CONTROLS | frozenset("nav aside footer menu".split())
#: What an article is made of, and how surely it tells one.
ARTICLE_TAGS = {"article": 3, "main": 3, "h1": 2, "h2": 1, "h3": 1, "p": 1}
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog menu".split())
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


class _Node:
    __slots__ = ("parent", "tag", "children", "chars", "link_chars", "tags", "link_tags", "density", "total", "skip", "never")

    def __init__(self, parent: _Node | None, tag: str, skip: bool = False, never: bool = False):
        self.parent, self.tag, self.skip, self.never, self.children = parent, tag, skip, never, []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags, self.density, self.total = 1, 0.0, 0.0
        if parent is not None:
            parent.children.append(self)


def _left_out(tag: str, attributes: str, inside: _Node) -> bool:
    if tag in LEFT_OUT:
        return True
    if tag == "header":  # an article's own header holds its headline
        while inside is not None and inside.tag not in ("article", "main"):
            inside = inside.parent
        if inside is None:
            return True
    for name, *values in ATTRIBUTE.findall(attributes):
        name, words = name.lower(), "".join(values).split()
        if (name == "hidden" or name == "aria-hidden" and [w.lower() for w in words] == ["true"]
                or name == "role" and any(w.lower() in SIDE_ROLES for w in words)
                or name in ("class", "id") and tag not in ("html", "body", "main", "article", "header")
                and any(map(SIDE_NAME.fullmatch, words))):
            return True
    return False


def _never(tag: str, attributes: str) -> bool:
    """Whether a left-out element stays out whatever it holds: menus, comments, adverts and controls."""
    return tag in NEVER_TAGS or any(
        name.lower() in ("class", "id") and SIDE_NAME.fullmatch(word) and NEVER_NAME.fullmatch(word)
        for name, *values in ATTRIBUTE.findall(attributes) for word in "".join(values).split())


def _child(parent: _Node, tag: str, attributes: str, inside: _Node) -> _Node:
    skip = _left_out(tag, attributes, inside)
    return _Node(parent, tag, skip, skip and _never(tag, attributes))


def _parse(html: str) -> tuple[_Node, list[tuple[_Node, str]]]:
    """The root and, in page order, the pieces of text with the block each stands in."""
    root = node = _Node(None, "")
    pieces, links, skipped, end = [], 0, [], 0
    for token in [*TOKEN.finditer(html), None]:
        text = html[end:token.start() if token else len(html)]
        place = skipped[-1][1] if skipped else node
        if text:
            text = unescape(text)
            pieces.append((place, text))
            n = len(text.strip())
            place.chars += n
            place.link_chars += n if links else 0
        if token is None:
            break
        end = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if not tag:
            continue
        if tag not in BLOCKS:
            if closing:
                links -= tag == "a" and links > 0
                at = next((i for i, (name, _) in enumerate(skipped) if name == tag), len(skipped))
                del skipped[at:]
            else:
                node.tags += 1
                node.link_tags += tag == "a"
                links += tag == "a"
                if tag == "br":
                    pieces.append((place, " "))
                elif tag not in VOID:
                    if _left_out(tag, token[4] or "", node):
                        skipped.append((tag, _Node(place, tag, True, _never(tag, token[4] or ""))))
                    elif skipped:
                        skipped.append((tag, place))
            continue
        links, skipped = 0, []
        if closing:
            at = node
            while at is not None and at.tag != tag:
                at = at.parent
            node = at.parent if at is not None else node
        else:
            while node.tag in ENDED_BY_BLOCK or tag == node.tag == "li":
                node = node.parent
            child = _child(node, tag, token[4] or "", node)
            node = node if tag in VOID else child
    return root, pieces


def _let_in(root: _Node) -> None:
    """Let in the left-out element that wraps the page, if nothing outside such elements looks like an article.

    How long an element is does not count, so neither comments nor a long form
    take the place of a short article.
    """
    order = [root]
    for node in order:
        order.extend(c for c in node.children if not c.never)
    plain = {id(n): n.chars - n.link_chars for n in order}
    for node in reversed(order[1:]):
        plain[id(node.parent)] += plain[id(node)]
    signs = {id(n): ARTICLE_TAGS.get(n.tag, 0) * (plain[id(n)] > 0) for n in order}
    for node in reversed(order[1:]):
        signs[id(node.parent)] = max(signs[id(node.parent)], signs[id(node)])
    closed, reached, text_outside = [], [root], False
    while True:
        for node in reached:  # grows on the way
            inside_closed = sum(plain[id(c)] for c in node.children if c.skip and not c.never)
            if node.tag in ARTICLE_TAGS and plain[id(node)] > inside_closed:
                return
            text_outside |= node.chars > node.link_chars
            for child in node.children:
                if not child.never:
                    (closed if child.skip else reached).append(child)
        wrapper = max(closed, key=lambda n: (signs[id(n)], plain[id(n)]), default=None)
        if wrapper is None or not plain[id(wrapper)] or text_outside and not signs[id(wrapper)]:
            return
        wrapper.skip = False
        closed.remove(wrapper)
        reached = [wrapper]


def _weigh(order: list[_Node]) -> None:
    """Densities and their sums, children before parents."""
    for node in reversed(order):
        for child in node.children:
            if not child.skip:
                for name in ("chars", "link_chars", "tags", "link_tags"):
                    setattr(node, name, getattr(node, name) + getattr(child, name))
    body = order[0]
    linked = body.link_chars / max(body.chars, 1)
    for node in order:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = log(node.chars * node.link_chars / plain + linked * node.chars + e)
            freedom = node.chars / max(node.link_chars, 1) * node.tags / max(node.link_tags, 1)
            node.density = node.chars / node.tags * log(freedom + 1) / max(log(base), 1)
    for node in order:
        node.total = sum(c.density for c in node.children if not c.skip) or node.density


def main_text(html: str | None) -> str:
    """The article of one page as a line of text; empty for NULL, empty and textless pages."""
    root, pieces = _parse(html or "")
    _let_in(root)
    order, todo = [], [root]
    while todo:
        node = todo.pop()
        order.append(node)
        todo.extend(c for c in node.children if not c.skip)
    _weigh(order)
    content = max(order, key=lambda n: n.total)  # the outermost of equals
    way = [content]
    while way[-1].parent is not None:
        way.append(way[-1].parent)
    threshold = min(n.density for n in way)
    article = next((n for n in reversed(way) if n.tag in ("article", "main")), None)
    beside = [] if article else [c for n in way[1:] for c in n.children if c not in way and c.density >= threshold]
    chosen = {id(n) for n in [article or content, *beside]}
    inside: dict[int, bool] = {}
    for node in order:  # parents come before children
        inside[id(node)] = id(node) in chosen or inside.get(id(node.parent), False)
    words, last = [], None
    for node, text in pieces:
        if inside.get(id(node)):
            words.append(text if node is last else " " + text)
            last = node
    return " ".join("".join(words).split())


@pandas_udf(StringType())
def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; ``n_chars`` counts code points.

    White space inside a block becomes one space and blocks are joined by one.
    """
    return pages.select("page_id", "url", _main_texts("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
