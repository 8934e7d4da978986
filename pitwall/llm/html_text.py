"""Main text of web pages, by container paths on which a host's pages agree.

Each page is parsed once to score its containers by the text they hold outside menus, adverts and other
page furniture. The best one is widened to the article around it, so that headings, leads and sections
beside it are kept, and the page votes for the generalised path (tags and classes, without numbers) of
that. Spark counts votes per host. Each page is then extracted from the containers on its host's winning
path, widened in the same way, or from its own article when it has none there.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is never text of the page.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_CONTAINERS = {"body", "article", "main", "section", "div", "td", "blockquote"}
_FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "head"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
           "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Start tags that end an open element of the same kind, up to the nearest container.
_SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Elements that hold an article whole.
_ARTICLES = {"article", "main"}
#: Words in a class, id or role that mark furniture.
_MARKS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|menu|nav\w*|newsletter|notice|"
                    r"popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
#: Words that make a marked name describe a layout: `has-sidebar` or `comments-open` may stand on the page's own wrapper.
_LAYOUT = re.compile(r"(?:^|[_-])(?:closed|content|has|layout|main|no|open|page|results|with|without|wrap|wrapper)(?=$|[_-])", re.I)
#: Elements nested deeper than this are taken for neighbours, as browsers do.
MOST_DEPTH = 128
#: Furniture that frames a whole page and never stands inside an article.
_FRAME = re.compile(r"(?:^|\s)(?:menu|nav|navbar|navigation|sidebar)(?=$|\s)", re.I)


@dataclass
class _Node:
    tag: str
    parent: _Node | None
    path: str
    furniture: bool
    wrapper: _Node | None = None  # the innermost element around that is furniture unless it holds most of the text
    depth: int = 0
    container: _Node | None = None
    score: float = 0.0
    own: int = 0  # text blocks directly inside, and at any depth
    held: int = 0
    size: int = 0  # characters inside, kept for wrappers
    frames: bool = False


def _outwards(node: _Node | None) -> Iterator[_Node]:
    """A container and those around it, from the inside out."""
    while node is not None:
        yield node
        node = node.parent.container if node.parent else None


def _blocks(page: str) -> tuple[list[tuple[_Node, str]], list[_Node]]:
    """Text blocks outside furniture with their innermost container, and all containers, in page order."""
    top = _Node("", None, "", False)
    top.container, node, containers, found_blocks, parts, at = top, top, [top], [], [], 0

    def flush():
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            found_blocks.append((node.container, text, node.wrapper))
        parts.clear()

    while at < len(page):
        found = _TOKEN.search(page, at)
        if not node.furniture:
            parts.append(page[at : found.start() if found else len(page)])
        if not found:
            break
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if tag in _INLINE:
            # Only furniture, such as an advert in a span, and what stands inside it is followed to its end.
            if found[1]:
                if node.tag in _INLINE:
                    node = _closed(node, tag)
            elif tag in _VOID:
                parts.append(" " if tag == "br" and not node.furniture else "")
            elif node.tag in _INLINE or _furniture_names(_names(found[3])) is True:
                node = _Node(tag, node, node.path, True, node.wrapper, node.depth + 1, node.container)
            continue
        flush()
        if found[1]:
            node = _closed(node, tag)
        elif tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID:
            if tag in _SELF_CLOSING or node.tag == "p":
                open_node = node
                while open_node.parent and open_node.tag not in (tag, "p") and open_node.tag not in _CONTAINERS:
                    open_node = open_node.parent
                if open_node.tag in (tag, "p") and open_node.parent:
                    node = open_node.parent
            if node.depth >= MOST_DEPTH:
                node = node.parent
            names = _names(found[3])
            marked = tag not in ("html", "body") and _furniture_names(names)
            furniture = node.furniture or tag in _FURNITURE or marked is True
            step = ".".join([tag, *sorted({re.sub(r"\d+", "", x.lower()) for x in names.split()})])
            if furniture and not node.furniture and (tag == "nav" or _FRAME.search(names)):
                for outer in _outwards(node.container):
                    outer.frames = True
            node = _Node(tag, node, f"{node.path}>{step}" if tag in _CONTAINERS else node.path, furniture, node.wrapper, node.depth + 1, node.container)
            if marked is None:
                node.wrapper = node
            if tag in _CONTAINERS:
                node.container = node
                containers.append(node)
    flush()
    return _outside_furniture(found_blocks), containers


def _closed(node: _Node, tag: str) -> _Node:
    """Where an end tag leads: out of the innermost open element of its kind, or nowhere if none is open."""
    open_node = node
    while open_node.parent and open_node.tag != tag:
        open_node = open_node.parent
    return open_node.parent or node


def _names(attributes: str | None) -> str:
    return " ".join(x for groups in _NAMES.findall(attributes) for x in groups if x) if attributes else ""


def _furniture_names(names: str) -> bool | None:
    """Whether classes, id and role mark furniture; None if only names that describe a layout do."""
    if not names or not _MARKS.search(names):
        return False
    return True if any(_MARKS.search(x) and not _LAYOUT.search(x) for x in names.split()) else None


def _outside_furniture(found: list[tuple[_Node, str, _Node | None]]) -> list[tuple[_Node, str]]:
    """The blocks whose wrappers hold more than half of the text, counted in their containers."""
    total = sum(len(text) for _, text, _ in found)
    for _, text, wrapper in found:
        while wrapper:
            wrapper.size += len(text)
            wrapper = wrapper.parent.wrapper
    blocks = []
    for container, text, wrapper in found:
        # The innermost wrapper is the smallest.
        if wrapper is None or 2 * wrapper.size > total:
            blocks.append((container, text))
            container.own += 1
            for outer in _outwards(container):
                outer.held += 1
    return blocks


def _best(blocks: list[tuple[_Node, str]], containers: list[_Node]) -> _Node | None:
    """The container with most text of its own; each container around it counts half as much as the one inside."""
    for node, text in blocks:
        share = float(len(text))
        for outer in _outwards(node):
            outer.score += share
            share /= 2
    return _article(max(containers, key=lambda x: x.score)) if blocks else None


def _article(node: _Node) -> _Node:
    """The container that holds the whole article of which `node` is a part.

    That is the outermost article or main element around it. Without one, it is the outermost container up to
    which only text beside containers is added, or other containers too if no menu or sidebar comes with them:
    then it frames the page, as the body does, and its containers are matters of their own.
    """
    around = list(_outwards(node))
    if marked := [x for x in around if x.tag in _ARTICLES]:
        return marked[-1]
    found = node
    for outer in around[1:]:
        if outer.held - found.held > outer.own and (outer.frames or outer.tag in ("", "body")):
            break
        if outer.held > found.held:
            found = outer
    return found


def best_path(page: str) -> str | None:
    """The generalised path of a page's article; none for a page without text."""
    found = _best(*_blocks(page))
    return found.path if found else None


def main_text(page: str, path: str | None) -> str:
    """Blocks of the articles around the containers on `path`, or of the page's best when there are none, one per line."""
    blocks, containers = _blocks(page)
    chosen = {id(_article(x)) for x in containers if x.path == path and x.held}

    def inside(node: _Node) -> bool:
        return any(id(x) in chosen for x in _outwards(node))

    text = [t for node, t in blocks if inside(node)] if chosen else []
    if not text and (best := _best(blocks, containers)):
        chosen = {id(best)}
        text = [t for node, t in blocks if inside(node)]
    return "\n".join(text)


def _votes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array([best_path(x.as_py() or "") for x in batch.column("html")], pa.string())], ["host", "path"])


def _texts(batches):
    for batch in batches:
        texts = pa.array([main_text(page.as_py() or "", path.as_py()) for page, path in zip(batch.column("html"), batch.column("path"))], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of `pages` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one space and blocks are joined
    by line feeds in page order. A null or empty page, or one with furniture only, has an empty text. Pages
    whose url is null or names no host vote together. Repeated rows are kept; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    votes = pages.select("host", "html").mapInArrow(_votes, "host string, path string").filter("path is not null")
    counts = votes.groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    winners = counts.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))
    return (pages.join(winners, "host", "left").select("page_id", "url", "html", "path")
            .mapInArrow(_texts, f"page_id {dict(pages.dtypes)['page_id']}, url {dict(pages.dtypes)['url']}, text string"))
