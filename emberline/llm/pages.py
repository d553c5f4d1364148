"""The main text of web pages, by composite text density."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import slices

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>""", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noembed noframes xmp iframe".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split())
#: Elements that a start tag of the same group closes, unless one of the second set is between.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that arrange other elements. What lies directly in any other one is its text.
WRAPPERS = frozenset("body div section article main center form table tbody tr td".split())
#: Elements that are not the article. Words in a class, id or role, forms and headers only hint
#: at that, as wrappers of the whole article have them too.
ASIDE = frozenset("""nav footer aside script style noscript template iframe button select menu dialog head
    title textarea svg canvas object audio video map search noembed noframes xmp""".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion
    sidebar sidebars comment comments disqus cookie cookies consent notice notices newsletter subscribe subscription
    related share sharing social breadcrumb breadcrumbs menu nav navbar navigation footer header masthead popup modal
    login signup toolbar pagination pager widget""".split())


#: Those of them that also tell of a part of the article that it does not belong there. The others
#: name its contents as often ("related work"), and count there only for blocks made of links.
INNER_WORDS = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored sidebar sidebars comment
    comments disqus cookie cookies consent newsletter subscribe""".split())


class Node:
    """An element, with the characters and tags below it, and those of them that are links.

    ``marked`` is set for the elements that hold an article or main element or a first heading,
    ``kept`` for those whose text is the page's main text.
    """

    __slots__ = ("aside", "chars", "children", "hint", "kept", "link_chars", "link_tags", "marked", "name", "parent", "strong", "tags")

    def __init__(self, name: str, parent: Node | None, aside: bool = False, hint: bool = False, marked: bool = False,
                 strong: bool = False):
        self.name, self.parent, self.aside, self.hint, self.marked = name, parent, aside, hint, marked
        self.strong = strong
        self.kept = False
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0


def parse(html: str) -> Node:
    """The page as a tree. Unclosed and stray tags are repaired as browsers do in the common cases."""
    root = node = Node("html", None)
    opened = Counter(["html"])
    at, text = 0, html

    def close(inner: Node, ends: set[str], stops: set[str] | frozenset = frozenset()) -> Node:
        """Close the innermost open element of ``ends``, unless one of ``stops`` is within."""
        if not any(opened[name] for name in ends):
            return inner
        top = inner
        while top and top.name not in ends and top.name not in stops:
            top = top.parent
        if not top or top.name not in ends or not top.parent:
            return inner
        while inner is not top.parent:
            opened[inner.name] -= 1
            inner = inner.parent
        return inner

    while match := TAG.search(text, at):
        if match.start() > at:
            node.children.append(text[at: match.start()])
        at = match.end()
        name = (match[2] or "").lower()
        if not name or name == "html":
            continue
        if match[1]:
            node = close(node, {name})
            continue
        if name in BLOCKS or name in CLOSES:
            ends, stops = CLOSES.get(name, ({"p"}, {"td", "th", "button", "object"}))
            for ends, stops in ((ends, stops), ({"p"}, {"td", "th", "button", "object"})):
                node = close(node, ends, stops)
        words = {w for m in NAMES.finditer(match[3]) if name != "p" or m[0][:2].lower() != "id"
                 for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower())}
        hint = name in ("form", "header") or (
            name not in ("body", "article", "main") and name not in HEADINGS and bool(words & ASIDE_WORDS))
        # Readers' comments are often articles of their own.
        new = Node(name, node, name in ASIDE, hint, name in ("main", "h1") or (name == "article" and "comment" not in words),
                   name in ("form", "header") or bool(words & INNER_WORDS))
        node.children.append(new)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(text, at)
            if name not in ASIDE:
                new.children.append(text[at: end.start() if end else None])
            at = end.end() if end else len(text)
        elif name not in VOID and not match[3].endswith("/"):
            node = new
            opened[name] += 1
    if at < len(text):
        node.children.append(text[at:])
    return root


def _elements(root: Node) -> list[Node]:
    """All elements that may belong to the article, parents first."""
    out = [root]
    for node in out:
        out.extend(c for c in node.children if isinstance(c, Node) and not c.aside)
    return out


def _count(nodes: list[Node]) -> None:
    """Fill in the counts of ``nodes``, which come parents first."""
    for node in reversed(nodes):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child) - child.count(" ")
            elif not child.aside:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags + (child.name == "a")
                node.marked |= child.marked
        if node.name == "a":
            node.link_chars = node.chars


def _inside(node: Node) -> Node | None:
    """The nearest article or main element around ``node``."""
    above = node.parent
    while above and above.name not in ("article", "main"):
        above = above.parent
    return above


def _follow_hints(root: Node) -> list[Node]:
    """Set aside the elements with a hint, and return the others with their counts.

    An element stays if it holds an article or main element, a first heading, or most of the
    unlinked text. The last does not count beside an article, as readers' comments can be longer
    than it; headers stay for a heading only within an article.
    """
    nodes = _elements(root)
    _count(nodes)
    named = any(n.name in ("article", "main") for n in nodes)
    hinted = [n for n in nodes if n.hint]
    for node in hinted:
        within = _inside(node) is not None
        most = 2 * (node.chars - node.link_chars) > root.chars - root.link_chars
        node.aside = not (node.marked and (within or node.name != "header") or most and (within or not named)
                          or within and not node.strong and 2 * node.link_chars <= node.chars)
    if any(n.aside for n in hinted):
        nodes = _elements(root)
        _count(nodes)
    return nodes


def _plain(node: Node) -> int:
    return node.chars - node.link_chars


def _is_split(node: Node, inner: Node) -> bool:
    """True if the article goes on in ``node`` outside its child ``inner``.

    That is so if another child, or the text directly in ``node``, has a third of the text of
    ``inner``, or if an element below the body has paragraphs or headings beside ``inner``.
    """
    own = sum(len(c) - c.count(" ") for c in node.children if isinstance(c, str) and not c.isspace())
    for c in node.children:
        if isinstance(c, Node) and c is not inner and not c.aside:
            if c.name not in WRAPPERS:
                own += _plain(c)
                if node.name not in ("html", "body") and _plain(c) and (c.name == "p" or c.name in HEADINGS):
                    return True
            elif 3 * _plain(c) >= _plain(inner) > 0:
                return True
    return 3 * own >= _plain(inner)


def _whole(root: Node, best: Node) -> Node:
    """The element with the whole article of which ``best`` is the densest part."""
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    for name in ("article", "main"):
        named = [n for n in path if n.name == name]
        if named:
            return named[-1]
    on_path, node = {id(n) for n in path}, root
    while True:
        below = [c for c in node.children if isinstance(c, Node) and not c.aside]
        inner = next((c for c in below if id(c) in on_path), None) or max(below, key=_plain, default=None)
        if inner is None or inner.name not in WRAPPERS or _is_split(node, inner):
            return node
        node = inner


def _one_article(whole: Node) -> Node:
    """Of several articles in ``whole`` the one with most text, if it has more than lies outside of all."""
    if whole.name == "article":
        return whole
    found, left = [], [whole]
    while left:
        node = left.pop()
        if node.name == "article":
            found.append(node)
        else:
            left.extend(c for c in node.children if isinstance(c, Node) and not c.aside)
    if len(found) < 2:
        return whole
    most = max(reversed(found), key=_plain)
    return most if _plain(most) > _plain(whole) - sum(map(_plain, found)) else whole


def _within(node: Node | None, whole: Node) -> bool:
    while node and node is not whole:
        node = node.parent
    return node is whole


def keep_main(root: Node) -> None:
    """Set ``kept`` for the elements with the main text, found by composite text density.

    An element's density is its characters per tag, adjusted by the share of links in it and in
    the body. The element whose children's densities have the highest sum holds most of the
    running text. It is kept with the whole article around it. Of the rest of the page, only
    articles, first headings with what stands beside them, and elements as dense as the least
    dense one on the path from there to the article's element are kept. Menus outside articles
    are set aside.
    """
    nodes = _follow_hints(root)
    body = next((n for n in nodes if n.name == "body"), root)
    share = body.link_chars / max(body.chars, 1)

    def density(node: Node) -> float:
        tags, plain = max(node.tags, 1), max(node.chars - node.link_chars, 1)
        free = node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
        base = log(node.chars / plain * node.link_chars + share * node.chars + e)
        return node.chars / tags * log(max(free, 1.0)) / max(log(base), 0.1)

    dense = {id(n): density(n) for n in nodes}
    best, most = body, -1.0
    for node in nodes:
        own = sum(dense[id(c)] for c in node.children if isinstance(c, Node) and not c.aside)
        if own > most and (node is body or node.name not in ("html", "body")):
            best, most = node, own
    whole = _one_article(_whole(root, best))
    if not _within(best, whole):
        best = whole
    least, node = dense[id(whole)], best
    while node and node is not whole:
        least, node = min(least, dense[id(node)]), node.parent
    around, node = set(), whole.parent
    while node:
        around.add(id(node))
        node = node.parent
    if whole.name in ("article", "main"):  # other articles are other texts, such as teasers and replies
        below = {id(whole)}
        for node in nodes:
            if id(node.parent) in below:
                below.add(id(node))
            elif node.name == "article" and id(node) not in below and id(node) not in around:
                node.aside = True
    inside: set[int] = set()
    for node in nodes:
        if node is whole or node.name in ("article", "main") or id(node.parent) in inside:
            inside.add(id(node))
        elif id(node) not in around and not node.marked and _menu(node):
            node.aside = True
        if id(node) not in around:
            beside = node.parent and node.parent.name == "main" and node.name not in WRAPPERS
            node.kept = node is whole or node.marked or beside or dense[id(node)] >= least
    if whole.name in ("html", "body"):  # the article has no element of its own: menus end where it begins
        for child in whole.children:
            if isinstance(child, Node):
                if child.marked or child.name == "p" or child.name in HEADINGS:
                    break
                child.aside |= _menu(child)


def _menu(node: Node) -> bool:
    """Several links with hardly any text between them."""
    return node.name in BLOCKS and node.link_tags > 2 and node.link_chars > 0.7 * node.chars


def main_text(html: str) -> str:
    """The text blocks of the article in page order, each on one line, with a blank line between."""
    root = parse(html)
    keep_main(root)
    blocks: list[list[str]] = [[]]
    stack: list[tuple[Node | str | None, bool]] = [(root, False)]
    while stack:
        item, kept = stack.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            if kept:
                blocks[-1].append(unescape(item))
        elif item.name == "br":
            blocks[-1].append(" ")
        elif not item.aside:
            kept = kept or item.kept
            if item.name in BLOCKS:
                blocks.append([])
                stack.append((None, kept))
            stack.extend((c, kept) for c in reversed(item.children))
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n\n".join(line for line in lines if line)


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page from its whole ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left
    out, by their element, or a word in their class, id or role unless they hold the article. Returns ``page_id``, ``url`` and
    ``text``. Null and empty pages, and pages without an article, have an empty text. Repeated
    rows are extracted alike.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [main_text(x) for x in batch["html"].to_pylist()]
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(found, pa.string())})

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).mapInArrow(
        each, "page_id long, url string, text string")
