"""Small HTML helpers that run inside Spark tasks.

Captured pages are parsed with the standard library's ``html.parser`` into
a light element tree that remembers where each element's inner markup lies
in the source, so that extracted content is the captured markup itself.
Elements are indexed by class, tag and id in document order while parsing,
so the selectors the page extractors need (descendant, class, id, tag) are
binary searches over contiguous position ranges. No DOM library is required
on the executors.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from functools import lru_cache
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Block elements whose start tag closes an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr main nav ol p pre section table ul".split()
)


# Tags as pages nearly always write them. The standard parser reads them the same
# way but, being made for any markup, takes longer; it gets all other tags.
PLAIN_START = re.compile(r'<(a|b|code|div|em|i|img|li|link|ol|p|pre|span|strong|ul)((?: [a-z-]+="[^"<>&]*")*)>')
PLAIN_ATTRIBUTE = re.compile(r' ([a-z-]+)="([^"]*)"')
PLAIN_END = re.compile("</([a-z]+)>")


@lru_cache(maxsize=1024)
def _class_names(text: str | None) -> frozenset:
    """The names in a ``class`` attribute; few different ones make up most of a page."""
    return frozenset(text.split()) if text else frozenset()


class Node:
    """One element: tag, attributes, children (nodes and text) and source span.

    ``idx`` is the element's position in document order and ``last`` the
    position of its last descendant, so the descendants of a node are
    exactly the elements with ``idx < position <= last``.
    """

    __slots__ = ("tag", "attrs", "children", "parent", "inner_start", "inner_end", "classes", "idx", "last", "doc")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None", inner_start: int, idx: int = 0, doc=None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.inner_start = inner_start
        self.inner_end = inner_start
        self.classes = _class_names(attrs.get("class"))
        self.idx = idx
        self.last = idx
        self.doc = doc

    def has_class(self, name: str) -> bool:
        return name in self.classes

    def get(self, name: str):
        return self.attrs.get(name)

    def iter(self):
        """Descendant elements in document order (not including self)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))

    def _candidates(self, tag, cls, id_) -> list:
        """Descendants in document order from the narrowest index that applies."""
        doc = self.doc
        if doc is None:
            return list(self.iter())
        if id_ is not None:
            pool = doc.by_id.get(id_)
        elif cls is not None:
            pool = doc.by_class.get(cls)
        elif tag is not None:
            pool = doc.by_tag.get(tag)
        else:
            return list(self.iter())
        if pool is None:
            return []
        return [doc.nodes[i] for i in pool[bisect_right(pool, self.idx) : bisect_right(pool, self.last)]]

    def find_all(self, tag: str | None = None, cls: str | None = None, id_: str | None = None) -> list:
        return [n for n in self._candidates(tag, cls, id_) if _matches(n, tag, cls, id_)]

    def find(self, tag: str | None = None, cls: str | None = None, id_: str | None = None):
        for n in self._candidates(tag, cls, id_):
            if _matches(n, tag, cls, id_):
                return n
        return None

    def text(self) -> str:
        parts: list[str] = []
        stack = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(parts)

    def inner_html(self, source: str) -> str:
        return source[self.inner_start : self.inner_end]

    def has_ancestor(self, node: "Node") -> bool:
        return node.idx < self.idx <= node.last


def _matches(node: Node, tag, cls, id_) -> bool:
    if tag is not None and node.tag != tag:
        return False
    if cls is not None and cls not in node.classes:
        return False
    if id_ is not None and node.attrs.get("id") != id_:
        return False
    return True


class _LenientParser(HTMLParser):
    """Treats every ``<![...`` section as a comment; the standard parser raises on unknown ones."""

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)


class _TreeBuilder(_LenientParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None, 0, 0, self)
        self.stack = [self.root]
        # All elements by position, and the positions of those with a class, tag or id.
        self.nodes = [self.root]
        self.by_class: dict = defaultdict(list)
        self.by_tag: dict = defaultdict(list)
        self.by_id: dict = defaultdict(list)

    def updatepos(self, i, j):
        """Keep ``offset`` as the place in the whole source; the standard parser counts lines and columns."""
        if i < j:
            self.offset += j - i
        return j

    def parse_starttag(self, i):
        plain = PLAIN_START.match(self.rawdata, i)
        if plain is None:
            return super().parse_starttag(i)
        tag, attrs = plain.groups()
        self._open(tag, PLAIN_ATTRIBUTE.findall(attrs) if attrs else [], plain.end() - i)
        return plain.end()

    def parse_endtag(self, i):
        plain = PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if plain is None:
            return super().parse_endtag(i)
        self.handle_endtag(plain[1])
        return plain.end()

    def _new(self, tag, attrs, length) -> Node:
        parent = self.stack[-1]
        idx = len(self.nodes)
        attrs = {k: ("" if v is None else v) for k, v in reversed(attrs)} if attrs else {}
        node = Node(tag, attrs, parent, self.offset + length, idx, self)
        parent.children.append(node)
        self.nodes.append(node)
        self.by_tag[tag].append(idx)
        for c in node.classes:
            self.by_class[c].append(idx)
        if "id" in attrs:
            self.by_id[attrs["id"]].append(idx)
        return node

    def _open(self, tag, attrs, length):
        if tag in CLOSES_P and self.stack[-1].tag == "p":
            self._close_top(self.offset)
        node = self._new(tag, attrs, length)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, len(self.get_starttag_text() or ""))

    def handle_startendtag(self, tag, attrs):
        self._new(tag, attrs, len(self.get_starttag_text() or ""))

    def _close_top(self, at: int):
        node = self.stack.pop()
        node.inner_end = at
        node.last = len(self.nodes) - 1

    def handle_endtag(self, tag):
        at = self.offset
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._close_top(at)
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)

    def finish(self, end: int) -> Node:
        self.close()
        while len(self.stack) > 1:
            self._close_top(end)
        self.root.last = len(self.nodes) - 1
        self.root.inner_end = end
        return self.root


def parse(source: str) -> Node:
    """Parse ``source`` into an element tree; broken markup never raises."""
    builder = _TreeBuilder()
    builder.feed(source)
    return builder.finish(len(source))


def user_link(node) -> tuple:
    """(user_id, user_name) of a user link: id is the third '/'-piece of href."""
    if node is None:
        return (None, None)
    return (to_int(path_piece(node.get("href"), 2)), node.text())


def path_piece(href, index: int):
    if href is None:
        return None
    pieces = href.split("/")
    return pieces[index] if len(pieces) > index else None


def to_int(value):
    """The integer written in ``value`` (surrounding whitespace allowed), else None."""
    if value is None:
        return None
    text = value.strip()
    if not text or not (text.isdigit() or (text[0] in "+-" and text[1:].isdigit())):
        return None
    if not text.isascii() or len(text.lstrip("+-0")) > 19:
        return None
    number = int(text)
    return number if -(1 << 63) <= number < (1 << 63) else None


def to_count(value):
    """Like ``to_int``, but None for numbers beyond 32 bits."""
    number = to_int(value)
    return number if number is not None and -(1 << 31) <= number < (1 << 31) else None


class _ImgCollector(_LenientParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.sources: list = []

    def handle_starttag(self, tag, attrs):
        if tag == "img":
            src = None
            for key, value in attrs:
                if key == "src":
                    src = "" if value is None else value
                    break
            self.sources.append(src)


def img_sources(content):
    """``src`` of every img element in document order; NULL element without src."""
    if content is None:
        return []
    collector = _ImgCollector()
    collector.feed(content)
    collector.close()
    return collector.sources


class _TextCollector(_LenientParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []

    def handle_data(self, data):
        self.parts.append(data)


def plain_text(content):
    """Text of ``content`` with tags and comments removed and references decoded once.

    Script text is kept and no spaces are added where tags were.
    """
    if content is None:
        return None
    collector = _TextCollector()
    collector.feed(content)
    collector.close()
    return "".join(collector.parts)
