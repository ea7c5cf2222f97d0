"""Parses HTML into a flat list of DOM nodes using the standard library's lenient HTML tokenizer."""

from __future__ import annotations

import re
from html.parser import HTMLParser

TEXT_TAG = "#text"

# Element categories, as defined by the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main nav section td".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        "address blockquote caption dd dl dt figcaption figure hr li menu ol p pre".split()
    )
)
BLOCK_TAGS |= set("summary table tbody tfoot th thead tr ul".split())

# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, set()),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_ROOT_TAGS = ("html", "head", "body")
_UNFINISHED_TAG = re.compile("<[A-Za-z/!?]")
# Python rejects integer strings with thousands of digits. Truncating is safe: no ten-digit number is a valid code point.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{11})0*([0-9]{1,10})[0-9]*")


class Node:
    """An element or text node. Its descendants follow it in the node list, up to index ``end`` (exclusive)."""

    __slots__ = ("attributes", "end", "parent", "tag", "text")

    def __init__(
        self,
        tag: str,
        parent: int,
        end: int,
        attributes: dict[str, str | None],
        text: str = "",
    ):
        self.tag = tag
        self.parent = parent
        self.end = end
        self.attributes = attributes
        self.text = text


def parse_html(html: str) -> list[Node]:
    """Return the nodes in document order under one root, decoding character references and closing unclosed tags."""
    if truncated_tag := _UNFINISHED_TAG.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    builder.close()
    builder.close_to(0)
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", 0, 1, {})]
        self._open = [0]
        self._depths: dict[str, list[int]] = {"body": [0]}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _ROOT_TAGS:
            return
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self.close_to(close_depth)
        position = len(self.nodes)
        self.nodes.append(Node(tag, self._open[-1], position + 1, dict(attrs)))
        if tag not in VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(position)

    def handle_endtag(self, tag: str) -> None:
        if depth := self._depth(tag):
            self.close_to(depth)

    def handle_data(self, data: str) -> None:
        self.nodes.append(Node(TEXT_TAG, self._open[-1], len(self.nodes) + 1, {}, data))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse a marked section as a bogus comment: HTML has none, and the base class fails on malformed ones."""
        return self.parse_bogus_comment(start)

    def parse_comment(self, start: int, report: int = 1) -> int:
        """Parse a comment, consuming the rest of the input if it is unclosed."""
        end = super().parse_comment(start, report)
        return len(self.rawdata) if end < 0 else end

    def close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            node = self.nodes[self._open.pop()]
            node.end = len(self.nodes)
            self._depths[node.tag].pop()

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or zero if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0
