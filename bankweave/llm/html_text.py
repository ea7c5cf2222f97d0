"""Extracts the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

Each DOM node is assigned a density: its characters per tag, penalized by its proportion of link text and link tags. The
container with the highest sum of child densities is the main content node. The minimum density on the path from that
node to the body is the threshold that additional content nodes must meet along their entire path.

Density alone cannot distinguish a long notice or comment from an article, so elements that the markup identifies as
boilerplate have their character counts set to zero first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from bankweave.functions.columns import ColumnLike
from bankweave.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    TEXT_TAG,
    Node,
    parse_html,
)
from bankweave.llm.tasks import apply_text_udf

# Elements that render no body text, followed by the tags, ARIA roles and class/id keywords that indicate boilerplate.
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disclaimer foot footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply search share sidebar social sponsor sponsored
    subscribe widget""".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Another subtree is included in the article if its density sum is at least this fraction of the main content node's.
_COMPETING_NODE_RATIO = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``, parsing the full ``html``.

    Null, empty and boilerplate-only pages produce an empty text. Unclosed and unmatched tags are repaired at any depth.
    Ties for the main content node go to the first container. Null ids, null URLs and duplicate rows are passed through,
    other columns are ignored, and empty input produces empty output.
    """
    texts_df = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: ColumnLike, separator: str = " ") -> Column:
    """Return the article's text blocks in document order, with whitespace collapsed, joined by ``separator``."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [separator.join(Page(page).article_blocks()) for page in pages.to_pylist()],
            pa.string(),
        )

    return apply_text_udf(extract_batch, "string", html)


def composite_density(
    char_count: int,
    link_char_count: int,
    tag_count: int,
    link_tag_count: int,
    page_link_ratio: float,
) -> float:
    """Compute a node's composite text density. Zero counts are replaced with one to avoid division by zero."""
    if not char_count:
        return 0.0
    tag_count = tag_count or 1
    safe_link_char_count = link_char_count or 1
    link_penalty = (
        char_count / (char_count - link_char_count or 1) * safe_link_char_count
        + page_link_ratio * char_count
    )
    return (
        char_count
        / tag_count
        * log(1 + char_count / safe_link_char_count * tag_count / (link_tag_count or 1))
        / log(log(link_penalty + e))
    )


class Page:
    """A parsed page with per-node ``densities`` and ``density_sums``."""

    def __init__(self, html: str):
        self.nodes = nodes = parse_html(html)
        char_counts = [len(node.text.strip()) for node in nodes]
        self._shown = _non_boilerplate_mask(nodes, char_counts)
        char_counts = [count * keep for count, keep in zip(char_counts, self._shown)]

        link_char_counts, tag_counts, link_tag_counts = (
            [0] * len(nodes) for _ in range(3)
        )
        for idx in range(len(nodes) - 1, 0, -1):
            tag, parent = nodes[idx].tag, nodes[idx].parent
            if tag == "a":
                link_char_counts[idx] = char_counts[idx]
            char_counts[parent] += char_counts[idx]
            link_char_counts[parent] += link_char_counts[idx]
            tag_counts[parent] += tag_counts[idx] + (tag != TEXT_TAG)
            link_tag_counts[parent] += link_tag_counts[idx] + (tag == "a")

        link_ratio = link_char_counts[0] / (char_counts[0] or 1)
        self.densities = [
            composite_density(*counts, link_ratio)
            for counts in zip(
                char_counts, link_char_counts, tag_counts, link_tag_counts
            )
        ]
        self.density_sums = [0.0] * len(nodes)
        for idx in range(1, len(nodes)):
            self.density_sums[nodes[idx].parent] += self.densities[idx]

    def article_blocks(self) -> Iterator[str]:
        previous_end = 0
        for content_node in sorted(self._article_parts()):
            if content_node >= previous_end:
                previous_end = self.nodes[content_node].end
                yield from filter(
                    None,
                    (" ".join(block.split()) for block in self._blocks(content_node)),
                )

    def _article_parts(self) -> list[int]:
        main_node = self._densest(0)
        path = [main_node]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        outermost_article = min(
            (idx for idx in path if self.nodes[idx].tag == "article"),
            default=len(self.nodes),
        )

        threshold = min(self.densities[idx] for idx in path)
        content_nodes = [main_node]
        for child, parent in zip(path, path[1:]):
            for sibling in self._children(parent):
                if sibling != child and self._continues(
                    sibling,
                    child,
                    threshold,
                    within_article=parent >= outermost_article,
                ):
                    content_nodes.append(sibling)
                elif sibling != child and self.densities[sibling] >= threshold:
                    candidate = self._densest(sibling)
                    content_nodes += [candidate] * (
                        self.density_sums[candidate]
                        >= _COMPETING_NODE_RATIO * self.density_sums[main_node]
                    )
        return content_nodes

    def _densest(self, root: int) -> int:
        """Return the container with the highest density sum in the subtree, or ``root`` if there is none."""
        subtree = range(root, self.nodes[root].end)
        containers = [
            idx
            for idx in subtree
            if self.nodes[idx].tag in CONTAINER_TAGS and self.density_sums[idx]
        ]
        return max(containers, key=self.density_sums.__getitem__, default=root)

    def _continues(
        self, sibling: int, content: int, threshold: float, within_article: bool
    ) -> bool:
        """Return whether ``sibling`` belongs to the same article as ``content``.

        A preceding title always does. Any other sibling must meet the density threshold and be a heading, a paragraph,
        an element with the same tag and class, or inside the same article element.
        """
        sibling_node = self.nodes[sibling]
        content_node = self.nodes[content]
        if sibling_node.tag in HEADING_TAGS or (
            within_article and sibling_node.tag == "header"
        ):
            return sibling < content or self.densities[sibling] >= threshold
        css_class = sibling_node.attributes.get("class")
        is_similar = (
            sibling_node.tag == content_node.tag
            and css_class == content_node.attributes.get("class")
            and (css_class or sibling_node.tag in ("article", "section"))
        )
        return (
            bool(
                is_similar
                or within_article
                or (sibling_node.tag == "p" and sibling_node.parent)
            )
            and self.densities[sibling] >= threshold
        )

    def _children(self, parent: int) -> Iterator[int]:
        child = parent + 1
        while child < self.nodes[parent].end:
            yield child
            child = self.nodes[child].end

    def _blocks(self, root: int) -> Iterator[str]:
        block, block_ends = [], set()
        for idx in range(root, self.nodes[root].end):
            node = self.nodes[idx]
            if node.tag in BLOCK_TAGS:
                block_ends.add(node.end)
            if node.tag in BLOCK_TAGS or idx in block_ends:
                yield "".join(block)
                block = []
            if self._shown[idx]:
                block.append(" " if node.tag == "br" else node.text)
        yield "".join(block)


def _non_boilerplate_mask(nodes: list[Node], char_counts: list[int]) -> list[bool]:
    """Return a mask that is false for invisible and boilerplate subtrees.

    Boilerplate that contains the page's title and most of its text is kept, as it is a mislabeled or unclosed wrapper.
    """
    char_prefix_sums = [0, *accumulate(char_counts)]
    title_prefix_sums = [0, *accumulate(node.tag in ("h1", "main") for node in nodes)]
    paragraph_prefix_sums = [0, *accumulate(node.tag == "p" for node in nodes)]
    keep_mask = [True] * len(nodes)
    article_end = 0
    idx = 0
    while (idx := idx + 1) < len(nodes):
        node = nodes[idx]
        if node.tag == TEXT_TAG:
            continue
        is_excluded = _is_invisible(node)
        if not is_excluded and _is_boilerplate(node, within_article=idx < article_end):
            has_most_text = (
                2 * (char_prefix_sums[node.end] - char_prefix_sums[idx])
                > char_prefix_sums[-1]
            )
            has_article = (
                title_prefix_sums[node.end] > title_prefix_sums[idx]
                and paragraph_prefix_sums[node.end] > paragraph_prefix_sums[idx]
            )
            is_excluded = not (has_most_text and has_article)
        if is_excluded:
            keep_mask[idx : node.end] = [False] * (node.end - idx)
            idx = node.end - 1
        elif node.tag == "article":
            article_end = max(article_end, node.end)
    return keep_mask


def _is_invisible(node: Node) -> bool:
    style = node.attributes.get("style")
    return (
        node.tag in _INVISIBLE_TAGS
        or "hidden" in node.attributes
        or bool(style and _HIDDEN_STYLE.search(style))
    )


def _is_boilerplate(node: Node, within_article: bool) -> bool:
    markers = {node.tag} & _BOILERPLATE_TAGS
    if node.attributes and node.tag not in HEADING_TAGS:
        attribute_text = " ".join(
            node.attributes.get(name) or "" for name in ("class", "id", "role")
        )
        markers |= _BOILERPLATE_KEYWORDS.intersection(
            map(str.lower, _NAME_WORD.findall(attribute_text))
        )
    # A header inside an article contains its title, so it is not boilerplate.
    return bool(markers - {"header"} if within_article else markers)
