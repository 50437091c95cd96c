"""Extract the main text of web pages using composite text density.

See Sun, Song and Liao, "DOM Based Content Extraction via Text Density". Prose has many characters
per tag and little link text, so the article is the node with the highest sum of child densities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.llm.columns import text_or_empty
from seealso.llm.html_noise import compute_subtree_stats, assign_noise_weights
from seealso.llm.html_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    NoiseLevel,
    Node,
    parse_body,
)

# Blocks with a higher fraction of link characters are treated as link lists rather than prose.
_MAX_LINK_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article extracted from each page's ``html`` with boilerplate removed.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. Density ties go to the first candidate.

    Null or empty HTML and pages without an article produce an empty string. Malformed HTML is
    repaired much as in a browser, and pages of any length or depth are parsed in full. Rows are
    processed independently without a shuffle, so duplicate rows get the same result and empty
    input returns an empty result. Other columns pass through; an existing ``text`` is overwritten.
    """

    @F.arrow_udf("string")
    def extract_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_from_html(page.as_py()) for page in html_batch], pa.string()
        )

    return pages.withColumn("text", extract_udf(text_or_empty("html")))


def extract_text_from_html(html: str) -> str:
    path, threshold = locate_article(parse_body(html))
    selected = sorted(
        _select_content_nodes(path, threshold), key=lambda node: node.number
    )
    return " ".join(
        block for node in selected for block in _iter_text_blocks(node, threshold)
    )


def locate_article(nodes: list[Node]) -> tuple[list[Node], float]:
    """Return the path from the densest subtree up to the body, and the minimum density on it.

    Noise labels are cleared for the nodes on this path, regardless of their tags or names.
    """
    assign_noise_weights(nodes)
    _compute_densities(nodes)
    compute_subtree_stats(nodes)
    path = _path_to_body(_find_densest_node(nodes))
    if noise_nodes := [node for node in path if node.doubt]:
        for node in noise_nodes:
            node.doubt = NoiseLevel.NONE
        compute_subtree_stats(nodes)
    return path, min(node.density for node in path)


def composite_density(node: Node, body_link_ratio: float) -> float:
    """Return characters per tag, scaled down for link-heavy nodes and up on link-heavy pages."""
    non_link_chars = node.chars - node.link_chars
    if not non_link_chars:
        return 0.0
    num_tags = max(node.tags, 1)
    link_penalty = (
        node.chars / non_link_chars * node.link_chars + body_link_ratio * node.chars
    )
    ratio = node.chars / max(node.link_chars, 1) * num_tags / max(node.link_tags, 1)
    return (
        node.chars
        / num_tags
        * math.log1p(ratio)
        / math.log(math.log(max(link_penalty, 1) + math.e))
    )


def _compute_densities(nodes: list[Node]) -> None:
    body_link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in nodes:
        node.density = composite_density(node, body_link_ratio)
        if node.parent:
            node.parent.density_sum += node.weight * node.density


def _find_densest_node(nodes: list[Node]) -> Node:
    """Return the article body candidate with the highest weighted density sum.

    Layout-only wrappers, single paragraphs and noise containers with fewer than two sentences are
    not candidates. If the headline is inside an ``article`` element, only that element is searched.
    """
    article_ancestors = [
        node for node in _path_to_body(nodes[0].headline) if node.tag == "article"
    ]
    candidates = set(article_ancestors[:1] or nodes[:1])
    for node in nodes:
        if node.parent in candidates:
            candidates.add(node)

    def score(node: Node) -> tuple[float, int]:
        return node.density_sum, -node.number

    content_nodes = (node for node in candidates if node.weight == 1)
    penalized_nodes = (
        node
        for node in candidates
        if node.weight < 1 < node.sentences and _is_prose_container(node)
    )
    best = max(content_nodes, key=lambda node: (_is_prose_container(node), score(node)))
    return max([best, *penalized_nodes], key=score)


def _path_to_body(node: Node | None) -> list[Node]:
    path = []
    while node:
        path.append(node)
        node = node.parent
    return path


def _select_content_nodes(path: list[Node], threshold: float) -> Iterator[Node]:
    """Yield the densest subtree and any siblings along its path to the body that continue it.

    Inside an ``article`` element, this includes everything except link lists. Inside the container
    that holds the headline, it includes paragraphs and prose that meets the density threshold.
    Elsewhere, a sibling must meet the threshold and have the same style as the node on the path.
    """
    yield path[0]
    article_levels = [level for level, node in enumerate(path) if node.tag == "article"]
    for node in path[: article_levels[0] if article_levels else -1]:
        headline = None if node.headline else node.parent.headline
        under_headline = not node.headline and path[-2].headline is not None
        for sibling in node.parent.children:
            if sibling is node or sibling.doubt:
                continue
            is_dense = sibling.density >= threshold
            if article_levels:
                is_content = is_dense or not _is_link_list(sibling)
            elif sibling.tag in HEADING_TAGS and not path[-1].headline:
                is_content = node is path[0] and sibling.number < node.number
            elif under_headline and sibling.tag in PARAGRAPH_TAGS:
                is_content = not _is_link_list(sibling)
            else:
                has_same_style = node.style and sibling.style == node.style
                is_content = is_dense and (
                    has_same_style or under_headline and _is_prose_container(sibling)
                )
            if is_content:
                yield sibling
            elif (
                headline
                and sibling.headline is headline
                and sibling.number < node.number
            ):
                yield headline


def _is_prose_container(node: Node) -> bool:
    """Check whether most of a container's text is in its direct child paragraphs.

    If a child container holds the headline, sibling containers and bare text count as boilerplate.
    """
    paragraphs = [child for child in node.children if child.is_paragraph]
    if any(child.headline and not child.is_paragraph for child in node.children):
        paragraphs = [child for child in paragraphs if child.tag in PARAGRAPH_TAGS]
    paragraph_chars = sum(child.kept_chars for child in paragraphs)
    return not node.is_paragraph and 2 * paragraph_chars > node.kept_chars


def _is_link_list(node: Node) -> bool:
    if node.tag in HEADING_TAGS or node.text and node.parent.tag in HEADING_TAGS:
        return False
    return node.kept_link_chars > _MAX_LINK_DENSITY * node.kept_chars


def _iter_text_blocks(root: Node, threshold: float) -> Iterator[str]:
    """Yield a subtree's text in document order, skipping noise and below-threshold link lists."""
    stack = [root]
    while stack:
        node = stack.pop()
        is_boilerplate = (
            node.density < threshold and _is_link_list(node) and not node.headline
        )
        if not node.doubt and (node is root or not is_boilerplate):
            stack.extend(reversed(node.children))
            if node.text:
                yield node.text
