"""Detect boilerplate around an article from element names, page structure and position.

Neither text density nor element names alone can distinguish a long notice or a user comment from
an article. Noise labels are therefore cleared when the page structure contradicts them, comment
threads are also detected structurally, and any remaining label only lowers a container's weight
as an article candidate.
"""

from __future__ import annotations

from collections import Counter

from seealso.llm.html_tree import HEADING_TAGS, NoiseLevel, Node

NOISE_LEVEL_WEIGHTS = {
    NoiseLevel.NONE: 1.0,
    NoiseLevel.WEAK: 0.25,
    NoiseLevel.STRONG: 0.05,
}
# Extra penalty for noise after the article text has started, since comments can be of any length.
WEIGHT_AFTER_ARTICLE = 0.001

_ENTRY_TAGS = ("article", "div", "li")
_SIGNAL_TAGS = HEADING_TAGS | {"main", "form", "button"}
_MAX_SIGNATURE_CHARS = 80


def assign_noise_weights(nodes: list[Node]) -> None:
    """Set each node's noise level (``doubt``) and ``weight`` in one pass, in document order."""
    descendant_tags = {node: set() for node in nodes}
    for node in reversed(nodes[1:]):
        descendant_tags[node.parent] |= descendant_tags[node] | _SIGNAL_TAGS & {
            node.tag
        }

    article_nodes = set()
    header_nodes = set()
    comment_nodes = set()
    heading_level, article_started = 0, False
    for node in nodes[1:]:
        parent = node.parent
        if node.tag in ("article", "main") or parent in article_nodes:
            article_nodes.add(node)
        if node.is_header and _is_article_header(
            node, node in article_nodes, descendant_tags[node]
        ):
            node.doubt = NoiseLevel.NONE
            header_nodes.add(node)
        elif parent in header_nodes and node.tag not in HEADING_TAGS:
            header_nodes.add(node)

        if node in comment_nodes or node in header_nodes and _is_byline(node):
            node.doubt = NoiseLevel.STRONG
        elif node.doubt and _is_noise_false_positive(
            node, descendant_tags[node], nodes[0], article_started
        ):
            node.doubt = NoiseLevel.NONE
        if entries := _find_comment_entries(node, heading_level, article_started):
            comment_nodes.update(entries)
            if (
                article_started
                and sum(entry.sentences for entry in entries) == node.sentences
            ):
                node.doubt = NoiseLevel.STRONG

        node.weight = parent.weight * NOISE_LEVEL_WEIGHTS[node.doubt]
        if node.doubt and article_started:
            node.weight *= WEIGHT_AFTER_ARTICLE
        if node.text and node.weight == 1:
            article_started |= bool(
                heading_level and (node.sentences or parent.tag == "p")
            )
            heading_level = (
                int(parent.tag[1]) if parent.tag in HEADING_TAGS else heading_level
            )


def compute_subtree_stats(nodes: list[Node]) -> None:
    """Compute each subtree's character counts and headline, excluding noise.

    Links within a sentence are not counted as link text, since they do not form a link list.
    """
    for node in reversed(nodes):
        if node.text:
            node.kept_chars = node.chars
            node.kept_link_chars = 0 if node.sentences else node.link_chars
            node.headline = node if node.parent.tag == "h1" else None
        else:
            content_children = [child for child in node.children if not child.doubt]
            node.kept_chars = sum(child.kept_chars for child in content_children)
            node.kept_link_chars = sum(
                child.kept_link_chars for child in content_children
            )
            node.headline = next(
                (child.headline for child in content_children if child.headline), None
            )


def _is_article_header(
    header: Node, is_in_article: bool, descendant_tags: set[str]
) -> bool:
    """Check whether a header belongs to an article. Site headers typically contain links."""
    is_plain_title = (
        "h1" in descendant_tags
        and not header.link_chars
        and header.parent.tag != "body"
    )
    return is_in_article or is_plain_title


def _is_noise_false_positive(
    node: Node, descendant_tags: set[str], body: Node, article_started: bool
) -> bool:
    """Check whether a noise node wraps the whole page, or is weak noise resembling an article."""
    has_title = (
        "h1" in descendant_tags or "h2" in descendant_tags and not article_started
    )
    if "main" in descendant_tags or has_title and _contains_most_text(body, node):
        return True
    if node.doubt == NoiseLevel.STRONG:
        return False
    if node.tag in HEADING_TAGS:
        return True
    if not node.sentences or 2 * node.link_chars > node.chars:
        return False
    is_section = node.tag == "section" or descendant_tags & HEADING_TAGS
    follows_title = not article_started or any(
        c.tag == "h1" for c in node.parent.children[:3]
    )
    is_article_body = follows_title and _contains_most_text(node.parent, node)
    return bool(
        is_section and not descendant_tags & {"form", "button"} or is_article_body
    )


def _contains_most_text(ancestor: Node, node: Node) -> bool:
    return 2 * (node.chars - node.link_chars) > ancestor.chars - ancestor.link_chars


def _find_comment_entries(
    container: Node, heading_level: int, article_started: bool
) -> list[Node]:
    """Return the children that form a comment thread.

    Entries share a tag, each have a byline, and come after the last of the article text.
    """
    if container.sentences < 2:
        return []
    entries = []
    for child in container.children:
        if article_started and _has_byline(child, heading_level):
            entries.append(child)
        elif child.tag in HEADING_TAGS or child.is_header:
            heading_level = int(child.tag[1]) if child.tag in HEADING_TAGS else 1
        elif child.sentences and not child.doubt:
            entries, article_started = [], article_started or bool(heading_level)
    tag_counts = Counter(entry.tag for entry in entries)
    entries = [entry for entry in entries if tag_counts[entry.tag] > 1]
    return [] if not entries or _article_continues_after(container) else entries


def _article_continues_after(container: Node) -> bool:
    """Check whether the last non-noise sibling with sentences is a paragraph after ``container``."""
    for sibling in reversed(container.parent.children):
        if sibling is container or sibling.sentences and not sibling.doubt:
            return sibling is not container and sibling.tag == "p"
    return False


def _has_byline(entry: Node, heading_level: int) -> bool:
    """Check whether an entry has sentences and starts or ends with a byline (a name or date).

    An unlinked heading that continues the article's outline counts as a section title instead.
    """
    if entry.tag not in _ENTRY_TAGS or not entry.sentences:
        return False
    for index in (0, -1):
        leaf = entry
        while leaf.children:
            leaf = [child for child in leaf.children if child.chars][index]
        level = int(leaf.parent.tag[1]) if leaf.parent.tag in HEADING_TAGS else None
        is_title = level and level <= max(heading_level + 1, 3) and not leaf.link_chars
        is_content = (
            leaf.parent.tag in ("figcaption", "li", "pre", "td")
            and leaf.parent != entry
        )
        if _is_byline(leaf) and not is_title and not is_content:
            return True
    return False


def _is_byline(node: Node) -> bool:
    return 0 < len(node.text) <= _MAX_SIGNATURE_CHARS and not node.sentences
