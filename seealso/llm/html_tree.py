"""Parse a page into a tree of block-level nodes using the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser

# HTML elements grouped by their role in text extraction.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre ul".split())
INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title"
    " video".split()
)
NOISE_TAGS = frozenset("aside button dialog footer form header label menu nav".split())
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role that indicate boilerplate.
NOISE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment"
    " comments complementary consent contentinfo cookie cookies dialog footer gdpr header masthead"
    " menu modal nav navbar navigation newsletter notice pagination popup promo related replies"
    " reply share sidebar social sponsor sponsored subscribe thread widget".split()
)
# Keywords that describe an element's layout rather than its content.
LAYOUT_KEYWORDS = frozenset(
    "area bar block bottom box container inner left list right section slot top wrap"
    " wrapper".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" and "tag-social" describe the article itself.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and int() rejects strings of thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SENTENCE_MARKS = tuple(".!?…。！？؟।")
_CLOSING_MARKS = "\"'”’»)]"


class NoiseLevel(IntEnum):
    """How strongly an element's tag, class, id or role suggests that it is boilerplate.

    A name's last word sets its level, so ``user-comments`` is strong and ``related-work`` is weak.
    """

    NONE = 0
    WEAK = 1
    STRONG = 2


@dataclass(eq=False)
class Node:
    """A block element, or a text run if ``tag`` is empty. Inline elements do not create nodes.

    ``doubt`` is the node's noise level. The ``kept_`` counts and ``headline`` cover the subtree,
    excluding noise descendants. ``is_paragraph`` marks paragraph-level content, as opposed to a
    container that could hold a whole article.
    """

    tag: str
    parent: Node | None
    number: int
    style: str = ""
    text: str = ""
    children: list[Node] = field(default_factory=list)
    doubt: NoiseLevel = NoiseLevel.NONE
    is_header: bool = False
    is_paragraph: bool = False
    headline: Node | None = None
    weight: float = 1.0
    kept_chars: int = 0
    kept_link_chars: int = 0
    sentences: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def parse_body(html: str) -> list[Node]:
    """Return the visible nodes in document order, body first, with counts aggregated bottom-up."""
    builder = _TreeBuilder()
    # HTMLParser fails on malformed marked sections, which browsers treat as comments.
    builder.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html.replace("<![", "<!")))
    builder.close()
    builder.end_run()
    for node in reversed(builder.nodes[1:]):
        wraps_paragraph = node.tag == "div" and [
            child.is_paragraph for child in node.children
        ] == [True]
        node.is_paragraph = (
            not node.tag or node.tag in PARAGRAPH_TAGS or wraps_paragraph
        )
        node.parent.sentences += node.sentences
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.link_tags += node.link_tags
    return builder.nodes


@dataclass
class _OpenElement:
    """An unclosed element. ``node`` receives its text, or is None if the element is invisible."""

    tag: str
    node: Node | None
    leads_away: bool = False
    doubt: NoiseLevel = NoiseLevel.NONE


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", None, 0)]
        self._open = [_OpenElement("", self.nodes[0])]
        self._open_count: Counter[str] = Counter()
        self._run: list[tuple[str, _OpenElement]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.end_run()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self.handle_endtag("a")
        elif tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS:
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while (current := self._open[-1].node) and current.tag in tags_to_close:
                self.handle_endtag(current.tag)

        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_heading_anchor = (
            parent.node
            and parent.node.tag in HEADING_TAGS
            and "#" in attributes.get("href", "#")
        )
        element = _OpenElement(
            tag, parent.node, parent.leads_away or tag == "a" and not is_heading_anchor
        )
        # Ignore attributes inside code, where class names come from a syntax highlighter.
        in_code = self._open_count["pre"] or self._open_count["code"]
        noise_level, matched_keywords = _classify_noise(
            tag, {} if in_code or tag == "main" else attributes
        )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        if tag in INVISIBLE_TAGS or is_hidden:
            element.node = None
        elif tag in INLINE_TAGS:
            element.doubt = max(noise_level, parent.doubt)
        elif parent.node:
            self.end_run()
            node = element.node = self._add(tag, parent.node)
            node.style = attributes.get("class") or "section" * (tag == "section")
            node.doubt, node.is_header = noise_level, matched_keywords == {"header"}
        self._open.append(element)
        self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_count = self._open_count[tag] - 1
        while self._open_count[tag] > target_count >= 0:
            element = self._open[-1]
            if element.node and element.node is not self._open[-2].node:
                self.end_run()
            self._open.pop()
            self._open_count[element.tag] -= 1

    def handle_data(self, data: str) -> None:
        if self._open[-1].node:
            self._run.append((data, self._open[-1]))

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a text node.

        Inline noise only counts if it covers the entire run, so no words are dropped mid-sentence.
        """
        run, self._run = self._run, []
        if text := " ".join("".join(data for data, _ in run).split()):
            link_texts = [data for data, element in run if element.leads_away]
            node = self._add("", run[-1][1].node)
            node.text, node.chars = text, len(text)
            node.link_chars = len(" ".join("".join(link_texts).split()))
            node.tags = node.link_tags = len(link_texts)
            node.doubt = min(element.doubt for data, element in run if data.strip())
            is_prose = node.link_chars < node.chars or node.parent.tag == "p"
            ends_sentence = text.rstrip(_CLOSING_MARKS).endswith(_SENTENCE_MARKS)
            node.sentences = int(
                is_prose and ends_sentence and node.parent.tag not in HEADING_TAGS
            )

    def _add(self, tag: str, parent: Node) -> Node:
        node = Node(tag, parent, len(self.nodes))
        parent.children.append(node)
        self.nodes.append(node)
        return node


def _classify_noise(
    tag: str, attributes: dict[str, str]
) -> tuple[NoiseLevel, set[str]]:
    """Return an element's noise level and the tag or keywords that triggered it."""
    matches = {tag} & NOISE_TAGS
    is_strong = bool(matches)
    names = " ".join(
        attributes[key] for key in ("class", "id", "role") if key in attributes
    )
    for name in _DESCRIPTIVE_CLASS.sub("", names).split():
        words = [
            w
            for w in map(str.lower, _NAME_WORD.findall(name))
            if w not in LAYOUT_KEYWORDS
        ]
        matches |= NOISE_KEYWORDS.intersection(words)
        is_strong |= not NOISE_KEYWORDS.isdisjoint(words[-1:])
    return (
        NoiseLevel.STRONG
        if is_strong
        else NoiseLevel.WEAK if matches else NoiseLevel.NONE
    ), matches
