"""Tests for main-text extraction. All pages built here are synthetic."""

import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seealso.llm.html_text import (
    extract_main_text,
    locate_article,
    extract_text_from_html,
)
from seealso.llm.html_tree import parse_body
from seealso.llm.tables import read_table
from tests.llm.support import random_sentence, with_extra_columns

A = random_sentence(1, 60)
B = random_sentence(2, 45)
C = random_sentence(3, 30)
JUNK = random_sentence(4, 25)
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>Section number {i}</a>" for i in range(12))
    + "</ul>"
)
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Short.</p><p>{B}</p><p>{C}</p>"
PARAGRAPHS_HTML = ARTICLE_HTML.removeprefix("<h1>Title</h1>")
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a> <td> <li> <nav> <h1> <![x <!-- <svg> < & x".split()
)

LAYOUTS = {
    "semantic": f"<header>{JUNK}</header><nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{JUNK}",
    "no names at all": f"<div>{LINK_LIST_HTML}</div><div>{JUNK}</div><div>{ARTICLE_HTML}</div><div><p>{JUNK}</div>",
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<td>{JUNK}<tr><td>{JUNK}</table>",
    "headline apart": f"<div>{LINK_LIST_HTML}</div><div><h1>Title</h1><div>{PARAGRAPHS_HTML}</div></div>{JUNK}",
    "article header": f"<article><header><h1>Title</h1>By me</header><div>{PARAGRAPHS_HTML}</article>",
    "line breaks": f"<div>{LINK_LIST_HTML}</div><div>Title<br>{A}<br><br>Short.<br>{B}<br>{C}</div>",
    "unclosed tags": f"{LINK_LIST_HTML}<div><h1>Title</h1><p><b>{A}<br><p>Short.<p><i>{B}<p>{C}</div>{JUNK}",
    "split by an advert": (
        f"<div class=x><h1>Title</h1><p>{A}<p>Short.</div><div class=y><a href=z>{JUNK}</a></div>"
        f"<div class=x><p>{B}<p>{C}</div>{LINK_LIST_HTML}"
    ),
    "plain sections": (
        f"<div>{JUNK}</div><div><h1>Title</h1><div><p>{A}<p>Short.</div><div><p>{B}<p>{C}</div>"
        f"<div>{f'<div><h4>Reader</h4><p>{JUNK}</div>' * 3}</div></div><div><p>{JUNK}<p>End.</div>"
    ),
    "clutter inside": (
        f"<article><h1>Title</h1><p>{A}</p><div class='ad-slot'>{JUNK}</div><p>Short.</p>{LINK_LIST_HTML}"
        f"<p hidden>{JUNK}</p><p>{B}<script>a='</p>'</script></p><form>{JUNK}</form><p>{C}"
    ),
    "longer comments": (
        f"<div class=post>{ARTICLE_HTML}</div><div id=userComments>"
        + f"<article><p>{A}<p>{B}</article>" * 9
    ),
    "wrapped in hints": f"<form><div class='sidebar-left'><div>{ARTICLE_HTML}</div>{LINK_LIST_HTML}</div></form>",
    "notice": f"<div role=dialog>{f'<p>{JUNK}' * 9}</div><div class='has-sidebar'>{ARTICLE_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>{JUNK}</title></head><body>{LAYOUTS[layout]}"
    assert extract_text_from_html(page) == f"Title {A} Short. {B} {C}"


SUBTITLED = ARTICLE_HTML.replace("h1", "h2")
WHOLE = f"Title {A} Short. {B} {C}"
FOOTER_HTML = f"<div><p>{JUNK}<p>End.</div>"
COMMENT_LAYOUTS = {
    "name first": f"<div><b>Ann</b><p>{A}<p>{B}</div>" * 4,
    "date last": f"<ol>{f'<li><p>{A}</p><time>3 May</time>' * 4}</ol>",
    "small heading": f"<h2>Discussion</h2>{f'<article><h4>Ann</h4><p>{A}</article>' * 4}",
    "named": f"<div class=reply><p>{A}</div>" * 4,
}
MISLEADING_PAGES = {
    "wrapper": (
        f"<div class=content-sidebar-wrap><div>{SUBTITLED}</div></div>{FOOTER_HTML}",
        WHOLE,
    ),
    "page-wide form": (
        f"<form>{LINK_LIST_HTML}<div>{SUBTITLED}</div></form>{FOOTER_HTML}",
        WHOLE,
    ),
    "form without a title": (
        f"{LINK_LIST_HTML}<form><div>{PARAGRAPHS_HTML}</div></form>",
        WHOLE[6:],
    ),
    "subtitle apart": (
        f"<form>{LINK_LIST_HTML}<div><h2>Title</h2><div>{PARAGRAPHS_HTML}</div></div>",
        WHOLE,
    ),
    "shared body": (
        f"<h1>Title</h1><div class='article-body js-share-text'>{PARAGRAPHS_HTML}",
        WHOLE,
    ),
    "one shared paragraph": (
        f"<article><h1>T</h1><div class=js-share-text><p>{A}",
        f"T {A}",
    ),
    "lead in the header": (
        f"<article><header><h1>T</h1><p>By me<p>{A}</header><p>{B}<p>{C}",
        f"T {A} {B} {C}",
    ),
    "long named thread": (
        f"<div><h1>T</h1><p>{C}</div><div id=disqus_thread>{f'<p>{A}' * 200}</div>",
        f"T {C}",
    ),
    "no article": (
        f"<nav>{LINK_LIST_HTML}</nav><div class=cookie-bar>{A}</div><footer><p>{JUNK}",
        "",
    ),
}
# Maps markup inside an article to the text it is expected to add to the output.
MISLEADING_PARTS = {
    f"<section id=related-work><h2>Related work</h2><p>{JUNK}</section>": f"Related work {JUNK}",
    f"<section id=social-life><p>{JUNK}</section>": JUNK,
    f"<h2 id=social-life>Social life</h2><p>{JUNK}</p>": f"Social life {JUNK}",
    f"<section id=discussion><h2>Discussion</h2><p>{C}<p>{C}</section>": f"Discussion {C} {C}",
    f"<div>{f'<div><h2>Step</h2><p>{C}</div>' * 2}</div>": f"Step {C} Step {C}",
    "<pre><code>x = 1 <span class=hljs-comment># one</span></code></pre>": "x = 1 # one",
    "<p>Its <span class=share>share</span> fell.</p><span class=ad>Buy</span>": "Its share fell.",
    "<h2><a href='#m'>Methods</a></h2><h3><a href=/m>Tools</a></h3>": "Methods Tools",
    "<p>See <a href=/r>the full report of the board</a>.</p>": "See the full report of the board.",
}


@pytest.mark.parametrize("case", MISLEADING_PAGES)
def test_extracts_article_despite_misleading_tags_and_attributes(case):
    page, expected = MISLEADING_PAGES[case]
    assert extract_text_from_html(page) == expected


@pytest.mark.parametrize("box", ["article", "div"])
@pytest.mark.parametrize("part", MISLEADING_PARTS, ids=lambda part: part[:30])
def test_keeps_article_content_that_resembles_boilerplate(box, part):
    page = (
        f"<nav>{LINK_LIST_HTML}</nav><{box}>{ARTICLE_HTML}{part}</{box}>{FOOTER_HTML}"
    )
    assert extract_text_from_html(page) == f"{WHOLE} {MISLEADING_PARTS[part]}"


@pytest.mark.parametrize("kind", COMMENT_LAYOUTS)
def test_detects_comments_by_structure_and_position(kind):
    post = f"<h1>T</h1><p>{C}</p>"
    comments = COMMENT_LAYOUTS[kind]
    assert extract_text_from_html(f"<div>{post}</div><div>{comments}</div>") == f"T {C}"
    assert (
        extract_text_from_html(
            f"<article>{post}<section id=discussion>{comments}</section>"
        )
        == f"T {C}"
    )


def plain_counts(node) -> list[int]:
    """Count a subtree's characters, link characters, tags and link tags, starting from its text nodes."""
    if node.text:
        return [len(node.text), node.link_chars, node.link_tags, node.link_tags]
    own_counts = [0, 0, sum(bool(child.tag) for child in node.children), 0]
    return [
        sum(column) for column in zip(own_counts, *map(plain_counts, node.children))
    ]


def reference_density(node, body) -> float:
    chars, link_chars, tags, link_tags = plain_counts(node)
    if chars == link_chars:
        return 0
    body_chars, body_link_chars, _, _ = plain_counts(body)
    link_penalty = (
        chars / (chars - link_chars) * link_chars + body_link_chars / body_chars * chars
    )
    ratio = chars / (link_chars or 1) * (tags or 1) / (link_tags or 1)
    return (
        chars
        / (tags or 1)
        * math.log(1 + ratio, math.log(max(link_penalty, 1) + math.e))
    )


def test_densities_path_and_threshold_match_recursive_reference(site):
    pages = pq.read_table(f"{site}/pages.parquet")["html"].to_pylist()
    for page in [
        *pages,
        LAYOUTS["no names at all"],
        LAYOUTS["table"],
        LAYOUTS["plain sections"],
    ]:
        stripped_page = re.sub("<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        path, threshold = locate_article(nodes := parse_body(stripped_page))
        densities = {node: reference_density(node, nodes[0]) for node in nodes}
        density_sums = {
            n: sum(child.weight * densities[child] for child in n.children)
            for n in nodes
        }
        assert [node.density for node in nodes] == pytest.approx([*densities.values()])
        assert [node.density_sum for node in nodes] == pytest.approx(
            [*density_sums.values()]
        )

        containers = [
            n
            for n in nodes
            if sum(child.tag in ("h1", "p") for child in n.children) > 1
        ]
        expected_path = [max(containers, key=density_sums.get)]
        while expected_path[-1].parent:
            expected_path.append(expected_path[-1].parent)
        assert [node.number for node in path] == [node.number for node in expected_path]
        assert threshold == pytest.approx(
            min(densities[node] for node in expected_path)
        )


def test_decodes_numeric_character_references_of_any_length():
    assert (
        extract_text_from_html(f"a&#{'9' * 5_000};b&#{'0' * 5_000}65;") == "a\ufffdbA"
    )


def test_handles_character_references_inline_markup_and_whitespace():
    page = "<div><p> a&amp;b&#33;\n\t<b>c</b>d <a href=x>e</a> &lt;p&gt;<!-- no --></p><p>f</div>"
    assert extract_text_from_html(page) == "a&b! cd e <p> f"


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_normalized_text(fragments):
    text = extract_text_from_html("".join(fragments))
    assert text == " ".join(text.split())


def extract_expected_article(page: str) -> str:
    markup = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())


def test_extracts_exact_article_from_every_sample_page(spark, site):
    for row in extract_main_text(read_table(spark, site, "pages")).collect():
        assert row.text == extract_expected_article(row.html)


def test_finds_article_by_density_without_semantic_hints(site):
    pages = pq.read_table(f"{site}/pages.parquet")["html"].to_pylist()
    stripped_pages = (
        re.sub("<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    )
    matches = [
        extract_text_from_html(stripped) == extract_expected_article(page)
        for page, stripped in zip(pages, stripped_pages)
    ]
    assert sum(matches) >= 0.98 * len(pages)


def test_handles_edge_case_rows_and_extra_columns(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINK_LIST_HTML}</nav>", ""),
        *[("plain", "plain")] * 2,
    ]
    tied_blocks = "".join(f"<div><p>{text}<p>End.</div>" for text in (A, A[::-1]))
    cases += [(tied_blocks, f"{A} End."), ("<div>" * 20_000 + "deep", "deep")]
    cases += [(f"<p>{A}" * 5_000, " ".join([A] * 5_000))]
    pages = spark.createDataFrame(
        [(None, page) for page, _ in cases], "page_id long, html string"
    )
    actual = extract_main_text(with_extra_columns(pages, "text", "url")).collect()
    assert [(row.text, row.url) for row in actual] == [
        (text, "extra") for _, text in cases
    ]
    assert extract_main_text(pages.limit(0)).collect() == []
