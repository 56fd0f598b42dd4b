"""Test that the same synthetic article is extracted from a wide range of page layouts."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starclean.llm.extraction import extract_text, extract_main_text
from tests.llm.support import sort_rows, documents

TITLE = "The river bridge"
PARAGRAPHS = [
    "The bridge, which opened in spring, carries trams, bicycles and people on foot.",
    "Yes.",
    "Its builders, a small firm from the coast, finished early, and under budget as well.",
    "Tolls & fees are not planned, the council says, for the first ten years.",
]
ARTICLE = "\n\n".join([TITLE, *PARAGRAPHS])


def wrap_in_tags(tag, texts):
    return "".join(
        f"<{tag}>{text.replace('&', '&amp;')}</{tag.split()[0]}>" for text in texts
    )


HEADING = f"<h1>{TITLE}</h1>"
PROSE = wrap_in_tags("p", PARAGRAPHS)
LINKS = (
    "<ul>"
    + "<li><a href='/'>Another story, with commas, that links away</a>" * 8
    + "</ul>"
)
COMMENT = "<p>Well, I, for one, think, truly, that this, too, is wrong, all wrong.</p>"
COMMENT_THREAD = COMMENT * 20
COMMENT_WITH_AUTHOR = f"<div class='k7'><span>Jo</span> <time>May</time>{COMMENT}<a href='#'>Reply</a></div>"
TEASER = f"<article><h2><a href='/'>Another story</a></h2>{COMMENT}</article>"
LINK_PREFIXED_PARAGRAPHS = "".join(
    f"<div><p><a href='/'>{text[:1]}</a>{text[1:]}</p></div>" for text in PARAGRAPHS
)
HALVES = wrap_in_tags("p", PARAGRAPHS[:2]), wrap_in_tags("p", PARAGRAPHS[2:])

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{HEADING}{PROSE}
        </article><p>Printed today</p></main><aside>{COMMENT_THREAD}</aside><footer>{COMMENT_THREAD}</footer>""",
    "nameless boxes": f"<div>{LINKS}</div><div><div>{HEADING}{PROSE}</div></div><div>© Us</div>",
    "longer comments": f"""<div class="post">{HEADING}{PROSE}</div>
        <section id="readerComments"><article>{COMMENT_THREAD}</article></section>""",
    "furniture inside": f"""<article><header>{HEADING}</header>{HALVES[0]}<div class="ad-slot">Buy
        </div><script>a = "<p>no</p>"</script><style>p {{}}</style><!-- <p>no</p> -->{LINKS}
        <form><p>Your address</p></form><p hidden>no</p><p style="display: none">no</p>{HALVES[1]}
        <div class="share"><a href="#">Share</a></div></article>""",
    "sections": f"{LINKS}<div>{HEADING}<section>{HALVES[0]}</section><section>{HALVES[1]}",
    "title apart": f"<div class='cookie-notice'>{COMMENT_THREAD}</div><div>{HEADING}<div>{PROSE}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{HEADING}{PROSE}<tr><td>Contact us</table>",
    "boxes for paragraphs": f"<div>{LINKS}</div><div>{HEADING}{wrap_in_tags('div', PARAGRAPHS)}</div>",
    "line breaks": f"{LINKS}<div>{HEADING}{'<br> <br/>'.join(PARAGRAPHS)}</div><div>© Us</div>",
    "unclosed": f"<head><title>No</title><article>{HEADING}<p><b>{'<br><p><i>'.join(PARAGRAPHS)}",
    "inside a form": f"<form><div class='has-sidebar'>{LINKS}<div>{HEADING}{PROSE}</div></form>",
    "misnamed wrapper": f"<div class='sidebar-layout'><main>{HEADING}{PROSE}</main></div>",
    "nameless comments": f"<div class='k1'>{HEADING}{PROSE}</div><div class='k2'>{COMMENT_WITH_AUTHOR * 500}",
    "comments beside": f"<div><div>{HEADING}{PROSE}</div>{COMMENT_WITH_AUTHOR * 9}</div>",
    "announced comments": f"<div>{HEADING}{PROSE}<h3>Comments (2)</h3><div>{COMMENT_WITH_AUTHOR * 2}</div>",
    "nested articles": f"<article>{HEADING}{PROSE}{COMMENT_WITH_AUTHOR.replace('div', 'article') * 4}",
    "teasers": f"<main><article>{HEADING}{PROSE}</article><div>{TEASER * 6}</div></main>",
    "split by an advert": f"""<div class="k1">{HEADING}{HALVES[0]}</div><div class="ad">Buy</div>
        <div class="k1">{HALVES[1]}</div><div class="k1"><p>© Us</p></div>""",
    "wrapped parts": f"""<div class="row"><div>{HEADING}{HALVES[0]}</div></div>
        <div class="row"><div>{HALVES[1]}</div></div>""",
    "named title box": f"""<div class="top-header"><h1>Site</h1></div><div><div class="post-header">
        {HEADING}</div><div class="post-body">{PROSE}</div></div>""",
    "header in main": f"{LINKS}<main><header>{HEADING}</header>{PROSE}</main>",
    "glued names": f"""<div id="cookiebar">{COMMENT_THREAD}</div><div class="commentary">{HEADING}{PROSE}
        <ins class="adslot">Buy</ins><ol class="commentlist"><li>{COMMENT_THREAD}</ol></div>""",
    "listed comments": f"<div><div>{HEADING}{PROSE}</div><ul>{f'<li><b>Jo</b>{COMMENT}' * 12}",
    "plain bylines": f"<div>{HEADING}{PROSE}</div><div>{f'<div><p>Jo wrote:{COMMENT}</div>' * 12}",
    "one comment": f"<article>{HEADING}{PROSE}<div><h3>1 comment</h3><div>{COMMENT}</div></div>",
    "paragraphs led by links": f"""<div>{HEADING}{LINK_PREFIXED_PARAGRAPHS}<div><a href="/">Top</a></div></div>
        <div>© Us, and them</div>""",
    "a box like the article's": f"""<div class="box">{HEADING}{PROSE}</div>
        <div class="box"><h3>About us</h3>{HALVES[0]}</div>""",
    "anchored title": f"<div><h2 id='related-work'>{TITLE}</h2>{PROSE}</div>",
    "very deep": "<div>" * 20_000 + HEADING + PROSE + "</span>" * 20_000,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert extract_main_text(LAYOUTS[layout]) == ARTICLE


def test_keeps_ordered_list_and_article_section_titled_comments():
    steps = "".join(f"<li><b>Step</b> {text}" for text in PARAGRAPHS[:3])
    html = f"{LINKS}<div>{HEADING}{PROSE}<ol>{steps}</ol><h2>Comments</h2>{HALVES[0]}</div>"
    extra_blocks = [
        *(f"Step {text}" for text in PARAGRAPHS[:3]),
        "Comments",
        *PARAGRAPHS[:2],
    ]
    assert extract_main_text(html) == "\n\n".join([ARTICLE, *extra_blocks])


def test_decodes_entities_once_and_collapses_whitespace():
    html = "<p> a\n\tb<b>c</b> &amp;lt; &#233;&#x41;&copy;<br>d <a href=x>link</a> 1 < 2</p>"
    assert extract_main_text(html) == "a bc &lt; éA© d link 1 < 2"


def test_decodes_very_long_numeric_entities():
    html = f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};</p>"
    assert (
        extract_main_text(html)
        == "\N{REPLACEMENT CHARACTER} A \N{REPLACEMENT CHARACTER}"
    )


def test_selects_first_container_on_tie():
    assert (
        extract_main_text(
            "<article><p>first</p></article><article><p>other</p></article>"
        )
        == "first"
    )


@given(
    st.lists(
        st.sampled_from('< > </ <! <![ <!-- <? & &# p a div li article x " = /'.split())
    )
)
def test_normalizes_whitespace_for_malformed_html(fragments):
    text = extract_main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_extracts_text_for_every_row(spark):
    long_case = (f"<article>{PROSE * 3000}</article>", "\n\n".join(PARAGRAPHS * 3000))
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("bare text", "bare text"),
        long_case,
    ]
    cases += [(LAYOUTS["semantic"], ARTICLE)] * 2
    df = documents(spark, [(None, html) for html, _ in cases]).selectExpr(
        "*", "text AS html"
    )
    assert sort_rows(extract_text(df).select("html", "text").collect()) == sort_rows(
        cases
    )
    assert extract_text(df.filter("false")).collect() == []
