"""Tests for article text extraction across HTML layouts. All pages are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, values
from tests.llm.corpora import generate_words, with_conflicting_columns
from tillhouse.llm.html_extraction import extract_main_text, extract_article_text


def generate_paragraph(n_words: int, seed: int) -> str:
    return " ".join(generate_words(random.Random(seed), n_words)) + "."


TITLE = "A headline"
BLOCKS = [
    generate_paragraph(n_words, seed)
    for seed, n_words in enumerate([60, 4, 45, 80, 30, 50])
]
PARTS = {
    "title": f"<h1>{TITLE}</h1>",
    "first": "".join(f"<p>{block}</p>" for block in BLOCKS[:4]),
    "rest": "".join(f"<p>{block}</p>" for block in BLOCKS[4:]),
    "lines": "<br><br>".join(BLOCKS),
    "boxes": "".join(f"<div class=x><p>{block}</p></div>" for block in BLOCKS),
    "divs": "".join(f"<div>{block}</div>" for block in BLOCKS),
    "links": "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_paragraph(3, n)}</a>' for n in range(8))
    + "</ul>",
    "note": generate_paragraph(25, 20),
    "talk": "".join(
        f"<div><a href=/u>name</a><p>{generate_paragraph(40, 30 + n)}</p></div>"
        for n in range(3)
    ),
    "flood": "".join(
        f"<article><p>{generate_paragraph(200, 40 + n)}</p></article>"
        for n in range(30)
    ),
}
LAYOUTS = {
    "tags": "<header>{note}</header><nav>{links}</nav><main><article>{title}{first}{rest}</article>"
    "<aside>{note}</aside></main><form>{note}<input></form><footer>{note}</footer>",
    "names": "<div id=topNav>{links}</div><div class=cookie-bar>{note}</div><div class=post>{title}"
    "{first}<div class='ad slot'>{note}</div>{rest}</div><div id=comments>{flood}</div>",
    "long talk": "<div>{links}</div><div>{title}<div class=q>{first}{rest}</div></div>"
    "<div class=r>{talk}{talk}{talk}{talk}{talk}{talk}{talk}{talk}{talk}{talk}</div>",
    "own header": "<header><h1>The site</h1></header><div><header>{title}</header>{first}{rest}"
    "</div><aside>{flood}</aside>",
    "many articles": "<main><article>{title}{first}{rest}</article><div>{flood}</div></main>",
    "no hints": "<div>{links}</div><div>{note}</div><div><div>{title}{first}{rest}</div>"
    "<div>{links}</div></div><div>{talk}</div><div>{note} <a href=/>home</a></div>",
    "table": "<table><tr><td>{links}<td>{title}{lines}<td>{links}<tr><td>{note}</table>",
    "split": "<div class=a>{links}</div><div class=b>{title}<div class=c>{first}</div>"
    "<div class=d>{links}</div><div class=c>{rest}</div></div><div class=e>{note}</div>",
    "sections": "<article><header>{title}<nav>{links}</nav></header><section>{first}</section>"
    "<div>{links}</div><section>{rest}</section><footer>{note}</footer></article><div>{note}</div>",
    "wrapped": "<form><div class='page sidebar-left'><div class=sidebar>{note}</div>"
    "<div>{title}{first}{rest}</div></div></form>",
    "boxed": "<div>{links}</div><div>{title}{boxes}</div><div>{note}</div>",
    "divs": "<div>{links}</div><div>{title}{divs}</div><div>{talk}</div>",
    "bare": "{links}{title}{first}<p hidden>{note}<p style='display: none'>{note}</p>{rest}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<!DOCTYPE html><html><head><title>No</title><script>x="</p>"</script></head><body>'
    assert extract_article_text(head + LAYOUTS[layout].format(**PARTS)).split("\n") == [
        TITLE,
        *BLOCKS,
    ]


def test_prefers_short_article_over_longer_boilerplate():
    page = (
        "<div>{note}</div><article><h1>Hi</h1><p>Yes.</article><div>{note}</div>{links}"
    )
    assert extract_article_text(page.format(**PARTS)) == "Hi\nYes."


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = """<ARTICLE><h2 id="comments"> On\n\tcomments </h2><!-- <p>no -->
        <p title="a > b">A <b>bo</b>ld <a href=x>link</a> &amp;amp; 1 < 2 &#x1F600;&nbsp;&lt;p&gt;
        <p><i>open<br>line<ul><li>one<li>two</ul><table><tr><td>1<td>2</table>
        <style>p{}</style><blockquote>said</blockquote>tail</div></ARTICLE>"""
    blocks = [
        "On comments",
        "A bold link &amp; 1 < 2 😀 <p>",
        "open",
        "line",
        "one",
        "two",
    ]
    assert extract_article_text(page).split("\n") == [*blocks, "1", "2", "said", "tail"]


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "</i>", "<a href='", "<!--", "<li><ul>", "9"]
)
def test_pathological_markup_does_not_hang_or_overflow_stack(unit):
    assert extract_article_text("<p>Kept. &#" + unit * 30_000).startswith("Kept.")


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*"<>/=\"' &;#x", "p", "a href", "nav", "script", "<h1>"]))
)
def test_blocks_are_trimmed_for_any_input(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_article_text("".join(fragments)).split("\n")
    )


def test_extracts_full_text_for_every_row_and_preserves_other_columns(spark):
    paragraphs = ["paragraph " * 50 + "end"] * 6000
    rows = [(None, None), (1, ""), (2, "<nav>x</nav>"), (3, "plain"), (3, "plain")]
    schema = "page_id bigint, html string, text int"
    pages_df = with_conflicting_columns(
        make_df(spark, schema, [*rows, (4, "<p>" + "<p>".join(paragraphs))])
    )
    extracted_df = extract_main_text(pages_df)
    assert set(extracted_df.columns) == set(pages_df.columns) - {"html"}
    texts = [text for _, text in values(extracted_df, "page_id", "text")]
    assert texts == ["", "", "", "plain", "plain", "\n".join(paragraphs)]
    assert extract_main_text(make_df(spark, schema, [])).isEmpty()
