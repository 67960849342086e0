"""Test main-text extraction on synthetic pages with known article text."""

import html
import re
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from navforge.llm import queries
from navforge.llm.main_text import extract_main_text, with_main_text
from tests.llm.prose import generate_paragraph

RANDOM = Random(1)
FIRST, SECOND, THIRD, NOTICE, COMMENT = (generate_paragraph(RANDOM) for _ in range(5))
BLOCKS = [FIRST, "Short line.", SECOND, THIRD]
ARTICLE = "\n".join(["A headline", *BLOCKS])
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)
KEYWORD_TEXT = " ".join(f"keyword{i}" for i in range(30))


def make_article_html(tag: str = "p") -> str:
    return "<h1>A headline</h1>" + "".join(f"<{tag}>{text}</{tag}>" for text in BLOCKS)


LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav><ul>{MENU}</ul></nav></header><p>{NOTICE}</p><main><article>{make_article_html()}
        </article><section><h2>Opinions</h2><article><p>{COMMENT * 9}</article></section></main>
        <aside>{NOTICE}</aside><form><label>Mail</label><input></form><footer>{NOTICE}""",
    "class names": f"""<div class="page has-sidebar"><div id="cookieBar">{NOTICE}</div><ul>{MENU}</ul><div>{make_article_html()}
        <div class="ad-slot">{NOTICE}</div></div><div class="user_comments"><p>{COMMENT * 9}</p></div></div>""",
    "meaningless names": f"""<div class="a"><ul>{MENU}</ul></div><div class="b">{NOTICE}</div><div>{make_article_html("div")}</div>
        <div><div><div>Guest</div><p>{COMMENT}</p></div><div><div>Guest</div><p>{COMMENT}</p></div></div>""",
    "look-alike containers": f"""<div class="a"><p>{NOTICE}</div><div class="b">{make_article_html()}</div>
        <div class="c"><p>{COMMENT}<p>{COMMENT}</div>""",
    "comments under a heading": f"<article>{make_article_html()}<h3>Comments (2)</h3><p>{COMMENT}<p>{COMMENT}</article>",
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{make_article_html()}<td>{KEYWORD_TEXT}<tr><td>&copy; Site</table>",
    "flat paragraphs": f"<ul>{MENU}</ul><div>Buy now</div>{make_article_html()}<div>{NOTICE}</div>",
    "no structure": f'<div><a href="/">Home</a></div><div>Sign in</div>{make_article_html("div")}<div>Print</div><div>{KEYWORD_TEXT}</div>',
    "one form": f"<form><ul>{MENU}</ul><div>{make_article_html()}</div><div>&copy; Site</div></form>",
    "article header": f"""<article><header><h1>A headline</h1><p>By a writer</header>{make_article_html().split("</h1>")[1]}
        <h2>Read more</h2><ul>{MENU}</ul><p hidden>{NOTICE}<div style="display: none">{NOTICE}</div></article>""",
    "two containers": f"""<ul>{MENU}</ul><div><h1>A headline</h1><p>{FIRST}<p>Short line.<p>{SECOND}</div>
        <div class="ad">Buy now</div><div><p>{THIRD}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>x = "</p><p>no";</script></head><body>'
    assert extract_main_text(head + LAYOUTS[layout]) == ARTICLE


def test_decodes_entities_and_normalizes_whitespace():
    page = "<article><p> a&amp;b &lt;i&gt;\n\t&#233;&#x1F642;&nbsp;un<b>bro</b>ken<!-- <p>no -->"
    page += "<br>on<br> <br>next<p>1 < 2"
    assert extract_main_text(page) == "a&b <i> é🙂 unbroken on\nnext\n1 < 2"


def test_keeps_article_without_headline_inside_wrapper_with_boilerplate_class():
    assert (
        extract_main_text(
            f'<div class="sidebar-left"><aside>{NOTICE}</aside><article><p>{FIRST}</article></div>'
        )
        == FIRST
    )


def test_keeps_entire_article_without_stop_words():
    assert (
        extract_main_text(
            f"<ul>{MENU}</ul><article><p>{KEYWORD_TEXT}<p>x | y</article>"
        )
        == f"{KEYWORD_TEXT}\nx | y"
    )


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <h1> </h1> <article> <header> <main> <span> </span>".split()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS,
                "<a href>",
                "</a>",
                "<br>",
                "<",
                "<![x",
                "<!--",
                "&#",
                "word",
                FIRST,
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line == " ".join(line.split()) != ""
        for line in extract_main_text("".join(fragments)).splitlines()
    )


def test_handles_edge_case_rows(spark):
    large_html = "<div>" * 20_000 + "<article>" + f"<p>{FIRST}" * 5_000
    rows = [
        (1, None),
        (2, ""),
        (None, LAYOUTS["table"]),
        (None, LAYOUTS["table"]),
        (3, large_html),
        (4, f"<ul>{MENU}"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "7 AS text"
    )
    result_df = with_main_text(pages_df)
    assert result_df.columns == pages_df.columns
    assert [row.text for row in result_df.collect()] == [
        "",
        "",
        ARTICLE,
        ARTICLE,
        "\n".join([FIRST] * 5_000),
        "",
    ]
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
            for part in article_html.split("<p>")
        )
        expected[page["page_id"]] = "\n".join(filter(None, lines))
    rows = queries.page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
