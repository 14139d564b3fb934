"""Tests that extraction returns the full article and no boilerplate from synthetic pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridledger.llm.extraction import MainTextExtractor, extract_pages, page_main_texts
from tests.llm.corpus import run_reference_sql, generate_text, with_conflicting_columns
from tests.support import records, sort_rows, collect_sorted_tuples

extract = MainTextExtractor().extract

BLOCKS = ["A title", generate_text(1, 60), "Yes.", generate_text(2, 90), "The end."]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
BOILERPLATE = f"<p>{generate_text(3, 150)}</p>"

LAYOUTS = {
    "semantic": f"<header>{BOILERPLATE}</header><nav>{LINKS}</nav><article>{BODY}</article>"
    f"<aside>{BOILERPLATE}</aside><form>{BOILERPLATE}<input></form><footer>{BOILERPLATE}",
    "named": f'<body class="has-sidebar"><div id="cookieNotice">{BOILERPLATE}</div><div class="post">'
    f'{BODY}</div><div class="side-bar sidebar">{BOILERPLATE}</div><div id="comments">{BOILERPLATE}</div>',
    "unmarked": f"<div><b><i>Site</i></b></div>{LINKS}<div>{BODY}</div>{LINKS}"
    "<div><span><a href=/>Home</a></span> <span>2024</span></div>",
    "unmarked replies": f"{LINKS}<div>{BODY}</div>"
    + f"<div><div><a href=/u>user</a></div><p>{generate_text(4, 15)}</p></div>" * 5,
    "furniture inside": f"<article><header><h1>{BLOCKS[0]}</h1><p>By someone</p></header>"
    f'<p>{BLOCKS[1]}<div class="ad">{BOILERPLATE}</div><p>{BLOCKS[2]}<p class="promo">Buy<p>{BLOCKS[3]}'
    f"<p hidden>Unseen<p>{BLOCKS[4]}{LINKS}<article>{BOILERPLATE}</article></article>"
    f"<div>{BOILERPLATE}</div>",
    "meaningless classes": f'<h1>Site</h1><div class="k1">{generate_text(6, 25)}</div>{LINKS}'
    f'<div class="k3">{BODY}<div class="k4">{generate_text(7, 12)}</div></div>'
    f'<div class="k5">{BOILERPLATE * 3}</div>',
    "sections": f"<main><h1>{BLOCKS[0]}</h1><section><p>{BLOCKS[1]}<div><p>{BLOCKS[2]}</div>"
    f"<p>{BLOCKS[3]}</section><section><p>{BLOCKS[4]}</section><div>{BOILERPLATE}</div></main>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td><p>{generate_text(8, 9)}<tr><td>Site, 2024</table>",
    "one form": f"<form>{LINKS}<article>{BODY}</article>{BOILERPLATE}</form>",
    "line breaks": f"{LINKS}<div>{'<br><br>'.join(BLOCKS)}</div>{LINKS}",
    "scripts": f'<title>Title</title><style>p{{}}</style><script>a = "</p>{BOILERPLATE}"</script>'
    f"<main><!-- {BOILERPLATE} -->{BODY}<noscript>{BOILERPLATE}</noscript></main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract(LAYOUTS[layout]) == "\n".join(BLOCKS)


def test_decodes_entities_and_normalizes_whitespace():
    page = "<p> Fish &amp;amp;\n\tchips&nbsp;&#x41;&#66; <b>bo</b>ld<br>next <a href=/>link</a> "
    assert extract(page) == "Fish &amp; chips AB bold next link"


@pytest.mark.parametrize(
    "ending", ["<a href='cut", "<!-- cut", "<script>cut", "<![odd]>", "</i>"]
)
def test_recovers_text_from_malformed_html(ending):
    assert extract(f"<article><p><b>One<p>Two {ending}") == "One\nTwo"


def test_handles_deep_nesting_and_oversized_entities():
    assert (
        extract("<div><b>" * 20_000 + f"{BLOCKS[1]} &#{'9' * 5000};")
        == f"{BLOCKS[1]} �"
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- <? p li td br a ' = & &# ; x 1".split() + [" "]
        )
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    assert all(line == line.strip() for line in extract("".join(fragments)).split("\n"))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(5, 300_000) + " 🙂"
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<p>Twice")] * 2,
        (3, "u", f"<p>{long_text}"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    texts = ["", "", "Twice", "Twice", long_text]
    expected = [
        (*row[:2], text, len(text)) for row, text in zip(rows, texts, strict=True)
    ]
    assert collect_sorted_tuples(
        extract_pages(pages_df.selectExpr("*", "1 AS text"))
    ) == sort_rows(expected)
    assert records(extract_pages(pages_df.limit(0))) == []


def test_query_returns_article_for_each_page(spark, data_root):
    data_dir, expected = str(data_root / "sf0.1"), []
    for page in run_reference_sql(data_dir, "pages", "FROM pages").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected.append((page["page_id"], "\n".join(filter(None, blocks))))
    assert collect_sorted_tuples(
        page_main_texts(spark, data_dir), "page_id", "text"
    ) == sorted(expected)
