"""Tests for main text extraction on synthetic HTML pages."""

import html
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from merchfeed.llm import queries
from merchfeed.llm.main_text import extract_main_text
from tests.llm.support import create_documents, generate_text, with_conflicting_columns
from tests.support import to_multiset

ONE, TWO, NOISE = (generate_text(40, seed).replace(" ka", ", ka") for seed in (1, 2, 3))
LINKS = "".join(f"<li><a href='/{i}'>{generate_text(8, i)}</a>" for i in range(9))
PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "no markup": ("just  some\ntext", "just some text"),
    "only clutter": (f"<nav>{NOISE}</nav><footer>{NOISE}</footer>", ""),
    "references": (
        "<p>a &amp;amp; b&nbsp;&lt;&#x41;&#66;&copy; 1 < 2</p>",
        "a &amp; b <AB© 1 < 2",
    ),
    "inline tags": (
        "<p>un<b>broken</b> <a href=x>link</a>.<p>next",
        "unbroken link.\nnext",
    ),
    "scripts": (
        f"<script>x = '</p><p>{NOISE}'</script><!-- <p>no --><p>yes<style>p{{}}",
        "yes",
    ),
    "semantic": (
        f"<title>Site</title><header><h1>Site</h1></header><article><header><h1>Title</h1></header>"
        f"<p>{ONE}<aside>{NOISE}</aside><form><p>Sign up</form><p>Short.</article><p>{NOISE[:60]}",
        f"Title\n{ONE}\nShort.",
    ),
    "named boxes": (
        f"<div class='page has-sidebar'><div id=cookieNotice>{NOISE}</div><div class=post><p>{ONE}"
        f"<div class='ad-slot'>{NOISE}</div><p hidden>{NOISE}<p>{TWO}</div><div id=comments>"
        + f"<article><p>{NOISE}</article>" * 9,
        f"{ONE}\n{TWO}",
    ),
    "unnamed boxes": (
        f"<div><ul>{LINKS}</ul></div><div><div><p>{ONE}<p>{ONE}</div><h2>More</h2><div><p>{TWO}"
        "</div><div>Share</div></div><div>Imprint</div>",
        f"{ONE}\n{ONE}\nMore\n{TWO}",
    ),
    "layout table": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br>{TWO}</table>",
        f"{ONE}\n{TWO}",
    ),
    "lists": (
        f"<main><p>{ONE}<ul><li>a<ul><li>b<li>c</ul><li>d</ul></main>",
        f"{ONE}\na\nb\nc\nd",
    ),
    "wrapped main": (
        f"<div class=sidebar-layout><main><div><p>{ONE}<p>{TWO}</div><div>The end.</div></main>",
        f"{ONE}\n{TWO}\nThe end.",
    ),
    "wrapping form": (
        f"<form><div><h1>Title</h1><p>{ONE}</div></form>",
        f"Title\n{ONE}",
    ),
    "broken markup": (
        "</div><![odd]><p><b>a</i></p></p><p>b &#" + "9" * 5000 + ";",
        "a\nb �",
    ),
    "very deep": ("<div>" * 20_000 + ONE, ONE),
    "very long": ("<article>" + f"<p>{ONE}" * 10_000, "\n".join([ONE] * 10_000)),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = with_conflicting_columns(
        create_documents(spark, [page for page, _ in PAGES.values()])
    )
    return dict(zip(PAGES, pages_df.select(extract_main_text(F.col("text"))).collect()))


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_text(extracted, name):
    assert extracted[name][0] == PAGES[name][1]


def test_extracts_exact_article_text_from_realistic_pages(spark, medium_dir):
    def build_expected_row(page: dict) -> tuple:
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article_html)
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{medium_dir}/pages.parquet").to_pylist()
    assert to_multiset(queries.page_texts(spark, medium_dir)) == to_multiset(
        map(build_expected_row, pages)
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_returns_one_row_per_input_row(spark, corpus_of, copies):
    result_df = queries.page_texts(
        spark, corpus_of(pages=[(None, None, "<p>😀")] * copies)
    )
    assert to_multiset(result_df) == to_multiset([(None, None, "😀", 1)] * copies)
