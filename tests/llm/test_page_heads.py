"""Pages that leave out the end tag of their head."""

import time

import pytest

from contrail.llm import main_text
from contrail.llm.main_text import Page


@pytest.mark.parametrize("rest", ["<body><article><p>Text</article>", "<article><p>Text</article>", "<p>Text", "Text"])
def test_an_open_head_ends_where_the_body_begins(rest):
    page = Page(f"<html><head><meta charset=utf-8><title>T</title><script>x</script>{rest}")
    assert [t for _, t in page.texts] == ["Text"]


def test_a_page_header_is_no_content_where_nothing_marks_the_article(spark):
    rows = [(k, "u", "<header>Site</header><div><p>Text</div>") for k in range(5)]
    assert {r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()} == {"Text"}


def test_stray_end_tags_take_no_time():
    started = time.process_time()
    page = main_text.Page("<div>" * 20_000 + "</b></p>" * 20_000 + "text")
    assert page.texts[-1][1] == "text" and time.process_time() - started < 5
