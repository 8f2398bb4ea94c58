"""Main text of pages with careless markup. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from quarry.llm import pages


def text_of(page: str) -> list[str]:
    lines = list(pages.page_lines(page))
    return [t for m, t in lines if m or not any(m for m, _ in lines)]


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ('<article><p class="notice">Note<p>Body one<p>Body two</article>', ["Body one", "Body two"]),
        ('<article><ul><li class="ad">Buy<li>One<ul><li>Two</ul><li>Three</ul>End</article>', ["One", "Two", "Three", "End"]),
        ('<article><table><tr><td class="ad">Buy<td>One<tr><td>Two</table>End</article>', ["One", "Two", "End"]),
        ('<article><dl><dd class="ad">Buy<dt>One<dd>Two</dl></article>', ["One", "Two"]),
        ('<article><div><p class="ad">Buy <b>now</div>Body</article>', ["Body"]),
        # The advert ends with its parent, and an article without text decides nothing.
        ('<article><div class="ad">Buy</article><p>Outside', ["Outside"]),
        ('<main><div class="ad">Buy<div>more</div> now</div>Body</main>', ["Body"]),
        ('<article><h2 id="search">Search trees</h2>See <a class="related">these</a>.</article>', ["Search trees", "See these."]),
        ('<article><p data-id="share">One<p title="class=ad">Two</article>', ["One", "Two"]),
        ("<article><p title=don't>One<p>It's two</article>", ["One", "It's two"]),
        ('<article><p title="a > b">One</p></div></p>Two</article>', ["One", "Two"]),
        ("<div><article>One</div>Two</article>", ["One", "Two"]),
        ("<p>1 < 2 </ x>and<!x> 3</p>", ["1 < 2 and 3"]),
        ("<nav>Menu<p>Site</nav><form>Ask</form>Body<script>a</scripts></script >!", ["Body!"]),
    ],
)
def test_careless_markup_loses_no_main_text(page, lines):
    assert text_of(page) == lines


@pytest.mark.parametrize(
    "part", ["<a ", '<a b="', "<a b='\"", "<!", "</ ", "<div>", "<p><li>", "<b>x", "</script", '<i class="ad">', "<!--", "<ul><li>", "&amp"]
)
def test_time_grows_with_the_length_of_a_page(part):
    page = "<script></script>" + part * (300_000 // len(part))
    began = time.process_time()
    list(pages.page_lines(page))
    assert time.process_time() - began < 3


def test_many_equal_lines_are_aligned_fast():
    began = time.process_time()
    assert pages.common_lines([7] * 100_000, [7] * 100_000) == list(range(100_000))
    assert time.process_time() - began < 1


def test_shared_lines_in_main_and_repeated_rows(spark):
    page = "<main><p>All our offers</p><article><p>A quote</p><p>Story {0}</p></article></main>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in (1, 2, 2, 3)] + [(None, "http://h.example/4", page.format(4))] * 2
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = sorted((r["page_id"] or 4, r["text"]) for r in found.collect())
    assert texts == [(i, f"A quote\n\nStory {i}") for i in (1, 2, 2, 3, 4, 4)]
