"""Where parts of a page begin and end."""

from __future__ import annotations

import time

import pytest

from tarmac.llm.pages import MAIN, lines


def text(html):
    found, places = lines(html)
    return [t for t, p in zip(found, places) if p == MAIN]


@pytest.mark.parametrize("html, kept", [
    ("<article><p class='notice'>n</p><p>one</p></article>", ["one"]),
    ("<article><p class='notice'>n<p>one</article>", ["one"]),
    ("<article><p class='ad'>n<div>one</div></article>", ["one"]),
    ("<article><p class='ad'>n <b>b</b></p>one</article>", ["one"]),
    ("<article><ul><li class='ad'>n<li>one<li>two</ul>three</article>", ["one", "two", "three"]),
    ("<article><ul><li>one<ul><li class='ad'>n</ul>two<li>three</ul></article>", ["one", "two", "three"]),
    ("<article><table><tr><td class='ad'>n<td>one<tr><td>two</table></article>", ["one", "two"]),
    ("<article><dl><dt class='ad'>n<dd>one</dl></article>", ["one"]),
    ("<article>one</p></b><p>two</article>", ["one", "two"]),
])
def test_unclosed_parts_end_where_the_next_begins(html, kept):
    assert text(html) == kept


@pytest.mark.parametrize("part", ["<a ", "<script ", "<b>", "</b>", '<a "', "<p class=ad>", "<ul><li>"])
def test_broken_pages_take_linear_time(part):
    start = time.perf_counter()
    lines("<article>" + part * 60_000 + "</i>" * 60_000)
    assert time.perf_counter() - start < 5
