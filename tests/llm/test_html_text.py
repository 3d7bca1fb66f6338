import time

import pytest

from arrears.llm import html_text
from arrears.llm.labelled_pages import LABELLED_PAGES


@pytest.mark.parametrize("held_out", range(len(LABELLED_PAGES)))
def test_labelled_pages_are_found_by_weights_from_the_others(held_out):
    weights = html_text.fit_weights(p for i, p in enumerate(LABELLED_PAGES) if i != held_out)
    page = LABELLED_PAGES[held_out]
    main = page.partition("{{")[2].partition("}}")[0]
    got = html_text.main_text(page.replace("{{", "").replace("}}", ""), weights).split()
    want = html_text.main_text(f"<article>{main}</article>").split()
    assert len(set(got) & set(want)) >= 0.9 * len(set(want) | set(got))


# Made-up pages with the parts that are to be left out.
CASES = [
    ("", ""),
    ("<p>a<br>b &lt;c&gt; &nbsp; d<p>e", "a b <c> d e"),
    ("x < y and 3<4 <b>bo</b>ld", "x < y and 3<4 bold"),
    ("<nav><a href=/>menu</a></nav>", ""),
    ("<article><h1>A</h1><p>B.</p><aside>no no no no</aside><p>C</p><form>no</form><div class='comments'>no no</div></article><article class='comment'>no no no</article>", "A B. C"),
    ("<article><h1>A</h1><div class=related>" + "<li><a>no no</a></li>" * 50 + "</div><p>End <a href=x>here</a></p></article>", "A End here"),
    ("<nav><ul><li>left open<article><p>real text</article><footer>no", "real text"),
    ('<div class="cookie-notice">no no no no no no</div><div id="content"><div>One</div><div>Two</div></div>', "One Two"),
    ("<script>var a = '<p>no</p>';</script><style>no</style><article>yes<!-- <p>no --> <p title=\"a>b\">too</article>", "yes too"),
    ('<div class="has-sidebar"><main><h1>A</h1><p>B c d.</p></main><div class="sidebar">no no</div></div>', "A B c d."),
    ('<div class="content-sidebar-wrap"><div class="entry-content"><h1>A</h1><p>B c d e f.</p></div><div class="sidebar"><a>no no</a></div></div>', "A B c d e f."),
    ('<div id="layout-with-menu"><h1>A</h1><p>B c d e f.</p><div class="menu"><a>no</a></div></div>', "A B c d e f."),
    ('<article class="post category-notices"><h1>A</h1><p>B c d.</p><div class="notices">no</div></article>', "A B c d."),
    ('<form id="main-form"><div id="content"><h1>A</h1><p>B c d.</p><form class="search">no</form></div></form>', "A B c d."),
    ('<div class="fixed-header"><p>A b c d.</p><p>E f g h.</p></div>', "A b c d. E f g h."),
    ("<article><h1>A</h1><p>B c d.</p><div class=comments><p>" + "no " * 50 + "</p></div></article>", "A B c d."),
    ("<article>A <svg class=icon /> b <svg><path d='M0'/><text>no</text></svg>c <svg/>d</article>", "A b c d"),
    ("<article><h1>A</h1><ul><li class=related><a>no no</a><li>Real point<li>Another <b>one</ul><p>End.</article>", "A Real point Another one End."),
    ("<article><h1>A</h1><table><tr><td class=ad>no<td>b c<tr><td>d e</table><dl><dt class=share>no<dd>f g</dl></article>", "A b c d e f g"),
    ("<article><h1>A</h1><ul><li>B<ul><li class=related>no no<li>c</ul>d<li>e</ul></article>", "A B c d e"),
    ('<nav><ul><li>left open<main><h1>A</h1><p>B c d.</p></main>', "A B c d."),
]


@pytest.mark.parametrize("page,text", CASES)
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_pages(spark):
    rows = [(1, "u", None, "x"), (2, None, CASES[4][0], "x"), (2, None, CASES[4][0], "x"), (None, "", "<p>" + "long text " * 50_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = [tuple(r) for r in html_text.extract_main_text(pages).collect()]
    assert found[:3] == [(1, "u", "", 0), (2, None, "A B. C", 6), (2, None, "A B. C", 6)]
    assert found[3][1] == "" and found[3][3] == 499_999
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("part", ["<tr class=menu><td>a b", "<div class=menu>a b", "<li>a <b>b", "<div><p>a b", "<div class=x><li>a b", "</td><span>a b"])
def test_time_grows_with_the_page(part):
    """Eight times the page takes about eight times the time, however deep it nests."""
    times = []
    for copies in (4_000, 32_000):
        began = time.process_time()
        html_text.main_text("<table>" + part * copies)
        times.append(time.process_time() - began)
    assert times[1] < 20 * max(times[0], 0.02)
