"""Main-text extraction from made-up pages."""

import pytest

from rowsmith.llm.main_text import extract_main_text, main_text

LONG = "The river ran clear and cold under the old stone bridge all day"
CASES = {
    "marked article": (
        f"""<html><body class="cookie-open"><header><h1>My site</h1></header>
        <div class="cookie-banner"><p>{LONG} cookies.</p><p>{LONG} cookies.</p><p>{LONG} cookies.</p></div>
        <main><article class="post"><header><h1>Title</h1></header><p>Hi.</p><div class="ad-slot">Buy now</div>
        <p>It's  1 &lt; 2 &amp;amp; so&nbsp;on.<br>Next</p><ul><li>One</li><li><b>T</b>wo</li></ul><form>Vote</form>
        <footer>Filed under X</footer></article>
        <section id="comments"><article class="comment"><p>{LONG}!</p><p>{LONG}!</p></article></section></main>
        <aside>Other</aside></body></html>""",
        ["Title", "Hi.", "It's 1 < 2 &amp; so on. Next", "One", "Two"],
    ),
    "no article element": (
        f"""<div><ul><li><a href=/>Home</a><li><a href=/a>About</a><li><a href=/b>Shop</a></ul></div>
        <div class=content><h1>Title</h1><p>Short.<p>{LONG}.<p>{LONG}.<p>Bye.</div><div class=footer>Imprint</div>""",
        ["Title", "Short.", f"{LONG}.", f"{LONG}.", "Bye."],
    ),
    "flat page": (
        f"<body><div><a href=/>Home</a> <a href=/a>About</a></div><h1>T</h1><p>{LONG}.</p><p>Bye.</p></body>",
        ["T", f"{LONG}.", "Bye."],
    ),
    "script with markup, cut off": (
        f"<script>var t='</p><article>'</script><article><p>{LONG}</p><p>End <a hre", [LONG, "End"]
    ),
    "menu never closed": ("<nav><ul><li>Menu<article><p>Few words</p></article>", ["Few words"]),
    "page inside a form": (f"<form id=all><table><tr><td class=nav>Menu<td><h1>T</h1>{LONG}</table></form>", ["T", LONG]),
    "quote never closed": ("<p>a</p><p title='x>b</p>", ["a", "b"]),
    "no markup": ("just 1 < 2\n  words", ["just 1 < 2 words"]),
    "links alone": ("<p><a href=/>only</a></p>", []),
    "hidden block": (f"<article><p>Seen</p><div hidden>{LONG}</div><p style='display: none'>no</p></article>", ["Seen"]),
}


@pytest.mark.parametrize("case", CASES)
def test_keeps_the_article_alone(case):
    html, lines = CASES[case]
    assert main_text(html) == "\n".join(lines)


def test_every_row_keeps_its_other_columns(spark):
    long_page = "<article>" + f"<p>{LONG}.</p>" * 30_000 + "</article>"
    rows = [(1, "<p>one two", "x"), (1, "<p>one two", "x"), (2, None, None), (None, "", "y"), (3, long_page, "z")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    got = sorted(map(tuple, extract_main_text(pages).collect()), key=str)
    long_text = "\n".join([f"{LONG}."] * 30_000)
    assert got == sorted([(1, "one two"), (1, "one two"), (2, ""), (None, ""), (3, long_text)], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
