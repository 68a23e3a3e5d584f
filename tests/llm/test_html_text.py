import pytest

from tidemark.llm.html_text import Page, extract_text

# Invented articles and page furniture.
TITLE = "The <i>river</i> &amp; its bridge"
BODY = ["The old bridge stood for three hundred years before the flood.", "Then it fell,<br>one  stone\n after another.", "Few saw it."]
TEXT = "The river & its bridge\nThe old bridge stood for three hundred years before the flood.\nThen it fell, one stone after another.\nFew saw it."
MENU = "<nav><ul><li><a href=/>Home</a><li><a href=/b>Bridges</a></ul></nav>"
PARAGRAPHS = "".join(f"<p>{p}</p>" for p in BODY)
LAYOUTS = {
    "article": f"<body>{MENU}<div class=ad>Buy a bridge today, cheap and sturdy!</div><article><h1>{TITLE}</h1>{PARAGRAPHS}</article><footer>&copy; me</footer></body>",
    "unclosed": f"<BODY>{MENU}<ARTICLE><H1>{TITLE}</H1>{PARAGRAPHS.replace('</p>', '').replace('<p>', '<p><b>')}",
    "div soup": f"<div id=top class='site-header'><h1>The Daily River</h1></div><div class=wrap><div class='text t17'><h1>{TITLE}</h1>{PARAGRAPHS}</div></div><div id=footer>Imprint</div>",
    "sections": f"<main class=no-sidebar><h1>{TITLE}</h1><section><p>{BODY[0]}</section><section><p>{BODY[1]}<p>{BODY[2]}</section></main>",
    "own header": f"<header>The Daily River</header><article><header><h1>{TITLE}</h1><div>By a reader</div></header>{PARAGRAPHS}<footer>Tags</footer></article>",
    "inside": f"<article><h1>{TITLE}</h1><aside>See also</aside>{PARAGRAPHS}<form>Name <input></form><section id=comments><article class=comment><p>First! What a long and lovely story about a bridge and a river, and so well told.</article></section></article>",
    "scripts": f"<script>var t='</p><article>no'</script><article><h1>{TITLE}</h1><style>p{{}}</style><!-- <p>gone</p> -->{PARAGRAPHS}<div style='display: none'>x</div></article>",
    "table": f"<table><tr><td class=nav><a href=/>Home</a><td><h1>{TITLE}</h1>{PARAGRAPHS}</table>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    page = Page(LAYOUTS[layout])
    assert page.text([]) == TEXT


def test_one_row_per_page(spark):
    odd = [None, "", "   ", "no markup &lt;at all", "<", "<div" * 50, "<div>" * 3000 + "deep", "<nav>only a menu</nav>", "<p>" + "long " * 300_000]
    rows = [(i, None if i % 2 else "HTTP://www.a.example/x", h, 1, "p") for i, h in enumerate([*odd, *odd])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int, paths string")
    got = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert len(got) == len(rows)
    for k, text in enumerate(["", "", "", "no markup <at all", "<"]):
        assert got[k] == got[k + len(odd)] == text
    assert got[6] == "deep" and got[7] == "" and got[8] == ("long " * 300_000).strip()
    assert extract_text(pages.limit(0)).count() == 0


def test_pages_follow_their_host(spark):
    """A short article with a long unmarked advert: alone it misleads, its host knows better."""
    layout = "<div class=x1>{}</div><div class=story>{}</div>"
    long, short = "<p>" + "An article of many words. " * 20, "<p>A short one."
    rows = [(i, "https://a.example/", layout.format("Buy!", long)) for i in range(9)]
    rows += [(9, "https://a.example/9", layout.format("Buy now, while it lasts, buy!", short + " It says it twice."))]
    rows += [(10, "https://b.example/", layout.format("Buy now, while it lasts, buy!", short + " It says it twice."))]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[9] == "A short one. It says it twice."
    assert "Buy" not in "".join(got[i] for i in range(10))
