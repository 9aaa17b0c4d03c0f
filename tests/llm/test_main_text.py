"""Main text of small built pages."""

from farelens.llm.html_text import main_text

LONG = "This sentence stands for an article's paragraph and is long enough to count as text."


def test_article_without_what_is_around_it():
    page = f"""<html><head><title>T</title><script>var a="</p>";</script></head><body><header><h1>Site</h1></header>
    <nav><ul><li><a href=x>Home</a></li></ul></nav><div class="cookie-notice">We use cookies on this site, as all do.</div>
    <article><h1>Title &amp; more</h1><p>{LONG}<br>Next   line<p>Short.</p><form>Your name</form><div class="ad">Buy</div>
    <section id="comments"><p>{LONG} says a reader</p></section></article><aside>{LONG}</aside><footer>&copy; x</footer></body></html>"""
    assert main_text(page) == f"Title & more\n{LONG} Next line\nShort."


def test_page_without_an_article_element():
    page = ("<body><div id=top><a href=1>One</a> <a href=2>Two</a></div><div><div class=post><h2>Head</h2>"
            + f"<p>{LONG}</p>" * 4 + "<p>End.</p></div></div><div id=low><a href=3>Three</a><a href=4>Four</a></div></body>")
    assert main_text(page) == "\n".join(["Head", *[LONG] * 4, "End."])


def test_title_and_ending_beside_the_text_block():
    menu = "<div><a href=1>One</a> <a href=2>Two</a></div>"
    page = f"<body>{menu}<div id=post><h1><a href=x>Title</a></h1><div class=entry>{f'<p>{LONG}</p>' * 6}</div><div class=more>The end.</div></div>{menu}</body>"
    assert main_text(page) == "\n".join(["Title", *[LONG] * 6, "The end."])
    items = f"<p>Before.</p><ul>{f'<li>{LONG}</li>' * 6}</ul><p>After.</p>"
    assert main_text(f"<body>{menu}<div>{items}</div></body>") == "\n".join(["Before.", *[LONG] * 6, "After."])


def test_ids_made_from_titles():
    names = ["hidden-markov-models", "related-work", "discussion", "search-algorithms"]
    sections = "".join(f'<section id="{n}"><p>{LONG} {n}</p></section><h2 id="{n}">{n}</h2>' for n in names)
    around = f'<div id="comments-list"><p>{LONG}</p></div><div id="related-to-this"><a href=1>One</a><a href=2>Two</a></div><div id=sidebar>{LONG}</div>'
    want = "\n".join(line for n in names for line in (f"{LONG} {n}", n))
    assert main_text(f"<article>{sections}{around}</article>") == want


def test_classes_that_say_what_an_element_is_not():
    for name in ("content no-sidebar", "post category-social", "entry has-related-posts"):
        assert main_text(f"<body><div class='site-footer'>Imprint</div><div class='{name}'><p>{LONG}</p><p>{LONG}</p></div></body>") == f"{LONG}\n{LONG}"
        assert main_text(f"<article class='{name}'><div class='{name}'><p>{LONG}</p></div><div class='sidebar-box'>{LONG}</div></article>") == LONG


def test_text_density_chooses_among_articles(monkeypatch):
    """Short teasers are articles too; without the clusters their text would count like that of the long one."""
    teasers = "<article><h3><a href=1>More</a></h3><p>A few words <b>of</b> <i>a</i> <b>teaser</b>.</p></article>" * 12
    page = f"<body><div><article><h1>Head</h1>{f'<p>{LONG}</p>' * 8}</article></div><div>{teasers}</div></body>"
    want = "\n".join(["Head", *[LONG] * 8])
    assert main_text(page) == want
    monkeypatch.setattr("farelens.llm.html_text.high_cluster", lambda values: values >= 0)
    assert main_text(page) != want


def test_pages_without_text():
    for page in (None, "", "<", "<script>x", "<nav>menu</nav>", "<p></p>", "<!-- x -->"):
        assert main_text(page) == "" or page == "<"
    assert main_text("plain words") == "plain words"
    assert main_text("<article><p>cut off in the mid") == "cut off in the mid"


def test_deep_and_long_pages():
    assert main_text("<div>" * 20_000 + "x") == "x"
    assert len(main_text("<p>" + "word " * 200_000)) == 999_999
