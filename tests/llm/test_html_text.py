"""Main texts of small pages written for the test."""

import time
import tracemalloc

from quarry.llm.html_text import best_path, extract_main_text, page_blocks, text_at

FURNITURE = ('<nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>', '<aside>More</aside>'
             '<section id="comments"><p>First! A very long comment by a reader that goes on and on and on.</p></section>'
             "<footer>&copy; all</footer><script>var a='<p>no</p>';</script>")
ARTICLE = "<h1>Title &amp; more</h1><p><b>One\n two.<br><p>Three &lt;b&gt; <a href='x'>link</a></p><ul><li>item a<li>item b</ul>"
TEXT = "Title & more\nOne two.\nThree <b> link\nitem a\nitem b"


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{FURNITURE[0]}{body}{FURNITURE[1]}"


def test_article_without_furniture():
    for body in (f"<article class='post with-sidebar'>{ARTICLE}</article>", f'<div class="entry id12">{ARTICLE}</div>',
                 f"<main><section>{ARTICLE}</section></main>"):
        blocks, containers = page_blocks(page(body))
        assert text_at(blocks, containers, best_path(blocks, containers)) == TEXT


def test_title_lead_and_side_sections_belong_to_the_article():
    long = "A long story with many words in it. " * 20
    parts = f"<h1>Title</h1><p>Lead.</p><div class='text'><p>{long}</p></div><div class='box'>Side section.</div>"
    whole = f"Title\nLead.\n{long.strip()}\nSide section."
    apart = f"<div class='head'><h1>Title</h1></div><div class='wrap'><div class='text'><p>{long}</p></div></div>"
    teasers = "<div class='teasers'><p>Read this other story on our site.</p></div>"
    for body, text in ((f"<article><div class='entry'>{parts}</div></article>{teasers}", whole),
                       (f"<main><div class='entry'>{parts}</div></main><p>Stray.</p>", whole),
                       (f"<div class='page'><div class='entry'>{parts}</div>{teasers}</div>", whole),
                       (f"<div class='entry'>{apart}</div>{teasers}", f"Title\n{long.strip()}"),
                       (f"<main><h1>Title</h1><div><article>{long}</article></div></main>", f"Title\n{long.strip()}")):
        blocks, containers = page_blocks(page(body))
        assert text_at(blocks, containers, best_path(blocks, containers)) == text
    blocks, containers = page_blocks(parts)
    assert text_at(blocks, containers, best_path(blocks, containers)) == whole


def test_forms_and_names_around_an_article_do_not_hide_it():
    controls = "<label>Your name</label><select><option>One</select><button>Send</button>"
    soup = f"<div class='entry'>{ARTICLE}</div>"
    comments = "<div id='comments'>" + "<article><p>A comment by a reader that goes on and on.</p></article>" * 9 + "</div>"
    for body in (f"<article class='post category-social'>{ARTICLE}</article>", f"<article class='tag-ad'>{ARTICLE}</article>",
                 f"<article class='social'>{ARTICLE}</article>{comments}", f"<main id='widget'>{ARTICLE}</main>",
                 f"<div class='social-widget'><div><article class='category-social'>{ARTICLE}</article></div></div>{comments}",
                 f"<form role='form' id='page'><nav>Menu</nav>{soup}{controls}</form>",
                 f"<form class='widget'><article>{ARTICLE}{controls}</article></form>",
                 f"<article>{ARTICLE}<form><p>Get our letter.</p>{controls}</form></article>"):
        blocks, containers = page_blocks(page(body))
        assert text_at(blocks, containers, best_path(blocks, containers)) == TEXT, body
    blocks, containers = page_blocks(f"<body><form>{soup}{controls}</form>")
    assert text_at(blocks, containers, best_path(blocks, containers)) == TEXT


def test_names_made_of_a_subject_and_formulas_stay():
    body = ("<article><h1>Title</h1><h2 id='related-work'>Related work</h2><p>One.</p><section id='share-prices'><h2 id='social-history'>Social "
            "history</h2><p id='comments'>Where <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></math> holds.</p></section>"
            "<div class='share-buttons'>Share</div><div class='related-posts'>More</div><p class='notice'>We moved.</p></article>")
    blocks, containers = page_blocks(page(body))
    assert text_at(blocks, containers, best_path(blocks, containers)) == (
        "Title\nRelated work\nOne.\nSocial history\nWhere x=2 holds.")


def test_time_grows_with_the_page():
    """Adverts before the article, with and without end tags."""
    for advert in ("<div class='ad'>Buy</div>", "<form><div class='ad'>Buy</div></form>", "<div class='ad'>"):
        start = time.process_time()
        page_blocks(page(advert * 50_000 + f"<article>{ARTICLE}</article>"))
        assert time.process_time() - start < 20


def test_memory_grows_with_the_page():
    """Containers without end tags lie ever deeper in each other."""
    text = page("<div class='entry a/b'>" * 10_000 + ARTICLE)
    tracemalloc.start()
    blocks, containers = page_blocks(text)
    assert text_at(blocks, containers, best_path(blocks, containers)) == TEXT
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50_000_000


def test_host_consensus_corrects_a_page(spark):
    teaser = "<div class='teasers'><p>" + "Read this other story on our site. " * 9 + "</p></div>"
    body = lambda text: f"<div class='story n7'><p>{text}</p></div>"
    long = "A long story with many words in it. " * 20
    rows = [(i, f"http://h.example/{i}", page(body(long + str(i)) + teaser), "x") for i in range(4)]
    rows += [(8, "http://H.example/8", page(body("Short story.") + teaser), "x"), (9, None, None, "x"), (10, "http://h.example/x", "", None),
             (None, "nonsense", "bare text < 3 &", "x"), (8, "http://H.example/8", page(body("Short story.") + teaser), "x"),
             (11, "http://h.example/11", page(f"<article>{ARTICLE}</article>"), "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, path string")
    got = extract_main_text(pages).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert texts[0] == (long + "0") and texts[8] == "Short story." and texts[11] == TEXT
    assert texts[9] == texts[10] == "" and texts[None] == "bare text < 3 &"


def test_broken_markup_and_long_pages():
    for text in ("<", "<p", "<a href=\"x>unclosed", "</p></div>", "<!-- open", "<script>never", "<div " * 2000, "<div>" * 2000 + "x"):
        page_blocks(text)


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
