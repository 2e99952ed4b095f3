import time

import pytest

from sparkfolio.llm.pages import classify, extract_main_text, grow_tree, labelled_blocks, page_text

# Pages made up for these tests, with the text that a reader would call the article.
PAGES = {
    "<html><head><title>T</title></head><body><nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>All news</a></li></ul></nav>"
    "<div class='ad'>Buy one now and save a lot.</div><article><h1>Rain &amp; wind</h1><p>It rained&nbsp;all\n day.<p>Later it <b>stop</b>ped."
    "<br>Then sun.</article><footer>&copy; Site</footer></body></html>": "Rain & wind\nIt rained all day.\nLater it stopped. Then sun.",
    "<header>My site</header><main><h2>Title</h2><div>" + "word " * 40 + "</div><script>var x='<p>no</p>'</script><form>Name <input></form></main>"
    "<section id=comments><p>I like this very much, thanks for writing it.</p></section><aside>More to read</aside>": "Title\n" + ("word " * 40).strip(),
    "<article><p>One.</p><!-- <p>hidden</p> --><div class='cookie-notice'>We use cookies</div><p>Two &lt;b&gt;.</p>": "One.\nTwo <b>.",
    "<p>" + "plain text " * 30 + "</p>": ("plain text " * 30).strip(),
}


def test_pages(spark):
    df = spark.createDataFrame([(i, h, 5) for i, h in enumerate(PAGES)], "page_id long, html string, text int")
    found = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert found == dict(enumerate(PAGES.values()))


@pytest.mark.parametrize("page", [None, "", "   ", "<", "<p", "<!--", "<script>", "</div></p>", "<nav><a>Home</a></nav>", "<a class=\"x"])
def test_odd_pages_without_text(spark, page):
    df = spark.createDataFrame([(1, page)], "page_id long, html string")
    assert len(extract_main_text(df).first().text) <= len(page or "")


def test_tree_holds_out(spark):
    """Leave each labelled block out once: the others classify it."""
    x, y = labelled_blocks()
    hits = 0
    for i in range(len(y)):
        rest = [j for j in range(len(y)) if j != i]
        hits += classify(grow_tree(x[rest], y[rest]), x[i : i + 1])[0] == y[i]
    assert hits / len(y) >= 0.9


def test_long_page_and_empty_table(spark):
    df = spark.createDataFrame([(1, "<article>" + "<p>some words here</p>" * 50_000)], "page_id long, html string")
    assert extract_main_text(df).first().text.count("\n") == 49_999
    assert extract_main_text(df.limit(0)).count() == 0


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class=no-sidebar", "div id='with-comments'", "form action='/'", "div class='widget'"])
@pytest.mark.parametrize("element", ["div", "article"])
def test_wrapper_that_looks_like_a_notice(wrapper, element):
    # Made-up page: an article and a reader's comment in one wrapper.
    article, comment = "plain text " * 30, "I like this very much " * 5
    page = f"<{wrapper}><{element}><p>{article}</p></{element}><div class=comments><p>{comment}</p></div></{wrapper.split()[0]}>"
    assert page_text(page, grow_tree(*labelled_blocks())) == article.strip()


def test_text_after_an_empty_drawing():
    tree = grow_tree(*labelled_blocks())
    assert page_text("<article><p>One.</p><svg class=x /><p>Two.</p><svg><text>no</text></svg><p>Three.</p></article>", tree) == "One.\nTwo.\nThree."


LONG = ("plain text " * 20).strip()


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>T</title><meta charset=x><body><p>{LONG}</p></body></html>", LONG),
    (f"<article><p title=Bob's>{LONG}</p><p>It's fine.</p></article>", f"{LONG}\nIt's fine."),
    (f"<article><p class=\"a\"\">{LONG}</p><p id='b' ' hidden>Yes.</p></article>", f"{LONG}\nYes."),
    (f"<article><a href=/x?a='1>One</a><script>if (a > '</p>') b()</script ><p>{LONG}</p></article>", f"One\n{LONG}"),
    (f"<body><nav><a href=/>Home</a></nav><div><h1>Soup</h1><p>{LONG}</p><ul><li>two onions</li><li>salt</li></ul><p>Enjoy!</p></div></body>",
     f"Soup\n{LONG}\ntwo onions\nsalt\nEnjoy!"),
])
def test_faulty_and_sparse_markup(page, text):
    assert page_text(page, grow_tree(*labelled_blocks())) == text


@pytest.mark.parametrize("page", ["<div><b>" * 100_000 + "</i></p></table>" * 100_000 + "x", "<a " * 200_000, "<p title='" * 100_000, "=\"" * 200_000, "<script" * 100_000])
def test_time_grows_with_the_page(page):
    start = time.perf_counter()
    page_text(page, grow_tree(*labelled_blocks()))
    assert time.perf_counter() - start < 5
