import time

from scorewise.llm.html_text import extract_main_text, main_text


def test_keeps_article_without_furniture():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header>Site</header><nav><a href=x>Home</a></nav>
    <div class="ad">Buy, buy, buy, now, please</div><article><h1>A &amp; B</h1><p><b>First<br>line.<p>Second,  with
    <a href=y>a link</a>.</p><form>Send</form></article><div id="comments"><p>I, too, think, so</p></div><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "A & B\nFirst line.\nSecond, with a link."


def test_page_without_end_of_head():
    head = "<html><head><meta charset=utf-8><title>T</title><style>p {}</style>"
    for start in ("<body>", "", "<body><div>", "<noscript><link rel=x></noscript><body>"):
        assert main_text(f"{head}{start}<p>First, text.</p><p>Second.</p>") == "First, text.\nSecond."
    assert main_text(f"{head} Bare text") == "Bare text"


def test_keeps_text_beside_the_best_container():
    inner = [f"Paragraph {i}, with some words, and more of them." for i in range(10)]
    page = f"""<body><div><h2>Heading</h2><p>A long lead, which opens the text.</p>Loose words<div>{"".join(f"<p>{p}</p>" for p in inner)}</div>
    <p><a href=x>More</a> <a href=y>links</a></p><p>A long end, which closes it.</p></div><div>Elsewhere</div></body>"""
    assert main_text(page).split("\n") == ["Heading", "A long lead, which opens the text.", "Loose words", *inner, "A long end, which closes it."]


def paragraphs(name, n=10):
    return [f"{name} {i}, with some words, and more of them." for i in range(n)]


def tagged(texts):
    return "".join(f"<p>{t}</p>" for t in texts)


def test_marks_never_hide_the_article():
    own, replies = paragraphs("Own"), paragraphs("Reply", 15)
    for wrapper in ("content no-sidebar", "has-ads share", "comments"):
        page = f"""<body><div class="{wrapper}"><div class="ad">Buy, now</div><div>{tagged(own)}<div class="promo">Buy, more</div></div>
        <div class="comments"><div>{tagged(replies)}</div></div></div><div class="cookie-notice">We, use, cookies</div></body>"""
        assert main_text(page).split("\n") == own
    assert main_text("<body><div class=no-sidebar>Few words</div></body>") == "Few words"


def test_keeps_both_halves_of_a_split_article():
    first, second = paragraphs("First"), paragraphs("Second")
    page = f"<body><div><div class=part><div>{tagged(first)}</div></div><div class=ad>Buy</div><div class=part><div>{tagged(second)}</div></div></div><textarea>Type here</textarea></body>"
    assert main_text(page).split("\n") == first + second


def test_time_of_deep_and_broken_pages():
    start = time.process_time()
    assert main_text("<div>" * 10_000 + "deep" + "</b></div>" * 10_000) == "deep"
    assert main_text("<p>one</p>" + "x<" * 40_000) == "one\nx"
    assert main_text("<div><p>a" * 10_000).count("a") == 10_000
    assert time.process_time() - start < 3


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain, text"), (4, "<div>" * 300 + "deep"), (5, "<nav>only</nav>"), (5, "<nav>only</nav>")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [(1, ""), (2, ""), (3, "plain, text"), (4, "deep"), (5, ""), (5, "")]
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string, text int")).collect() == []


def test_finds_articles_of_real_markup(spark, small_dir):
    pages = extract_main_text(spark.read.parquet(f"{small_dir}/pages.parquet")).where("html LIKE '%<article>%'").collect()
    for p in pages:
        inner = p.html[p.html.index("<article>"):].split("</article>")[0]
        assert p.text == main_text(inner + "</article>")
        assert "©" not in p.text
