import numpy as np

from crmframe.llm.main_text import extract_text, main_stretch, main_text

PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{{margin:0}}</style><script>var t="</p><article>no</article>";</script></head>
<body><header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, a lot of them,
and this notice is much longer than the article of the page itself, so length alone would pick it.</div>{}
<aside>More stories</aside><form>Name <input></form><div id="comments"><p>First!</p></div><footer>&copy; Site</footer></body></html>"""


def test_frames_go_and_the_article_stays_whole():
    article = "<h1>A &amp; B</h1><p>One\n <b>two</b>.<br>Three<p>Four</p><div class='ad'>Buy!</div><p>x</p>"
    expected = "A & B\n\nOne two. Three\n\nFour\n\nx"
    for around in ("<article>{}</article>", "<main>{}</main>", "<div class='content'>{}</div>"):
        assert extract_text(PAGE.format(around.format(article))) == expected


def test_frames_side_by_side_do_not_cut_an_article():
    for frames in ("<div class='ad'>Buy!</div><aside>More</aside><form>Letter</form>", "<button>a</button>" * 3, "<svg><text>x</text></svg>\n" * 9):
        article = f"<p>first part</p>{frames}<p>second, longer part</p>"
        for around in ("<article>{}</article>", "<main>{}</main>", "<div>{}</div>"):
            assert extract_text(PAGE.format(around.format(article))) == "first part\n\nsecond, longer part"
    parts = "<main><article><p>one</p></article><article><p>two</p></article><p>three</p></main>"
    assert extract_text(PAGE.format(parts)) == "one\n\ntwo\n\nthree"


def test_elements_without_end_tags_hide_nothing_after_them():
    text = "<div><p>the article</p></div>"
    for menu in ("<ul>" + "<li><a href='/'>item</a>" * 1000 + "</ul>", "<ul>" + "<li><div>item" * 1000 + "</ul>",
                 "<dl>" + "<dt>a<dd>b" * 300 + "</dl>", "<table>" + "<tr><td>a<td>b" * 300 + "</table>", "<div>" * 500):
        assert extract_text(f"<nav>{menu}</nav>{text}") == "the article"
    assert extract_text("<ul><li class='share'>Share<li>one<ul><li class='ad'>Buy</ul>two<li>three</ul>") == "one\n\ntwo\n\nthree"
    assert extract_text("<table><tr><td class='ad'>Buy<td>one<tr class='ad'><td>Buy<tr><td>two</table>") == "one\n\ntwo"
    assert len(extract_text("<div><span>word</b></i></p>" * 100_000)) >= 4 * 100_000


def test_open_frames_and_odd_pages(spark):
    assert extract_text("<nav>menu<article><p>text</p></article>") == "text"
    assert extract_text("") == extract_text("<nav>only a menu</nav>") == extract_text("<!-- open") == ""
    assert extract_text("plain text") == "plain text"
    assert len(extract_text("<article>" + "<p>word</p>" * 20000)) == 6 * 20000 - 2
    pages = spark.createDataFrame([(None,), ("<p>a",)], "html string")
    assert [r[0] for r in pages.select(main_text("html")).collect()] == ["", "a"]


def test_the_longest_stretch_wins():
    assert main_stretch(np.array([5, 0, 0, 0, 9, 0, 0, 9, 0, 0, 0, 3])) == (4, 8)
    assert main_stretch(np.array([0, 0])) == (0, 0)


def test_wrappers_that_name_a_frame_keep_their_article():
    text = "<p>the article</p><p>goes on</p>"
    for page in (f"<body class='single has-sidebar'><div>{text}</div>", f"<body class='comments-open'><div>{text}</div>", f"<body id='nav'>{text}",
                 f"<div class='row with-sidebar'><div>{text}</div><div class='sidebar'>More</div></div>", f"<div class='no-banner'>{text}</div>"):
        assert extract_text(page) == "the article\n\ngoes on"
    related = "<article><p>one</p><div class='related-work'>two</div><div class='related-posts'>More</div><div class='share'>Share</div></article>"
    assert extract_text(related) == "one\n\ntwo"


def test_a_head_ends_where_the_text_begins():
    for page in ("<head><title>T</title><style>x</style><div>the article</div>", "<head><title>T</title>the article", "<title>T</title><p>the article",
                 "<html><head><meta charset=utf-8><body><div>the article</div></body></html>"):
        assert extract_text(page) == "the article"


def test_adverts_in_paragraphs_and_inserts_go():
    page = "<div><p>one</p><p class='advert'>Buy <b>now</b><p>two</p><ins class='adsbygoogle'>Buy</ins><p>three <ins>added</ins></p></div>"
    assert extract_text(page) == "one\n\ntwo\n\nthree added"
