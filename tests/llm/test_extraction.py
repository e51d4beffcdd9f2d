from pyspark.sql import types as T

from kontor.llm import extraction
from kontor.llm.extraction import main_text

ARTICLE = ("<!DOCTYPE html><html><head><title>T &amp</title><style>p{}</style><script>var t='</p>';</script></head><body>"
           "<header><h1>Site</h1></header><nav><ul><li><a href=x>Home</a></ul></nav><div class='ad-box ad'>Buy</div>"
           "<div id=cookie-notice>We use cookies</div><article><header><h1>Head&shy;line &amp; more</h1></header>"
           "<p><b>First\n  line<br>goes on<p>Caf&eacute; &lt;b&gt; &#x41;&nbsp;x</p><!-- gone --><ul><li>one<li>two</ul>"
           "<form><input>Name</form><aside>See also</aside><div class=share>Share</div><section id=comments><p>Nice!</section>"
           "</article><div class=sidebar>Side</div><footer>&copy; us</footer></body></html>")


def test_only_the_article_is_left():
    assert main_text(ARTICLE, frozenset()).split("\n") == ["Head­line & more", "First line goes on", "Café <b> A x", "one", "two"]


def test_broken_and_odd_pages():
    assert main_text(None, frozenset()) == main_text("", frozenset()) == main_text("<nav>x", frozenset()) == ""
    assert main_text("just text", frozenset()) == "just text"
    assert main_text("<p>a</div></p></b><p>b<script>", frozenset()) == "a\nb"
    assert main_text("<div>" * 5000 + "deep", frozenset()) == "deep"
    assert main_text("<main><p>in</main>out", frozenset()) == "in"
    assert main_text("<article>a<article>b</article></article><article class=comment>c</article>", frozenset()) == "a\nb"


def test_names_inside_an_article_do_not_drop_its_text():
    page = ("<article><div class='entry-header'><h1>Title</h1></div><h2 id='related-work'>Related work</h2><p>Text"
            "<section id='discussion'><p>We discuss</section><pre><span class='hljs-comment'># code</span></pre>"
            "<div class='comment-list'>Nice!</div><div id='ad-slot-3'>Buy</div></article>")
    assert main_text(page, frozenset()).split("\n") == ["Title", "Related work", "Text", "We discuss", "# code"]


def test_names_of_a_wrapper_do_not_drop_the_page():
    text = "<h1>Title</h1><p>Text"
    for name in ("layout has-sidebar", "no-sidebar", "search-results-page", "page-header", "with-ads", "menu-open"):
        assert main_text(f"<body><div class='{name}'>{text}</div></body>", frozenset()) == "Title\nText", name
    for wrapper in ("<form id=aspnetForm>", "<div class=modal>", "<div id=sidebar-wrapper>"):
        assert main_text(f"<body>{wrapper}<main>{text}</main>", frozenset()) == "Title\nText", wrapper
    for name in ("site-header", "sidebar", "left-sidebar-widget", "cookie-notice", "ad_slot_3", "main-menu", "comment-list"):
        assert main_text(f"<body><div id='{name}'>Other</div>{text}</body>", frozenset()) == "Title\nText", name
    assert main_text("<aside><article>Teaser</article></aside><div id=comments><article class=comment>Nice</article></div>", frozenset()) == ""
    assert main_text("<article><p>Let <math><mi>x</mi></math> be <object>one</object>.</article>", frozenset()) == "Let x be one."


def test_a_teaser_does_not_replace_the_text():
    teaser = "<article><h3>Read next</h3></article>"
    assert main_text(f"<main><h1>Title</h1><div>A long text of its own.</div>{teaser}</main>", frozenset()) == (
        "Title\nA long text of its own.\nRead next")
    assert main_text("<main><h1>Title</h1><article><p>The whole text.</article><p>More</main>", frozenset()) == (
        "Title\nThe whole text.")


def pages(spark, rows):
    schema = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
                           T.StructField("html", T.StringType()), T.StructField("text", T.StringType())])
    return spark.createDataFrame([(*r, "x") for r in rows], schema).repartition(3)


def test_what_a_site_repeats_is_removed(spark):
    banner = "<div><p>Welcome to <b>our</b> site</p></div>"
    rows = [(i, "https://Site.example/" + str(i), f"<body>{banner}<p>Story {i}</p><p>{'Again' if i % 4 == 0 else i}</p></body>")
            for i in range(20)]
    rows += [(100 + i, "https://small.example/", f"<body>{banner}<p>Other {i}</p></body>") for i in range(3)]
    found = {r.page_id: r.text for r in extraction.extract(pages(spark, rows)).collect()}
    assert found[4] == "Story 4\nAgain" and found[5] == "Story 5\n5"
    assert found[101] == "Welcome to our site\nOther 1"


def test_copies_of_a_page_keep_their_article(spark):
    story = "<div><p>The same story.</p><p>Told at many addresses.</p></div>"
    rows = [(i, f"http://h/?v={i}", f"<body><script>track({i})</script><div class=ad>{i}</div>{story}</body>") for i in range(12)]
    rows += [(100 + i, f"http://g/{i}", f"<body><nav>{i}</nav><article>{story}</article></body>") for i in range(12)]
    found = extraction.extract(pages(spark, rows)).collect()
    assert len(found) == 24 and {r.text for r in found} == {"The same story.\nTold at many addresses."}


def test_a_notice_on_some_pages_of_a_large_host_is_removed(spark):
    notice, stock = "<div>Closed on Sunday</div>", "<p>All rights are hers.</p>"
    rows = [(i, f"http://h/{i}", f"<body><main><p>Story {i}</p>{stock if i % 4 == 0 else ''}</main></body>") for i in range(48)]
    rows += [(100 + i, f"http://g/{i}", f"<body>{notice if i % 4 == 0 else ''}<p>Story {i}</p></body>") for i in range(48)]
    found = {r.page_id: r.text for r in extraction.extract(pages(spark, rows)).collect()}
    assert found[4] == "Story 4\nAll rights are hers." and found[104] == "Story 4" and found[105] == "Story 5"


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "no url", ""), (2, "no url", ""), (None, "//h/x", ARTICLE), (5, "http://h/", "<p>" + "w " * 200_000)]
    found = extraction.extract(pages(spark, rows)).collect()
    assert sorted(r.n_chars for r in found) == sorted([0, 0, 0, 399_999, len(main_text(ARTICLE, frozenset()))])
    assert extraction.extract(pages(spark, [])).count() == 0
