"""Main text of small made-up pages, and the agreement of a host's pages."""

from civicflow.llm.html_text import extract_main_text, host_paths, read_page

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<header class="site">Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="post post-{n}"><h1>Title {n}</h1><p>First   paragraph &amp; more,\n<b>bold</b><br>next &lt;line&gt;.<p>Second caf&eacute; paragraph{more}.</p>
<script>var t = "</p><div>no</div>";</script><div class="share">Share this</div><ul><li>One</li><li>Two</li></ul></div>
<div class="cookie-notice">We use cookies</div><div id="comments"><p>{comment}</p></div>
<aside>Related things</aside><form><input name=q><button>Go</button></form><footer>&copy; Site</footer></body></html>"""


def page(n, more="", comment="Nice!"):
    return PAGE.format(n=n, more=more, comment=comment)


def wanted(n, more=""):
    return f"Title {n}\n\nFirst paragraph & more, bold next <line>.\n\nSecond café paragraph{more}.\n\nOne\n\nTwo"


def texts(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    return {r.page_id: r.text for r in extract_main_text(df).collect()}


def test_only_the_article_is_kept_however_long_the_comments(spark):
    rows = [(n, f"https://a.example/{n}", page(n, comment="word " * (300 * (n == 2)))) for n in range(4)]
    assert texts(spark, rows) == {n: wanted(n) for n in range(4)}


def test_a_host_agrees_on_the_container(spark):
    """Page 9 has more text in a box than in its article; the other pages of its host tell which to take."""
    body = '<body><div class="story"><p>{}</p></div><div class="box"><p>{}</p></div></body>'
    rows = [(n, "http://B.example:80/x", body.format(f"story {n} " * 9, "box")) for n in range(3)]
    rows += [(9, "http://b.example/y", body.format("short story", "box text " * 50)), (10, "http://c.example/y", body.format("short", "box text"))]
    got = texts(spark, rows)
    assert got[9] == "short story" and got[10] == "box text"


def test_containers_inside_an_article_lose_nothing(spark):
    parts = '<h1><a href="/1">Title</a></h1><div class="intro">Intro</div><div class="content"><p>{}</p></div>'
    long = "content " * 200
    rows = [(1, "http://a.example", f"<body><nav>Menu</nav><article>{parts.format(long)}</article></body>"),
            (2, "http://b.example", f'<body><div class="page"><div class="post">{parts.format(long)}</div><footer>Foot</footer></div></body>'),
            (3, "http://c.example", f"<body>{parts.format(long)}</body>")]
    # most pages of this host have nothing around their content
    rows += [(n, "http://d.example", f'<body><div class="post"><div class="content"><p>{long}</p></div></div></body>') for n in (4, 5)]
    rows += [(6, "http://d.example", f'<body><div class="post">{parts.format(long)}</div></body>')]
    got = texts(spark, rows)
    assert {got[i] for i in (1, 2, 3, 6)} == {f"Title\n\nIntro\n\n{long.strip()}"} and got[4] == got[5] == long.strip()


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "x", ""), (3, "", "just text &amp; no tags"), (4, "http://d.example", "<p>cut off <b>page"),
            (5, "http://e.example", "<div><p>a < b and b > c</p></div>"), (6, "http://f.example", "<article><p>" + "long " * 100_000 + "</article>"),
            (7, "http://g.example", "<script>never closed"), (8, "http://h.example", "<!-- never closed <p>x</p>")]
    got = texts(spark, rows)
    assert [got[i] for i in (1, 2, 3, 4, 5)] == ["", "", "just text & no tags", "cut off page", "a < b and b > c"]
    assert got[6] == ("long " * 100_000).strip() and got[7] == "" and got[8] == ""
    assert texts(spark, []) == {}


def test_paths_leave_out_digits():
    assert read_page(page(17)).best() == read_page(page(18)).best() == ">html>body>div.post.post-"


def one(spark, body):
    return texts(spark, [(1, "http://a.example", f"<html><body>{body}</body></html>")])[1]


def test_ordinary_markup_keeps_the_whole_article(spark):
    rest = "<p>First sentence of the text.</p>"
    assert one(spark, f'<article><header class="entry-header"><h1>Title</h1></header>{rest}</article>') == "Title\n\nFirst sentence of the text."
    assert one(spark, f'<div class="post"><div class="entry-header"><h1>Title</h1></div>{rest}</div>') == "Title\n\nFirst sentence of the text."
    assert one(spark, f'<article>{rest}<h2 id="related-work">Related work</h2><p>More.</p></article>') == "First sentence of the text.\n\nRelated work\n\nMore."
    assert one(spark, f'<article><ul><li>One<li class="share">Share<li>Two</ul>{rest}</article>') == "One\n\nTwo\n\nFirst sentence of the text."
    assert one(spark, f'<article><ul><li class="share">Share</ul>{rest}</article>') == "First sentence of the text."
    assert one(spark, f'<article><p class="ad">Buy<div>{rest}</div></article>') == "First sentence of the text."
    assert one(spark, f'<div class="lead"><p>What it is about.</p></div><div class="story">{rest * 3}</div><div class="box">Box</div>').startswith("What it is about.\n\nFirst")
    assert one(spark, "<article><p>As <math><mi>a</mi><mo>=</mo><mi>b</mi><annotation>a=b</annotation></math> holds.</p></article>") == "As a=b holds."
    assert one(spark, f'<div class="header">Site</div><div class="site-header">Site</div><div class="story">{rest}</div>') == "First sentence of the text."


def test_votes_of_a_host(spark):
    """The path of each host is that with most votes; equal numbers go to the path that sorts first."""
    rows = [(n, f"http://{host}.example/{n}", f'<body><div class="{name}"><p>text {n}</p></div></body>')
            for n, (host, name) in enumerate([("a", "x"), ("a", "y"), ("a", "y"), ("b", "y"), ("b", "x"), ("c", "z")])]
    frame = spark.createDataFrame([(url.split("/")[2], html) for _, url, html in rows], "host string, html string")
    votes = {}
    for host, html in frame.collect():
        votes.setdefault(host, []).append(read_page(html).best())
    assert {r.host: r.path for r in host_paths(frame).collect()} == {h: min(v, key=lambda p: (-v.count(p), p)) for h, v in votes.items()}


def test_clashing_columns_are_replaced(spark):
    df = spark.createDataFrame([("http://a.example", "<p>new", "old", "kept")], "url string, html string, text string, host string")
    assert [tuple(r) for r in extract_main_text(df).collect()] == [("http://a.example", "<p>new", "kept", "new")]
