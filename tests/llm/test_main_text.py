"""All pages in these tests, including the deliberately malformed ones, are synthetic."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cadencia.llm import queries
from cadencia.llm.main_text import extract_main_text, extract_host, select_content_paths
from cadencia.llm.page_layout import PageLayout
from cadencia.llm.tables import PAGES
from tests.llm.corpus import (
    LONG_TEXT,
    assert_extra_columns_preserved,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows

MENU = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))
BOILERPLATE_HTML = f"""
    <header><h1>The Site</h1></header><nav><ul>{MENU}</ul></nav><aside>{generate_text(1, 200)}</aside>
    <div id="cookieNotice">{generate_text(2)}</div><form><label>Mail</label><input></form>
    <section class="comments"><article><p>{generate_text(3, 300)}</article></section>
    <script>if (a < b) write("</div><p>x")</script><style>p {{}}</style><!-- <p>old</p> -->
    <p hidden>secret</p><footer>{generate_text(4)}</footer>
"""
MALFORMED_HTML_FRAGMENTS = (
    "< > </ <p <div <a <li <td <nav = ' \" / &# x <!-- <script".split()
)

SINGLE_PAGE_CASES = {
    f"<body>{BOILERPLATE_HTML}<article><h1>Title</h1><p>One<p>Two</article>": "Title One Two",
    f"<div class=x><p>Plain text.</p></div>{BOILERPLATE_HTML}": "Plain text.",
    "<p>a&amp;b &lt;i&gt; &#233;&#xE9; &amp;amp; &nope; 1 < 2": "a&b <i> éé &amp; &nope; 1 < 2",
    "<P>un<B>believ</B>able<BR>next\n\t line&nbsp;</P>": "unbelievable next line",
    '<p title="a > b">Quoted <a href=/x>link</a>.</span></div>': "Quoted link.",
    f"<article><p>A</p><div class='ad-slot'>Buy</div><ul>{MENU}</ul><p>B</article>": "A B",
    "<article><header><h1>Head</h1></header><div><div><p>Long body</div></div>": "Head Long body",
    "<article><ul><li>x<li>y</ul><table><tr><td>1<td>2<tr><td>3</table></article>": "x y 1 2 3",
    "<div><header class=entry-header><h1>Own</h1></header><div>headline</div>": "Own headline",
    "<div>Log in</div><div>A story that is longer</div><div>Legal</div>": "A story that is longer",
    "<form><h1>Whole</h1><p>page in a form</form>": "Whole page in a form",
    "<div class='sidebar-layout'><main><p>Wrapped</main><aside>no</aside></div>": "Wrapped",
    "<div class='post has-sidebar tag-cookies'>Recipe</div>": "Recipe",
    "<article><h2 id=social-life>Friends</h2><h3><span id=Cookies>Baking": "Friends Baking",
    "<article><pre>x = 1 <span class='token comment'># one</span></pre>": "x = 1 # one",
    "<p>Text <span class=ad><span>Buy</span> this</span> goes on": "Text goes on",
    "<b>News<article><p>Bold</b> and plain</article>": "Bold and plain",
    "<svg><title/></svg><script src='a.js' /><p>After empty tags": "After empty tags",
    "<script src=//a.example/>code()</script><p>After code": "After code",
    "<p>Watch<video src=a>Your browser cannot play this.</video>now": "Watch now",
    "<p>Cut off <a href='x": "Cut off",
    "<p>Kept<script>never closed": "Kept",
    "<div>" * 20_000 + "Deep": "Deep",
    f"<p>&#{'9' * 5000};": "\ufffd",
    "No markup": "No markup",
    BOILERPLATE_HTML: "",
}


def pages(spark, rows):
    return create_df(
        spark, PAGES, [dict(zip(PAGES.columns, row)) for row in rows]
    ).repartition(3)


def texts(extracted):
    return [
        text for _, text in sorted(collect_rows(extracted.select("page_id", "text")))
    ]


def squeezed(text):
    return " ".join(text.split())


def make_site_page(number, article, class_prefix="k"):
    """Build a page whose tag and class names give no hint which block is the main content."""
    return (
        f'<body class="p{number}"><div class="w"><div class="{class_prefix}-{number} v{number % 3}">'
        f'<p>{article}</p></div><div class="q"><p>{generate_text(-number, 30)}</p></div></div>'
    )


def test_extracts_main_text_from_standalone_pages(spark):
    rows = [(page_id, None, html) for page_id, html in enumerate(SINGLE_PAGE_CASES)]
    assert texts(extract_main_text(pages(spark, rows))) == list(
        SINGLE_PAGE_CASES.values()
    )


@pytest.mark.usefixtures("cluster_like")
def test_host_level_voting_recovers_short_articles(spark):
    articles = [
        generate_text(number, 200 if number % 5 else number) for number in range(20)
    ]
    rows = [
        (
            n,
            f"https://news.example/{n}",
            make_site_page(n, article, "k" if n < 10 else "m"),
        )
        for n, article in enumerate(articles)
    ]
    rows.append((20, "https://news.example/odd", "<main>Another template</main>"))
    rows.append((21, "https://other.example/", make_site_page(5, articles[5])))
    pages_df = pages(spark, rows)
    assert_same_rows(
        collect_rows(
            select_content_paths(pages_df).select("host", "path", "votes", "pages")
        ),
        [
            ("news.example", f"body > div.w > div.{class_prefix}-#", 8, 10)
            for class_prefix in "km"
        ],
    )
    *news_host_texts, other_host_text = texts(extract_main_text(pages_df))
    assert news_host_texts == [*map(squeezed, articles), "Another template"]
    assert other_host_text != squeezed(articles[5])


def test_content_paths_are_reusable_across_crawls(spark):
    previous_crawl = pages(
        spark,
        [(n, "a.example", make_site_page(n, generate_text(n, 200))) for n in range(3)],
    )
    current_crawl = pages(
        spark, [(7, "http://www.A.example:80/x", make_site_page(77, "Brief."))]
    )
    assert texts(
        extract_main_text(current_crawl, select_content_paths(previous_crawl))
    ) == ["Brief."]


def test_content_path_matches_despite_unclosed_formatting_tags(spark):
    previous_crawl = pages(
        spark,
        [(n, "a.example", make_site_page(n, generate_text(n, 200))) for n in range(3)],
    )
    current_crawl = pages(
        spark, [(7, "a.example", "<font size=2><b>" + make_site_page(7, "Brief."))]
    )
    assert texts(
        extract_main_text(current_crawl, select_content_paths(previous_crawl))
    ) == ["Brief."]


def test_extracts_host_from_varied_url_formats(spark):
    urls = [
        "HTTP://me@WWW.A.example:8/x",
        "//a.example?b",
        "a.example/c@d",
        "/x",
        "",
        None,
    ]
    hosts = spark.range(1).select(
        *[extract_host(lit(url).cast("string")) for url in urls]
    )
    assert list(hosts.first()) == ["a.example"] * 3 + [None] * 3


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_page = (3, "x.example", f"<article>{LONG_TEXT}</article>")
    rows = [(1, None, None), (None, "::", ""), long_page, long_page]
    extracted = extract_main_text(
        with_colliding_columns(pages(spark, rows)).withColumn("text", lit(1))
    )
    assert_same_rows(
        collect_rows(extracted.select("page_id", "text")),
        [(1, ""), (None, ""), *[(3, squeezed(LONG_TEXT))] * 2],
    )
    assert_extra_columns_preserved(extracted)
    assert extract_main_text(pages(spark, [])).isEmpty()


@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(parts):
    layout = PageLayout(" ".join(parts))
    if container := layout.best_container():
        assert layout.text_at(container.path)


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    expected = []
    for page_id, url, html in collect_rows(PAGES.read(spark, sample_dir)):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        text = squeezed(unescape(re.sub("<[^>]*>", " ", article)))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(collect_rows(queries.page_texts(spark, sample_dir)), expected)
